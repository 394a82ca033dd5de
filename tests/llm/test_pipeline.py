"""Tests for the pipeline on sample and synthetic documents, and for all queries on empty tables."""

import re
import subprocess
import sys
from itertools import combinations, pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.llm.building import CONFLICTING_COLUMNS, generate_text
from tests.llm.test_decontamination import words_of
from tests.llm.test_jaccard_join import get_shingles, reference_connected_components
from tests.llm.test_lines import reference_remove_shared_lines
from tests.llm.test_packing import (
    reference_document_chunks,
    get_validated_sequence_lengths,
)
from yieldloom.llm import __main__ as command
from yieldloom.llm import queries
from yieldloom.sources.scratch import stage


def test_each_stage_removes_only_its_target_synthetic_documents(
    spark, data_dir, corpus
):
    [(benchmark_text,)] = corpus.sql(
        "SELECT max_by(text, length(text)) FROM benchmark"
    ).fetchall()
    shared_line = generate_text(0, 60)
    # Synthetic documents use negative IDs to avoid collisions with the sample corpus.
    synthetic_docs = {
        -1: f"{generate_text(1, 30)} you stupid worthless idiot, pathetic moron, loser scum",
        **{-n: f"{generate_text(n, 50)}\n{shared_line}" for n in range(10, 15)},
        -15: f"{shared_line}\n ",
        -20: generate_text(20, 200),
        -21: generate_text(20, 200),
        -22: generate_text(20, 210),
        -30: f"{generate_text(30, 50)} {benchmark_text} {generate_text(31, 50)}",
        -40: None,
        -41: "",
        -42: generate_text(42, 60_000),
    }
    rows = [*synthetic_docs.items(), (-41, ""), (None, generate_text(50, 20))]
    docs_df = queries.read_table(spark, data_dir, "documents").unionByName(
        spark.createDataFrame(rows, "doc_id long, text string"),
        allowMissingColumns=True,
    )
    docs_df = docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))

    expected, expected_dtypes = dict(rows), docs_df.dtypes
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, transform), dropped_ids in zip(
        filter_stages, ([-1], [-15], [-20, -21], [-30]), strict=True
    ):
        input_count = docs_df.count()
        docs_df = stage(transform(spark, docs_df, data_dir))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        }
        if name == "line_dedup":
            expected |= {-n: generate_text(n, 50) for n in range(11, 15)}
        synthetic_df = docs_df.filter("doc_id < 0 OR doc_id IS NULL").select(
            "doc_id", "text"
        )
        assert dict(synthetic_df.collect()) == expected, name
        assert docs_df.dtypes == expected_dtypes and docs_df.count() > 0.8 * input_count

    packed_df = pack(spark, docs_df, data_dir).filter("start = 0").select("doc_id")
    assert packed_df.count() == packed_df.distinct().count() == docs_df.count()


def reference_deduplicate(rows):
    shingles = {doc_id: get_shingles(text, 5) for doc_id, text in rows}
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap and 5 * overlap >= 4 * len(shingles[a] | shingles[b])
    ]
    roots = reference_connected_components(shingles, edges)
    return [(doc_id, text) for doc_id, text in rows if roots[doc_id] == doc_id]


def reference_decontaminate(rows, benchmark_texts):
    def get_ngrams(words, size):
        return set(zip(*(words[offset:] for offset in range(size))))

    benchmark_ngrams = set().union(
        *(
            get_ngrams(words, min(len(words), 10))
            for words in map(words_of, benchmark_texts)
        )
    )
    sizes = set(map(len, benchmark_ngrams))
    return [
        row
        for row in rows
        if not any(get_ngrams(words_of(row[1]), n) & benchmark_ngrams for n in sizes)
    ]


def test_pipeline_matches_python_reference(spark, data_dir, corpus, library_ids):
    """The reference reuses only the library's toxicity scores, which are verified separately."""
    source_texts = dict(corpus.sql("SELECT doc_id, text FROM documents").fetchall())
    benchmark_texts = [
        text for (text,) in corpus.sql("SELECT text FROM benchmark").fetchall()
    ]
    scores = queries.toxicity_scores(spark, data_dir).collect()
    non_toxic = [
        (row.doc_id, source_texts[row.doc_id])
        for row in scores
        if row.score < queries.TOXICITY_THRESHOLD
    ]
    line_deduped = [
        (doc_id, text)
        for doc_id, text in reference_remove_shared_lines(non_toxic)
        if text.encode().strip() or text == source_texts[doc_id]
    ]
    doc_deduped = reference_deduplicate(line_deduped)
    decontaminated = reference_decontaminate(doc_deduped, benchmark_texts)
    assert all(
        a != b
        for a, b in pairwise(
            map(
                dict,
                (source_texts, non_toxic, line_deduped, doc_deduped, decontaminated),
            )
        )
    )

    chunks = corpus_pipeline.run(spark, data_dir).collect()
    get_validated_sequence_lengths(chunks, 4096)
    assert_rows_equal(
        [
            (chunk.doc_id, chunk.start, chunk.doc_tokens, bytes(chunk.ids))
            for chunk in chunks
        ],
        reference_document_chunks(decontaminated, library_ids, 4096),
    )


STANDALONE_SCRIPT = """
import sys
from importlib.util import find_spec

sys.path.insert(0, sys.argv[1])
import corpus_pipeline
from yieldloom.llm.queries import QUERIES
from yieldloom.session import build_session

spark = build_session("local[4]", {"spark.sql.shuffle.partitions": "4"})
if spark.sparkContext.parallelize([0]).map(lambda _: find_spec("yieldloom")).first():
    sys.exit(77)
for query in (*QUERIES.values(), corpus_pipeline.run):
    assert query(spark, sys.argv[2]).collect()
"""


def test_queries_run_without_package_installed_on_workers(
    data_dir, tmp_path, monkeypatch
):
    monkeypatch.delenv("PYTHONPATH", raising=False)
    script_args = Path(corpus_pipeline.__file__).parent, Path(data_dir).with_name(
        "sf0.001"
    )
    result = subprocess.run(
        [sys.executable, "-c", STANDALONE_SCRIPT, *script_args], cwd=tmp_path
    )
    if result.returncode == 77:
        pytest.skip("the package is installed for the workers")
    assert result.returncode == 0


def test_cli_writes_query_output(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda: spark)
    command.main(
        ["deduplicated_lines", "--data", data_dir, "--output", str(tmp_path / "lines")]
    )
    assert len(pq.read_table(tmp_path / "lines")) == 1_000


@pytest.fixture(scope="module")
def empty_tables(data_dir, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        schema = pq.read_schema(f"{data_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), tables_dir / f"{name}.parquet")
    return str(tables_dir)


@pytest.mark.parametrize("query", [*queries.QUERIES.values(), corpus_pipeline.run])
def test_queries_return_no_rows_for_empty_tables(spark, empty_tables, query):
    result_df = query(spark, empty_tables)
    assert not re.search("Cartesian|NestedLoop", get_physical_plan(result_df))
    assert result_df.collect() == []

"""Tests for the FM-index and benchmark contamination search against a brute-force scan."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.building import documents, make_edge_case_rows
from yieldloom.llm import queries
from yieldloom.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from yieldloom.llm.fm_index import FmIndex, suffix_array
from yieldloom.llm.statements import BENCHMARK_CONTAMINATION_SQL

symbols = st.sampled_from([1, 2, 3, 70_000])


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(symbols, max_size=150), st.lists(symbols, min_size=1, max_size=4))
def test_fm_index_matches_brute_force_search(body, phrase):
    text = [*body, 70_000, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda pos: text[pos:]
    )
    index = FmIndex(np.array(text), sample_every=5)
    (start,), (end,) = index.search(np.array(phrase), *np.array([[len(phrase)]] * 2))
    expected = [
        pos for pos in range(len(text)) if text[pos : pos + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(start, end))) == expected


def words_of(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(doc_id, text, items, window):
    words = words_of(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = words_of(item_text)
        size = min(len(item_words), window)
        ngrams = {
            tuple(item_words[pos : pos + size])
            for pos in range(len(item_words) - size + 1)
        } - {()}
        for pos in range(len(words)):
            if tuple(words[pos : pos + size]) in ngrams:
                hit_positions.update(range(pos, pos + size))
                matched_ids.add("" if item_id is None else str(item_id))
    span_starts = sorted(pos for pos in hit_positions if pos - 1 not in hit_positions)
    return doc_id, len(words), len(hit_positions), sorted(matched_ids), span_starts


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("block_bytes", [150, 10**6])
def test_dense_matches_and_edge_cases_match_brute_force_across_block_sizes(
    spark, block_bytes
):
    rng = random.Random(3)

    def make_text(n_words):
        return "".join(
            rng.choice("abcAé") + rng.choice([" ", "_", ",\n"]) for _ in range(n_words)
        )

    items = [(n, make_text(rng.randint(3, 9))) for n in range(5, 15)]
    items += [
        (None, "ONE"),
        (2, None),
        (3, "?!"),
        (4, "École"),
        (4, "no id"),
        (4, "no id"),
    ]
    rows = [
        *make_edge_case_rows(),
        *((100 + n, make_text(rng.randint(0, 200))) for n in range(40)),
    ]
    contamination_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items), 4, block_bytes
    )
    assert_rows_equal(
        contamination_df.selectExpr(
            "doc_id", "n_words", "n_hit", "items", "spans.start.word"
        ),
        [brute_force_contamination(*row, items, 4) for row in set(rows)],
    )


def test_removes_contaminated_spans_or_drops_documents(spark):
    rows = [
        (1, "é: One, two three! 😀 two three four"),
        (1, "one"),
        (2, "two"),
        (3, None),
    ]
    docs = documents(spark, [*rows, (4, "go " * 50_000)], parts=1)
    contamination_df = find_contamination(
        docs, make_benchmark_df(spark, [(1, "one two three"), (2, "go go")]), window=2
    )
    cleaned_df = remove_contaminated_spans(docs, contamination_df)
    filtered_df = drop_contaminated(docs, contamination_df)
    assert cleaned_df.dtypes == filtered_df.dtypes == docs.dtypes
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"), [(1, "é: ! 😀  four"), *rows[1:], (4, " ")]
    )
    assert_rows_equal(filtered_df.select("doc_id", "text"), rows[1:])


def test_empty_benchmark_finds_no_contamination(spark):
    contamination_df = find_contamination(
        documents(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert_rows_equal(
        contamination_df.select("n_words", "n_hit", "items", "spans"), [(2, 0, [], [])]
    )


def test_sample_documents_match_reference_sql(spark, data_dir, corpus):
    result_df = queries.benchmark_contamination(spark, data_dir)
    assert_matches_sql(result_df, corpus, BENCHMARK_CONTAMINATION_SQL)
    assert not result_df.filter("contaminated").isEmpty()

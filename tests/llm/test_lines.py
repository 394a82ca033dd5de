"""Tests for line deduplication and the quality rules, which both count lines across documents."""

import re
from collections import Counter, defaultdict

from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.building import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
)
from yieldloom.llm import queries
from yieldloom.llm.line_dedup import dedup_lines
from yieldloom.llm.quality_rules import QualityThresholds, apply_quality_rules
from yieldloom.llm.statements import BASE_QUALITY_SIGNALS_SQL, DEDUPLICATED_LINES_SQL

FORTY_CHAR_LINE = "a line of just forty code points, é 😀 ok"


def test_sample_documents_match_reference_sql(spark, data_dir, corpus):
    assert_matches_sql(
        queries.deduplicated_lines(spark, data_dir), corpus, DEDUPLICATED_LINES_SQL
    )
    quality_df = queries.quality_verdicts(spark, data_dir)
    assert_matches_sql(
        quality_df.select(quality_df.columns[:7]), corpus, BASE_QUALITY_SIGNALS_SQL
    )
    assert (
        quality_df.filter("NOT base_failed").selectExpr("avg(int(kept))").first()[0]
        > 0.98
    )


def test_line_dedup_requires_five_documents_and_forty_code_points(spark):
    short_line = FORTY_CHAR_LINE[:-1]
    rare_line = FORTY_CHAR_LINE + "!"
    cases = {
        1: (
            f"{short_line}\n{FORTY_CHAR_LINE}\n{rare_line}\n{FORTY_CHAR_LINE}",
            f"{short_line}\n{rare_line}",
        ),
        2: (
            f" \t{FORTY_CHAR_LINE.replace('a line', 'A LINE')}\r\n{short_line}\n{rare_line}",
            f"{short_line}\n{rare_line}",
        ),
        3: (
            f"{FORTY_CHAR_LINE.replace('é', 'É')}\n\u00a0{FORTY_CHAR_LINE}\n{short_line}\n{rare_line}\n{rare_line}",
        )
        * 2,
        4: (FORTY_CHAR_LINE, ""),
        5: (f"\n{FORTY_CHAR_LINE}\n{short_line}\n", f"\n{short_line}\n"),
        6: (f"{FORTY_CHAR_LINE}\n{short_line}\n{FORTY_CHAR_LINE}\n{rare_line}",) * 2,
    }
    docs = documents(
        spark, [(doc_id, before) for doc_id, (before, _) in cases.items()] * 2
    )
    assert_rows_equal(
        dedup_lines(docs, count_as="lost").select("doc_id", "text", "n_chars", "lost"),
        [
            (doc_id, after, len(after), n_removed)
            for (doc_id, (_, after)), n_removed in zip(
                cases.items(), [2, 1, 0, 1, 1, 0]
            )
        ]
        * 2,
    )


def test_removes_lines_per_row_with_duplicate_or_null_ids(spark):
    rows = [
        (None, f"{FORTY_CHAR_LINE}\na"),
        (None, f"b\n{FORTY_CHAR_LINE}"),
        (1, f"c\n{FORTY_CHAR_LINE}"),
        (1, "d\ne"),
    ]
    docs = documents(
        spark, [*rows, *((doc_id, FORTY_CHAR_LINE) for doc_id in (2, 3, 4))]
    )
    assert_rows_equal(
        dedup_lines(docs).select("doc_id", "text"),
        [
            (None, "a"),
            (None, "b"),
            (1, "c"),
            (1, "d\ne"),
            (2, ""),
            (3, ""),
            (4, FORTY_CHAR_LINE),
        ],
    )


def test_deduplicates_long_text_and_preserves_edge_case_rows_and_extra_columns(
    spark, many_tasks
):
    long_text = "\n".join(f"{i}\n{FORTY_CHAR_LINE}" for i in range(60_000))
    docs = documents(
        spark,
        [
            *make_edge_case_rows(),
            (99, long_text),
            *((100 + n, FORTY_CHAR_LINE) for n in range(4)),
        ],
    )
    deduped_df = dedup_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected_deduped = [
        (99, "\n".join(map(str, range(60_000)))),
        (100, ""),
        (101, ""),
        (102, ""),
        (103, FORTY_CHAR_LINE),
    ]
    assert_rows_equal(
        deduped_df.select("doc_id", "text", *CONFLICTING_COLUMNS),
        [
            (*row, *["mine"] * len(CONFLICTING_COLUMNS))
            for row in (*make_edge_case_rows(), *expected_deduped)
        ],
    )


def test_base_quality_signals_for_edge_case_and_repetitive_texts(spark, corpus):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        "x\n \nx\n \nx \n#*$%&|<>",
        f"1 2 3 4 5 {generate_text(1, 40)} 1 2 3\n4 5",
        f"1 2 3 4 5 {generate_text(1, 39)} 1 2 3\n4 5",
        generate_text(2, 9),
        generate_text(3, 10),
        f"{generate_text(4, 60_000)} {generate_text(4, 9_000)}",
    ]
    docs = documents(spark, enumerate(texts))
    cursor = corpus.cursor()
    cursor.register("documents", docs.select("doc_id", "text").toArrow())
    quality_df = apply_quality_rules(docs)
    assert_matches_sql(
        quality_df.select(quality_df.columns[:7]), cursor, BASE_QUALITY_SIGNALS_SQL
    )
    actual_rows = (
        quality_df.filter(f"doc_id >= {len(EDGE_CASE_TEXTS)}")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_repeat_words for row in actual_rows] == [
        0,
        6,
        0,
        10,
        10,
        0,
        0,
        18_000,
    ]
    assert [row.kept for row in actual_rows] == [
        False,
        False,
        False,
        True,
        False,
        False,
        True,
        False,
    ]


def test_counts_boilerplate_per_host_and_flags_depleted_documents(spark):
    def make_page(doc_id, n_body_words, host, footer=True):
        boilerplate = f"\n {generate_text(0, 28)} YEAR {doc_id}" if footer else ""
        return doc_id, generate_text(doc_id, n_body_words) + boilerplate, host

    rows = [
        *(make_page(n, 40, "eleven") for n in range(10, 19)),
        make_page(19, 13, "eleven"),
        make_page(20, 12, "eleven"),
        *(
            make_page(n, 12, host, footer=False)
            for host in ("eleven", "ten")
            for n in range(100, 120)
        ),
        *[make_page(n, 12, "ten") for n in range(30, 40)] * 2,
        *(make_page(n, 40, None) for n in range(50, 55)),
        *(make_page(n, 12, "four") for n in range(60, 64)),
        (None, None, None),
    ]
    quality_rows = apply_quality_rules(documents(spark, rows)).collect()
    assert len(quality_rows) == len(rows)
    cleaned_texts = {
        row.doc_id: row.text for row in quality_rows if row.n_boilerplate_lines
    }
    assert cleaned_texts.keys() == {*range(10, 21), *range(50, 55)} and cleaned_texts[
        19
    ] == generate_text(19, 13)
    assert {(row.doc_id, row.depleted) for row in quality_rows if not row.kept} == {
        (20, True),
        (None, False),
    }


def reference_remove_shared_lines(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        return len(normalize(line)) < 40 or len(doc_ids) < 5 or doc_id == max(doc_ids)

    return [
        (
            doc_id,
            "\n".join(line for line in text.split("\n") if should_keep(doc_id, line)),
        )
        for doc_id, text in rows
    ]


def test_sample_line_dedup_matches_python_reference(spark, data_dir, sample_rows):
    docs = queries.read_table(spark, data_dir, "documents")
    assert_rows_equal(
        dedup_lines(docs).select("doc_id", "text"),
        reference_remove_shared_lines(sample_rows),
    )


def reference_quality_verdicts(rows, thresholds=QualityThresholds()):
    def normalize(line):
        return re.sub("[0-9]+", "0", line.encode().strip().decode().lower())

    doc_ids_by_host_line = defaultdict(set)
    doc_ids_by_host = defaultdict(set)
    for doc_id, text, host in rows:
        for line in filter(None, map(normalize, text.split("\n"))):
            doc_ids_by_host_line[host, line].add(doc_id)
            doc_ids_by_host[host].add(doc_id)

    def is_boilerplate(host, line):
        doc_count = len(doc_ids_by_host_line[host, normalize(line)])
        exceeds_max_share = doc_count > thresholds.max_line_share * len(
            doc_ids_by_host[host]
        )
        return doc_count > thresholds.max_line_documents or (
            exceeds_max_share and doc_count >= thresholds.min_line_documents
        )

    for doc_id, text, host in rows:
        words = text.encode().split()
        ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            pos + n
            for pos, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
        is_repetitive = 100 * len(
            repeated_positions
        ) > thresholds.max_repeat_percent * len(words)
        base_failed = len(words) < thresholds.min_words or is_repetitive
        cleaned_text = "\n".join(
            line for line in text.split("\n") if not is_boilerplate(host, line)
        )
        min_remaining_words = max(
            thresholds.min_kept_share * len(words), thresholds.min_words
        )
        depleted = (
            cleaned_text != text
            and len(cleaned_text.encode().split()) < min_remaining_words
        )
        yield doc_id, base_failed, depleted, not (base_failed or depleted), cleaned_text


def test_sample_quality_verdicts_match_python_reference(spark, corpus):
    rows = corpus.sql("SELECT doc_id, text, source FROM documents").fetchall()
    rows += [
        (-n, f"{generate_text(n, 3 * n)}\n{generate_text(0, 30)} page {n}", "small")
        for n in range(1, 8)
    ]
    expected = list(reference_quality_verdicts(rows))
    assert {row[1:3] for row in expected} >= {
        (False, False),
        (True, False),
        (False, True),
    }
    quality_df = apply_quality_rules(documents(spark, rows))
    assert_rows_equal(
        quality_df.select("doc_id", "base_failed", "depleted", "kept", "text"), expected
    )


def test_count_as_overwrites_existing_column_and_string_n_chars_is_preserved(spark):
    docs = documents(spark, [(n, FORTY_CHAR_LINE) for n in range(5)]).selectExpr(
        "doc_id", "text", "'many' AS n_chars", "score"
    )
    expected = [
        *((n, "", "many", 1) for n in range(4)),
        (4, FORTY_CHAR_LINE, "many", 0),
    ]
    assert_rows_equal(dedup_lines(docs, count_as="score"), expected)

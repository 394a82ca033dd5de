"""Quality rules for rejecting documents that are too short, repetitive or mostly boilerplate."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.llm.columns import DOCUMENT_KEY, document_key_columns, let
from yieldloom.llm.lines import (
    SALTED_LINE_KEY,
    explode_lines,
    count_line_frequencies,
    salted_hash,
    split_lines,
    remove_lines,
)
from yieldloom.sources.scratch import stage, staged

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 5
_SIGNAL_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules.

    A document needs at least ``min_words`` words, with at most ``max_repeat_percent`` percent of
    them in repeated windows. A line is boilerplate if it appears in more than
    ``max_line_documents`` of a host's documents or, for small hosts, in at least
    ``min_line_documents`` that make up more than ``max_line_share`` of the host. A document is
    flagged ``depleted`` if removing boilerplate leaves less than ``min_kept_share`` of its words,
    or fewer than ``min_words``.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 10
    min_line_documents: int = 5
    max_line_share: float = 0.5
    min_kept_share: float = 0.3


def apply_quality_rules(
    docs_df: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return quality signals, ``text`` without boilerplate and a ``kept`` flag for each input row.

    Signals are computed on the original text: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    in five-word windows that occur more than once). ``kept`` is false if ``base_failed`` or
    ``depleted``. For boilerplate matching, lines are stripped and lower-cased, with numbers
    normalised.

    Null text is treated as empty and fails. Rows with a null ``host_col`` are grouped as one host.
    Rows with the same id, including null, count as one document towards a line's frequency. Long
    texts are not truncated. Other columns are ignored, and empty input returns no rows.
    """
    docs_df = docs_df.select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        F.xxhash64(host_col).alias("host"),
    )
    signals_df = docs_df.select(
        "doc_id",
        "text",
        *document_key_columns(docs_df),
        _compute_signals(F.col("text")).alias("own"),
    )
    joined_df = signals_df.join(
        _find_boilerplate(docs_df, thresholds), DOCUMENT_KEY, "left"
    ).select("*", "own.*")

    n_words = F.col("n_words")
    positions = F.col("positions")
    n_kept_words = n_words - F.coalesce("lost_words", F.lit(0))
    is_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    min_kept_words = F.greatest(
        thresholds.min_kept_share * n_words, F.lit(thresholds.min_words)
    )
    depleted = positions.isNotNull() & (n_kept_words < min_kept_words)
    cleaned_text = F.when(positions.isNotNull(), remove_lines(F.col("text"), positions))
    return joined_df.select(
        "doc_id",
        *_SIGNAL_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        depleted.alias("depleted"),
        F.coalesce(F.array_size(positions), F.lit(0))
        .cast("long")
        .alias("n_boilerplate_lines"),
        n_kept_words.alias("n_kept_words"),
        cleaned_text.otherwise(F.col("text")).alias("text"),
    )


def _find_boilerplate(docs_df: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Return boilerplate line ``positions`` and the ``lost_words`` count per affected document."""
    lines_df = (
        explode_lines(docs_df, ["host"])
        .filter("line != ''")
        .withColumn("line", F.regexp_replace(F.lower("line"), "[0-9]+", "0"))
    )
    word_count = F.regexp_count("line", F.lit(_WORD_PATTERN)).alias("words")
    hashed_df = lines_df.select(
        *DOCUMENT_KEY,
        "host",
        "position",
        word_count,
        *salted_hash(lines_df, "host", "line"),
    )
    doc_freq = F.col("documents")
    is_frequent = doc_freq > thresholds.max_line_documents
    with staged(hashed_df) as staged_df:
        host_counts_df = (
            staged_df.groupBy("host", "salt")
            .agg(F.count_distinct("doc").alias("share"))
            .selectExpr(
                "host", "salt", "sum(share) OVER (PARTITION BY host) AS host_documents"
            )
        )
        boilerplate_df = (
            count_line_frequencies(staged_df, ["host"])
            .filter(is_frequent | (doc_freq >= thresholds.min_line_documents))
            .join(host_counts_df, ["host", "salt"])
            .filter(
                is_frequent
                | (doc_freq > thresholds.max_line_share * F.col("host_documents"))
            )
        )
        return stage(
            staged_df.join(boilerplate_df, SALTED_LINE_KEY, "left_semi")
            .groupBy(*DOCUMENT_KEY)
            .agg(F.collect_set(F.struct("position", "words")).alias("lost"))
            .selectExpr(
                *DOCUMENT_KEY,
                "lost.position AS positions",
                "aggregate(lost.words, 0L, (total, words) -> total + words) AS lost_words",
            )
        )


def _compute_signals(text: Column) -> Column:
    non_blank_lines = F.filter(
        split_lines(text), lambda line: line.rlike(_WORD_PATTERN)
    )

    def build_signals(words: Column) -> Column:
        values = [
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            let(non_blank_lines, _count_duplicates),
            F.when(
                F.size(words) > _WINDOW_WORDS,
                let(_sliding_windows(words), _count_repeated_window_words),
            ).otherwise(0),
        ]
        fields = zip(values, _SIGNAL_COLUMNS, strict=True)
        return F.struct(*(value.cast("long").alias(name) for value, name in fields))

    return let(F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0), build_signals)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _sliding_windows(words: Column) -> Column:
    return F.transform(
        F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS),
        lambda start: F.concat_ws(
            " ", *(words[start + offset] for offset in range(_WINDOW_WORDS))
        ),
    )


def _count_repeated_window_words(windows: Column) -> Column:
    """Count the words covered by repeated windows. Sorting makes duplicate windows adjacent."""

    def count_covered_words(sorted_windows: Column) -> Column:
        repeated = F.filter(
            sorted_windows,
            lambda entry, i: entry["window"].isin(
                F.get(sorted_windows, i - 1)["window"],
                F.get(sorted_windows, i + 1)["window"],
            ),
        )
        spans = F.transform(
            repeated,
            lambda entry: F.sequence(
                entry["start"], entry["start"] + (_WINDOW_WORDS - 1)
            ),
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    indexed_windows = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )
    return F.when(
        _count_duplicates(windows) > 0,
        let(F.sort_array(indexed_windows), count_covered_words),
    ).otherwise(0)

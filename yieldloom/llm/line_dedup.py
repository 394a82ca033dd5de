"""Deduplicate long lines that occur in many documents, keeping each in a single document."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.llm.columns import (
    WHITESPACE,
    DOCUMENT_KEY,
    ascii_lower,
    document_join_condition,
    replace_text_columns,
)
from yieldloom.llm.lines import (
    SALTED_LINE_KEY,
    explode_lines,
    count_line_frequencies,
    salted_hash,
    remove_lines,
)
from yieldloom.sources.scratch import stage, staged


def dedup_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    count_as: str | None = None,
    drop_emptied: bool = False,
) -> DataFrame:
    """Deduplicate lines that occur in at least ``min_documents`` documents.

    Lines are compared after trimming whitespace and lowercasing A-Z. Lines shorter than
    ``min_chars`` code points are always kept. The largest ``doc_id`` containing a duplicate line
    keeps all its occurrences. An integer ``n_chars`` column is updated to match the text. If
    ``count_as`` is set, the number of dropped lines is written to that column, replacing any
    existing one. All other columns pass through, regardless of their names.

    A row reduced to blank lines is returned with them unless ``drop_emptied`` is set. Null and
    blank texts are unchanged, and long texts are not truncated. Rows with the same id count as one
    document, as do all rows with a null id, which sorts first. Empty input yields no rows.
    """
    duplicates = _find_duplicate_lines(docs, min_chars, min_documents)
    positions = duplicates["positions"]
    new_text = remove_lines(docs["text"], positions)
    columns = replace_text_columns(
        docs.drop(count_as) if count_as else docs, positions.isNotNull(), new_text
    )
    if count_as:
        columns.append(
            F.coalesce(F.array_size(positions), F.lit(0)).cast("long").alias(count_as)
        )
    joined = docs.join(duplicates, document_join_condition(docs, duplicates), "left")
    if drop_emptied:
        joined = joined.filter(
            positions.isNull() | (F.btrim(new_text, F.lit(WHITESPACE)) != "")
        )
    return joined.select(*columns)


def _find_duplicate_lines(
    docs: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    """Return the line ``positions`` to drop for each affected document."""
    lines = (
        explode_lines(docs)
        .filter(F.length("line") >= min_chars)
        .withColumn("line", ascii_lower(F.col("line")))
    )
    with staged(
        lines.select(*DOCUMENT_KEY, "position", *salted_hash(lines, "line"))
    ) as hashed:
        frequent_lines = count_line_frequencies(hashed).filter(
            F.col("documents") >= min_documents
        )
        return stage(
            hashed.join(frequent_lines, SALTED_LINE_KEY)
            .filter("doc != last_doc")
            .groupBy(*DOCUMENT_KEY)
            .agg(F.collect_set("position").alias("positions"))
        )

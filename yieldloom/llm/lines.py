"""Helpers for counting lines across documents and removing lines from text.

Only 128-bit hashes and positions are shuffled. Line keys are salted by document to avoid skew, so
the aggregation and join for a very common line are spread across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldloom.frames import get_shuffle_partitions
from yieldloom.llm.columns import WHITESPACE, DOCUMENT_KEY, document_key_columns, let

LINE_HASH_COLUMNS = ["high", "low"]
SALTED_LINE_KEY = [*LINE_HASH_COLUMNS, "salt"]


def split_lines(text: Column) -> Column:
    """Split ``text`` into lines. Null or empty text yields a single empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def explode_lines(docs: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per line with its document key, ``position`` and trimmed ``line``."""
    return (
        docs.select(*document_key_columns(docs), *extra_cols, "text")
        .select(
            *DOCUMENT_KEY,
            *extra_cols,
            F.posexplode(split_lines(F.col("text"))).alias("position", "line")
        )
        .withColumn("line", F.btrim("line", F.lit(WHITESPACE)))
    )


def salted_hash(lines: DataFrame, *key_cols: str) -> list[Column]:
    """Build the ``SALTED_LINE_KEY`` columns: a hash of ``key_cols`` and a per-document salt."""
    num_salts = get_shuffle_partitions(lines.sparkSession)
    return [
        F.xxhash64(*key_cols).alias("high"),
        F.xxhash64(F.lit("low"), *key_cols).alias("low"),
        F.pmod(F.hash("doc"), F.lit(num_salts)).alias("salt"),
    ]


def count_line_frequencies(
    hashed: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each line's overall ``documents`` count and ``last_doc``, once per observed salt."""
    line_window = Window.partitionBy(*LINE_HASH_COLUMNS)
    return (
        hashed.groupBy(*SALTED_LINE_KEY, *extra_cols)
        .agg(F.count_distinct("doc").alias("documents"), F.max("doc").alias("last_doc"))
        .withColumn("documents", F.sum("documents").over(line_window))
        .withColumn("last_doc", F.max("last_doc").over(line_window))
    )


def remove_lines(text: Column, positions: Column) -> Column:
    """Remove the lines at ``positions`` from ``text``, in time linear in the text length."""

    def join_remaining_lines(lines: Column) -> Column:
        keep_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(keep_positions, lambda position: lines[position]), "\n"
        )

    return let(split_lines(text), join_remaining_lines)

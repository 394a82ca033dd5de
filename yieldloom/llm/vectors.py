"""Compare query vectors with all rows, in tiles of one query block and one row shard.

Both sides are hash-partitioned by id, so frequent labels and duplicate vectors do not cause skew.
Nothing is broadcast or collected, and each task holds one tile at a time regardless of the number
of rows and queries.
"""

import math
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from yieldloom.llm.arrays import offsets_to_segment_ids, run_offsets

# Pairs scored per batch: few enough for the score matrix to fit in the CPU cache.
_PAIRS_PER_BATCH = 1 << 19


class TileSize(NamedTuple):
    """Approximate number of queries and rows that a task compares at a time."""

    queries: int = 16_384
    rows: int = 8_192


class Vectors(NamedTuple):
    """One side of a tile in ascending id order: its columns, and its vectors as a matrix."""

    table: pa.Table
    ids: np.ndarray
    values: np.ndarray


type Comparison = Callable[[Vectors, Vectors], Iterable[Mapping[str, np.ndarray]]]


def filter_finite_vectors(rows: DataFrame, *columns: str) -> DataFrame:
    """Select ``vec_id``, ``embedding`` and ``columns``; drop rows with null or non-finite values."""
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('infinity'))"
    )
    projected = rows.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id", "embedding", *columns
    )
    return projected.dropna().where(is_finite)


def compare_in_tiles(
    queries: DataFrame,
    rows: DataFrame,
    compare: Comparison,
    schema: pa.Schema,
    tile_size: TileSize,
) -> DataFrame:
    """Apply ``compare`` to every tile and return the combined results.

    Each query is compared exactly once with each row of the same dimension.
    """
    n_blocks = math.ceil(queries.count() / tile_size.queries) or 1
    n_shards = math.ceil(rows.count() / tile_size.rows) or 1

    def group_by_tile(
        df: DataFrame,
        bucket_column: str,
        n_buckets: int,
        replica_column: str,
        n_replicas: int,
    ):
        return df.selectExpr(
            "*",
            "size(embedding) AS length",
            f"int(pmod(xxhash64(vec_id), {n_buckets})) AS {bucket_column}",
            f"explode(sequence(0, {n_replicas - 1})) AS {replica_column}",
        ).groupBy("block", "shard", "length")

    def compare_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = (
            compare(_to_unique_vectors(block), _to_unique_vectors(shard))
            if len(block) and len(shard)
            else ()
        )
        batches = [pa.record_batch(columns, schema=schema) for columns in results]
        return pa.Table.from_batches(batches, schema)

    grouped_queries = group_by_tile(queries, "block", n_blocks, "shard", n_shards)
    grouped_rows = group_by_tile(rows, "shard", n_shards, "block", n_blocks)
    return grouped_queries.cogroup(grouped_rows).applyInArrow(
        compare_tile, from_arrow_schema(schema)
    )


def as_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    values = embeddings.flatten().to_numpy(zero_copy_only=False).astype(float)
    return values.reshape(len(embeddings), len(values) // len(embeddings))


def query_batch_slices(n_queries: int, rows: int) -> list[slice]:
    """Slice the queries into batches small enough to score against all ``rows`` at once."""
    batch_size = math.ceil(_PAIRS_PER_BATCH / rows)
    return [
        slice(start, start + batch_size) for start in range(0, n_queries, batch_size)
    ]


def smallest_k_indices_per_group(
    groups: np.ndarray, costs: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each group's ``k`` smallest costs; ties go to the lower index."""
    order = np.lexsort((costs, groups))
    offsets = run_offsets(groups[order])
    return order[np.arange(len(order)) - offsets[offsets_to_segment_ids(offsets)] < k]


def top_k_per_group(
    rows: DataFrame, group_by: list[str], order_by: list[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    Each task shuffles at most ``k`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k)


def _to_unique_vectors(table: pa.Table) -> Vectors:
    """Sort and deduplicate by id, keeping the lexicographically smallest row.

    Rows with the same id and dimension always land in the same tile, so this can be done locally.
    """
    ids = table["vec_id"].to_numpy()
    values = as_matrix(table["embedding"].combine_chunks())
    order = np.argsort(ids)
    if (np.diff(ids[order]) == 0).any():
        labels = [table["label"].to_numpy()] if "label" in table.column_names else []
        order = np.lexsort([*labels, *values.T[::-1], ids])
        order = order[run_offsets(ids[order])[:-1]]
    return Vectors(
        table.drop_columns("embedding").take(order), ids[order], values[order]
    )

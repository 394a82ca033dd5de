"""Snapshot table maintenance: validation and compaction."""

from functools import partial

from pyspark.sql import DataFrame

from yieldloom.frames import aggregate, run_concurrently, tasks_for, union_all
from yieldloom.quality.snapshots import find_rule_violations, count_violations
from yieldloom.sources.blocks import BUCKET_COLUMN, BlockScope, block_bucket
from yieldloom.sources.schemas import (
    HOURLY_BLOCKS,
    MARKETS,
    SNAPSHOT_TABLES,
    SnapshotTable,
    TableReader,
)
from yieldloom.sources.scratch import staged
from yieldloom.sources.store import Store


def validate_snapshots(store: Store) -> DataFrame:
    """Publish invalid rows as ``quarantine`` and return violation counts per table and rule.

    Raises:
        SchemaMismatch: If an input table is missing a declared column.
    """
    tables = (HOURLY_BLOCKS, MARKETS, *SNAPSHOT_TABLES)
    run_concurrently(
        store.spark, [partial(store.check_columns, table) for table in tables]
    )
    timeline = store.read(HOURLY_BLOCKS)
    markets = store.read(MARKETS)
    violations = union_all(
        find_rule_violations(table, store.read(table), timeline, markets)
        for table in SNAPSHOT_TABLES
    )
    return count_violations(
        store.read, store.publish("quarantine", violations, ["table_name"])
    )


def compact(store: Store, table: SnapshotTable) -> None:
    """Deduplicate and rewrite the table, partitioned by ``block_bucket``.

    A single shuffle both co-locates duplicates and determines the file layout. Each file holds a
    contiguous range of markets from one bucket, so market names compress well. Rows are sorted by
    block within files to enable data skipping when filtering by block.
    """
    rows = store.read(table).selectExpr(
        "*", f"{block_bucket(table.block)} AS {BUCKET_COLUMN}"
    )
    repartitioned = rows.repartitionByRange(tasks_for(rows), BUCKET_COLUMN, *table.key)
    store.replace(table, repartitioned.distinct(), rebalance=False)


def append_new_snapshots(store: Store, table: SnapshotTable, rows: DataFrame) -> None:
    """Deduplicate and append the snapshots whose market-block key is not yet in the table.

    Only keys are compared, so the value columns are not shuffled when the rows already exist.
    """
    with (
        staged(_with_block_bitmask(table, rows)) as block_bits,
        staged(_find_new_keys(store, table, rows, block_bits)) as new_keys,
    ):
        if not new_keys.isEmpty():
            # Force a sort-merge join: the keys are small on disk but far larger when broadcast.
            new_rows = rows.join(new_keys.hint("merge"), list(table.key), "left_semi")
            store.append(table, new_rows.distinct())


def _with_block_bitmask(table: SnapshotTable, rows: DataFrame) -> DataFrame:
    """Assign each distinct block a unique ``bit`` in a 64-bit ``word`` within its bucket."""
    block_index = (
        f"(row_number() OVER (PARTITION BY {BUCKET_COLUMN} ORDER BY {table.block}) - 1)"
    )
    return (
        rows.selectExpr(table.block, f"{block_bucket(table.block)} AS {BUCKET_COLUMN}")
        .distinct()
        .selectExpr(
            "*",
            f"{block_index} DIV 64 AS word",
            f"shiftleft(1L, {block_index} % 64) AS bit",
        )
    )


def _find_new_keys(
    store: Store, table: SnapshotTable, rows: DataFrame, block_bits: DataFrame
) -> DataFrame:
    """Return the keys in ``rows`` that are missing from the table.

    Each market's blocks are pre-aggregated into bitmasks to reduce the shuffle size.
    """
    scope = BlockScope(block_bits.selectExpr(f"{table.block} AS block"))
    incoming_keys = rows.selectExpr(*table.key, "false AS stored")
    stored_keys = store.read_buckets(table, scope.buckets).selectExpr(
        *table.key, "true AS stored"
    )
    word_key = [BUCKET_COLUMN, "word"]
    masks = aggregate(
        incoming_keys.unionByName(stored_keys).join(block_bits, table.block),
        [*(name for name in table.key if name != table.block), *word_key],
        "bit_or(bit) & ~bit_or(IF(stored, bit, 0L)) AS lacking",
    )
    return (
        masks.filter("lacking != 0")
        .join(block_bits, word_key)
        .filter("lacking & bit != 0")[[*table.key]]
    )


def bucket_summary(read: TableReader) -> DataFrame:
    """Return the row count, distinct block count and block range per snapshot table and bucket."""
    blocks = union_all(
        read(table).selectExpr(
            f"'{table.name}' AS table_name",
            f"{block_bucket(table.block)} AS {BUCKET_COLUMN}",
            f"{table.block} AS block",
        )
        for table in SNAPSHOT_TABLES
    )
    return aggregate(
        blocks,
        ["table_name", BUCKET_COLUMN],
        "count(*) AS row_count",
        "count(DISTINCT block) AS blocks",
        "min(block) AS min_block",
        "max(block) AS max_block",
    )

"""Incremental, block-level updates of the published rates, market history and hourly index."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame

from yieldloom.analytics.indexes import hourly_rate_index
from yieldloom.frames import aggregate, run_concurrently, union_all
from yieldloom.functions.clock import EPOCH, epoch_seconds
from yieldloom.functions.weighting import INDEX_NAMES
from yieldloom.operators.history import market_history
from yieldloom.operators.rates import (
    MEASURES,
    RATE_COLUMNS,
    attach_hour,
    build_market_rates,
)
from yieldloom.quality.differences import compute_block_digests
from yieldloom.sources.blocks import BlockScope
from yieldloom.sources.schemas import (
    ASSETS,
    COMPOUND_RAW,
    HOURLY_BLOCKS,
    MARKETS,
    SILO_RAW,
    SNAPSHOT_TABLES,
    SnapshotTable,
    Table,
    TableReader,
)
from yieldloom.sources.scratch import staged
from yieldloom.sources.store import Store

ALL_MARKETS = Table(
    "all_markets", RATE_COLUMNS, key=("block_number",), bucketed_by="block_number"
)

RATE_HISTORY = Table(
    "rate_history",
    {
        "protocol": "string",
        "market_id": "string",
        "hour": "timestamp_ntz",
        "block_number": "bigint",
        "market_name": "string",
        "coin": "string",
        **dict.fromkeys((*MEASURES, "utilization", "unit_value"), "double"),
    },
    key=("block_number",),
    bucketed_by="block_number",
)

HOURLY_RATE_INDEX = Table(
    "hourly_rate_index",
    {
        "hour": "timestamp_ntz",
        "markets": "bigint",
        **dict.fromkeys(("total_supply", "total_borrow", *INDEX_NAMES), "double"),
    },
    key=("hour",),
)

PUBLISHED_INPUTS = Table(
    "published_inputs",
    {"source": "string", "path": "string", "block": "bigint", "digest": "bigint"},
    key=("source", "path", "block", "digest"),
)

# Per-block digests of each snapshot table, used to distinguish file rewrites from data changes.
PUBLISHED_DIGESTS = Table(
    "published_digests",
    {"source": "string", "block_number": "bigint", "digest": "decimal(38,0)"},
    key=("block_number",),
    bucketed_by="block_number",
)

_HOURS_SOURCE = "hours"
_REGISTRY_DEPENDENT_TABLES = (COMPOUND_RAW, SILO_RAW)


def update_rate_tables(store: Store) -> None:
    """Update the three rate tables, recomputing only the rows affected by input changes.

    Changes are snapshot files added since the last update, hours added or remapped to another
    block, and markets whose registry rows changed. If a snapshot table's files were replaced (e.g.
    by compaction), it is scanned once to find the changed blocks. A full rebuild happens only on
    the first run or when the asset list changes. The input manifest is written last, so an
    interrupted update is redone by the next run.
    """
    published = store.read(PUBLISHED_INPUTS)
    with staged(_build_input_manifest(store)) as current:
        removed = published.subtract(current).selectExpr("*", "true AS gone")
        added = current.subtract(published).selectExpr("*", "false AS gone")
        is_first_run = published.isEmpty() or not store.last_rewrite(
            PUBLISHED_DIGESTS.name
        )
        if is_first_run or not removed.filter(f"source = '{ASSETS.name}'").isEmpty():
            _write_tables(store.replace, store.read)
        else:
            with staged(removed.unionByName(added)) as changes:
                if changes.isEmpty():
                    return
                _apply_incremental_changes(store, changes)
        store.replace(PUBLISHED_INPUTS, current)


def read_published_history(store: Store) -> DataFrame | None:
    """Return the published market history, or None if it is missing or its inputs have changed."""
    published = store.read(PUBLISHED_INPUTS)
    if not published.inputFiles():
        return None
    is_up_to_date = _symmetric_difference(
        published, _build_input_manifest(store)
    ).isEmpty()
    return store.read(RATE_HISTORY) if is_up_to_date else None


def _write_tables(
    write: Callable[[Table, DataFrame], DataFrame], read: TableReader
) -> None:
    read = cache(read)
    rates = build_market_rates(read)
    history = market_history(read)
    run_concurrently(
        rates.sparkSession,
        [
            lambda: write(ALL_MARKETS, rates),
            lambda: write(
                HOURLY_RATE_INDEX, hourly_rate_index(write(RATE_HISTORY, history))
            ),
        ],
    )
    write(
        PUBLISHED_DIGESTS,
        union_all(compute_block_digests(t, read(t)) for t in SNAPSHOT_TABLES),
    )


def _apply_incremental_changes(store: Store, changes: DataFrame) -> None:
    """Upsert the blocks and hours affected by ``changes``, and delete those left without rows."""
    changed_hours = changes.filter(f"source = '{_HOURS_SOURCE}'").selectExpr(
        "block", f"{EPOCH} + digest * INTERVAL 1 SECOND AS hour"
    )
    timeline = store.read(HOURLY_BLOCKS)
    affected_blocks = attach_hour(
        _find_affected_blocks(store, changes), timeline, "block"
    )
    with staged(changed_hours.unionByName(affected_blocks)) as stale_blocks:
        if not (scope := BlockScope(stale_blocks)):
            return
        read = partial(store.read, blocks=scope)
        stale_keys = stale_blocks.withColumnRenamed("block", "block_number")

        def merge_rows(table: Table, df: DataFrame) -> DataFrame:
            key_cols = list(table.key)
            existing = read(table).join(stale_keys, key_cols, "left_semi")
            upserted = store.upsert(table, df.join(stale_keys, key_cols, "left_semi"))
            store.delete(
                table, existing.select(key_cols).subtract(upserted.select(key_cols))
            )
            return upserted

        _write_tables(merge_rows, read)


def _find_affected_blocks(store: Store, changes: DataFrame) -> DataFrame:
    """Return blocks with new or changed snapshots, or with a market whose registry rows changed."""
    file_changes = changes.filter(
        f"source NOT IN ('{_HOURS_SOURCE}', '{MARKETS.name}')"
    )
    rewritten = [
        row.source
        for row in file_changes.filter("gone").select("source").distinct().collect()
    ]
    added_files = file_changes.filter(~file_changes["source"].isin(rewritten)).collect()

    def read_changes(table: SnapshotTable) -> DataFrame:
        if table.name in rewritten:
            return _find_changed_blocks(store, table)
        return store.read_files(
            table, [file.path for file in added_files if file.source == table.name]
        )

    snapshots = [(table, read_changes(table)) for table in SNAPSHOT_TABLES]
    changed_markets = changes.filter(f"source = '{MARKETS.name}'").select("path")
    if not changed_markets.isEmpty():
        snapshots += [
            (
                table,
                store.read(table).join(
                    changed_markets.toDF(table.market), table.market, "left_semi"
                ),
            )
            for table in _REGISTRY_DEPENDENT_TABLES
        ]
    return union_all(
        df.select(table.block).toDF("block") for table, df in snapshots
    ).distinct()


def _find_changed_blocks(store: Store, table: SnapshotTable) -> DataFrame:
    """Return blocks with rows inserted, deleted or modified since the last update."""
    published_digests = store.read(PUBLISHED_DIGESTS).filter(f"source = '{table.name}'")
    diff = _symmetric_difference(
        published_digests, compute_block_digests(table, store.read(table))
    )
    return diff.selectExpr(f"block_number AS {table.block}")


def _symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return rows present in exactly one DataFrame. Neither input may contain duplicates."""
    return left.unionByName(right).groupBy(*left.columns).count().filter("count = 1")


def _build_input_manifest(store: Store) -> DataFrame:
    """Build a manifest of snapshot files, sampled hours, and market and asset-list checksums."""

    def to_entries(
        source: str, df: DataFrame, path: str, block: str, digest: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{source}' AS source",
            f"string({path}) AS path",
            f"bigint({block}) AS block",
            f"{digest} AS digest",
        )

    version_expr = "xxhash64(length, modificationTime)"
    files = (
        to_entries(t.name, store.list_files(t), "path", "NULL", version_expr)
        for t in SNAPSHOT_TABLES
    )
    sampled_hours = store.read(HOURLY_BLOCKS).filter("first_block IS NOT NULL")
    checksum_expr = "coalesce(sum(hash(to_json(struct(*)))), 0)"
    markets = aggregate(store.read(MARKETS), ["market"], f"{checksum_expr} AS checksum")
    return union_all(
        [
            *files,
            to_entries(
                _HOURS_SOURCE,
                sampled_hours,
                "NULL",
                "first_block",
                epoch_seconds("hour"),
            ),
            to_entries(MARKETS.name, markets, "market", "NULL", "checksum"),
            to_entries(ASSETS.name, store.read(ASSETS), "NULL", "NULL", checksum_expr),
        ]
    )

"""Incrementally update the version history of market parameters without rescanning old snapshots."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.frames import run_concurrently, union_all
from yieldloom.operators.versions import (
    PARAMETER_HISTORY,
    TRACKED_PARAMETERS,
    merge_runs,
    compute_runs_by_block_range,
)
from yieldloom.protocols import Protocol
from yieldloom.sources.blocks import BLOCKS_PER_BUCKET, BLOCKS_PER_RANGE
from yieldloom.sources.changes import ChangeLevel, unseen
from yieldloom.sources.schemas import Table
from yieldloom.sources.store import Store

# Each protocol's parameter versions computed per block range, keyed by the range's first block.
PARAMETER_RUNS = {
    protocol: Table(
        f"{protocol.name}_parameter_runs",
        {"stretch_block": "bigint", **PARAMETER_HISTORY.columns},
        key=("stretch_block",),
        bucketed_by="stretch_block",
    )
    for protocol in TRACKED_PARAMETERS
}


def update_parameter_history(store: Store) -> DataFrame:
    """Incrementally update and return ``PARAMETER_HISTORY``.

    Only block ranges with new, corrected or deleted snapshots are read. Versions are then rebuilt
    from the stored runs, so a late-arriving snapshot can split a version, and a correction can
    merge three into one. An interrupted update is safe to rerun.
    """
    run_concurrently(
        store.spark,
        [partial(_update_runs, store, protocol) for protocol in TRACKED_PARAMETERS],
    )
    runs = union_all(map(store.read, PARAMETER_RUNS.values())).drop("stretch_block")
    return store.replace(PARAMETER_HISTORY, merge_runs(runs))


def _update_runs(store: Store, protocol: Protocol) -> None:
    snapshot_table = protocol.table
    runs_table = PARAMETER_RUNS[protocol]

    def build_runs(snapshots: DataFrame) -> DataFrame:
        runs = compute_runs_by_block_range(snapshots, protocol)
        return runs.selectExpr(
            "*", f"{_block_range_start('from_block')} AS stretch_block"
        )

    with unseen(store, snapshot_table, "parameters") as (change_level, rows):
        if change_level is ChangeLevel.REWRITTEN:
            store.replace(runs_table, build_runs(rows))
        elif change_level:
            affected_ranges = rows.selectExpr(
                _block_range_start(snapshot_table.block)
            ).distinct()
            range_starts = [start for (start,) in affected_ranges.collect()]
            existing_keys = _read_block_ranges(store, runs_table, range_starts).select(
                *runs_table.key
            )
            upserted = store.upsert(
                runs_table,
                build_runs(_read_block_ranges(store, snapshot_table, range_starts)),
            )
            if change_level is ChangeLevel.REVISED:
                store.delete(
                    runs_table, existing_keys.subtract(upserted.select(*runs_table.key))
                )


def _block_range_start(block: str) -> str:
    return f"{block} - pmod({block}, {BLOCKS_PER_RANGE})"


def _read_block_ranges(
    store: Store, table: Table, range_starts: list[int]
) -> DataFrame:
    """Read the given block ranges, pruning partitions by bucket and row groups by block bounds."""
    min_block = min(range_starts, default=0)
    max_block = max(range_starts, default=0) + BLOCKS_PER_RANGE - 1
    return (
        store.read_buckets(
            table, {start // BLOCKS_PER_BUCKET for start in range_starts}
        )
        .filter(f"{table.block} BETWEEN {min_block} AND {max_block}")
        .filter(F.expr(_block_range_start(table.block)).isin(range_starts))
    )

"""Repair failed or incorrect block lookups in the timeline and update downstream tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.frames import aggregate, run_concurrently
from yieldloom.jobs.capture import get_missing_blocks_incrementally
from yieldloom.jobs.rate_tables import HOURLY_RATE_INDEX, update_rate_tables
from yieldloom.operators.backlog import PROTOCOL_BLOCK_KEY, sampled_blocks
from yieldloom.protocols import PROTOCOLS
from yieldloom.quality.continuity import find_timeline_corrections
from yieldloom.sources.schemas import BLOCK_HEADERS, HOURLY_BLOCKS, Table
from yieldloom.sources.scratch import staged
from yieldloom.sources.store import Store

# The latest repair of each hour, including the values it overwrote.
TIMELINE_REPAIRS = Table(
    "timeline_repairs",
    {
        "hour": "timestamp_ntz",
        **dict.fromkeys(("old_block", "first_block", "old_markets"), "bigint"),
    },
    key=("hour",),
)

# Uncaptured blocks that are on a protocol's timeline only because of a repair.
REPAIR_BACKLOG = Table(
    "repair_backlog",
    {"protocol": "string", "block": "bigint"},
    key=tuple(PROTOCOL_BLOCK_KEY),
)


def repair_timeline(store: Store) -> DataFrame:
    """Correct invalid hour-to-block mappings from the headers and recompute the index for them.

    No hours are added and nothing is captured; the next capture picks up the blocks in
    ``REPAIR_BACKLOG`` as missing. Each repair is journalled before the timeline is updated, so
    rerunning, even after an interruption, produces the same tables and report.

    Returns ``repair_report``, with one row per stored hour. Its ``action`` is ``kept``, ``filled``,
    ``corrected``, or ``unresolved`` if the headers provide no better block.
    """
    update_rate_tables(store)
    with staged(
        find_timeline_corrections(store.read(HOURLY_BLOCKS), store.read(BLOCK_HEADERS))
    ) as invalid:
        repairs = invalid.filter("first_block IS DISTINCT FROM old_block")
        old_market_counts = store.read(HOURLY_RATE_INDEX).selectExpr(
            "hour", "markets AS old_markets"
        )
        store.upsert(TIMELINE_REPAIRS, repairs.join(old_market_counts, "hour", "left"))
        store.upsert(HOURLY_BLOCKS, repairs)
        _, missing_blocks = run_concurrently(
            store.spark,
            [lambda: update_rate_tables(store), lambda: _write_repair_backlog(store)],
        )
        return store.publish(
            "repair_report", _build_report(store, invalid, missing_blocks)
        )


def _read_timeline_with_repairs(store: Store) -> DataFrame:
    """Left-join the timeline to the journal entries that still match each hour's current block."""
    journal = store.read(TIMELINE_REPAIRS).selectExpr("*", "true AS repaired")
    timeline = store.read(HOURLY_BLOCKS).join(journal, ["hour", "first_block"], "left")
    return timeline.withColumn(
        "old_block", F.expr("IF(repaired, old_block, first_block)")
    )


def _write_repair_backlog(store: Store) -> DataFrame:
    """Write ``REPAIR_BACKLOG`` and return all missing blocks."""
    missing_blocks = get_missing_blocks_incrementally(store)
    old_timeline = _read_timeline_with_repairs(store).selectExpr(
        "hour", "old_block AS first_block"
    )
    old_blocks = sampled_blocks(old_timeline, PROTOCOLS)
    store.replace(
        REPAIR_BACKLOG, missing_blocks.join(old_blocks, PROTOCOL_BLOCK_KEY, "left_anti")
    )
    return missing_blocks


def _build_report(
    store: Store, invalid_hours: DataFrame, missing_blocks: DataFrame
) -> DataFrame:
    pending_counts = aggregate(
        missing_blocks, ["block AS first_block"], "count(*) AS protocols"
    )
    return (
        _read_timeline_with_repairs(store)
        .join(invalid_hours.selectExpr("hour", "true AS faulty"), "hour", "left")
        .join(store.read(HOURLY_RATE_INDEX), "hour", "left")
        .join(pending_counts, "first_block", "left")
        .selectExpr(
            "hour",
            "old_block",
            "first_block",
            """CASE WHEN repaired THEN IF(old_block IS NULL, 'filled', 'corrected')
                    WHEN faulty THEN 'unresolved'
                    ELSE 'kept' END AS action""",
            "coalesce(IF(repaired, old_markets, markets), 0) AS markets_before",
            "coalesce(markets, 0) AS markets",
            "supply_index",
            "borrow_index",
            "coalesce(protocols, 0) AS pending_protocols",
        )
    )

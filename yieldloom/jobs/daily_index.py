"""Materialized daily index per protocol, updated incrementally for late-arriving snapshots."""

from functools import partial

from pyspark.sql import DataFrame

from yieldloom.analytics.indexes import daily_protocol_index
from yieldloom.operators.history import market_history
from yieldloom.sources.blocks import BlockScope
from yieldloom.sources.schemas import HOURLY_BLOCKS, Table
from yieldloom.sources.scratch import staged
from yieldloom.sources.store import Store

DAILY_INDEX = Table(
    "daily_index",
    {
        "day": "date",
        "protocol": "string",
        "market_hours": "bigint",
        "supply_index": "double",
        "borrow_index": "double",
    },
    key=("day", "protocol"),
)


def build_daily_index(store: Store) -> DataFrame:
    """Build and publish the full daily index from the raw tables."""
    return store.publish(
        DAILY_INDEX.name, daily_protocol_index(market_history(store.read))
    )


def merge_daily_index(store: Store, new_blocks: DataFrame) -> DataFrame:
    """Recompute and upsert the days affected by ``new_blocks`` (protocol, block).

    Only snapshots for those days are read. Returns the merged table with a ``change`` column
    marking each row as ``inserted``, ``updated`` or ``kept``.
    """
    key_cols = list(DAILY_INDEX.key)
    existing = store.read(DAILY_INDEX)
    block_dates = (
        store.read(HOURLY_BLOCKS)
        .filter("first_block IS NOT NULL")
        .selectExpr("date(hour) AS day", "first_block AS block")
    )
    with staged(
        new_blocks.join(block_dates, "block").selectExpr(*key_cols).distinct()
    ) as affected_keys:
        scope = BlockScope(block_dates.join(affected_keys, "day", "left_semi"))
        recomputed = daily_protocol_index(
            market_history(partial(store.read, blocks=scope))
        )
        upserted = store.upsert(
            DAILY_INDEX, recomputed.join(affected_keys, key_cols, "left_semi")
        )

    changed = upserted.join(
        existing.selectExpr(*key_cols, "true AS existed"), key_cols, "left"
    ).selectExpr(*DAILY_INDEX.columns, "IF(existed, 'updated', 'inserted') AS change")
    unchanged = existing.join(upserted, key_cols, "left_anti").selectExpr(
        "*", "'kept' AS change"
    )
    return changed.unionByName(unchanged)

"""Incrementally update rates and vault state from snapshots that may arrive out of order."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from yieldloom.analytics.indexes import hourly_rate_index
from yieldloom.analytics.vaults import latest_vaults
from yieldloom.frames import union_all
from yieldloom.jobs.rate_tables import HOURLY_RATE_INDEX
from yieldloom.operators.history import market_history
from yieldloom.operators.rates import fluid_block_rates
from yieldloom.sources.blocks import BlockScope
from yieldloom.sources.schemas import (
    FLUID_FTOKEN_RAW,
    FLUID_VAULT_RAW,
    SNAPSHOT_TABLES,
    WIDE_DECIMAL,
    SnapshotTable,
    Table,
    TableReader,
)
from yieldloom.sources.store import Store
from yieldloom.streaming.landing import LandingZone

LIVE_RATE_INDEX = replace(HOURLY_RATE_INDEX, name="live_rate_index")

LIVE_FLUID_RATES = Table(
    "live_fluid_rates",
    {
        "underlying": "string",
        "block": "bigint",
        "market_name": "string",
        "vaults": "bigint",
        "total_supply_f": "double",
        "supply_rate_f": "double",
        "total_borrow_f": "double",
        "borrow_rate_f": "double",
    },
    key=("underlying", "block"),
)

LATEST_VAULTS = Table(
    "latest_vaults",
    {
        "vault": "string",
        "block": "bigint",
        "total_borrowed": WIDE_DECIMAL,
        "borrow_rate": WIDE_DECIMAL,
        "debt_token": "string",
        "collateral_token": "string",
        "first_block": "bigint",
    },
    key=("vault",),
)


def stream_rate_index(store: Store, landing: LandingZone) -> StreamingQuery:
    """Maintain the hourly indexes in ``LIVE_RATE_INDEX`` from the six snapshot feeds."""

    def compute_rate_index(read_table: TableReader) -> DataFrame:
        return hourly_rate_index(market_history(read_table))

    return _maintain_by_block(
        store, landing, SNAPSHOT_TABLES, LIVE_RATE_INDEX, compute_rate_index
    )


def stream_fluid_rates(store: Store, landing: LandingZone) -> StreamingQuery:
    """Maintain ``LIVE_FLUID_RATES``. A block's token and vault rows may arrive in either order."""
    feeds = (FLUID_FTOKEN_RAW, FLUID_VAULT_RAW)
    return _maintain_by_block(
        store, landing, feeds, LIVE_FLUID_RATES, fluid_block_rates
    )


def stream_latest_vaults(store: Store, landing: LandingZone) -> StreamingQuery:
    """Upsert each vault's latest snapshot into ``LATEST_VAULTS``, with one state row per vault."""
    vault_states = latest_vaults(landing.stream(store.spark, FLUID_VAULT_RAW))
    return landing.start(
        store,
        LATEST_VAULTS.name,
        vault_states,
        lambda batch_df: store.upsert(LATEST_VAULTS, batch_df),
        output_mode="update",
    )


def build_journal_table(target: Table, feeds: Sequence[SnapshotTable]) -> SnapshotTable:
    """Define the journal table holding ``target``'s source snapshots, one struct column per feed.

    Each batch is clustered by market so that addresses compress well for any number of markets.
    While the stream is stopped, the journal can be compacted like any other snapshot table.
    """
    payload_columns = {feed.name: f"struct<{feed.ddl}>" for feed in feeds}
    columns = {
        "feed": "string",
        "market": "string",
        "block": "bigint",
        **payload_columns,
    }
    key = ("market", "block", "feed")
    return SnapshotTable(
        f"{target.name}_journal", columns, key, clustered_by=("market",)
    )


def _maintain_by_block(
    store: Store,
    landing: LandingZone,
    feeds: Sequence[SnapshotTable],
    target: Table,
    transform: Callable[[TableReader], DataFrame],
) -> StreamingQuery:
    """Incrementally maintain a table in which each row depends on the snapshots of a single block.

    All feeds are appended to one journal in one atomic write per batch. ``transform``, a regular
    batch query that must ignore duplicate rows, then runs over the affected blocks only.
    """
    journal = build_journal_table(target, feeds)

    def stream_journal_entries(feed: SnapshotTable) -> DataFrame:
        other_feed_names = (other.name for other in feeds if other is not feed)
        return landing.stream(store.spark, feed).selectExpr(
            f"'{feed.name}' AS feed",
            f"string({feed.market}) AS market",
            f"{feed.block} AS block",
            f"struct(*) AS {feed.name}",
            *(
                f"CAST(NULL AS {journal.columns[name]}) AS {name}"
                for name in other_feed_names
            ),
        )

    def process_batch(batch_df: DataFrame) -> None:
        affected_blocks = BlockScope(store.append(journal, batch_df))
        journal_df = store.read(journal, affected_blocks)

        def read_table(table: Table) -> DataFrame:
            if table in feeds:
                return journal_df.filter(f"feed = '{table.name}'").selectExpr(
                    f"{table.name}.*"
                )
            return store.read(table)

        store.upsert(target, transform(read_table))

    return landing.start(
        store, target.name, union_all(map(stream_journal_entries, feeds)), process_batch
    )

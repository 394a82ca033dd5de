"""Declared schemas of the input tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

WIDE_DECIMAL = "decimal(38,0)"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, columns with their SQL types, and key.

    In an input table, rows with the same key are duplicates. In a derived table, they are upserted
    together. A table that is not ``required`` reads as empty until its first write. If
    ``bucketed_by`` names a block column in the key, the table is partitioned, pruned and compacted
    by block range. Within a range, each append is sorted by ``clustered_by`` and then by block.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    required: bool = False
    bucketed_by: str | None = None
    clustered_by: tuple[str, ...] = ()

    @property
    def block(self) -> str | None:
        """The block number column, if the table is partitioned by block range."""
        return self.bucketed_by

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for ``DataFrameReader.schema``."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )


class SnapshotTable(Table):
    """An append-only table whose key begins with a market and a block."""

    @property
    def market(self) -> str:
        """The market identifier column."""
        return self.key[0]

    @property
    def block(self) -> str:
        """The block number column."""
        return self.key[1]


type TableReader = Callable[[Table], DataFrame]

ASSETS = Table(
    "assets",
    {"addr": "string", "symbol": "string", "decimals": "int"},
    key=("addr",),
    required=True,
)

MARKETS = Table(
    "markets",
    {
        "market": "string",
        "protocol": "string",
        "market_name": "string",
        "contract": "string",
        "underlying": "string",
        "decimals": "int",
        "block_live": "bigint",
        "a_token": "string",
        "v_token": "string",
        "price_feed": "string",
        "vault_contract": "string",
        "asset_symbol": "string",
    },
    key=("market",),
    required=True,
)

HOURLY_BLOCKS = Table(
    "hourly_blocks",
    {"timestamp": "bigint", "hour": "timestamp_ntz", "first_block": "bigint"},
    key=("hour",),
)

BLOCK_HEADERS = Table(
    "block_headers",
    {"block": "bigint", "ts": "timestamp_ntz"},
    key=("block",),
    required=True,
)

CALL_RESULTS = Table(
    "call_results",
    {
        "call_id": "bigint",
        "protocol": "string",
        "block": "bigint",
        "contract": "string",
        "method": "string",
        "args": "array<string>",
        "attempt": "int",
        "fetched_at": "timestamp_ntz",
        "latency_ms": "int",
        "ok": "boolean",
        "result": "string",
        "error": "string",
    },
    key=("call_id",),
    required=True,
)

API_POLLS = Table(
    "api_polls",
    {
        "poll_id": "bigint",
        "market": "string",
        "ingest_timestamp": "bigint",
        "http_status": "int",
        "body": "string",
    },
    key=("poll_id",),
    required=True,
)

AAVE_RAW = SnapshotTable(
    "aave_raw",
    {
        "underlying_asset": "string",
        "name": "string",
        "symbol": "string",
        "decimals": "int",
        "liquidity_index": WIDE_DECIMAL,
        "variable_borrow_index": WIDE_DECIMAL,
        "liquidity_rate": WIDE_DECIMAL,
        "variable_borrow_rate": WIDE_DECIMAL,
        "total_supply": WIDE_DECIMAL,
        "total_variable_debt": WIDE_DECIMAL,
        "block": "bigint",
    },
    key=("name", "block"),
)

COMPOUND_RAW = SnapshotTable(
    "compound_raw",
    {
        "market": "string",
        "total_borrow": WIDE_DECIMAL,
        "total_supply": WIDE_DECIMAL,
        "tracking_index_scale": WIDE_DECIMAL,
        "borrow_kink": WIDE_DECIMAL,
        "get_utilization": WIDE_DECIMAL,
        "base_index_scale": WIDE_DECIMAL,
        "base_tracking_borrow_speed": WIDE_DECIMAL,
        "base_tracking_supply_speed": WIDE_DECIMAL,
        "get_supply_rate": WIDE_DECIMAL,
        "get_borrow_rate": WIDE_DECIMAL,
        "get_price": WIDE_DECIMAL,
        "block_number": "bigint",
    },
    key=("market", "block_number"),
)

DOLOMITE_RAW = SnapshotTable(
    "dolomite_raw",
    {
        "asset_index": "bigint",
        "asset_address": "string",
        "block": "bigint",
        "borrow_index": WIDE_DECIMAL,
        "supply_index": WIDE_DECIMAL,
        "last_update_index": "bigint",
        "borrow_par": WIDE_DECIMAL,
        "supply_par": WIDE_DECIMAL,
        "borrow_rate_per_second": WIDE_DECIMAL,
        "get_earnings_rate": WIDE_DECIMAL,
    },
    key=("asset_index", "block"),
)

FLUID_FTOKEN_RAW = SnapshotTable(
    "fluid_ftoken_raw",
    {
        "name": "string",
        "symbol": "string",
        "decimals": "int",
        "underlying": "string",
        "total_assets": WIDE_DECIMAL,
        "total_supply": WIDE_DECIMAL,
        "rewards_rate": WIDE_DECIMAL,
        "supply_rate": WIDE_DECIMAL,
        "block": "bigint",
    },
    key=("underlying", "block"),
)

FLUID_VAULT_RAW = SnapshotTable(
    "fluid_vault_raw",
    {
        "vault": "string",
        "total_borrowed": WIDE_DECIMAL,
        "borrow_rate": WIDE_DECIMAL,
        "debt_token": "string",
        "collateral_token": "string",
        "block": "bigint",
    },
    key=("vault", "block"),
)

SILO_RAW = SnapshotTable(
    "silo_raw",
    {
        "silo_address": "string",
        "borrow_apy": WIDE_DECIMAL,
        "deposit_apy": WIDE_DECIMAL,
        "total_borrow_amount_with_interest": WIDE_DECIMAL,
        "total_deposits_with_interest": WIDE_DECIMAL,
        "block": "bigint",
    },
    key=("silo_address", "block"),
)

SNAPSHOT_TABLES = (
    AAVE_RAW,
    COMPOUND_RAW,
    DOLOMITE_RAW,
    FLUID_FTOKEN_RAW,
    FLUID_VAULT_RAW,
    SILO_RAW,
)

INPUT_TABLES = (
    ASSETS,
    MARKETS,
    HOURLY_BLOCKS,
    BLOCK_HEADERS,
    CALL_RESULTS,
    API_POLLS,
    *SNAPSHOT_TABLES,
)

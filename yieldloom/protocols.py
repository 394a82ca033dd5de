"""Contract calls, sampling conditions and column mappings for each lending protocol.

The capture operators are generic; all of their protocol-specific configuration is defined here.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from yieldloom.sources.schemas import (
    AAVE_RAW,
    COMPOUND_RAW,
    DOLOMITE_RAW,
    FLUID_FTOKEN_RAW,
    FLUID_VAULT_RAW,
    SILO_RAW,
    SnapshotTable,
)

WHOLE_RESULT = ()


@dataclass(frozen=True, eq=False)
class ContractRead:
    """One contract call made for a market at a block.

    Attributes:
        method: The contract method.
        fields: Maps each snapshot column it populates to a nested index path in the result.
        target: The registry column holding the address to call.
        args: The registry columns passed as arguments.
        after: A method of the same contract whose result is this call's only argument.
        lists: The destination table if the result is a list; each element becomes one row.
    """

    method: str
    fields: Mapping[str, tuple[int, ...]]
    target: str = "contract"
    args: tuple[str, ...] = ()
    after: str | None = None
    lists: SnapshotTable | None = None


@dataclass(frozen=True, eq=False)
class Protocol:
    """Capture configuration for a lending protocol.

    Attributes:
        name: Its value in the ``protocol`` columns.
        tables: Its snapshot tables, in write order.
        reads: The calls that make up one market's snapshot.
        hours: SQL predicate on ``hour`` that selects the part of the timeline to sample.
        live: SQL predicate on ``block`` and ``block_live``, true once a market has launched.
        labels: Snapshot columns derived from the registry, as SQL expressions.
    """

    name: str
    tables: tuple[SnapshotTable, ...]
    reads: tuple[ContractRead, ...]
    hours: str = "true"
    live: str = "true"
    labels: Mapping[str, str] = field(default_factory=dict)

    @property
    def table(self) -> SnapshotTable:
        """The table written last. A block counts as captured once it has a row in this table."""
        return self.tables[-1]

    def field_types(self, read: ContractRead) -> dict[str, str]:
        """Return the SQL type of each column that ``read`` populates."""
        column_types = (read.lists or self.table).columns
        return {name: column_types[name] for name in read.fields}


AAVE = Protocol(
    "aave",
    tables=(AAVE_RAW,),
    live="block_live <= block",
    labels={
        "underlying_asset": "underlying",
        "name": "market",
        "symbol": "market_name",
        "decimals": "decimals",
    },
    reads=(
        ContractRead(
            "getReserveData",
            {
                "liquidity_index": (1,),
                "liquidity_rate": (2,),
                "variable_borrow_index": (3,),
                "variable_borrow_rate": (4,),
            },
            args=("underlying",),
        ),
        ContractRead("totalSupply", {"total_supply": WHOLE_RESULT}, target="a_token"),
        ContractRead(
            "totalSupply", {"total_variable_debt": WHOLE_RESULT}, target="v_token"
        ),
    ),
)

COMPOUND = Protocol(
    "compound",
    tables=(COMPOUND_RAW,),
    hours="hour >= TIMESTAMP_NTZ '2024-01-01'",
    live="block_live < block",
    labels={"market": "market"},
    reads=(
        ContractRead("getUtilization", {"get_utilization": WHOLE_RESULT}),
        ContractRead("totalBorrow", {"total_borrow": WHOLE_RESULT}),
        ContractRead("totalSupply", {"total_supply": WHOLE_RESULT}),
        ContractRead("trackingIndexScale", {"tracking_index_scale": WHOLE_RESULT}),
        ContractRead("borrowKink", {"borrow_kink": WHOLE_RESULT}),
        ContractRead("baseIndexScale", {"base_index_scale": WHOLE_RESULT}),
        ContractRead(
            "baseTrackingBorrowSpeed", {"base_tracking_borrow_speed": WHOLE_RESULT}
        ),
        ContractRead(
            "baseTrackingSupplySpeed", {"base_tracking_supply_speed": WHOLE_RESULT}
        ),
        ContractRead("getPrice", {"get_price": WHOLE_RESULT}, args=("price_feed",)),
        ContractRead(
            "getSupplyRate", {"get_supply_rate": WHOLE_RESULT}, after="getUtilization"
        ),
        ContractRead(
            "getBorrowRate", {"get_borrow_rate": WHOLE_RESULT}, after="getUtilization"
        ),
    ),
)

DOLOMITE = Protocol(
    "dolomite",
    tables=(DOLOMITE_RAW,),
    hours="hour >= TIMESTAMP_NTZ '2024-01-01'",
    labels={"asset_index": "try_cast(market AS BIGINT)"},
    reads=(
        ContractRead(
            "getMarketWithInfo",
            {"asset_address": (0, 0), "borrow_rate_per_second": (3, 0)},
            args=("market",),
        ),
        ContractRead(
            "getMarketCachedIndex",
            {"borrow_index": (0,), "supply_index": (1,), "last_update_index": (2,)},
            args=("market",),
        ),
        ContractRead(
            "getMarketTotalPar",
            {"borrow_par": (0,), "supply_par": (1,)},
            args=("market",),
        ),
        ContractRead("getEarningsRate", {"get_earnings_rate": (0,)}),
    ),
)

FLUID = Protocol(
    "fluid",
    tables=(FLUID_FTOKEN_RAW, FLUID_VAULT_RAW),
    hours="hour > TIMESTAMP_NTZ '2025-01-01'",
    reads=(
        ContractRead(
            "getFTokensEntireData",
            {
                "name": (3,),
                "symbol": (4,),
                "decimals": (5,),
                "underlying": (6,),
                "total_assets": (7,),
                "total_supply": (8,),
                "rewards_rate": (11,),
                "supply_rate": (12,),
            },
            lists=FLUID_FTOKEN_RAW,
        ),
        ContractRead(
            "getVaultsEntireData",
            {
                "vault": (0,),
                "total_borrowed": (6, 1),
                "borrow_rate": (5, 9),
                "debt_token": (3, 9, 0),
                "collateral_token": (3, 8, 0),
            },
            target="vault_contract",
            lists=FLUID_VAULT_RAW,
        ),
    ),
)

SILO = Protocol(
    "silo",
    tables=(SILO_RAW,),
    hours="hour >= TIMESTAMP_NTZ '2024-01-01'",
    live="block_live < block",
    labels={"silo_address": "market"},
    reads=tuple(
        ContractRead(method, {column: WHOLE_RESULT}, args=("market", "underlying"))
        for method, column in (
            ("borrowAPY", "borrow_apy"),
            ("depositAPY", "deposit_apy"),
            ("totalBorrowAmountWithInterest", "total_borrow_amount_with_interest"),
            ("totalDepositsWithInterest", "total_deposits_with_interest"),
        )
    ),
)

PROTOCOLS = (AAVE, COMPOUND, DOLOMITE, FLUID, SILO)
PROTOCOL_NAMES = tuple(protocol.name for protocol in PROTOCOLS)

# These protocols' markets are listed explicitly in the registry; Fluid's are discovered on-chain.
REGISTERED_PROTOCOLS = (AAVE, COMPOUND, DOLOMITE, SILO)

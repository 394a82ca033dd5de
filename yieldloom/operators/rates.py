"""Normalise each protocol's raw snapshots to a canonical schema of token amounts and annual rates.

The ``normalize_*`` functions do not use the timeline. :func:`attach_hour` is applied to their
union, so the timeline is joined once regardless of the number of protocols. The ``*_columns``
functions define the formulas, which are shared with the SQL views.
"""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.frames import aggregate, union_all
from yieldloom.functions import units
from yieldloom.functions.literals import quote, quote_all
from yieldloom.functions.units import scale_fixed_point
from yieldloom.functions.weighting import wide_mean, wide_sum
from yieldloom.operators.registry import collect_coin_addresses
from yieldloom.protocols import (
    AAVE,
    COMPOUND,
    DOLOMITE,
    FLUID,
    PROTOCOLS,
    SILO,
    Protocol,
)
from yieldloom.sources.schemas import (
    ASSETS,
    FLUID_FTOKEN_RAW,
    FLUID_VAULT_RAW,
    HOURLY_BLOCKS,
    MARKETS,
    TableReader,
)

MEASURES = (
    "total_supply_f",
    "total_borrow_f",
    "supply_rate_f",
    "borrow_rate_f",
    "net_supply_rate_f",
    "net_borrow_rate_f",
)
RATE_COLUMNS = {
    "protocol": "string",
    "hour": "timestamp_ntz",
    "block_number": "bigint",
    "market_name": "string",
    "debt_asset_address": "string",
    **dict.fromkeys(MEASURES, "double"),
}

# The stablecoins included in each protocol's view.
AAVE_SYMBOLS = ("usdc", "usdt", "dai", "gho", "usdc.e")
FLUID_COINS = ("USDC", "USDT")
SILO_COIN = "USDC"

BLOCK_AND_COIN = ("block", "debt_token_name")
BLOCK_RATE_COLUMNS = (
    "underlying",
    "block",
    "market_name",
    "vaults",
    f"{scale_fixed_point('total_supply', 'decimals')} AS total_supply_f",
    "supply_rate_f",
    "total_borrow_f",
    "borrow_rate_f",
)


def to_canonical(
    protocol: Protocol,
    *,
    name: str,
    asset: str,
    supply: str,
    borrow: str,
    supply_rate: str,
    borrow_rate: str,
    supply_incentive: str | None = None,
    borrow_incentive: str | None = None,
    unit_value: str = "NULL",
) -> list[str]:
    """Build a protocol's projection onto the canonical schema from per-column SQL expressions.

    ``unit_value`` is the accrued value of one deposited unit, for protocols that report it.
    """
    snapshot_table = protocol.tables[0]
    return [
        f"'{protocol.name}' AS protocol",
        f"string({snapshot_table.market}) AS market_id",
        f"{snapshot_table.block} AS block_number",
        f"{name} AS market_name",
        f"{asset} AS debt_asset_address",
        f"{supply} AS total_supply_f",
        f"{borrow} AS total_borrow_f",
        f"{supply_rate} AS supply_rate_f",
        f"{borrow_rate} AS borrow_rate_f",
        f"{units.net_supply_rate(supply_rate, supply_incentive)} AS net_supply_rate_f",
        f"{units.net_borrow_rate(borrow_rate, borrow_incentive)} AS net_borrow_rate_f",
        f"double({unit_value}) AS unit_value",
    ]


def stablecoin_filter(symbol_expr: str, allowed_symbols: Sequence[str]) -> str:
    """Build a SQL predicate that checks whether ``symbol_expr`` is in ``allowed_symbols``."""
    return f"{symbol_expr} IN ({quote_all(allowed_symbols)})"


def normalize_aave(snapshots: DataFrame) -> DataFrame:
    """Normalise Aave snapshots, keeping only stablecoin reserves."""
    reserves = snapshots.filter(stablecoin_filter("lower(symbol)", AAVE_SYMBOLS))
    return reserves.selectExpr(*aave_columns())


def aave_columns() -> list[str]:
    """Return the canonical projection for Aave, whose raw annual rates are scaled by 1e27."""
    return to_canonical(
        AAVE,
        name="symbol",
        asset="underlying_asset",
        supply=scale_fixed_point("total_supply", "decimals"),
        borrow=scale_fixed_point("total_variable_debt", "decimals"),
        supply_rate=scale_fixed_point("liquidity_rate", 27),
        borrow_rate=scale_fixed_point("variable_borrow_rate", 27),
        unit_value="liquidity_index",
    )


def normalize_compound(
    snapshots: DataFrame, registered_markets: DataFrame
) -> DataFrame:
    """Normalise Compound snapshots, keeping only registered markets."""
    return snapshots.join(registered_markets, "market").selectExpr(*compound_columns())


def compound_columns() -> list[str]:
    """Return the Compound projection, annualising per-second rates and netting in reward yields."""
    supply = scale_fixed_point("total_supply", 6)
    borrow = scale_fixed_point("total_borrow", 6)
    return to_canonical(
        COMPOUND,
        name="market_name",
        asset="underlying",
        supply=supply,
        borrow=borrow,
        supply_rate=units.annualize_rate("get_supply_rate"),
        borrow_rate=units.annualize_rate("get_borrow_rate"),
        supply_incentive=units.incentive_rate(
            "base_tracking_supply_speed", "get_price", supply
        ),
        borrow_incentive=units.incentive_rate(
            "base_tracking_borrow_speed", "get_price", borrow
        ),
    )


def compute_compound_incentives(snapshots: DataFrame) -> DataFrame:
    """Compute utilisation, kink position and rewards per snapshot, even for unregistered markets."""
    speed_cols = {side: f"base_tracking_{side}_speed" for side in ("supply", "borrow")}
    incentive_rates = {
        side: units.incentive_rate(
            speed, "get_price", scale_fixed_point(f"total_{side}", 6)
        )
        for side, speed in speed_cols.items()
    }
    return snapshots.selectExpr(
        "market",
        "block_number",
        f"{scale_fixed_point('get_utilization', 18)} AS utilization_f",
        "get_utilization > borrow_kink AS above_kink",
        *(
            f"{units.daily_rewards(speed, 'get_price')} AS {side}_rewards_per_day"
            for side, speed in speed_cols.items()
        ),
        *(
            f"{rate} AS incentive_{side}_rate_f"
            for side, rate in incentive_rates.items()
        ),
    ).dropDuplicates(["market", "block_number"])


def normalize_dolomite(snapshots: DataFrame, assets: DataFrame) -> DataFrame:
    """Normalise Dolomite snapshots, keeping only markets whose coin is in ``assets``."""
    joined = snapshots.join(assets, F.expr("lower(asset_address) = lower(addr)"))
    return joined.selectExpr(*dolomite_columns())


def dolomite_columns() -> list[str]:
    """Return the Dolomite projection, accruing interest on principals and deriving the supply rate."""
    supply = units.indexed_balance("supply_par", "supply_index", "decimals")
    borrow = units.indexed_balance("borrow_par", "borrow_index", "decimals")
    borrow_rate = units.annualize_rate("borrow_rate_per_second")
    utilization = units.utilization(borrow, supply)
    return to_canonical(
        DOLOMITE,
        name="symbol",
        asset="asset_address",
        supply=supply,
        borrow=borrow,
        supply_rate=units.derived_supply_rate(
            borrow_rate, utilization, "get_earnings_rate"
        ),
        borrow_rate=borrow_rate,
        unit_value="supply_index",
    )


def filter_stablecoin_vaults(
    vaults: DataFrame, addresses: Mapping[str, str]
) -> DataFrame:
    """Keep vaults with debt in ``FLUID_COINS`` and add the symbol. Addresses are case-sensitive."""
    address_literals = ", ".join(
        _address_literal(coin, addresses) for coin in FLUID_COINS
    )
    return vaults.filter(f"debt_token IN ({address_literals})").selectExpr(
        "vault",
        "block",
        "debt_token",
        f"{label_token('debt_token', addresses)} AS debt_token_name",
        "total_borrowed",
        "borrow_rate",
    )


def label_token(address_expr: str, addresses: Mapping[str, str]) -> str:
    """Build SQL that maps an exact address match to its ``FLUID_COINS`` symbol, else ``'other'``."""
    when_clauses = " ".join(
        f"WHEN {_address_literal(coin, addresses)} THEN '{coin}'"
        for coin in FLUID_COINS
    )
    return f"CASE {address_expr} {when_clauses} ELSE 'other' END"


def _address_literal(coin: str, addresses: Mapping[str, str]) -> str:
    return quote(addresses[coin]) if coin in addresses else "string(NULL)"


def aggregate_vault_debt(
    vaults: DataFrame, by: Sequence[str] = BLOCK_AND_COIN
) -> DataFrame:
    """Compute total debt and debt-weighted rate per group of :func:`filter_stablecoin_vaults` rows."""
    return aggregate(vaults, by, *vault_debt_aggregates())


def vault_debt_aggregates() -> list[str]:
    """Return the aggregate expressions used by :func:`aggregate_vault_debt`."""
    return [
        "count(*) AS vault_rows",
        f"{scale_fixed_point(wide_sum('total_borrowed'), 6)} AS total_debt_f",
        f"{scale_fixed_point(wide_mean('borrow_rate', 'total_borrowed'), 4)} AS rate",
    ]


def compute_fluid_debts(
    vaults: DataFrame, addresses: Mapping[str, str], distinct: bool
) -> DataFrame:
    """Aggregate stablecoin debt from raw vault rows, deduplicating first if ``distinct`` is set."""
    stablecoin_vaults = filter_stablecoin_vaults(vaults, addresses).drop("debt_token")
    return aggregate_vault_debt(
        stablecoin_vaults.distinct() if distinct else stablecoin_vaults
    )


def filter_stablecoin_tokens(tokens: DataFrame) -> DataFrame:
    """Keep the lending tokens of ``FLUID_COINS``, adding the coin symbol as ``debt_token_name``."""
    with_symbol = tokens.selectExpr(
        "*", f"{units.underlying_symbol('symbol')} AS debt_token_name"
    )
    return with_symbol.filter(stablecoin_filter("debt_token_name", FLUID_COINS))


def join_supply_borrow(tokens: DataFrame, debts: DataFrame) -> DataFrame:
    """Left join stablecoin lending tokens to :func:`aggregate_vault_debt` rows on block and coin.

    A coin without vaults has a debt and a borrow rate of zero. The join key is the grouping key of
    ``debts``, so Spark skips the vault table entirely for a query that uses only the supply side.
    """
    joined = filter_stablecoin_tokens(tokens).join(debts, list(BLOCK_AND_COIN), "left")
    return joined.selectExpr(*tokens.columns, *supply_borrow_columns())


def supply_borrow_columns() -> list[str]:
    """Return the column expressions that :func:`join_supply_borrow` adds to each lending token."""
    return [
        "debt_token_name AS market_name",
        "coalesce(vault_rows, 0) AS vaults",
        "IF(vault_rows IS NULL, 0, total_debt_f) AS total_borrow_f",
        "IF(vault_rows IS NULL, 0, rate) AS borrow_rate_f",
        f"{scale_fixed_point('supply_rate', 4)} AS supply_rate_f",
    ]


def fluid_block_rates(read: TableReader) -> DataFrame:
    """Return Fluid supply and borrow metrics per lending token and block, on or off the timeline."""
    tokens = read(FLUID_FTOKEN_RAW).distinct()
    addresses = collect_coin_addresses(read(ASSETS), FLUID_COINS)
    debts = compute_fluid_debts(read(FLUID_VAULT_RAW), addresses, distinct=True)
    return join_supply_borrow(tokens, debts).selectExpr(*BLOCK_RATE_COLUMNS)


def normalize_fluid(
    tokens: DataFrame, debts: DataFrame, supply_column: str = "total_supply"
) -> DataFrame:
    """Normalise Fluid, taking supply from lending tokens and debt from all vaults in the same coin.

    Supply is measured in shares; pass ``supply_column="total_assets"`` for their underlying value.
    """
    return join_supply_borrow(tokens, debts).selectExpr(*fluid_columns(supply_column))


def fluid_columns(supply_column: str = "total_supply") -> list[str]:
    """Return the canonical projection for the output of :func:`join_supply_borrow`."""
    return to_canonical(
        FLUID,
        name="market_name",
        asset="underlying",
        supply=scale_fixed_point(supply_column, "decimals"),
        borrow="total_borrow_f",
        supply_rate="supply_rate_f",
        borrow_rate="borrow_rate_f",
        supply_incentive=scale_fixed_point("rewards_rate", 14),
        unit_value="try_divide(double(total_assets), double(total_supply))",
    )


def normalize_silo(
    snapshots: DataFrame,
    registered_markets: DataFrame,
    addresses: Mapping[str, str],
    coin: str = SILO_COIN,
) -> DataFrame:
    """Normalise all Silo snapshots with ``coin`` as the asset. Unregistered silos get a null name."""
    joined = snapshots.join(registered_markets, F.expr("silo_address = market"), "left")
    return joined.selectExpr(*silo_columns(_address_literal(coin, addresses)))


def silo_columns(asset: str) -> list[str]:
    """Return the canonical projection for Silo, using ``asset`` as the debt asset address."""
    return to_canonical(
        SILO,
        name="market_name",
        asset=asset,
        supply=scale_fixed_point("total_deposits_with_interest", 6),
        borrow=scale_fixed_point("total_borrow_amount_with_interest", 6),
        supply_rate=scale_fixed_point("deposit_apy", 18),
        borrow_rate=scale_fixed_point("borrow_apy", 18),
    )


def normalize(
    read: TableReader,
    protocols: Sequence[Protocol] = PROTOCOLS,
    *,
    distinct_lookups: bool = False,
    fluid_supply: str = "total_supply",
    silo_coin: str = SILO_COIN,
) -> DataFrame:
    """Normalise and union the snapshots of the given protocols, keeping duplicates.

    With ``distinct_lookups``, registry and vault rows are deduplicated, so that all output rows
    for the same market and block are identical.
    """
    read = cache(read)

    @cache
    def get_addresses() -> dict[str, str]:
        return collect_coin_addresses(read(ASSETS), [*FLUID_COINS, silo_coin])

    def read_markets(protocol: Protocol) -> DataFrame:
        markets = read(MARKETS).filter(f"protocol = '{protocol.name}'")
        return markets.selectExpr("market", "market_name", "underlying")

    def build_compound_rates(snapshots: DataFrame) -> DataFrame:
        markets = read_markets(COMPOUND)
        return normalize_compound(
            snapshots, markets.distinct() if distinct_lookups else markets
        )

    def build_dolomite_rates(snapshots: DataFrame) -> DataFrame:
        return normalize_dolomite(snapshots, read(ASSETS))

    def build_fluid_rates(tokens: DataFrame) -> DataFrame:
        debts = compute_fluid_debts(
            read(FLUID_VAULT_RAW), get_addresses(), distinct_lookups
        )
        return normalize_fluid(tokens, debts, fluid_supply)

    def build_silo_rates(snapshots: DataFrame) -> DataFrame:
        # With a provably unique join key, Spark eliminates the join when market names are unused.
        silos = (
            read_markets(SILO).dropDuplicates(["market"])
            if distinct_lookups
            else read_markets(SILO)
        )
        return normalize_silo(snapshots, silos, get_addresses(), silo_coin)

    normalizers = {
        AAVE: normalize_aave,
        COMPOUND: build_compound_rates,
        DOLOMITE: build_dolomite_rates,
        FLUID: build_fluid_rates,
        SILO: build_silo_rates,
    }
    return union_all(
        normalizers[protocol](read(protocol.tables[0])) for protocol in protocols
    )


def attach_hour(
    rows: DataFrame,
    timeline: DataFrame,
    block_col: str = "block_number",
    how: str = "left",
) -> DataFrame:
    """Join the timeline to add ``hour``, repeating each row for every hour that sampled its block.

    Unmatched rows get a null hour, or are dropped with ``how="inner"``.
    """
    return rows.join(
        timeline.selectExpr(f"first_block AS {block_col}", "hour"), block_col, how
    )


def build_market_rates(
    read: TableReader, protocols: Sequence[Protocol] = PROTOCOLS
) -> DataFrame:
    """Build the eleven-column rate table, keeping duplicates and rows with no timeline match."""
    with_hour = attach_hour(normalize(read, protocols), read(HOURLY_BLOCKS))
    return with_hour.selectExpr(*RATE_COLUMNS)

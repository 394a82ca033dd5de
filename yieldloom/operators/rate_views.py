"""SQL definitions of the rate views, which reference their source tables by name."""

from collections.abc import Sequence

from yieldloom.functions.units import underlying_symbol
from yieldloom.operators import rates
from yieldloom.operators.rates import (
    AAVE_SYMBOLS,
    FLUID_COINS,
    SILO_COIN,
    stablecoin_filter,
)
from yieldloom.protocols import AAVE, COMPOUND, DOLOMITE, FLUID, SILO, Protocol
from yieldloom.sources.schemas import ASSETS, HOURLY_BLOCKS, MARKETS, SNAPSHOT_TABLES

VIEW_INPUTS = (ASSETS, MARKETS, HOURLY_BLOCKS, *SNAPSHOT_TABLES)


def build_rate_view_statements() -> dict[str, str]:
    """Return the SQL for each protocol's view and the combined view, keyed by view name."""
    silo_asset_sql = f"(SELECT max(addr) FROM assets WHERE symbol = '{SILO_COIN}')"
    protocol_queries = {
        AAVE: _subquery_sql(
            rates.aave_columns(),
            f"aave_raw WHERE {stablecoin_filter('lower(symbol)', AAVE_SYMBOLS)}",
        ),
        COMPOUND: _subquery_sql(
            rates.compound_columns(),
            f"compound_raw JOIN {_registered_markets_sql(COMPOUND)} USING (market)",
        ),
        DOLOMITE: _subquery_sql(
            rates.dolomite_columns(),
            "dolomite_raw JOIN assets ON lower(asset_address) = lower(addr)",
        ),
        FLUID: _subquery_sql(rates.fluid_columns(), _fluid_supply_borrow_sql()),
        SILO: _subquery_sql(
            rates.silo_columns(silo_asset_sql),
            f"silo_raw LEFT JOIN {_registered_markets_sql(SILO)} ON silo_address = market",
        ),
    }
    views = {
        f"{protocol.name}_rates": query for protocol, query in protocol_queries.items()
    }
    views["all_markets"] = f"({' UNION ALL '.join(protocol_queries.values())})"
    timeline_join = "LEFT JOIN hourly_blocks ON block_number = first_block"
    return {
        name: _subquery_sql(rates.RATE_COLUMNS, f"{query} {timeline_join}")
        for name, query in views.items()
    }


def _subquery_sql(columns: Sequence[str], source: str) -> str:
    return f"(SELECT {', '.join(columns)} FROM {source})"


def _registered_markets_sql(protocol: Protocol) -> str:
    columns = ["market", "market_name", "underlying"]
    return _subquery_sql(columns, f"markets WHERE protocol = '{protocol.name}'")


def _fluid_supply_borrow_sql() -> str:
    coin_expr = underlying_symbol("symbol")
    tokens_sql = _subquery_sql(
        ["*", f"{coin_expr} AS debt_token_name"],
        f"fluid_ftoken_raw WHERE {stablecoin_filter(coin_expr, FLUID_COINS)}",
    )
    debts_sql = _subquery_sql(
        ["block", "symbol AS debt_token_name", *rates.vault_debt_aggregates()],
        f"""fluid_vault_raw JOIN assets ON debt_token = addr
            WHERE {stablecoin_filter("symbol", FLUID_COINS)} GROUP BY block, symbol""",
    )
    return _subquery_sql(
        ["*", *rates.supply_borrow_columns()],
        f"{tokens_sql} LEFT JOIN {debts_sql} USING (block, debt_token_name)",
    )

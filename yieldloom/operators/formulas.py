"""The unit and rate formulas as SQL functions, and a query that applies them to every snapshot.

The functions are built from the same expressions as the rate views, so the two stay consistent.
Spark inlines them into the calling query.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from yieldloom.functions import units
from yieldloom.functions.literals import quote
from yieldloom.operators.rates import FLUID_COINS, label_token
from yieldloom.operators.registry import collect_coin_addresses


class Formula(NamedTuple):
    """A SQL function whose parameters and return value share one data type."""

    parameters: tuple[str, ...]
    body: str
    comment: str
    kind: str = "DOUBLE"


def build_formulas(addresses: Mapping[str, str]) -> dict[str, Formula]:
    """Return the SQL function definitions by name. A null argument or zero divisor yields null."""
    return {
        "scale_fixed_point": Formula(
            ("amount", "exponent"),
            units.scale_fixed_point("amount", "exponent"),
            "A fixed-point integer divided by ten to the exponent",
        ),
        "annualize_rate": Formula(
            ("per_second",),
            units.annualize_rate("per_second"),
            "The simple annual rate for a per-second rate at 1e18",
        ),
        "incentive_rate": Formula(
            ("speed", "price", "balance"),
            units.incentive_rate("speed", "price", "balance"),
            "The annual reward yield of a speed at 1e15 and a price at 1e8, on a token balance",
        ),
        "indexed_balance": Formula(
            ("principal", "accrual_index", "decimals"),
            units.indexed_balance("principal", "accrual_index", "decimals"),
            "A principal grown by its accrual index at 1e18, in token units",
        ),
        "utilization": Formula(
            ("borrowed", "supplied"),
            units.utilization("borrowed", "supplied"),
            "The share of deposits that is lent out",
        ),
        "derived_supply_rate": Formula(
            ("borrow_rate", "lent_share", "earnings_share"),
            units.derived_supply_rate("borrow_rate", "lent_share", "earnings_share"),
            "What lenders earn when they keep a share, at 1e18, of the interest paid",
        ),
        "net_supply_rate": Formula(
            ("rate", "incentive"),
            units.net_supply_rate("rate", "incentive"),
            "A supply rate with its rewards",
        ),
        "net_borrow_rate": Formula(
            ("rate", "incentive"),
            units.net_borrow_rate("rate", "incentive"),
            "A borrow rate less its rewards",
        ),
        "label_token": Formula(
            ("address",),
            label_token("address", addresses),
            "USDC or USDT for exactly that coin's address; other for anything else, even null",
            "STRING",
        ),
        "underlying_symbol": Formula(
            ("symbol",),
            units.underlying_symbol("symbol"),
            "The lent coin's symbol from a lending token's",
            "STRING",
        ),
    }


def register_formulas(assets: DataFrame, permanent: bool = False) -> None:
    """Create or replace the :func:`build_formulas` functions in the session or current database.

    ``label_token`` uses the addresses in ``assets`` at registration time.
    """
    for name, formula in build_formulas(
        collect_coin_addresses(assets, FLUID_COINS)
    ).items():
        parameters = ", ".join(
            f"{parameter} {formula.kind}" for parameter in formula.parameters
        )
        assets.sparkSession.sql(f"""
            CREATE OR REPLACE {"" if permanent else "TEMPORARY"} FUNCTION {name}({parameters})
            RETURNS {formula.kind} COMMENT {quote(formula.comment)}
            RETURN {formula.body}""")


# Covers every distinct snapshot in the six raw tables, even tokens and markets the views exclude.
SNAPSHOT_RATES_SQL = """
WITH compound AS (
    SELECT *,
           scale_fixed_point(total_supply, 6) AS supply,
           scale_fixed_point(total_borrow, 6) AS debt
    FROM (SELECT DISTINCT * FROM compound_raw)),
dolomite AS (
    SELECT *,
           annualize_rate(borrow_rate_per_second) AS borrow_rate,
           utilization(indexed_balance(borrow_par, borrow_index, 0),
                       indexed_balance(supply_par, supply_index, 0)) AS lent_share
    FROM (SELECT DISTINCT * FROM dolomite_raw)),
gross (table_name, market_id, block, label, utilization,
       supply_rate_f, borrow_rate_f, supply_incentive, borrow_incentive) AS (
    SELECT 'aave_raw', name, block, NULL, utilization(total_variable_debt, total_supply),
           scale_fixed_point(liquidity_rate, 27), scale_fixed_point(variable_borrow_rate, 27), 0, 0
    FROM (SELECT DISTINCT * FROM aave_raw)
    UNION ALL
    SELECT 'compound_raw', market, block_number, NULL, utilization(debt, supply),
           annualize_rate(get_supply_rate), annualize_rate(get_borrow_rate),
           incentive_rate(base_tracking_supply_speed, get_price, supply),
           incentive_rate(base_tracking_borrow_speed, get_price, debt)
    FROM compound
    UNION ALL
    SELECT 'dolomite_raw', string(asset_index), block, NULL, lent_share,
           derived_supply_rate(borrow_rate, lent_share, get_earnings_rate), borrow_rate, 0, 0
    FROM dolomite
    UNION ALL
    SELECT 'fluid_ftoken_raw', underlying, block, underlying_symbol(symbol), NULL,
           scale_fixed_point(supply_rate, 4), NULL, scale_fixed_point(rewards_rate, 14), 0
    FROM (SELECT DISTINCT * FROM fluid_ftoken_raw)
    UNION ALL
    SELECT 'fluid_vault_raw', vault, block, label_token(debt_token), NULL,
           NULL, scale_fixed_point(borrow_rate, 4), 0, 0
    FROM (SELECT DISTINCT * FROM fluid_vault_raw)
    UNION ALL
    SELECT 'silo_raw', silo_address, block, NULL,
           utilization(total_borrow_amount_with_interest, total_deposits_with_interest),
           scale_fixed_point(deposit_apy, 18), scale_fixed_point(borrow_apy, 18), 0, 0
    FROM (SELECT DISTINCT * FROM silo_raw))
SELECT * EXCEPT (supply_incentive, borrow_incentive),
       net_supply_rate(supply_rate_f, supply_incentive) AS net_supply_rate_f,
       net_borrow_rate(borrow_rate_f, borrow_incentive) AS net_borrow_rate_f
FROM gross
"""

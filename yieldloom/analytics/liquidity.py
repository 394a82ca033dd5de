"""Fluid deposits and vault debt per block.

Both queries group by block first, so they need no shuffle on co-located tables.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from yieldloom.frames import aggregate
from yieldloom.functions.units import scale_fixed_point, utilization
from yieldloom.functions.weighting import wide_mean, wide_sum
from yieldloom.operators import rates


def token_liquidity(tokens: DataFrame, vaults: DataFrame) -> DataFrame:
    """Compute deposits, debt and the debt-weighted rate per block and token from deduplicated rows.

    Addresses are compared in lower case, and amounts stay in the token's smallest unit. A token
    without vaults has zero debt and a zero rate. The inputs are unioned and aggregated together,
    because joining on a second key in addition to the block would trigger a shuffle.
    """
    # A union preserves its inputs' partitioning only for columns without a table qualifier.
    deposits = tokens.selectExpr(
        "block AS at_block", "lower(underlying) AS token", "total_assets"
    )
    debts = vaults.filter("debt_token IS NOT NULL").selectExpr(
        "block AS at_block",
        "lower(debt_token) AS token",
        "true AS owed",
        "total_borrowed",
        "borrow_rate",
    )
    weighted_rate = scale_fixed_point(wide_mean("borrow_rate", "total_borrowed"), 4)
    return aggregate(
        deposits.unionByName(debts, allowMissingColumns=True),
        ["at_block AS block", "token"],
        "count_if(owed IS NULL) AS lending_tokens",
        "count(owed) AS vaults",
        f"{wide_sum('total_assets')} AS supplied",
        f"IF(count(owed) = 0, 0, {wide_sum('total_borrowed')}) AS borrowed",
        f"IF(count(owed) = 0, 0, {weighted_rate}) AS borrow_rate_f",
    ).selectExpr("*", f"{utilization('borrowed', 'supplied')} AS utilization")


def stablecoin_sides(
    tokens: DataFrame, vaults: DataFrame, addresses: Mapping[str, str]
) -> DataFrame:
    """Compute ``fluid_block_rates`` rows from deduplicated inputs, with block as the only join key.

    To allow this, each block's debt rollup (at most one row per stablecoin) is collected as a map.
    """
    map_entry = "(debt_token_name, (vault_rows, total_debt_f, rate))"
    debts = aggregate(
        rates.compute_fluid_debts(vaults, addresses, distinct=False),
        ["block"],
        f"map_from_entries(collect_list({map_entry})) AS debts",
    )
    return (
        rates.filter_stablecoin_tokens(tokens)
        .join(debts.hint("merge"), "block", "left")
        .selectExpr("*", "debts[debt_token_name] AS debt")
        .selectExpr("*", "debt.*")
        .selectExpr("*", *rates.supply_borrow_columns())
        .selectExpr(*rates.BLOCK_RATE_COLUMNS)
    )

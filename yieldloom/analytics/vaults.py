"""Vault-level and collateral analytics."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.analytics.indexes import explode_with_rollup
from yieldloom.frames import aggregate, get_shuffle_partitions
from yieldloom.functions.clock import first_day
from yieldloom.functions.units import scale_fixed_point
from yieldloom.operators.rates import SILO_COIN, attach_hour
from yieldloom.operators.registry import get_registered_markets
from yieldloom.protocols import FLUID, SILO
from yieldloom.sources.scratch import stage

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_PRECISION = 14

_LEVELS_PER_MERGE = 8


def latest_vaults(vaults: DataFrame) -> DataFrame:
    """Return each vault's latest snapshot and first block. Also supports streaming DataFrames."""
    return aggregate(
        vaults,
        ["vault"],
        """max_by(struct(block, total_borrowed, borrow_rate, debt_token, collateral_token), block)
           AS newest""",
        "min(block) AS first_block",
    ).selectExpr("vault", "newest.*", "first_block")


def _get_daily_closes(
    snapshots: DataFrame, timeline: DataFrame, market_column: str, value_columns: str
) -> DataFrame:
    return aggregate(
        attach_hour(snapshots, timeline, "block", "inner"),
        ["date(hour) AS day", f"{market_column} AS market"],
        f"max_by(struct({value_columns}), hour) AS close",
    ).selectExpr("day", "market", "close.*")


def collateral_exposure(
    vaults: DataFrame,
    silos: DataFrame,
    markets: DataFrame,
    assets: DataFrame,
    timeline: DataFrame,
) -> DataFrame:
    """Aggregate end-of-day stablecoin debt by collateral."""
    vault_debts = (
        _get_daily_closes(
            vaults, timeline, "vault", "total_borrowed, debt_token, collateral_token"
        )
        .join(assets, F.expr("lower(debt_token) = lower(addr)"))
        .selectExpr(
            "day",
            f"'{FLUID.name}' AS protocol",
            "symbol AS coin",
            "lower(collateral_token) AS collateral",
            f"{scale_fixed_point('total_borrowed', 'decimals')} AS debt",
        )
    )
    silo_debts = (
        _get_daily_closes(
            silos, timeline, "silo_address", "total_borrow_amount_with_interest"
        )
        .join(get_registered_markets(markets, [SILO]), "market", "left")
        .selectExpr(
            "day",
            f"'{SILO.name}' AS protocol",
            f"'{SILO_COIN}' AS coin",
            "asset_symbol AS collateral",
            f"{scale_fixed_point('total_borrow_amount_with_interest', 6)} AS debt",
        )
    )
    group_keys = ["day", "protocol", "coin"]
    exposures = stage(
        aggregate(
            vault_debts.unionByName(silo_debts).filter("debt > 0"),
            [*group_keys, "coalesce(collateral, 'unknown') AS collateral"],
            "count(*) AS markets",
            "sum(debt) AS debt",
        )
    )
    # A coin can have any number of collateral tokens, so join its total to avoid a skewed window.
    totals = aggregate(exposures, group_keys, "sum(debt) AS total")
    return exposures.join(totals, group_keys, "left").selectExpr(
        *exposures.columns, "debt / total AS debt_share"
    )


def collateral_chain_depth(vaults: DataFrame, assets: DataFrame) -> DataFrame:
    """Find every token that directly or transitively backs each coin's current vault debt.

    Runs a breadth-first search from all coins at once until no new token is found, expanding only
    the frontier at each level. Edges are salted to spread high-degree tokens across many tasks.
    """
    num_salts = get_shuffle_partitions(vaults.sparkSession)
    edges = stage(
        latest_vaults(vaults)
        .filter(
            "total_borrowed > 0 AND debt_token IS NOT NULL AND collateral_token IS NOT NULL"
        )
        .selectExpr("lower(debt_token) AS via", "lower(collateral_token) AS token")
        .distinct()
        .selectExpr("*", f"pmod(hash(token), {num_salts}) AS salt")
    )
    salted_keys = stage(edges.select("via", "salt").distinct())
    frontier = visited = assets.selectExpr(
        "symbol AS coin", "lower(addr) AS token", "0 AS depth", "string(NULL) AS via"
    )
    for depth in count(1):
        salted_frontier = frontier.selectExpr("coin", "token AS via").join(
            salted_keys, "via"
        )
        neighbors = aggregate(
            salted_frontier.join(edges, ["via", "salt"]),
            ["coin", "token"],
            f"{depth} AS depth",
            "min(via) AS via",
        )
        frontier = stage(neighbors.join(visited, ["coin", "token"], "left_anti"))
        if frontier.isEmpty():
            return visited.filter("depth > 0")
        visited = visited.unionByName(frontier)
        if depth % _LEVELS_PER_MERGE == 0:
            visited = stage(visited)


def approx_rate_quantiles(vaults: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate borrow rate quantiles per debt token, with rank error at most ``1 / accuracy``."""
    rate = scale_fixed_point("borrow_rate", 4)
    return aggregate(
        vaults.filter(
            "debt_token IS NOT NULL AND borrow_rate IS NOT NULL AND total_borrowed > 0"
        ),
        ["lower(debt_token) AS debt_token"],
        "count(*) AS snapshots",
        f"percentile_approx({rate}, array(0.5, 0.9, 0.99), {accuracy}) AS rates",
    ).selectExpr(
        "debt_token",
        "snapshots",
        "rates[0] AS p50",
        "rates[1] AS p90",
        "rates[2] AS p99",
    )


def daily_vault_sketches(vaults: DataFrame, timeline: DataFrame) -> DataFrame:
    """Build a fixed-size HyperLogLog sketch of the vaults with debt, per day and debt token."""
    active_vaults = vaults.filter("total_borrowed > 0 AND debt_token IS NOT NULL")
    return aggregate(
        attach_hour(active_vaults, timeline, "block", "inner"),
        ["date(hour) AS day", "lower(debt_token) AS debt_token"],
        f"hll_sketch_agg(xxhash64(vault), {_SKETCH_PRECISION}) AS vaults",
    )


def approx_active_vaults(sketches: DataFrame) -> DataFrame:
    """Estimate active vault counts by day, week and month from :func:`daily_vault_sketches`."""
    stack_args = ", ".join(
        f"'{period}', {first_day(period, 'day')}" for period in ("day", "week", "month")
    )
    return aggregate(
        sketches.selectExpr(
            "vaults",
            f"stack(3, {stack_args}) AS (period, period_start)",
            explode_with_rollup("debt_token"),
        ),
        ["period", "period_start", "debt_token"],
        "hll_sketch_estimate(hll_union_agg(vaults)) AS active_vaults",
    )

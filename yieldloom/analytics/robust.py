"""Benchmarks that are robust to outliers and very large markets.

These require ordering the markets within each hour. The data may be heavily skewed by hour, so they
use range-partitioned running totals or a map-side top-k and never sort a whole hour in one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from yieldloom.analytics.indexes import explode_with_rollup
from yieldloom.frames import aggregate
from yieldloom.operators.history import MARKET_HASH
from yieldloom.operators.ordered import add_running_totals

# Absorbs floating-point summation error when a share is exactly at a threshold.
_SUMMATION_TOLERANCE = 1e-13


def weighted_rate_percentiles(
    history: DataFrame, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute exact debt-weighted borrow rate percentiles per hour, by coin and overall."""
    group_keys = ["hour", "coin"]
    debts = history.filter(
        "borrow_rate_f IS NOT NULL AND total_borrow_f > 0"
    ).selectExpr(
        "hour",
        explode_with_rollup("coin"),
        "borrow_rate_f AS rate",
        "total_borrow_f AS debt",
        MARKET_HASH,
    )
    cumulative_share = f"(debt_before + debt) / debt_total + {_SUMMATION_TOLERANCE}"
    return aggregate(
        add_running_totals(debts, group_keys, ["rate", "market_hash"], ["debt"]),
        group_keys,
        "count(*) AS markets",
        "sum(debt) AS total_borrow",
        *(
            f"min(IF({cumulative_share} >= {p} / 100, rate, NULL)) AS p{p:02d}"
            for p in percents
        ),
    )


def capped_weight_index(history: DataFrame, cap_multiple: float = 3.0) -> DataFrame:
    """Compute the hourly supply index with weights capped at ``cap_multiple`` times equal weight.

    Iteratively redistributing excess weight converges to clipping every supply at one threshold.
    A market is above that threshold if and only if it would still exceed the cap with all larger
    markets clipped to its size. A single running total determines this, so no iteration is needed.
    """
    if cap_multiple < 1:
        raise ValueError("weights below the equal share cannot add up to 1")
    constituents = history.filter(
        "supply_rate_f IS NOT NULL AND total_supply_f > 0"
    ).selectExpr(
        "hour",
        "total_supply_f AS supply",
        "supply_rate_f AS rate",
        "1L AS markets",
        MARKET_HASH,
    )
    ranked = add_running_totals(
        constituents, ["hour"], ["supply", "market_hash"], ["markets", "supply"]
    )
    descending_rank = "(markets_total - markets_before)"
    # Total supply of the smaller markets relative to this one, and the value of that ratio at which
    # this market is exactly at the cap.
    supply_ratio = "supply_before / supply"
    ratio_at_cap = (
        f"(markets_total - {cap_multiple}D * {descending_rank}) / {cap_multiple}D"
    )
    hourly = aggregate(
        ranked.selectExpr(
            "*",
            f"{supply_ratio} < {ratio_at_cap} * (1 - {_SUMMATION_TOLERANCE}) AS capped",
        ),
        ["hour"],
        "count(*) AS markets",
        "count_if(capped) AS capped_markets",
        "sum(IF(capped, rate, 0)) AS capped_rates",
        "sum(IF(capped, 0, supply * rate)) / sum(IF(capped, 0, supply)) AS others_index",
        "sum(supply * rate) / sum(supply) AS uncapped_index",
    )
    cap = f"({cap_multiple}D / markets)"
    return hourly.selectExpr(
        "hour",
        "markets",
        "capped_markets",
        f"{cap} * capped_rates + (1 - {cap} * capped_markets) * others_index AS capped_index",
        "uncapped_index",
    )


def supply_concentration(history: DataFrame) -> DataFrame:
    """Compute the Herfindahl index and top-1 and top-5 deposit shares per hour and coin."""
    group_keys = ["hour", "coin"]
    supplies = history.filter("total_supply_f > 0").selectExpr(
        *group_keys, "total_supply_f AS supply"
    )
    totals = aggregate(
        supplies,
        group_keys,
        "count(*) AS markets",
        "sum(supply) AS total",
        "sum(supply * supply) AS squares",
        "max(supply) AS largest",
    )
    # Spark applies the row_number filter map-side, before the shuffle.
    top_five = supplies.selectExpr(
        "*", "row_number() OVER (PARTITION BY hour, coin ORDER BY supply DESC) AS place"
    ).filter("place <= 5")
    return totals.join(
        aggregate(top_five, group_keys, "sum(supply) AS top_five"), group_keys
    ).selectExpr(
        *group_keys,
        "markets",
        "squares / (total * total) AS hhi",
        "largest / total AS top_share",
        "least(top_five / total, 1) AS top5_share",
    )

"""Compare protocols and markets by market share, best rates and rate spreads."""

from itertools import permutations

from pyspark.sql import DataFrame

from yieldloom.analytics.indexes import ALL, period_indexes
from yieldloom.frames import aggregate
from yieldloom.functions.clock import HOURS_PER_YEAR
from yieldloom.operators.history import MARKET_KEY
from yieldloom.operators.ordered import add_running_totals
from yieldloom.protocols import PROTOCOL_NAMES

DEFAULT_MIN_SUPPLY = 100_000

# Negate supply rates so that lower is better for both supply and borrow.
_COST_EXPR = "IF(side = 'supply', 0 - net_rate, net_rate)"


def protocol_rate_matrix(history: DataFrame) -> DataFrame:
    """Pivot daily net rates per coin and side by protocol, and add the spread across protocols."""
    rates_df = (
        period_indexes(history, ["day"])
        .filter(f"protocol != '{ALL}' AND coin != '{ALL}'")
        .selectExpr(
            "*",
            "stack(2, 'supply', net_supply_index, 'borrow', net_borrow_index) AS (side, rate)",
        )
    )
    return aggregate(
        rates_df,
        ["date(period_start) AS day", "coin", "side"],
        *(
            f"max(IF(protocol = '{name}', rate, NULL)) AS {name}"
            for name in PROTOCOL_NAMES
        ),
        "IF(count(rate) > 1, max(rate) - min(rate), NULL) AS spread",
    )


def protocol_market_share(history: DataFrame) -> DataFrame:
    """Compute each protocol's daily share of supply and debt per coin.

    The result also includes the supply share from seven days earlier.
    """
    day_coin_window = "OVER (PARTITION BY period_start, coin)"
    shares_df = (
        period_indexes(history, ["day"])
        .filter(f"protocol != '{ALL}'")
        .selectExpr(
            "date(period_start) AS day",
            "coin",
            "protocol",
            "avg_supply",
            "avg_borrow",
            f"try_divide(avg_supply, sum(avg_supply) {day_coin_window}) AS supply_share",
            f"try_divide(avg_borrow, sum(avg_borrow) {day_coin_window}) AS borrow_share",
        )
    )
    return shares_df.selectExpr(
        "*",
        """max(supply_share) OVER (
               PARTITION BY coin, protocol ORDER BY day RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING
           ) AS supply_share_week_ago""",
    )


def daily_interest_and_rewards(history: DataFrame) -> DataFrame:
    """Sum daily interest paid, interest earned and rewards, accruing one hour per input row."""
    annual_amount_exprs = {
        "interest_paid": "total_borrow_f * borrow_rate_f",
        "interest_earned": "total_supply_f * supply_rate_f",
        "supply_rewards": "total_supply_f * (net_supply_rate_f - supply_rate_f)",
        "borrow_rewards": "total_borrow_f * (borrow_rate_f - net_borrow_rate_f)",
    }
    return aggregate(
        history,
        ["date(hour) AS day", "protocol", "coin"],
        "count(*) AS market_hours",
        *(
            f"coalesce(sum({amount_expr}), 0) / {HOURS_PER_YEAR} AS {name}"
            for name, amount_expr in annual_amount_exprs.items()
        ),
    )


def _get_eligible_rates(history: DataFrame, min_supply: float) -> DataFrame:
    """Unpivot non-null net rates by side for market-hours with at least ``min_supply``."""
    return (
        history.filter(f"total_supply_f >= {min_supply}")
        .selectExpr(
            "hour",
            "coin",
            *MARKET_KEY,
            "total_supply_f",
            """stack(2, 'supply', net_supply_rate_f, 'borrow', net_borrow_rate_f)
               AS (side, net_rate)""",
        )
        .filter("net_rate IS NOT NULL")
    )


def best_markets(
    history: DataFrame, places: int = 3, min_supply: float = DEFAULT_MIN_SUPPLY
) -> DataFrame:
    """Return the markets with the highest net supply and lowest net borrow rates per hour and coin.

    Spark pushes the top-N filter on ``place`` down to each task before the shuffle.
    """
    return (
        _get_eligible_rates(history, min_supply)
        .selectExpr(
            "hour",
            "coin",
            "side",
            f"""row_number() OVER (
                   PARTITION BY hour, coin, side
                   ORDER BY {_COST_EXPR}, protocol, market_id
               ) AS place""",
            *MARKET_KEY,
            "net_rate",
            "total_supply_f",
        )
        .filter(f"place <= {places}")
    )


def cross_protocol_carry(
    history: DataFrame, min_supply: float = DEFAULT_MIN_SUPPLY
) -> DataFrame:
    """Count opportunities to borrow a coin in one protocol and lend it at a higher rate in another.

    To avoid a self-join on markets, offers are sorted by rate within each hour and coin. The number
    of matches for a supply offer is then the running count of other protocols' borrow offers. The
    widest spread is computed from each protocol's best offer on each side.
    """
    group_cols = ["hour", "coin"]
    offers_df = _get_eligible_rates(
        history.filter("coin != 'other'"), min_supply
    ).selectExpr(
        "* EXCEPT (total_supply_f)",
        *(
            f"int(side = 'borrow' AND protocol = '{name}') AS {name}"
            for name in PROTOCOL_NAMES
        ),
        "side = 'borrow' AS borrows",
    )
    # Supply offers sort before borrow offers at the same rate so that zero spreads are not counted.
    running_counts_df = add_running_totals(
        offers_df, group_cols, ["net_rate", "borrows", "market_id"], PROTOCOL_NAMES
    )
    match_count_expr = " + ".join(
        f"IF(protocol = '{name}', 0, {name}_before)" for name in PROTOCOL_NAMES
    )
    best_offers_df = aggregate(
        running_counts_df,
        [*group_cols, "side", "protocol"],
        f"sum(IF(borrows, 0, {match_count_expr})) AS opportunities",
        f"min(struct({_COST_EXPR} AS cost, market_id AS market)) AS best",
    )
    hourly_df = aggregate(
        best_offers_df,
        group_cols,
        "sum(opportunities) AS opportunities",
        *(
            f"min(IF(side = '{side}' AND protocol = '{name}', best, NULL)) AS {side}_{name}"
            for side in ("borrow", "supply")
            for name in PROTOCOL_NAMES
        ),
    )
    routes_sql = ", ".join(
        f"""struct(borrow_{source}.cost + supply_{target}.cost AS cost,
                   '{source}' AS borrow_protocol, borrow_{source}.market AS borrow_market,
                   '{target}' AS lend_protocol, supply_{target}.market AS lend_market)"""
        for source, target in permutations(PROTOCOL_NAMES, 2)
    )
    return (
        hourly_df.filter("opportunities > 0")
        .selectExpr(
            "*",
            f"array_min(filter(array({routes_sql}), route -> route.cost < 0)) AS best",
        )
        .selectExpr(
            *group_cols,
            "opportunities",
            "-best.cost AS best_spread",
            "best.borrow_protocol",
            "best.borrow_market",
            "best.lend_protocol",
            "best.lend_market",
        )
    )

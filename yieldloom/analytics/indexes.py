"""Supply and borrow rate indexes, by hour and by period, protocol and coin.

All indexes sum first and divide last, so map-side partial aggregation reduces each task's rows to a
few subtotals before the shuffle, and skew in hour, coin or protocol adds no cost.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.frames import aggregate
from yieldloom.functions.clock import PERIODS, hour_start, period_start
from yieldloom.functions.literals import quote
from yieldloom.functions.weighting import BORROW_INDEX, INDEXES, SUPPLY_INDEX
from yieldloom.operators.history import select_market_series, market_window_clause
from yieldloom.protocols import FLUID, SILO

ALL = "all"
BREAKDOWN_KEY = ["period", "period_start", "protocol", "coin"]

_SUBTOTAL_EXPRS = (
    "count(*) AS market_hours",
    "sum(total_supply_f) AS supply",
    "sum(total_borrow_f) AS borrow",
    *(
        f"sum({term}) AS {name}"
        for index in INDEXES
        for name, term in index.terms.items()
    ),
)


def explode_with_rollup(column: str) -> str:
    """Return a SQL expression that duplicates each row with ``column`` rolled up to ``'all'``."""
    return f"explode(array({column}, '{ALL}')) AS {column}"


def hourly_rate_index(history: DataFrame) -> DataFrame:
    """Compute the headline hourly indexes across all markets, before and after incentives."""
    return aggregate(
        history,
        ["hour"],
        "count(*) AS markets",
        "sum(total_supply_f) AS total_supply",
        "sum(total_borrow_f) AS total_borrow",
        *(index.from_rows for index in INDEXES),
    )


def daily_protocol_index(history: DataFrame) -> DataFrame:
    """Compute the gross indexes per day and protocol."""
    return aggregate(
        history,
        ["date(hour) AS day", "protocol"],
        "count(*) AS market_hours",
        SUPPLY_INDEX.from_rows,
        BORROW_INDEX.from_rows,
    )


def _aggregate_hourly_subtotals(history: DataFrame) -> DataFrame:
    return aggregate(history, ["hour", "protocol", "coin"], *_SUBTOTAL_EXPRS)


def _stack_periods(periods: Sequence[str], hour_expr: str) -> str:
    stack_args = ", ".join(
        f"'{period}', {period_start(period, hour_expr)}" for period in periods
    )
    return f"stack({len(periods)}, {stack_args}) AS (period, period_start)"


def period_indexes(history: DataFrame, periods: Sequence[str] = PERIODS) -> DataFrame:
    """Compute indexes and average balances per period, overall and by protocol, coin and both.

    Rates are weighted over all market-hours of the period. Balances are semi-additive, so they are
    summed across markets and averaged over the hours present.
    """
    subtotals = _aggregate_hourly_subtotals(history)
    subtotal_columns = [
        name for name in subtotals.columns if name not in ("protocol", "coin")
    ]
    return aggregate(
        subtotals.selectExpr(
            *subtotal_columns,
            _stack_periods(periods, "hour"),
            explode_with_rollup("protocol"),
            explode_with_rollup("coin"),
        ),
        BREAKDOWN_KEY,
        "count(DISTINCT hour) AS hours",
        "sum(market_hours) AS market_hours",
        "sum(supply) / count(DISTINCT hour) AS avg_supply",
        "sum(borrow) / count(DISTINCT hour) AS avg_borrow",
        *(index.from_terms for index in INDEXES),
    )


def rate_breakdown(history: DataFrame) -> DataFrame:
    """Build the dashboard table: :func:`period_indexes` with a distinct market count per group.

    Grouping sets reduce the history to hourly subtotals and market-days in a single pass. Both are
    exploded into the rollup groups together, and each group then counts its hours and markets.
    """
    by_hour, by_market = (
        ["protocol", "coin", "day", column] for column in ("hour", "market_id")
    )
    subtotals = (
        history.selectExpr("*", "CAST(date(hour) AS TIMESTAMP_NTZ) AS day")
        .groupingSets([by_hour, by_market], *by_hour, "market_id")
        .agg(*map(F.expr, _SUBTOTAL_EXPRS))
    )
    subtotal_columns = subtotals.columns[len(by_hour) + 1 :]
    exploded = subtotals.selectExpr(
        "hour",
        "protocol || ' ' || market_id AS market",
        *subtotal_columns,
        _stack_periods(PERIODS, "coalesce(hour, day)"),
        explode_with_rollup("protocol"),
        explode_with_rollup("coin"),
    ).filter("hour IS NOT NULL OR period != 'hour'")
    hourly_sums = (
        f"sum(IF(hour IS NULL, NULL, {name})) AS {name}" for name in subtotal_columns
    )
    return aggregate(
        aggregate(exploded, [*BREAKDOWN_KEY, "hour", "market"], *hourly_sums),
        BREAKDOWN_KEY,
        "count(hour) AS hours",
        "IF(period = 'hour', sum(market_hours), count(market)) AS markets",
        "sum(supply) / count(hour) AS avg_supply",
        "sum(borrow) / count(hour) AS avg_borrow",
        *(index.from_terms for index in INDEXES),
    )


def gap_filled_index(
    history: DataFrame, timeline: DataFrame, max_age_hours: int = 24
) -> DataFrame:
    """Compute the hourly index, forward-filling each market's gaps for up to ``max_age_hours``.

    Rows with the same validity interval are pre-aggregated before being exploded into hours.
    """
    valid_to = f"least(lead(hour_number) {market_window_clause()} - 1, hour_number + {max_age_hours})"
    rate_columns = [index.rate for index in INDEXES]
    series = select_market_series(
        history, "total_supply_f", "total_borrow_f", *rate_columns
    )
    intervals = aggregate(
        series.selectExpr("*", f"{valid_to} AS valid_to"),
        ["hour_number", "valid_to"],
        *_SUBTOTAL_EXPRS,
    )
    hourly_index = aggregate(
        intervals.selectExpr("*", "explode(sequence(hour_number, valid_to)) AS served"),
        [f"{hour_start('served')} AS hour"],
        "sum(market_hours) AS markets",
        "sum(IF(served > hour_number, market_hours, 0)) AS carried_markets",
        "sum(supply) AS total_supply",
        "sum(borrow) AS total_borrow",
        *(index.from_terms for index in INDEXES),
    )
    return hourly_index.join(timeline, "hour", "left_semi")


def restated_coin_index(
    history: DataFrame, restated_fluid: DataFrame, silo_coin: str
) -> DataFrame:
    """Compute each coin's daily supply index and average supply, as published and as restated.

    The restatement reassigns silos to ``silo_coin`` and takes Fluid's rows from ``restated_fluid``.
    Both versions come from the same hourly subtotals, so the history is read once.
    """
    restated_coin = f"IF(protocol = '{SILO.name}', {quote(silo_coin)}, coin)"
    both_versions = (
        _aggregate_hourly_subtotals(history)
        .selectExpr(
            "* EXCEPT (coin)",
            f"stack(2, false, coin, true, {restated_coin}) AS (restated, coin)",
        )
        .filter(f"NOT (restated AND protocol = '{FLUID.name}')")
    )
    fluid_subtotals = _aggregate_hourly_subtotals(restated_fluid).selectExpr(
        "*", "true AS restated"
    )
    daily = aggregate(
        both_versions.unionByName(fluid_subtotals),
        ["date(hour) AS day", "coin", "restated"],
        SUPPLY_INDEX.from_terms,
        "sum(supply) / count(DISTINCT hour) AS supply",
    )
    return aggregate(
        daily,
        ["day", "coin"],
        "max(supply_index) FILTER (WHERE NOT restated) AS published_index",
        "max(supply_index) FILTER (WHERE restated) AS restated_index",
        "max(supply) FILTER (WHERE NOT restated) AS published_supply",
        "max(supply) FILTER (WHERE restated) AS restated_supply",
    )


def index_change_attribution(history: DataFrame) -> DataFrame:
    """Decompose hourly supply index changes into rate, weight, entry and exit effects per protocol.

    The effects add up to the total change. They are summed in token units and then divided by the
    hourly totals, which avoids joining those totals to every market.
    """
    constituents = select_market_series(
        history,
        "total_supply_f AS supply",
        "supply_rate_f AS rate",
        where="supply_rate_f IS NOT NULL AND total_supply_f > 0",
    ).selectExpr(
        "*",
        f"lag(hour_number) {market_window_clause()} <=> hour_number - 1 AS stayed",
        f"lead(hour_number) {market_window_clause()} <=> hour_number + 1 AS stays",
        f"lag(supply) {market_window_clause()} AS old_supply",
        f"lag(rate) {market_window_clause()} AS old_rate",
    )
    subtotals = aggregate(
        constituents,
        ["hour_number", "protocol"],
        "sum(supply) AS supply",
        "sum(IF(stayed, old_supply * (rate - old_rate), 0)) AS repriced",
        "sum(IF(stayed, supply * rate, 0)) AS at_new_supply",
        "sum(IF(stayed, old_supply * rate, 0)) AS at_old_supply",
        "sum(IF(stayed, 0, supply * rate)) AS entered",
        "sum(IF(stays, 0, supply * rate)) AS leaving",
    )
    # Duplicate each hour's subtotals: current values for that hour, previous values for the next.
    changes = aggregate(
        subtotals.selectExpr("*", "explode(array(true, false)) AS is_now"),
        ["hour_number + IF(is_now, 0, 1) AS moved_at", "protocol"],
        *(
            f"sum(IF(is_now, {name}, 0)) AS {name}"
            for name in (
                "supply",
                "repriced",
                "at_new_supply",
                "at_old_supply",
                "entered",
            )
        ),
        "sum(IF(is_now, 0, supply)) AS old_supply",
        "sum(IF(is_now, 0, leaving)) AS exited",
    )
    return (
        changes.selectExpr(
            "*",
            "sum(supply) OVER (PARTITION BY moved_at) AS total",
            "sum(old_supply) OVER (PARTITION BY moved_at) AS old_total",
        )
        .filter("total > 0 AND old_total > 0")
        .selectExpr(
            f"{hour_start('moved_at')} AS hour",
            "protocol",
            "repriced / old_total AS rate_effect",
            "at_new_supply / total - at_old_supply / old_total AS weight_effect",
            "entered / total AS entry_effect",
            "0 - exited / old_total AS exit_effect",
        )
    )

"""Per-market time series analytics."""

from pyspark.sql import DataFrame

from yieldloom.frames import aggregate
from yieldloom.functions.clock import HOURS_PER_YEAR, first_day, hours_between
from yieldloom.functions.statistics import array_median, slope
from yieldloom.functions.weighting import BORROW_INDEX
from yieldloom.operators.history import (
    PARTITION_BY_MARKET,
    MARKET_KEY,
    aggregate_consecutive_runs,
    select_market_series,
    market_window_clause,
)
from yieldloom.operators.rates import MEASURES
from yieldloom.sources.scratch import stage

HIGH_UTILIZATION_THRESHOLD = 0.95

# 2^600 times any rate fits in a double, and 2^-1200 underflows to exactly zero.
_HALF_LIVES_PER_ERA = 600


def latest_market_rates(history: DataFrame) -> DataFrame:
    """Return each market's latest row, its age, and its net supply rate at least a day earlier."""
    rate_a_day_ago = f"""last_value(net_supply_rate_f) OVER (
        {PARTITION_BY_MARKET} ORDER BY hour_number
        RANGE BETWEEN UNBOUNDED PRECEDING AND 24 PRECEDING)"""
    latest = stage(
        select_market_series(history, "market_name", "coin", *MEASURES)
        .selectExpr(
            "*",
            f"{rate_a_day_ago} AS net_supply_rate_day_ago",
            f"lead(hour_number) {market_window_clause()} IS NULL AS is_latest",
        )
        .filter("is_latest")
    )
    return latest.withColumn(
        "newest", latest.selectExpr("max(hour_number)").scalar()
    ).selectExpr(
        *MARKET_KEY,
        "hour",
        "market_name",
        "coin",
        *MEASURES,
        "newest - hour_number AS age_hours",
        "net_supply_rate_day_ago",
    )


def market_risk_profile(history: DataFrame, min_beta_hours: int = 24) -> DataFrame:
    """Compute each market's rate volatility, beta to the borrow index and max supply drawdown."""
    series = stage(
        select_market_series(
            history, "borrow_rate_f", "total_borrow_f", "total_supply_f"
        )
    )
    hourly_index = stage(aggregate(series, ["hour"], BORROW_INDEX.from_rows))
    joined = series.join(hourly_index, "hour").selectExpr(
        *MARKET_KEY,
        "borrow_rate_f AS rate",
        "IF(borrow_rate_f IS NULL, NULL, borrow_index) AS index",
        "total_supply_f AS supply",
        f"max(total_supply_f) {market_window_clause()} AS peak",
    )
    return aggregate(
        joined,
        MARKET_KEY,
        "count(rate) AS hours",
        "avg(rate) AS mean_rate",
        "stddev_samp(rate) AS volatility",
        f"IF(count(index) >= {min_beta_hours}, {slope('rate', 'index')}, NULL) AS beta",
        "max(IF(peak > 0, 1 - try_divide(supply, peak), NULL)) AS max_drawdown",
    )


def rate_spikes(
    history: DataFrame,
    factor: float = 3.0,
    lookback_hours: int = 24,
    min_history: int = 12,
) -> DataFrame:
    """Find market-hours whose borrow rate exceeds ``factor`` times the market's trailing median."""
    recent_rates = f"collect_list(borrow_rate_f) {market_window_clause(-lookback_hours, -1)} AS recent"
    # The minimum is a lower bound on the median, so most rows are filtered out without sorting.
    candidates = (
        select_market_series(
            history, "borrow_rate_f", where="borrow_rate_f IS NOT NULL"
        )
        .selectExpr("*", recent_rates)
        .filter(
            f"size(recent) >= {min_history} AND borrow_rate_f > {factor}D * array_min(recent)"
        )
    )
    return (
        candidates.selectExpr(
            *MARKET_KEY,
            "hour",
            "borrow_rate_f",
            f"{array_median('recent')} AS baseline",
            "bigint(size(recent)) AS history_hours",
        )
        .filter(f"baseline > 0 AND borrow_rate_f > {factor}D * baseline")
        .selectExpr("*", "borrow_rate_f / baseline AS ratio")
    )


def high_utilization_episodes(
    history: DataFrame, threshold: float = HIGH_UTILIZATION_THRESHOLD
) -> DataFrame:
    """Find runs of consecutive hours in which a market's utilisation is at least ``threshold``."""
    high_utilization = select_market_series(
        history, "utilization", "borrow_rate_f", where=f"utilization >= {threshold}D"
    )
    return aggregate_consecutive_runs(
        high_utilization,
        [],
        "max(utilization) AS peak_utilization",
        "max(borrow_rate_f) AS peak_borrow_rate",
    )


def daily_net_flows(history: DataFrame) -> DataFrame:
    """Compute day-over-day deposit flows, counting only markets with a close on both days."""
    daily_closes = aggregate(
        history.filter("total_supply_f IS NOT NULL"),
        [*MARKET_KEY, "date(hour) AS day"],
        "max_by(struct(coin, total_supply_f AS supply), hour) AS close",
    )
    window = f"OVER ({PARTITION_BY_MARKET} ORDER BY day)"
    flows = daily_closes.selectExpr(
        "day",
        "protocol",
        "close.coin",
        f"close.supply - lag(close.supply) {window} AS flow",
        f"datediff(day, lag(day) {window}) AS days_apart",
    ).filter("days_apart = 1")
    return aggregate(
        flows,
        ["day", "protocol", "coin"],
        "count(*) AS markets",
        "sum(IF(flow > 0, flow, 0)) AS inflow",
        "sum(IF(flow < 0, -flow, 0)) AS outflow",
    ).selectExpr("*", "inflow - outflow AS net_flow")


def realized_vs_quoted_yield(history: DataFrame, min_span_hours: int = 24) -> DataFrame:
    """Compare the annualised realised yield with the mean quoted rate, per market and week."""
    weekly = aggregate(
        history.filter("unit_value > 0"),
        [*MARKET_KEY, f"{first_day('week', 'hour')} AS week_start"],
        f"{hours_between('min(hour)', 'max(hour)')} AS span_hours",
        "max_by(unit_value, hour) / min_by(unit_value, hour) - 1 AS growth",
        "avg(supply_rate_f) AS quoted_rate",
    )
    return weekly.filter(f"span_hours >= {min_span_hours}").selectExpr(
        *MARKET_KEY,
        "week_start",
        "span_hours",
        f"try_divide(growth * {HOURS_PER_YEAR}, span_hours) AS realized_rate",
        "quoted_rate",
    )


def utilization_rate_curve(history: DataFrame, buckets: int = 20) -> DataFrame:
    """Aggregate observed rates by utilisation bucket, with an overflow bucket for 100% and up."""
    return aggregate(
        history.filter("borrow_rate_f IS NOT NULL AND utilization >= 0"),
        ["protocol", "coin", f"int(least(utilization, 1) * {buckets}) AS bucket"],
        "count(*) AS market_hours",
        "count(DISTINCT market_id) AS markets",
        "avg(borrow_rate_f) AS mean_borrow_rate",
        "min(borrow_rate_f) AS min_borrow_rate",
        "max(borrow_rate_f) AS max_borrow_rate",
        "avg(supply_rate_f) AS mean_supply_rate",
    )


def smoothed_market_rates(history: DataFrame, half_life_hours: int = 12) -> DataFrame:
    """Exponentially smooth each market's borrow rate, decaying by elapsed time across gaps.

    The recurrence unrolls into a running sum of rates weighted by ``2^(t / half-life)``. That
    weight would overflow within two years, so time is split into fixed-length eras: ``t`` is
    measured from the start of the row's era, and earlier eras' sums are rescaled to match. Weights
    from three or more eras back underflow to exactly zero.
    """
    era_hours = half_life_hours * _HALF_LIVES_PER_ERA
    weight = f"pow(2, pmod(hour_number, {era_hours}) / {half_life_hours})"
    decay = f"pow(0.5D, (hour_number - lag(hour_number) {market_window_clause()}) / {half_life_hours})"
    terms = select_market_series(
        history, "borrow_rate_f", where="borrow_rate_f IS NOT NULL"
    ).selectExpr(
        "*",
        f"floor(hour_number / {era_hours}) AS era",
        f"(1 - coalesce({decay}, 0)) * borrow_rate_f * {weight} AS term",
        f"min(borrow_rate_f) {market_window_clause()} AS lowest",
        f"max(borrow_rate_f) {market_window_clause()} AS highest",
    )

    def sum_era(eras_back: int) -> str:
        return f"""coalesce(sum(term) OVER (
            {PARTITION_BY_MARKET} ORDER BY era
            RANGE BETWEEN {eras_back} PRECEDING AND {eras_back} PRECEDING), 0)"""

    era_decay = f"pow(0.5D, {_HALF_LIVES_PER_ERA})"
    running_sum = f"sum(term) OVER ({PARTITION_BY_MARKET}, era ORDER BY hour_number)"
    smoothed = f"({running_sum} + ({sum_era(1)} + {sum_era(2)} * {era_decay}) * {era_decay}) / {weight}"
    return terms.selectExpr(
        *MARKET_KEY,
        "hour",
        "borrow_rate_f",
        f"least(greatest({smoothed}, lowest), highest) AS smoothed_rate",
    )

"""Time series analytics on the rate indexes.

Every function first aggregates the history to a few rows per hour, so the downstream windows and
joins scale with the time range, not with the number of markets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldloom.analytics.indexes import ALL, period_indexes
from yieldloom.frames import aggregate
from yieldloom.functions.clock import HOURS_PER_YEAR, epoch_hours
from yieldloom.functions.statistics import correlation
from yieldloom.functions.weighting import INDEX_NAMES


def _get_hourly_series(history: DataFrame, predicate: str = "true") -> DataFrame:
    return (
        period_indexes(history, ["hour"])
        .filter(predicate)
        .selectExpr(
            "protocol",
            "coin",
            "period_start AS hour",
            f"{epoch_hours('period_start')} AS hour_number",
            *INDEX_NAMES,
        )
    )


def index_moving_averages(
    history: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute time-based moving averages of each coin's indexes; gaps reduce the sample size."""

    def build_window_stats(days: int) -> str:
        window = f"OVER (PARTITION BY coin ORDER BY hour_number RANGE {days * 24 - 1} PRECEDING)"
        return f"""named_struct(
            'window_days', {days},
            'hours', count(*) {window},
            'avg_supply_index', avg(supply_index) {window},
            'avg_borrow_index', avg(borrow_index) {window})"""

    return (
        _get_hourly_series(history, f"protocol = '{ALL}'")
        .selectExpr(
            "coin",
            "hour",
            f"array({', '.join(map(build_window_stats, window_days))}) AS windows",
        )
        .selectExpr("coin", "hour", "inline(windows)")
    )


def index_daily_candles(history: DataFrame) -> DataFrame:
    """Compute the daily open, high, low and close of the four indexes per protocol and coin."""
    unpivoted = (
        _get_hourly_series(history)
        .unpivot(["hour", "protocol", "coin"], list(INDEX_NAMES), "measure", "value")
        .filter("value IS NOT NULL")
    )
    candles = aggregate(
        unpivoted,
        ["date(hour) AS day", "protocol", "coin", "measure"],
        "count(*) AS hours",
        "min_by(value, hour) AS open",
        "max(value) AS high",
        "min(value) AS low",
        "max_by(value, hour) AS close",
    )
    return candles.selectExpr(
        "*",
        """max(close) OVER (PARTITION BY protocol, coin, measure ORDER BY day
                            RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS previous_close""",
    )


def index_total_return(history: DataFrame) -> DataFrame:
    """Compound one unit lent or borrowed at each coin's net index, forward-filling across gaps."""
    window = "OVER (PARTITION BY coin ORDER BY hour_number)"
    elapsed_hours = f"(hour_number - lag(hour_number) {window})"

    def build_growth_factor(index: str) -> str:
        return f"1 + coalesce(lag({index}) {window} * {elapsed_hours} / {HOURS_PER_YEAR}, 0)"

    def compound(factor: str) -> Column:
        return F.product(factor).over(Window.partitionBy("coin").orderBy("hour_number"))

    growth_factors = _get_hourly_series(history, f"protocol = '{ALL}'").selectExpr(
        "*",
        f"{build_growth_factor('net_supply_index')} AS deposit_growth",
        f"{build_growth_factor('net_borrow_index')} AS debt_growth",
    )
    return growth_factors.select(
        "coin",
        "hour",
        compound("deposit_growth").alias("deposit_value"),
        compound("debt_growth").alias("debt_value"),
    )


def protocol_lead_lag(
    history: DataFrame, max_lag_hours: int = 6, min_pairs: int = 24
) -> DataFrame:
    """Compute the lagged cross-correlation of borrow indexes for each pair of protocols."""
    series = _get_hourly_series(
        history, f"protocol != '{ALL}' AND borrow_index IS NOT NULL"
    )
    leaders = series.selectExpr(
        "*", f"explode(sequence(0, {max_lag_hours})) AS lag_hours"
    ).selectExpr(
        "coin",
        "protocol AS leader",
        "lag_hours",
        "hour_number + lag_hours AS hour_number",
        "borrow_index AS earlier",
    )
    followers = series.selectExpr(
        "coin", "hour_number", "protocol AS follower", "borrow_index AS later"
    )
    return aggregate(
        leaders.join(followers, ["coin", "hour_number"]).filter("leader != follower"),
        ["coin", "leader", "follower", "lag_hours"],
        "count(*) AS pairs",
        f"{correlation('earlier', 'later')} AS correlation",
    ).filter(f"pairs >= {min_pairs}")

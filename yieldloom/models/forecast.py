"""A day-ahead forecast of every market's borrow rate.

Rates drift and spike, then revert to their market's long-run mean. The model fits the fraction of
the gap that closes in a day, separately for each regime (bucketed deviation from the mean). It
minimises absolute error, so unpredictable spikes do not bias the fit.
"""

from pyspark.sql import DataFrame

from yieldloom.frames import aggregate
from yieldloom.functions.statistics import log_rate, rate_from_log
from yieldloom.models.holdout import cutoff_hour
from yieldloom.operators.history import (
    MARKET_KEY,
    select_market_series,
    market_window_clause,
)
from yieldloom.sources.scratch import stage
from yieldloom.sources.store import Store

HORIZON_HOURS = 24

_REVERSION_CANDIDATES = tuple(tenths / 10 for tenths in range(11))
_REGIMES_PER_DOUBLING = 4
_MAX_REGIME = 8


def build_forecast_examples(history: DataFrame) -> DataFrame:
    """Build point-in-time features per market-hour, labelled with ``actual_rate`` a day later."""
    log_level = log_rate("current_rate")
    deviation_bucket = (
        f"int(round(({log_level} - usual_level) * {_REGIMES_PER_DOUBLING}))"
    )
    return (
        select_market_series(history, "borrow_rate_f AS current_rate")
        .selectExpr(
            "*",
            f"avg({log_level}) {market_window_clause()} AS usual_level",
            f"max(current_rate) {market_window_clause(HORIZON_HOURS, HORIZON_HOURS)} AS actual_rate",
        )
        .selectExpr(
            "* EXCEPT (usual_level)",
            f"{rate_from_log('usual_level')} AS usual_rate",
            f"greatest(least({deviation_bucket}, {_MAX_REGIME}), -{_MAX_REGIME}) AS regime",
        )
    )


def _mean_reversion_sql(fraction: str) -> str:
    return f"greatest(current_rate + {fraction} * (usual_rate - current_rate), 0)"


def train_forecast(examples: DataFrame) -> DataFrame:
    """Select the ``reversion`` fraction that minimises absolute error in each regime."""
    candidates = ", ".join(
        f"struct(sum(abs({_mean_reversion_sql(f'{fraction}D')} - actual_rate)) AS error, {fraction}D AS share)"
        for fraction in _REVERSION_CANDIDATES
    )
    return aggregate(
        examples,
        ["regime"],
        "count(*) AS examples",
        f"least({candidates}).share AS reversion",
    )


def predict_rates(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_rate``, falling back to the current rate for regimes unseen in training."""
    return examples.join(model, "regime", "left").selectExpr(
        *MARKET_KEY,
        "hour",
        "current_rate",
        "actual_rate",
        f"{_mean_reversion_sql('coalesce(reversion, 0)')} AS predicted_rate",
    )


def backtest_forecast(store: Store, history: DataFrame) -> DataFrame:
    """Train on earlier hours, publish ``forecast_model``, and predict the holdout period.

    Error metrics for the model and a no-change baseline are published as ``forecast_errors``.
    """
    all_examples = stage(build_forecast_examples(history))
    cutoff = cutoff_hour(all_examples)
    examples = all_examples.filter(
        "current_rate IS NOT NULL AND actual_rate IS NOT NULL"
    )
    training = examples.filter(f"hour_number <= {cutoff - HORIZON_HOURS}")
    model = store.publish("forecast_model", train_forecast(training))
    predictions = predict_rates(examples.filter(f"hour_number > {cutoff}"), model)
    metrics = predictions.selectExpr(
        "count(*) AS examples",
        "avg(abs(predicted_rate - actual_rate)) AS model_mae",
        "avg(abs(current_rate - actual_rate)) AS no_change_mae",
        "sqrt(avg(pow(predicted_rate - actual_rate, 2))) AS model_rmse",
        "sqrt(avg(pow(current_rate - actual_rate, 2))) AS no_change_rmse",
    )
    store.publish("forecast_errors", metrics)
    return predictions

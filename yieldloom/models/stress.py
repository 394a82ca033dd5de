"""A classifier that predicts which markets will reach high utilisation in the next few hours."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from yieldloom.analytics.markets import HIGH_UTILIZATION_THRESHOLD
from yieldloom.frames import aggregate
from yieldloom.models.holdout import cutoff_hour
from yieldloom.operators.history import (
    MARKET_KEY,
    select_market_series,
    market_window_clause,
)
from yieldloom.sources.scratch import stage
from yieldloom.sources.store import Store

HORIZON_HOURS = 6

_TIGHT_UTILIZATION_SQL = f"{HIGH_UTILIZATION_THRESHOLD}D"
_SCORE_BINS = 100_000


def build_stress_examples(history: DataFrame) -> DataFrame:
    """Build each market-hour's trailing features (``signals``) and future ``stressed`` label."""
    past_day = market_window_clause(-23)
    feature_exprs = (
        "used",
        f"avg(used) {market_window_clause(-3)}",
        f"avg(used) {past_day}",
        f"max(used) {past_day}",
        f"avg(int(used >= {_TIGHT_UTILIZATION_SQL})) {market_window_clause()}",
    )
    series = select_market_series(
        history, "utilization", "IF(utilization > 1, 1, utilization) AS used"
    )
    return series.selectExpr(
        "* EXCEPT (used)",
        f"max(utilization) {market_window_clause(1, HORIZON_HOURS)} >= {_TIGHT_UTILIZATION_SQL} AS stressed",
        f"array({', '.join(feature_exprs)}) AS signals",
    )


def _with_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("signals"))


def train_stress_model(examples: DataFrame) -> LogisticRegressionModel:
    """Fit an L2-regularised logistic regression, which is constant if there is only one class."""
    estimator = LogisticRegression(
        family="binomial", regParam=0.001, maxIter=25, tol=1e-3
    )
    return estimator.fit(
        _with_features(examples).selectExpr("features", "double(stressed) AS label")
    )


def score_stress(examples: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add the predicted ``probability`` of stress."""
    scored = model.transform(_with_features(examples))
    return scored.select(
        *examples.columns, vector_to_array("probability")[1].alias("probability")
    )


def classification_metrics(scored: DataFrame) -> DataFrame:
    """Compute class counts, Brier score and ROC AUC from a histogram of the scores."""
    bins = aggregate(
        scored,
        [f"int(probability * {_SCORE_BINS}) AS bin"],
        "count_if(stressed) AS positives",
        "count_if(NOT stressed) AS negatives",
        "sum(pow(probability - int(stressed), 2)) AS squared_error",
    )
    negatives_below = "sum(negatives) OVER (ORDER BY bin) - negatives / 2 AS outranked"
    return bins.selectExpr("*", negatives_below).selectExpr(
        "coalesce(sum(positives), 0) AS stressed",
        "coalesce(sum(negatives), 0) AS calm",
        "sum(squared_error) / sum(positives + negatives) AS brier_score",
        "try_divide(sum(positives * outranked), 1D * sum(positives) * sum(negatives)) AS roc_auc",
    )


def backtest_stress(store: Store, history: DataFrame) -> DataFrame:
    """Train on earlier hours, save the model under ``stress_model``, and score the holdout period.

    Evaluation metrics are published as ``stress_metrics``.
    """
    all_examples = stage(build_stress_examples(history))
    cutoff = cutoff_hour(all_examples)
    examples = all_examples.filter(
        f"utilization < {_TIGHT_UTILIZATION_SQL} AND stressed IS NOT NULL"
    )
    training = examples.filter(f"hour_number <= {cutoff - HORIZON_HOURS}")
    test = examples.filter(f"hour_number > {cutoff}")
    if training.isEmpty():
        scored = test.selectExpr("*", "0.5D AS probability")
    else:
        path = store.new_path("stress_model")
        train_stress_model(training).save(path)
        scored = score_stress(test, LogisticRegressionModel.load(path))
    store.publish("stress_metrics", classification_metrics(scored))
    return scored.selectExpr(
        *MARKET_KEY, "hour", "utilization", "stressed", "probability"
    )

"""Queries that fit models to the market history."""

from pyspark.sql import DataFrame, SparkSession

from yieldloom.models.anomalies import find_anomalies
from yieldloom.models.forecast import backtest_forecast
from yieldloom.models.rate_curve import fit_rate_curves
from yieldloom.models.segments import segment_markets
from yieldloom.models.stress import backtest_stress
from yieldloom.plans.inputs import load_market_history
from yieldloom.sources.store import Store


def rate_curve_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a kinked curve of borrow rate against utilisation for each market."""
    return fit_rate_curves(load_market_history(spark, data_dir, output_dir))


def borrow_rate_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast day-ahead borrow rates for the latest hours, training on the earlier hours."""
    store = Store.working_copy(spark, data_dir, output_dir)
    return backtest_forecast(
        store, load_market_history(spark, data_dir, output_dir, by_market=True)
    )


def utilization_stress_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability of 95% utilisation within six hours for the latest market-hours."""
    store = Store.working_copy(spark, data_dir, output_dir)
    return backtest_stress(
        store, load_market_history(spark, data_dir, output_dir, by_market=True)
    )


def market_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster markets into four segments by size, utilisation and borrowing cost."""
    store = Store.working_copy(spark, data_dir, output_dir)
    return segment_markets(store, load_market_history(spark, data_dir, output_dir))


def snapshot_anomaly_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each market-hour's anomaly score and identify the feature driving it."""
    store = Store.working_copy(spark, data_dir, output_dir)
    return find_anomalies(
        store, load_market_history(spark, data_dir, output_dir, by_market=True)
    )

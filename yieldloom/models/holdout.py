"""Time-based train/test split, so that models are evaluated only on unseen hours."""

from pyspark.sql import DataFrame

TEST_HOURS = 72


def cutoff_hour(series: DataFrame, test_hours: int = TEST_HOURS) -> int:
    """Return the last ``hour_number`` whose data may be used for training."""
    return series.selectExpr(f"coalesce(max(hour_number), 0) - {test_hours}").first()[0]

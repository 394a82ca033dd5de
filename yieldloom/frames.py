"""DataFrame utilities shared across the package."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def aggregate(rows: DataFrame, keys: Iterable[str], *measures: str) -> DataFrame:
    """Apply ``groupBy(...).agg(...)`` with keys and measures given as SQL expressions."""
    return rows.groupBy(*map(F.expr, keys)).agg(*map(F.expr, measures))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def empty_query(columns: Mapping[str, str]) -> str:
    """Build an empty query with the given schema, which the optimizer prunes from joins and unions."""
    null_columns = ", ".join(
        f"CAST(NULL AS {sql_type}) AS `{name}`" for name, sql_type in columns.items()
    )
    return f"SELECT {null_columns} WHERE false"


def empty_dataframe(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given schema using :func:`empty_query`."""
    return spark.sql(empty_query(columns))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or the default parallelism if non-numeric."""
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    return (
        int(configured)
        if configured.isdigit()
        else spark.sparkContext.defaultParallelism
    )


def tasks_for(materialized_df: DataFrame, rows_per_task: int = 250_000) -> int:
    """Estimate the task count needed to sort or hash a materialized DataFrame without spilling."""
    return max(1, math.ceil(materialized_df.count() / rows_per_task))


def run_concurrently[T](
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that executors do not idle between them."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

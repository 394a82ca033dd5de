"""Publish results as SQL views, partitioned tables and CSV files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from yieldloom.analytics.indexes import rate_breakdown
from yieldloom.frames import run_concurrently, union_all
from yieldloom.operators.history import MARKET_KEY, market_history
from yieldloom.operators.presentation import sort_newest_first
from yieldloom.operators.rate_views import VIEW_INPUTS, build_rate_view_statements
from yieldloom.operators.rates import RATE_COLUMNS, build_market_rates
from yieldloom.sources.csv_files import read_csv, write_csv
from yieldloom.sources.schemas import Table, TableReader
from yieldloom.sources.scratch import stage, staged
from yieldloom.sources.store import Store
from yieldloom.sources.views import create_view, expose_tables

VIEW_NAMES = tuple(build_rate_view_statements())
_VIEW_METRICS = (
    "count(*) AS row_count",
    "count_if(hour IS NULL) AS rows_without_hour",
    "count(DISTINCT block_number) AS blocks",
    "max(hour) AS latest_hour",
)

RATE_EXPORT = Table("rates_csv", {"sort_rank": "bigint", **RATE_COLUMNS}, key=())


def register_views(store: Store, permanent: bool = False) -> None:
    """Create or replace the views in ``VIEW_NAMES`` and a view for each underlying table.

    The views are defined in SQL, so each query sees all completed writes from any job. They are
    session-scoped unless ``permanent`` is set, which creates them in the current database.
    """
    expose_tables(store, VIEW_INPUTS, permanent)
    for name, statement in build_rate_view_statements().items():
        create_view(store.spark, name, statement, permanent)


def view_freshness(spark: SparkSession) -> DataFrame:
    """Query each registered view for its size and latest hour per debt asset."""
    asset_expr = "coalesce(lower(debt_asset_address), 'unknown') AS debt_asset"
    return _query_views(
        spark, asset_expr, *_VIEW_METRICS, "max(total_supply_f) AS max_supply"
    )


def view_totals(spark: SparkSession) -> DataFrame:
    """Return one row of totals per registered view, covering writes completed before this call."""
    return _query_views(spark, *_VIEW_METRICS, "sum(total_supply_f) AS supply_sum")


def _query_views(spark: SparkSession, *columns: str) -> DataFrame:
    def query_view(name: str) -> DataFrame:
        metrics = spark.sql(f"SELECT {', '.join(columns)} FROM {name} GROUP BY ALL")
        return stage(metrics.selectExpr(f"'{name}' AS view_name", "*"))

    return union_all(
        run_concurrently(spark, [partial(query_view, name) for name in VIEW_NAMES])
    )


def publish_history(store: Store) -> DataFrame:
    """Write ``market_history``, partitioned by day, and return it for downstream analyses.

    Files are sorted by market, so partial aggregation reduces the shuffle for per-market queries.
    """
    history = market_history(store.read).selectExpr("*", "date(hour) AS day")
    return store.publish(
        "market_history", history, partition_by=["day"], sort_by=[*MARKET_KEY, "hour"]
    )


def publish_breakdown(store: Store, history: DataFrame) -> DataFrame:
    """Write the dashboard's ``rate_breakdown``, partitioned by period."""
    return store.publish(
        "rate_breakdown",
        rate_breakdown(history),
        partition_by=["period"],
        sort_by=["period_start"],
    )


def export_rates(read: TableReader, path: str) -> DataFrame:
    """Export all rates to a new CSV directory and return the data read back from it.

    Rows are sorted newest first when the files are read in filename order.
    """
    with staged(build_market_rates(read)) as rates:
        # The file row index breaks ties between exact duplicates and is stable across task retries.
        indexed_rates = rates.selectExpr("*", "_metadata.row_index AS place")
        write_csv(sort_newest_first(indexed_rates, tie_breaker="place"), path)
    return read_csv(rates.sparkSession, path, RATE_EXPORT.ddl)

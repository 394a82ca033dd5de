"""Input loaders shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from yieldloom.jobs.rate_tables import read_published_history
from yieldloom.operators.history import market_history
from yieldloom.sources.node import RecordedNode
from yieldloom.sources.schemas import CALL_RESULTS, TableReader
from yieldloom.sources.store import Store


def reader(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> TableReader:
    """Return a reader that loads the store's tables with their declared schemas."""
    return Store(spark, data_dir, output_dir).read


def load_market_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    where: str = "true",
    by_market: bool = False,
    named: bool = False,
) -> DataFrame:
    """Load the published market history if it is up to date, else derive it from the raw tables.

    See :func:`market_history` for the options.
    """
    store = Store(spark, data_dir, output_dir)
    if output_dir and (published := read_published_history(store)) is not None:
        return (published if named else published.drop("market_name")).filter(where)
    return market_history(store.read, where=where, by_market=by_market, named=named)


def load_recorded_node(store: Store) -> RecordedNode:
    """Return a node that replays the responses recorded in the ``call_results`` table."""
    return RecordedNode(store.read(CALL_RESULTS))

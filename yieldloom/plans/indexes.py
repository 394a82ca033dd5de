"""Queries for the rate indexes and the dashboard tables derived from them."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from yieldloom.analytics import comparison, indexes, robust, trends
from yieldloom.jobs.publishing import publish_breakdown
from yieldloom.operators.history import to_history
from yieldloom.operators.rates import normalize
from yieldloom.plans.inputs import load_market_history, reader
from yieldloom.protocols import FLUID
from yieldloom.sources.schemas import ASSETS, HOURLY_BLOCKS
from yieldloom.sources.store import Store


def hourly_rate_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the hourly volume-weighted supply and borrow indexes."""
    return indexes.hourly_rate_index(load_market_history(spark, data_dir, output_dir))


def rate_breakdown(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the indexes and balances by hour, day, week and month, and by protocol and coin."""
    store = Store.working_copy(spark, data_dir, output_dir)
    return publish_breakdown(store, load_market_history(spark, data_dir, output_dir))


def gap_filled_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the hourly index, forward-filling each market's last snapshot for up to a day."""
    timeline = reader(spark, data_dir, output_dir)(HOURLY_BLOCKS)
    return indexes.gap_filled_index(
        load_market_history(spark, data_dir, output_dir, by_market=True), timeline
    )


def restated_coin_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return published and restated daily supply indexes (Silo as USDC.e, Fluid at asset value)."""
    read = cache(reader(spark, data_dir, output_dir))
    at_asset_value = normalize(
        read, [FLUID], distinct_lookups=True, fluid_supply="total_assets"
    )
    fluid_history = to_history(
        at_asset_value, read(HOURLY_BLOCKS), read(ASSETS), named=False
    )
    published_history = load_market_history(spark, data_dir, output_dir)
    return indexes.restated_coin_index(
        published_history, fluid_history, silo_coin="USDC.e"
    )


def index_change_attribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Attribute each hourly change in the supply index to rates, weights, entries and exits."""
    return indexes.index_change_attribution(
        load_market_history(spark, data_dir, output_dir)
    )


def capped_weight_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the hourly supply index with market weights capped at three times equal weight."""
    return robust.capped_weight_index(load_market_history(spark, data_dir, output_dir))


def weighted_rate_percentiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the hourly debt-weighted median and tail percentiles of the borrow rate."""
    return robust.weighted_rate_percentiles(
        load_market_history(spark, data_dir, output_dir)
    )


def supply_concentration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure deposit concentration across markets, per hour and coin."""
    return robust.supply_concentration(load_market_history(spark, data_dir, output_dir))


def index_moving_averages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute trailing 1-, 7- and 30-day moving averages of each coin's indexes."""
    return trends.index_moving_averages(
        load_market_history(spark, data_dir, output_dir)
    )


def index_daily_candles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the daily open, high, low and close (OHLC) of every index."""
    return trends.index_daily_candles(load_market_history(spark, data_dir, output_dir))


def index_total_return(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the growth of one unit lent or borrowed at the net index, compounded hourly."""
    return trends.index_total_return(load_market_history(spark, data_dir, output_dir))


def protocol_lead_lag(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute correlations between protocols' borrow rates at lags of up to six hours."""
    return trends.protocol_lead_lag(load_market_history(spark, data_dir, output_dir))


def protocol_rate_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the five protocols' daily net rates, pivoted by protocol."""
    return comparison.protocol_rate_matrix(
        load_market_history(spark, data_dir, output_dir)
    )


def protocol_market_share(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each protocol's daily share of a coin's deposits and debt."""
    return comparison.protocol_market_share(
        load_market_history(spark, data_dir, output_dir)
    )


def daily_interest_and_rewards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute interest paid and earned and rewards distributed, per day, protocol and coin."""
    return comparison.daily_interest_and_rewards(
        load_market_history(spark, data_dir, output_dir)
    )

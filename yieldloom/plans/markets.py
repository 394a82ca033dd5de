"""Queries for the lending rates, borrowing rates and risk of individual markets and vaults."""

from pyspark.sql import DataFrame, SparkSession

from yieldloom.analytics import alerts, comparison, downsampling, markets, vaults
from yieldloom.jobs.capture import capture
from yieldloom.jobs.parameters import update_parameter_history
from yieldloom.operators.history import market_history
from yieldloom.operators.versions import (
    TRACKED_PARAMETERS,
    build_parameter_history,
    expand_versions_by_hour,
)
from yieldloom.plans.inputs import load_market_history, reader, load_recorded_node
from yieldloom.protocols import AAVE, DOLOMITE, FLUID
from yieldloom.sources.schemas import (
    ASSETS,
    FLUID_VAULT_RAW,
    HOURLY_BLOCKS,
    MARKETS,
    SILO_RAW,
)
from yieldloom.sources.scratch import stage
from yieldloom.sources.store import Store


def latest_market_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each market's latest balances and rates, their age, and the rate a day earlier."""
    return markets.latest_market_rates(
        load_market_history(spark, data_dir, output_dir, named=True)
    )


def market_parameter_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each market's parameter versions, with the block range in which each was valid."""
    return update_parameter_history(Store.working_copy(spark, data_dir, output_dir))


def incremental_parameter_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Capture Compound and Dolomite, and merge only the new blocks into the parameter history."""
    store = Store.working_copy(spark, data_dir, output_dir)
    update_parameter_history(store)
    capture(store, load_recorded_node(store), list(TRACKED_PARAMETERS))
    return update_parameter_history(store)


def hourly_market_parameters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each market's effective parameters per hour, including hours without a snapshot."""
    read = reader(spark, data_dir, output_dir)
    return expand_versions_by_hour(
        stage(build_parameter_history(read)), read(HOURLY_BLOCKS)
    )


def best_markets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top three sizeable markets for lending and for borrowing, per hour and coin."""
    return comparison.best_markets(load_market_history(spark, data_dir, output_dir))


def cross_protocol_carry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find hours when a coin's supply rate in one protocol exceeded its borrow rate in another."""
    return comparison.cross_protocol_carry(
        load_market_history(spark, data_dir, output_dir)
    )


def market_risk_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each market's rate volatility, beta to the index and maximum deposit drawdown."""
    return markets.market_risk_profile(load_market_history(spark, data_dir, output_dir))


def rate_spikes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find market-hours with a borrow rate above three times the previous day's median."""
    return markets.rate_spikes(
        load_market_history(spark, data_dir, output_dir, by_market=True)
    )


def high_utilization_episodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find periods in which a market's utilisation was at least 95%."""
    high_utilization = load_market_history(
        spark,
        data_dir,
        output_dir,
        f"utilization >= {markets.HIGH_UTILIZATION_THRESHOLD}D",
    )
    return markets.high_utilization_episodes(high_utilization)


def silo_utilization_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all historical Silo alerts, which open at 95% utilisation and close below 90%."""
    read = reader(spark, data_dir, output_dir)
    return alerts.utilization_alerts(alerts.silo_utilization(read(SILO_RAW)))


def daily_net_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute daily deposit inflows and outflows per protocol and coin."""
    return markets.daily_net_flows(
        load_market_history(spark, data_dir, output_dir, by_market=True)
    )


def realized_vs_quoted_yield(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare lenders' weekly realised yield with the quoted rate."""
    read = reader(spark, data_dir, output_dir)
    with_accrual_index = market_history(read, [AAVE, DOLOMITE, FLUID])
    return markets.realized_vs_quoted_yield(with_accrual_index)


def utilization_rate_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise observed rates by utilisation, per protocol and coin."""
    return markets.utilization_rate_curve(
        load_market_history(spark, data_dir, output_dir)
    )


def smoothed_market_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Exponentially smooth each market's borrow rate with a twelve-hour half-life."""
    return markets.smoothed_market_rates(
        load_market_history(spark, data_dir, output_dir, by_market=True)
    )


def chart_downsampling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Downsample each market's borrow rate to the fewest points within 0.5 percentage points."""
    return downsampling.downsample_rates(
        load_market_history(spark, data_dir, output_dir)
    )


def latest_vaults(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each vault's latest snapshot and the block at which the vault was first seen."""
    read = reader(spark, data_dir, output_dir)
    return vaults.latest_vaults(read(FLUID_VAULT_RAW))


def collateral_exposure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the end-of-day collateral backing vault and Silo debt."""
    read = reader(spark, data_dir, output_dir)
    return vaults.collateral_exposure(
        read(FLUID_VAULT_RAW),
        read(SILO_RAW),
        read(MARKETS),
        read(ASSETS),
        read(HOURLY_BLOCKS),
    )


def collateral_chain_depth(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the tokens that directly or transitively back each coin's vault debt."""
    read = reader(spark, data_dir, output_dir)
    return vaults.collateral_chain_depth(read(FLUID_VAULT_RAW), read(ASSETS))


def approx_rate_quantiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute approximate quantiles of vault borrow rates per debt token."""
    read = reader(spark, data_dir, output_dir)
    return vaults.approx_rate_quantiles(read(FLUID_VAULT_RAW))


def approx_active_vaults(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store daily sketches of vaults with debt; estimate distinct counts by day, week and month."""
    store = Store.working_copy(spark, data_dir, output_dir)
    sketches = vaults.daily_vault_sketches(
        store.read(FLUID_VAULT_RAW), store.read(HOURLY_BLOCKS)
    )
    return vaults.approx_active_vaults(store.publish("daily_vault_sketches", sketches))

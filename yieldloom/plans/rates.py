"""Protocol balances and rates, normalised to a common schema."""

from pyspark.sql import DataFrame, SparkSession

from yieldloom.analytics import liquidity
from yieldloom.frames import union_all
from yieldloom.jobs import publishing
from yieldloom.jobs.capture import capture
from yieldloom.jobs.refresh import refresh
from yieldloom.operators import balances, formulas, rates
from yieldloom.operators.history import HISTORY_COLUMNS
from yieldloom.operators.registry import collect_coin_addresses
from yieldloom.plans.inputs import reader, load_recorded_node
from yieldloom.protocols import AAVE, COMPOUND, DOLOMITE, FLUID, SILO
from yieldloom.sources.colocated import read_colocated, update_colocated
from yieldloom.sources.schemas import (
    ASSETS,
    COMPOUND_RAW,
    DOLOMITE_RAW,
    FLUID_VAULT_RAW,
    SNAPSHOT_TABLES,
)
from yieldloom.sources.store import Store
from yieldloom.sources.views import expose_tables


def aave_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return balances and annual rates for Aave's stablecoin reserves."""
    return rates.build_market_rates(reader(spark, data_dir, output_dir), [AAVE])


def compound_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return balances and annual rates for Compound's markets, before and after rewards."""
    return rates.build_market_rates(reader(spark, data_dir, output_dir), [COMPOUND])


def dolomite_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return balances and annual rates for Dolomite's stablecoin markets."""
    return rates.build_market_rates(reader(spark, data_dir, output_dir), [DOLOMITE])


def fluid_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return Fluid's lending tokens joined with the vault debt in the same coin."""
    return rates.build_market_rates(reader(spark, data_dir, output_dir), [FLUID])


def silo_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return balances and annual rates for every Silo market."""
    return rates.build_market_rates(reader(spark, data_dir, output_dir), [SILO])


def all_markets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the union of all five protocols' balances and rates."""
    return rates.build_market_rates(reader(spark, data_dir, output_dir))


def vault_borrow_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate vault debt and its weighted borrow rate per block, for USDC and USDT."""
    read = reader(spark, data_dir, output_dir)
    addresses = collect_coin_addresses(read(ASSETS), rates.FLUID_COINS)
    vaults = rates.filter_stablecoin_vaults(read(FLUID_VAULT_RAW), addresses)
    return rates.aggregate_vault_debt(
        vaults, by=["block", "debt_token", "debt_token_name"]
    )


def fluid_block_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return Fluid's rates and vault count per captured block, ignoring duplicate rows."""
    return rates.fluid_block_rates(reader(spark, data_dir, output_dir))


def compound_incentives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the utilisation, kink position and rewards that determine Compound's net rates."""
    read = reader(spark, data_dir, output_dir)
    return rates.compute_compound_incentives(read(COMPOUND_RAW))


def register_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register the six SQL rate views and report the freshness of each."""
    publishing.register_views(Store(spark, data_dir, output_dir))
    return publishing.view_freshness(spark)


def views_stay_current(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register the views once and report totals initially, after Aave capture and after refresh."""
    store = Store.working_copy(spark, data_dir, output_dir)
    steps = {
        "published": lambda: publishing.register_views(store),
        "captured": lambda: capture(store, load_recorded_node(store), [AAVE]),
        "refreshed": lambda: refresh(store, load_recorded_node(store)),
    }
    totals = []
    for name, step in steps.items():
        step()
        totals.append(
            publishing.view_totals(spark).selectExpr(f"'{name}' AS stage", "*")
        )
    return union_all(totals)


def sql_rate_formulas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register the formulas as SQL functions and use them to compute all market and vault rates."""
    store = Store(spark, data_dir, output_dir)
    formulas.register_formulas(store.read(ASSETS))
    expose_tables(store, SNAPSHOT_TABLES)
    return spark.sql(formulas.SNAPSHOT_RATES_SQL)


def exact_balances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return Dolomite's deposits and debt at full precision, for accounting."""
    read = reader(spark, data_dir, output_dir)
    return balances.compute_exact_balances(read(DOLOMITE_RAW), read(ASSETS))


def exact_coin_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum Dolomite's deposits and debt per coin and block at full precision."""
    read = reader(spark, data_dir, output_dir)
    return balances.compute_exact_coin_totals(read(DOLOMITE_RAW), read(ASSETS))


def fluid_token_liquidity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Co-locate Fluid's tables by block and compare each token's deposits with its debt."""
    return liquidity.token_liquidity(
        *_read_colocated_fluid_tables(Store.working_copy(spark, data_dir, output_dir))
    )


def incremental_token_liquidity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Capture Fluid, incrementally update the co-located tables and return totals per token."""
    store = Store.working_copy(spark, data_dir, output_dir)
    update_colocated(store, FLUID.tables)
    capture(store, load_recorded_node(store), [FLUID])
    return liquidity.token_liquidity(*_read_colocated_fluid_tables(store))


def colocated_fluid_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return Fluid's stablecoin rates per block, joining co-located tables without a shuffle."""
    store = Store.working_copy(spark, data_dir, output_dir)
    addresses = collect_coin_addresses(store.read(ASSETS), rates.FLUID_COINS)
    return liquidity.stablecoin_sides(*_read_colocated_fluid_tables(store), addresses)


def market_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned history, one row per market and hour, as a table partitioned by day."""
    store = Store.working_copy(spark, data_dir, output_dir)
    return publishing.publish_history(store).selectExpr(*HISTORY_COLUMNS)


def export_rates_newest_first(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all rates as CSV files, sorted by hour descending."""
    store = Store.working_copy(spark, data_dir, output_dir)
    return publishing.export_rates(
        store.read, store.new_path(publishing.RATE_EXPORT.name)
    )


def _read_colocated_fluid_tables(store: Store) -> list[DataFrame]:
    update_colocated(store, FLUID.tables)
    return [read_colocated(store, table) for table in FLUID.tables]

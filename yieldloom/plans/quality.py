"""Data quality checks and table maintenance for the ingested data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from yieldloom.frames import run_concurrently
from yieldloom.jobs import maintenance, recheck, repair
from yieldloom.plans.inputs import load_market_history, reader, load_recorded_node
from yieldloom.quality import continuity, node, snapshots
from yieldloom.sources import schemas
from yieldloom.sources.store import Store


def validate_raw_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count rule violations in the snapshot tables and quarantine the invalid rows."""
    return maintenance.validate_snapshots(
        Store.working_copy(spark, data_dir, output_dir)
    )


def compact_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and compact the snapshot tables by block range, and report their row counts.

    The input is re-ingested afterwards to pick up rows that arrived during compaction.
    """
    store = Store.working_copy(spark, data_dir, output_dir)
    before_df = maintenance.bucket_summary(store.read)

    def compact_table(table: schemas.SnapshotTable) -> None:
        maintenance.compact(store, table)
        maintenance.append_new_snapshots(store, table, store.read_input(table))

    run_concurrently(
        spark, [partial(compact_table, table) for table in schemas.SNAPSHOT_TABLES]
    )
    join_keys = ["table_name", "block_bucket"]
    after_df = maintenance.bucket_summary(store.read).withColumnRenamed(
        "row_count", "rows_after"
    )
    return before_df.selectExpr(*join_keys, "row_count AS rows_before").join(
        after_df, join_keys
    )


def timeline_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return stored timeline rows that are inconsistent with each other or the block headers."""
    read = reader(spark, data_dir, output_dir)
    return continuity.timeline_audit(
        read(schemas.HOURLY_BLOCKS), read(schemas.BLOCK_HEADERS)
    )


def repair_timeline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fix failed and incorrect timeline lookups, restate their hours and queue their blocks."""
    return repair.repair_timeline(Store.working_copy(spark, data_dir, output_dir))


def recheck_stored_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refetch the stored blocks and replace snapshots that differ from the node's responses."""
    store = Store.working_copy(spark, data_dir, output_dir)
    return recheck.recheck_snapshots(store, load_recorded_node(store))


def snapshot_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recheck the stored blocks and return old and new values for every field corrected so far."""
    store = Store.working_copy(spark, data_dir, output_dir)
    recheck.recheck_snapshots(store, load_recorded_node(store))
    return recheck.correction_log(store)


def capture_gap_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the gaps in each market's history, with the protocol-wide outage hours in each."""
    return continuity.capture_gap_runs(load_market_history(spark, data_dir, output_dir))


def frozen_market_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find markets with debt whose balances and borrow rate were unchanged for six hours or more."""
    return continuity.frozen_market_runs(
        load_market_history(spark, data_dir, output_dir)
    )


def accrual_index_regressions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return snapshots where an accrual index, which should never decrease, has decreased."""
    read = reader(spark, data_dir, output_dir)
    return snapshots.find_accrual_index_regressions(
        read(schemas.AAVE_RAW), read(schemas.DOLOMITE_RAW)
    )


def call_failure_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the node's daily failures, retries and most frequent error per protocol and method."""
    read = reader(spark, data_dir, output_dir)
    return node.call_failure_report(read(schemas.CALL_RESULTS))


def approx_call_latency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return approximate latency percentiles per protocol, method and call outcome."""
    read = reader(spark, data_dir, output_dir)
    return node.approx_call_latency(read(schemas.CALL_RESULTS))

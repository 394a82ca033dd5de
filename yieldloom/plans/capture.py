"""Queries for the timeline, capture backlog and capture jobs, backed by the recorded node log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from yieldloom.jobs import settle
from yieldloom.jobs.capture import (
    backfill_markets,
    capture,
    capture_concurrently,
    get_missing_blocks_incrementally,
    fetch_responses,
    count_rows_by_block,
    with_stored_row_count,
    get_withheld_blocks,
)
from yieldloom.jobs.daily_index import build_daily_index, merge_daily_index
from yieldloom.jobs.refresh import refresh
from yieldloom.jobs.timeline import extend_timeline
from yieldloom.operators import backlog, calls, registry, timeline
from yieldloom.plans.inputs import reader, load_recorded_node
from yieldloom.protocols import (
    AAVE,
    COMPOUND,
    DOLOMITE,
    FLUID,
    PROTOCOLS,
    SILO,
    Protocol,
)
from yieldloom.sources.blocks import BlockScope
from yieldloom.sources.node import READ_KEY
from yieldloom.sources.schemas import BLOCK_HEADERS, MARKETS
from yieldloom.sources.scratch import stage, staged
from yieldloom.sources.store import Store


def hourly_first_block(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the full timeline from block headers, with the delay to each hour's first block."""
    read = reader(spark, data_dir, output_dir)
    return timeline.hourly_first_block(read(BLOCK_HEADERS))


def extend_hourly_blocks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: datetime | None = None,
) -> DataFrame:
    """Append the hours between the end of the timeline and ``clock``."""
    return extend_timeline(Store.working_copy(spark, data_dir, output_dir), clock)


def market_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the deduplicated markets registered for capture."""
    read = reader(spark, data_dir, output_dir)
    return registry.get_registered_markets(read(MARKETS), PROTOCOLS)


def captured_blocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the blocks considered captured per protocol, including those outside the timeline."""
    return backlog.captured_blocks(
        backlog.stored_snapshot_keys(reader(spark, data_dir, output_dir))
    )


def missing_blocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each protocol's backlog of sampled blocks without a snapshot, ranked newest first."""
    return backlog.rank_for_backfill(
        backlog.missing_blocks(reader(spark, data_dir, output_dir))
    )


def pending_market_blocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each (active market, sampled block) pair that has no snapshot."""
    return backlog.pending_market_blocks(reader(spark, data_dir, output_dir))


def batch_markets_by_block(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one work item per pending Compound or Silo block, with the addresses to read."""
    work = backlog.pending_work(reader(spark, data_dir, output_dir), [COMPOUND, SILO])
    return backlog.batch_markets_by_block(work)


def market_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report capture completeness and freshness for each registered market."""
    return backlog.market_coverage(reader(spark, data_dir, output_dir))


def plan_calls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Plan the first round of distinct contract calls for the pending blocks."""
    return calls.plan_calls(
        backlog.pending_work(reader(spark, data_dir, output_dir)), PROTOCOLS
    )


def dependent_calls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Plan Compound's rate calls, which take the previously fetched utilisation as an argument."""
    store = Store(spark, data_dir, output_dir)
    protocols = [COMPOUND]
    is_prerequisite = calls.prerequisites_condition(protocols)
    work = stage(backlog.pending_work(store.read, protocols))
    prerequisite_calls = calls.plan_calls(work, protocols).filter(is_prerequisite)
    scope = BlockScope(work)
    responses = load_recorded_node(store).fetch(
        prerequisite_calls, lambda log: scope.restrict(log.filter(is_prerequisite))
    )
    return calls.plan_dependent_calls(
        calls.decode_answers(responses, protocols), protocols
    )


def fetch_calls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fetch and store all call responses for the pending blocks, recording failures as rows."""
    responses = _fetch_pending_responses(
        Store.working_copy(spark, data_dir, output_dir)
    )
    return responses.selectExpr(*READ_KEY, "status", "attempts", "result")


def complete_blocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which pending blocks are complete, and publish the failed reads blocking the rest."""
    store = Store.working_copy(spark, data_dir, output_dir)
    responses = _fetch_pending_responses(store)
    store.publish("failed_reads", calls.find_failed_reads(responses))
    return calls.complete_blocks(responses)


def aave_capture(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Capture Aave's missing blocks and return the new snapshots."""
    return _capture_protocol(spark, data_dir, output_dir, AAVE)


def compound_capture(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Capture Compound's missing blocks and return the new snapshots."""
    return _capture_protocol(spark, data_dir, output_dir, COMPOUND)


def dolomite_capture(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Capture Dolomite's missing blocks and return the new snapshots."""
    return _capture_protocol(spark, data_dir, output_dir, DOLOMITE)


def fluid_capture(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Capture Fluid's missing blocks into both of its tables and return the new vault rows."""
    return _capture_protocol(spark, data_dir, output_dir, FLUID)


def silo_capture(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Capture Silo's missing blocks and return the new snapshots."""
    return _capture_protocol(spark, data_dir, output_dir, SILO)


def concurrent_captures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all five captures concurrently, rerun Aave's, and report each block's outcome."""
    store = Store.working_copy(spark, data_dir, output_dir)
    with staged(backlog.pending_blocks(store.read)) as blocks:
        pending = stage(with_stored_row_count(store, blocks, "rows_before"))
    capture_concurrently(store, load_recorded_node(store))
    capture(
        store,
        load_recorded_node(store),
        [AAVE],
        get_missing_blocks_incrementally(store, [AAVE]),
    )
    return (
        with_stored_row_count(store, pending, "rows_now")
        .join(get_withheld_blocks(store), backlog.PROTOCOL_BLOCK_KEY, "left")
        .selectExpr(
            *backlog.PROTOCOL_BLOCK_KEY,
            "rows_now - rows_before AS rows_added",
            "verdict AS withheld_reason",
            "coalesce(unanswered_reads, 0) AS unanswered_reads",
        )
    )


def late_market_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill Silo markets that were registered after their blocks had been captured."""
    store = Store.working_copy(spark, data_dir, output_dir)
    return backfill_markets(store, load_recorded_node(store), SILO)


def backfill_until_settled(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retry the capture until no more blocks can be stored, and report when each was stored."""
    store = Store.working_copy(spark, data_dir, output_dir)
    return settle.backfill_until_settled(store, load_recorded_node(store).log)


def scheduled_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: datetime | None = None,
) -> DataFrame:
    """Extend the timeline, capture all protocols, and publish the rates and the hourly index."""
    store = Store.working_copy(spark, data_dir, output_dir)
    return refresh(store, load_recorded_node(store), clock)


def incremental_index_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the daily index, capture the backlog, and upsert only the affected days."""
    store = Store.working_copy(spark, data_dir, output_dir)
    build_daily_index(store)
    run = capture(store, load_recorded_node(store))
    return merge_daily_index(store, count_rows_by_block(run.appended.get))


def _fetch_pending_responses(store: Store) -> DataFrame:
    with staged(backlog.pending_work(store.read)) as work:
        return fetch_responses(
            store, load_recorded_node(store), work, BlockScope(work), PROTOCOLS
        )


def _capture_protocol(
    spark: SparkSession, data_dir: str, output_dir: str | None, protocol: Protocol
) -> DataFrame:
    store = Store.working_copy(spark, data_dir, output_dir)
    # A temporary working copy is never reused, so skip incremental tracking of stored blocks.
    blocks = get_missing_blocks_incrementally(store, [protocol]) if output_dir else None
    return capture(store, load_recorded_node(store), [protocol], blocks).appended[
        protocol.table
    ]

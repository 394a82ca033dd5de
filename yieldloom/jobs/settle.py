"""Backfill by replaying a recorded node log until no more blocks can be captured."""

from pyspark.sql import DataFrame

from yieldloom.frames import aggregate, union_all
from yieldloom.jobs.capture import CaptureRun, capture, count_rows_by_block
from yieldloom.operators.backlog import PROTOCOL_BLOCK_KEY
from yieldloom.operators.calls import complete_blocks
from yieldloom.sources.node import ATTEMPTS_PER_RUN, RecordedNode
from yieldloom.sources.scratch import stage
from yieldloom.sources.store import Store


def backfill_until_settled(store: Store, call_log: DataFrame) -> DataFrame:
    """Run capture repeatedly, replaying four more attempts from ``call_log`` each time.

    Later runs retry only pending blocks with a new response, since the others would fail again.
    Returns one row per initially pending block, with the run that captured it and the number of
    rows added. Blocks that are never captured are published as ``unsettled_blocks``.
    """
    runs = {1: capture(store, RecordedNode(call_log))}
    retries = stage(_plan_retry_runs(call_log, runs[1].withheld))
    while run_id := retries.selectExpr("min(run)").first()[0]:
        to_retry = retries.filter(f"run = {run_id}")
        runs[run_id] = capture(
            store, RecordedNode(call_log, run_id * ATTEMPTS_PER_RUN), blocks=to_retry
        )
        captured = to_retry.join(runs[run_id].withheld, PROTOCOL_BLOCK_KEY, "left_anti")
        retries = stage(
            retries.filter(f"run > {run_id}").join(
                captured, PROTOCOL_BLOCK_KEY, "left_anti"
            )
        )

    report = store.publish("backfill_report", _build_report(runs))
    uncaptured = report.filter("captured_in_run IS NULL").selectExpr(
        *PROTOCOL_BLOCK_KEY
    )
    store.publish("unsettled_blocks", uncaptured)
    return report


def _plan_retry_runs(call_log: DataFrame, withheld_blocks: DataFrame) -> DataFrame:
    """Return the later runs in which each withheld block has a new successful response."""
    return (
        call_log.filter(f"attempt > {ATTEMPTS_PER_RUN} AND ok AND result IS NOT NULL")
        .selectExpr(*PROTOCOL_BLOCK_KEY, f"ceil(attempt / {ATTEMPTS_PER_RUN}) AS run")
        .distinct()
        .join(withheld_blocks, PROTOCOL_BLOCK_KEY, "left_semi")
    )


def _build_report(runs: dict[int, CaptureRun]) -> DataFrame:
    statuses = union_all(
        complete_blocks(run.answers).selectExpr("*", f"{run_id} AS run")
        for run_id, run in runs.items()
    )
    captured = aggregate(
        statuses,
        PROTOCOL_BLOCK_KEY,
        "min(IF(verdict = 'complete', run, NULL)) AS captured_in_run",
    )
    row_counts = count_rows_by_block(
        lambda table: union_all(run.appended[table] for run in runs.values())
    )
    totals = aggregate(row_counts, PROTOCOL_BLOCK_KEY, "sum(rows_added) AS rows_added")
    return captured.join(totals, PROTOCOL_BLOCK_KEY, "left").fillna({"rows_added": 0})

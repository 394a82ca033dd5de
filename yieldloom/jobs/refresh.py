"""Periodic refresh pipeline, from new block headers to the published index."""

from datetime import datetime

from pyspark.sql import DataFrame

from yieldloom.frames import aggregate, run_concurrently
from yieldloom.functions.literals import quote_all
from yieldloom.jobs.capture import (
    CaptureRun,
    capture,
    get_missing_blocks_incrementally,
    count_rows_by_block,
)
from yieldloom.jobs.rate_tables import HOURLY_RATE_INDEX, update_rate_tables
from yieldloom.jobs.timeline import extend_timeline
from yieldloom.protocols import PROTOCOL_NAMES
from yieldloom.sources.node import Node
from yieldloom.sources.store import Store


def refresh(store: Store, node: Node, as_of: datetime | None = None) -> DataFrame:
    """Extend the timeline, capture all protocols, publish the results and return the index.

    Publishes the rate tables and ``run_report``. Each step derives its pending work from the
    stored tables, so an interrupted run can be resumed by rerunning it.
    """
    extend_timeline(store, as_of)
    run = capture(store, node, blocks=get_missing_blocks_incrementally(store))
    run_concurrently(
        store.spark,
        [
            lambda: update_rate_tables(store),
            lambda: store.publish("run_report", run_report(run)),
        ],
    )
    return store.read(HOURLY_RATE_INDEX)


def run_report(run: CaptureRun) -> DataFrame:
    """Count a run's appended blocks, appended rows and withheld blocks per protocol."""
    protocols = run.answers.sparkSession.sql(
        f"SELECT explode(array({quote_all(PROTOCOL_NAMES)})) AS protocol"
    )
    appended = aggregate(
        count_rows_by_block(run.appended.get),
        ["protocol"],
        "count(DISTINCT block) AS appended_blocks",
        "sum(rows_added) AS appended_rows",
    )
    withheld = aggregate(run.withheld, ["protocol"], "count(*) AS withheld_blocks")
    return (
        protocols.join(appended, "protocol", "left")
        .join(withheld, "protocol", "left")
        .fillna(0)
    )

"""Streaming versions of the three ingest jobs: block timeline, snapshot capture and API polls."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from yieldloom.jobs.capture import capture, get_missing_blocks_incrementally
from yieldloom.jobs.polls import ingest_polls
from yieldloom.operators.timeline import next_hour_number, build_timeline_rows
from yieldloom.protocols import PROTOCOLS, Protocol
from yieldloom.sources.node import Node
from yieldloom.sources.schemas import API_POLLS, BLOCK_HEADERS, HOURLY_BLOCKS
from yieldloom.sources.store import Store
from yieldloom.streaming.landing import LandingZone

SEEN_HOURS = replace(HOURLY_BLOCKS, name="seen_hours")


def stream_hourly_blocks(store: Store, landing: LandingZone) -> StreamingQuery:
    """Incrementally extend ``hourly_blocks`` from incoming block headers.

    Late headers correct previously written hours; hours from the input folder never change. Each
    stored hour is treated as a header timestamped at that hour, so the timeline is the only state.
    """
    start_hour = next_hour_number(store.read_input(HOURLY_BLOCKS))

    def upsert_hourly_blocks(headers: DataFrame) -> None:
        stored_hours = store.read(HOURLY_BLOCKS)
        all_headers = headers.unionByName(
            stored_hours.selectExpr("first_block AS block", "hour AS ts")
        )
        changed_hours = build_timeline_rows(all_headers, start_hour).join(
            stored_hours, ["hour", "first_block"], "left_anti"
        )
        store.upsert(HOURLY_BLOCKS, changed_hours)

    return landing.start(
        store,
        "hourly_blocks",
        landing.stream(store.spark, BLOCK_HEADERS),
        upsert_hourly_blocks,
    )


def stream_capture(
    store: Store,
    landing: LandingZone,
    node: Node,
    protocols: Sequence[Protocol] = PROTOCOLS,
) -> StreamingQuery:
    """Capture snapshots as timeline rows arrive.

    Every micro-batch checks all hours seen so far, so withheld blocks are retried.
    """

    def capture_missing_blocks(hours: DataFrame) -> None:
        store.append(SEEN_HOURS, hours)
        capture(
            store,
            node,
            protocols,
            get_missing_blocks_incrementally(store, protocols, SEEN_HOURS),
        )

    return landing.start(
        store,
        "capture",
        landing.stream(store.spark, HOURLY_BLOCKS),
        capture_missing_blocks,
    )


def stream_api_snapshots(store: Store, landing: LandingZone) -> StreamingQuery:
    """Store or quarantine each incoming poll and record its outcome in the ledger."""
    polls = landing.stream(store.spark, API_POLLS)
    return landing.start(store, "api_snapshots", polls, partial(ingest_polls, store))

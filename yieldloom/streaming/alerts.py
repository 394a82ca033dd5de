"""Incrementally maintain the silo utilisation alerts table from a snapshot stream."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from yieldloom.analytics.alerts import (
    SCOPE_EXPR,
    build_alerts_from_summaries,
    summarize_block_ranges,
    silo_utilization,
)
from yieldloom.sources.blocks import BlockScope
from yieldloom.sources.schemas import SILO_RAW, SnapshotTable, Table
from yieldloom.sources.store import Store
from yieldloom.streaming.landing import LandingZone

SILO_READINGS = SnapshotTable(
    "silo_readings",
    {"silo_address": "string", "block": "bigint", "utilization": "double"},
    key=("silo_address", "block"),
)

RANGE_SUMMARIES = Table(
    "silo_range_summaries",
    {
        "silo_address": "string",
        **dict.fromkeys(("scope", "stretch", "readings", "snapshots"), "bigint"),
        **dict.fromkeys(("first_block", "opened_block", "closed_block"), "bigint"),
        "peak_utilization": "double",
    },
    key=("silo_address", "scope"),
)

UTILIZATION_ALERTS = Table(
    "utilization_alerts",
    {
        "silo_address": "string",
        "opened_block": "bigint",
        "closed_block": "bigint",
        "snapshots": "bigint",
        "peak_utilization": "double",
        "withdrawn": "boolean",
    },
    key=("silo_address", "opened_block"),
)


def stream_utilization_alerts(store: Store, landing: LandingZone) -> StreamingQuery:
    """Keep :func:`current_alerts` up to date. Late rows may update, split or withdraw alerts."""
    readings = silo_utilization(landing.stream(store.spark, SILO_RAW))
    return landing.start(
        store, UTILIZATION_ALERTS.name, readings, partial(revise_alerts, store)
    )


def current_alerts(store: Store) -> DataFrame:
    """Return the stored open and closed alerts, excluding those withdrawn due to late readings."""
    return store.read(UTILIZATION_ALERTS).filter("NOT withdrawn").drop("withdrawn")


def revise_alerts(store: Store, readings: DataFrame) -> None:
    """Append new readings, recompute the affected block range summaries and upsert changed alerts.

    Readings outside those ranges are not read, regardless of how long an alert has been open.
    """
    new_readings = store.append(SILO_READINGS, readings)
    if not (affected_blocks := BlockScope(new_readings)):
        return
    affected_ranges = new_readings.selectExpr("silo_address", SCOPE_EXPR).distinct()
    bucket_readings = store.read_buckets(
        SILO_READINGS, affected_blocks.buckets
    ).selectExpr("*", SCOPE_EXPR)
    store.upsert(
        RANGE_SUMMARIES,
        summarize_block_ranges(
            bucket_readings.join(affected_ranges, affected_ranges.columns, "left_semi")
        ),
    )

    def filter_to_affected_silos(df: DataFrame) -> DataFrame:
        return df.join(
            new_readings.select("silo_address").distinct(), "silo_address", "left_semi"
        )

    join_keys = list(UTILIZATION_ALERTS.key)
    values_expr = "struct(closed_block, snapshots, peak_utilization)"
    existing_alerts = filter_to_affected_silos(current_alerts(store)).selectExpr(
        *join_keys, f"{values_expr} AS before"
    )
    recomputed_alerts = build_alerts_from_summaries(
        filter_to_affected_silos(store.read(RANGE_SUMMARIES))
    )
    changed_alerts = recomputed_alerts.join(existing_alerts, join_keys, "full").filter(
        f"NOT before <=> {values_expr}"
    )
    store.upsert(
        UTILIZATION_ALERTS,
        changed_alerts.selectExpr("*", "snapshots IS NULL AS withdrawn"),
    )

"""Publish each hour's first block exactly once, after the watermark passes the end of the hour.

Spark keeps open hours as window state under an event-time watermark, then emits and evicts each
window as it closes. The aggregation silently drops headers for closed hours, so the raw headers are
unioned with its output and the late ones are written to a separate table.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yieldloom.frames import aggregate
from yieldloom.functions.clock import EPOCH, SECONDS_PER_HOUR, epoch_hours, hour_start
from yieldloom.sources.schemas import BLOCK_HEADERS, Table
from yieldloom.sources.scratch import staged
from yieldloom.sources.store import IdRange, Store
from yieldloom.streaming.landing import LandingZone

CLOSED_HOURS = Table(
    "closed_hours",
    {
        "hour": "timestamp_ntz",
        "first_block": "bigint",
        "header_rows": "bigint",
        "batch": "bigint",
    },
    key=("hour",),
)
LATE_HEADERS = Table(
    "late_headers", {**BLOCK_HEADERS.columns, "batch": "bigint"}, key=("block",)
)

# The earliest epoch hour that is still open after each micro-batch, given the headers seen so far.
_FIRST_OPEN_HOUR = Table(
    "open_from", {"hour_number": "bigint", "batch": "bigint"}, key=("batch",)
)

# Headers in batch N advance the watermark for batch N+1, which emits the closed hours.
# Spark only starts dropping late headers for those hours in batch N+2.
_LATE_DROP_LAG_BATCHES = 2
_ALLOW_MULTIPLE_STATEFUL_CONF = "spark.sql.streaming.statefulOperator.allowMultiple"


def stream_closed_hours(
    store: Store, landing: LandingZone, grace: timedelta = timedelta(minutes=10)
) -> StreamingQuery:
    """Append an hour to ``CLOSED_HOURS`` once header event time reaches its end plus ``grace``.

    Published hours are never updated. Every header, including duplicates, is either counted there
    or stored in ``LATE_HEADERS``. Writes are idempotent if a batch is replayed after a restart.
    """
    if store.spark.conf.get(_ALLOW_MULTIPLE_STATEFUL_CONF).lower() != "true":
        raise ValueError(
            f"late headers would be lost with {_ALLOW_MULTIPLE_STATEFUL_CONF} turned off"
        )
    grace_seconds = grace // timedelta(seconds=1)
    headers = landing.stream(store.spark, BLOCK_HEADERS)
    windows_and_headers = _aggregate_hourly_windows(headers, grace_seconds).unionByName(
        headers, allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) as staged_df:
            late_cutoff_hour = _get_first_open_hour(
                store, batch_id - _LATE_DROP_LAG_BATCHES
            )
            watermark_hour_expr = epoch_hours(
                f"max(ts) - INTERVAL {grace_seconds} SECONDS"
            )
            first_open_hour_expr = f"greatest({watermark_hour_expr}, {_get_first_open_hour(store, batch_id - 1)}) AS hour_number"
            for table, output_df in (
                (CLOSED_HOURS, staged_df.filter("hour IS NOT NULL").coalesce(1)),
                (
                    LATE_HEADERS,
                    staged_df.filter(f"ts < {hour_start(str(late_cutoff_hour))}"),
                ),
                (_FIRST_OPEN_HOUR, staged_df.selectExpr(first_open_hour_expr)),
            ):
                _append_idempotent(store, table, output_df, batch_id)

    return landing.start_numbered(
        store, CLOSED_HOURS.name, windows_and_headers, process_batch
    )


def closed_hour_report(store: Store) -> DataFrame:
    """Compare each closed hour's published block with its first block including late headers."""
    published_hours = store.read(CLOSED_HOURS).selectExpr(
        "hour", "first_block AS published_block", "header_rows AS on_time"
    )
    late_by_hour = aggregate(
        store.read(LATE_HEADERS),
        [f"{hour_start(epoch_hours('ts'))} AS hour"],
        "min(block) AS late_block",
        "count(*) AS late_rows",
    )
    return (
        published_hours.join(late_by_hour, "hour", "full")
        .fillna(0, ["on_time", "late_rows"])
        .selectExpr(
            "hour",
            "published_block",
            "least(published_block, late_block) AS first_block",
            "on_time + late_rows AS header_rows",
            "late_rows",
            "published_block IS DISTINCT FROM first_block AS needs_repair",
        )
    )


def _aggregate_hourly_windows(headers: DataFrame, grace_seconds: int) -> DataFrame:
    """Compute the first block and header count for each one-hour tumbling window.

    Watermarks require a ``TIMESTAMP`` column, which is built from epoch seconds so that it does not
    depend on the session time zone.
    """
    event_time_expr = (
        f"timestamp_seconds(CAST(ts - {EPOCH} AS DECIMAL(18, 6))) AS instant"
    )
    return (
        headers.selectExpr("block", event_time_expr)
        .withWatermark("instant", f"{grace_seconds} seconds")
        .groupBy(F.window("instant", "1 hour"))
        .agg(F.min("block").alias("first_block"), F.count("*").alias("header_rows"))
        .selectExpr(
            f"{hour_start(f'unix_seconds(window.start) DIV {SECONDS_PER_HOUR}')} AS hour",
            "first_block",
            "header_rows",
        )
    )


def _get_first_open_hour(store: Store, batch_id: int) -> int:
    row = store.read_spans(_FIRST_OPEN_HOUR, [IdRange(batch_id, batch_id)]).first()
    return row.hour_number if row else 0


def _append_idempotent(
    store: Store, table: Table, rows: DataFrame, batch_id: int
) -> None:
    batch_range = IdRange(batch_id, batch_id)
    if store.read_spans(table, [batch_range]).isEmpty():
        store.append(table, rows.selectExpr("*", f"{batch_id}L AS batch"), batch_range)

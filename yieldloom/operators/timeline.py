"""The hourly timeline, which maps each UTC hour to the first block at or after it.

Headers are aggregated to one row per hour before any sort. The windows here are unpartitioned, but
they process only 8,760 rows a year regardless of the number of headers.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from yieldloom.frames import aggregate
from yieldloom.functions.clock import (
    SECONDS_PER_HOUR,
    epoch_hours,
    epoch_seconds,
    hour_start,
)

_HEADER_HOUR_EXPR = f"{epoch_hours('ts')} AS hour_number"


def next_hour_number(timeline: DataFrame) -> int | None:
    """Return the first epoch hour after the end of the timeline, or ``None`` if it is empty."""
    return timeline.selectExpr(f"{epoch_hours('max(hour)')} + 1").first()[0]


def to_hour_number(dt: datetime) -> int:
    """Convert ``dt`` to whole hours since the epoch, treating naive datetimes as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return int(aware_dt.timestamp() // SECONDS_PER_HOUR)


def min_block_per_hour(headers: DataFrame) -> DataFrame:
    """Return the minimum ``block`` for each ``hour_number`` that has headers."""
    return aggregate(headers, [_HEADER_HOUR_EXPR], "min(block) AS block")


def build_hour_spine(
    min_blocks: DataFrame, value_expr: str, start: int | None = None
) -> DataFrame:
    """Build a gap-free hour spine with a forward as-of join to the hours that have headers.

    Each row of ``min_blocks`` is repeated for its own hour and the empty hours before it, numbered
    by ``spine_hour``; the first row is backfilled to ``start``. ``earliest`` is the minimum
    ``value_expr`` at or after that hour.
    """
    descending_window = "OVER (ORDER BY hour_number DESC)"
    start_expr = "hour_number" if start is None else f"{start}L"
    return min_blocks.selectExpr(
        "*",
        f"min({value_expr}) {descending_window} AS earliest",
        f"coalesce(lead(hour_number) {descending_window} + 1, {start_expr}) AS covers_from",
    ).selectExpr("*", "explode(sequence(covers_from, hour_number)) AS spine_hour")


def build_timeline_rows(
    headers: DataFrame, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Build timeline rows for epoch hours ``start`` to ``end``, defaulting to the headers' range.

    An hour is omitted until a header exists at or after it.
    """
    if start is not None:
        headers = headers.filter(f"ts >= {hour_start(f'{start}L')}")
    spine = build_hour_spine(min_block_per_hour(headers), "block", start)
    if end is not None:
        spine = spine.filter(f"spine_hour <= {end}")
    return spine.selectExpr(
        f"spine_hour * {SECONDS_PER_HOUR} AS timestamp",
        f"{hour_start('spine_hour')} AS hour",
        "earliest AS first_block",
    )


def hourly_first_block(headers: DataFrame) -> DataFrame:
    """Return the first block and its delay in seconds for every hour in the headers' range."""
    min_blocks = aggregate(
        headers.dropDuplicates(["block"]),
        [_HEADER_HOUR_EXPR],
        "min(block) AS block",
        "min_by(ts, block) AS ts",
        "count(*) AS headers",
    )
    return build_hour_spine(min_blocks, "struct(block, ts)").selectExpr(
        f"{hour_start('spine_hour')} AS hour",
        "earliest.block AS first_block",
        f"{epoch_seconds('earliest.ts')} - spine_hour * {SECONDS_PER_HOUR} AS wait_seconds",
        "IF(spine_hour = hour_number, headers, 0) AS headers",
    )

"""Incrementally extend the stored hourly timeline."""

from datetime import datetime

from pyspark.sql import DataFrame

from yieldloom.operators.timeline import (
    to_hour_number,
    next_hour_number,
    build_timeline_rows,
)
from yieldloom.sources.schemas import BLOCK_HEADERS, HOURLY_BLOCKS
from yieldloom.sources.store import Store


def extend_timeline(store: Store, as_of: datetime | None = None) -> DataFrame:
    """Append the hours after the last stored hour, up to ``as_of``, and return them.

    ``as_of`` defaults to the latest header's time. Existing rows and earlier gaps are unchanged.
    """
    start = next_hour_number(store.read(HOURLY_BLOCKS))
    end = to_hour_number(as_of) if as_of else None
    return store.append(
        HOURLY_BLOCKS, build_timeline_rows(store.read(BLOCK_HEADERS), start, end)
    )

"""Tests for publishing closed hourly windows from the block header stream."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import at, write_landing_file, make_store, inject_store_failure
from tests.comparing import assert_rows_equal
from yieldloom.sources.schemas import BLOCK_HEADERS
from yieldloom.streaming.closed_hours import (
    CLOSED_HOURS,
    LATE_HEADERS,
    closed_hour_report,
    stream_closed_hours,
)
from yieldloom.streaming.landing import LandingZone


def write_header_file(tmp_path, *seconds):
    """Write a landing file of headers, using seconds since ``at(0)`` as the block number."""
    rows = [
        {"block": second, "ts": at(0) + timedelta(seconds=second)} for second in seconds
    ]
    write_landing_file(tmp_path / "landing", BLOCK_HEADERS, rows)


def run(store, tmp_path):
    query = stream_closed_hours(
        store, LandingZone(str(tmp_path / "landing"), files_per_batch=1)
    )
    query.awaitTermination()
    return query


def test_hour_closes_after_grace_period_and_is_never_updated(spark, tmp_path):
    store = make_store(spark, tmp_path)

    def ingest_and_check(*seconds, expected_rows, open_hours):
        write_header_file(tmp_path, *seconds)
        (state,) = run(store, tmp_path).lastProgress.stateOperators
        assert state.numRowsTotal == open_hours
        assert_rows_equal(store.read(CLOSED_HOURS).drop("batch"), expected_rows)

    ingest_and_check(50, 50, 4199, expected_rows=[], open_hours=2)
    ingest_and_check(40, 4200, expected_rows=[(at(0), 40, 3)], open_hours=1)
    closed_rows = [(at(0), 40, 3), (at(1), 4199, 2)]
    ingest_and_check(30, 30, 15_000, expected_rows=closed_rows, open_hours=1)
    ingest_and_check(7300, 4300, 14_400, expected_rows=closed_rows, open_hours=1)

    assert_rows_equal(
        store.read(LATE_HEADERS).select("block"), [(30,), (30,), (7300,), (4300,)]
    )
    assert_rows_equal(
        closed_hour_report(store),
        [
            (at(0), 40, 30, 5, 2, True),
            (at(1), 4199, 4199, 3, 1, False),
            (at(2), None, 7300, 1, 1, True),
        ],
    )


def test_headers_are_counted_exactly_once_across_batches_and_restarts(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(2)
    store = make_store(spark, tmp_path)
    blocks_by_hour = defaultdict(list)
    for file_indices, failing_table in [
        (range(3), "late_headers"),
        (range(3, 6), "open_from"),
    ]:
        for i in file_indices:
            seconds = [i * 9000 + rng.randrange(-25_000, 9000) for _ in range(40)]
            write_header_file(tmp_path, *seconds)
            for second in seconds:
                blocks_by_hour[second // 3600].append(second)
        inject_store_failure(monkeypatch, "append", failing_table)
        with pytest.raises(StreamingQueryException):
            run(store, tmp_path)
        run(store, tmp_path)

    first_open_hour = (max(map(max, blocks_by_hour.values())) - 600) // 3600
    expected = [
        (at(hour), min(blocks), len(blocks))
        for hour, blocks in blocks_by_hour.items()
        if hour < first_open_hour
    ]
    assert_rows_equal(
        closed_hour_report(store).select("hour", "first_block", "header_rows"), expected
    )
    assert store.read(LATE_HEADERS).count() > 20

"""Tests for building, extending and auditing the hourly timeline."""

from datetime import timedelta, timezone

from tests.building import (
    at,
    make_dataframe,
    make_timeline_row,
    make_store,
    make_timeline_rows,
)
from tests.comparing import assert_rows_equal
from yieldloom.jobs.timeline import extend_timeline
from yieldloom.operators.timeline import hourly_first_block
from yieldloom.quality.continuity import timeline_audit
from yieldloom.sources.schemas import BLOCK_HEADERS, HOURLY_BLOCKS

HEADERS = [
    {"block": block, "ts": at(hours)}
    for block, hours in [(40, 4.5), (21, 1), (20, 1), (10, 0.25), (20, 1), (22, 1.5)]
]


def test_first_block_is_min_block_at_or_after_hour(spark):
    assert_rows_equal(
        hourly_first_block(make_dataframe(spark, BLOCK_HEADERS, HEADERS)),
        [
            (at(0), 10, 900, 1),
            (at(1), 20, 0, 3),
            (at(2), 40, 9000, 0),
            (at(3), 40, 5400, 0),
            (at(4), 40, 1800, 1),
        ],
    )


def test_extend_empty_timeline_starts_at_first_header_and_is_idempotent(
    spark, tmp_path
):
    store = make_store(spark, tmp_path, block_headers=HEADERS)
    assert_rows_equal(
        extend_timeline(store),
        [row.values() for row in make_timeline_rows(10, 20, 40, 40, 40)],
    )
    assert extend_timeline(store).isEmpty()
    assert store.read(HOURLY_BLOCKS).count() == 5


def test_extends_timeline_from_last_stored_hour_to_current_time(spark, tmp_path):
    stored_rows = [make_timeline_row(at(-9), 1), make_timeline_row(at(-2), None)]
    store = make_store(
        spark, tmp_path, block_headers=HEADERS, hourly_blocks=stored_rows
    )
    now = at(3.9).replace(tzinfo=timezone(timedelta(hours=1)))
    assert_rows_equal(
        extend_timeline(store, now).select("hour", "first_block"),
        [(at(-1), 10), (at(0), 10), (at(1), 20), (at(2), 40)],
    )
    assert_rows_equal(
        extend_timeline(store, at(100)).select("hour"), [(at(3),), (at(4),)]
    )


def test_audit_detects_each_issue_type(spark):
    stored_rows = [
        *make_timeline_rows(10, 21, 22, None, 22),
        make_timeline_row(at(7), 5),
    ]
    assert_rows_equal(
        timeline_audit(
            make_dataframe(spark, HOURLY_BLOCKS, stored_rows),
            make_dataframe(spark, BLOCK_HEADERS, HEADERS),
        ),
        [
            (at(1), "not_first", 21),
            (at(2), "too_early", 22),
            (at(2), "shared_block", 22),
            (at(3), "no_block", None),
            (at(4), "too_early", 22),
            (at(4), "shared_block", 22),
            (at(4), "gap_after", 22),
            (at(7), "backwards", 5),
        ],
    )

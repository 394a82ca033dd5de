"""Tests for the capture stream that retries withheld blocks."""

import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    make_call_attempt,
    write_landing_file,
    make_store,
    inject_store_failure,
    make_timeline_rows,
)
from tests.comparing import assert_rows_equal
from yieldloom.protocols import SILO
from yieldloom.sources.schemas import CALL_RESULTS, HOURLY_BLOCKS, SILO_RAW
from yieldloom.streaming import retries
from yieldloom.streaming.landing import LandingZone

POLICY = retries.RetryPolicy(timedelta(seconds=0.5), rounds=3)
# The attempt at which each block's reads succeed. Block 4 returns an invalid value,
# and block 5 is already stored.
FIRST_RESPONSE_ATTEMPT = {1: 4, 2: 5, 3: 13, 4: 9}
EXPECTED_LEDGER = [
    (1, 1, "complete", 1),
    (2, 2, "complete", 1),
    (3, 3, "unanswered", 0),
    (4, 3, "invalid", 0),
]


@pytest.fixture
def store(spark, tmp_path):
    call_log = [
        make_call_attempt(
            "silo",
            block,
            "0xLens",
            r.method,
            "x" if block == 4 else 7,
            ["a", ""],
            attempt=n,
        )
        for r in SILO.reads
        for block, n in FIRST_RESPONSE_ATTEMPT.items()
    ]
    write_landing_file(
        tmp_path / "landing",
        HOURLY_BLOCKS,
        make_timeline_rows(0, 1, 2, 2, 3, 4, 5, None),
    )
    return make_store(
        spark,
        tmp_path,
        markets=[
            {"market": "a", "protocol": "silo", "contract": "0xLens", "block_live": 0}
        ],
        silo_raw=[{"silo_address": "a", "block": 5}],
        call_results=call_log,
    )


def start(store, tmp_path, trigger_interval=None, policy=POLICY):
    node_factory = retries.recorded_rounds(store.read(CALL_RESULTS))
    landing_zone = LandingZone(str(tmp_path / "landing"), trigger_interval)
    return retries.stream_capture_retries(
        store, landing_zone, node_factory, policy, [SILO]
    )


def run_one_batch(store, tmp_path, policy=POLICY):
    query = start(store, tmp_path, "1 day", policy)
    while not query.recentProgress:
        query.awaitTermination(0.1)
    query.stop()


def read_ledger(store):
    return store.read(retries.CAPTURE_LEDGER).select(
        "block", "rounds", "verdict", "rows_added"
    )


def assert_settled(store):
    assert_rows_equal(read_ledger(store), EXPECTED_LEDGER)
    assert_rows_equal(store.read(SILO_RAW).select("block"), [(1,), (2,), (5,)])
    abandoned_df = store.read(retries.ABANDONED_BLOCKS).select("block", "reason")
    assert_rows_equal(abandoned_df, [(3, "absent"), (4, "invalid")])


def test_running_stream_retries_without_new_input_and_clears_its_state(store, tmp_path):
    query = start(store, tmp_path)
    retries.await_settled(store, query)
    assert_settled(store)
    batches = [batch for batch in query.recentProgress if batch.stateOperators]
    assert sum(batch.numInputRows > 0 for batch in batches) == 1
    assert batches[-1].stateOperators[0].numRowsTotal == 0


def test_round_counts_survive_restarts_and_a_crash_before_the_ledger_write(
    store, tmp_path, monkeypatch
):
    run_one_batch(store, tmp_path)
    assert_rows_equal(
        read_ledger(store).select("block", "rounds"),
        [(block, 1) for block in FIRST_RESPONSE_ATTEMPT],
    )

    write_landing_file(tmp_path / "landing", HOURLY_BLOCKS, make_timeline_rows(1, 3))
    inject_store_failure(monkeypatch, "upsert", retries.ABANDONED_BLOCKS.name)
    time.sleep(POLICY.delay.total_seconds())
    with pytest.raises(StreamingQueryException):
        start(store, tmp_path).awaitTermination()
    assert store.read(SILO_RAW).filter("block = 2").count() == 1

    retries.await_settled(store, start(store, tmp_path))
    assert_settled(store)
    write_landing_file(tmp_path / "landing", HOURLY_BLOCKS, make_timeline_rows(3))
    retries.await_settled(store, start(store, tmp_path))
    assert_settled(store)


def test_duplicate_block_does_not_shorten_the_retry_delay(store, tmp_path):
    long_delay_policy = retries.RetryPolicy(timedelta(hours=1), rounds=3)
    run_one_batch(store, tmp_path, long_delay_policy)
    write_landing_file(tmp_path / "landing", HOURLY_BLOCKS, make_timeline_rows(2))
    run_one_batch(store, tmp_path, long_delay_policy)
    assert_rows_equal(read_ledger(store).filter("block = 2"), [(2, 1, "unanswered", 0)])

"""Tests for fetching contract reads from a recorded call log and through a live client."""

import uuid
from collections import Counter
from itertools import groupby

from tests.building import make_call_attempt, make_dataframe
from tests.comparing import assert_rows_equal, get_physical_plan
from yieldloom.sources.node import RESPONSE_COLUMNS, READ_KEY, LiveNode, RecordedNode
from yieldloom.sources.schemas import CALL_RESULTS, Table

READS = Table("reads", {name: RESPONSE_COLUMNS[name] for name in READ_KEY}, key=())


def reads(spark, methods, blocks=(1,), args=""):
    rows = [
        dict(zip(READ_KEY, ("silo", block, "0xC", method, args)))
        for method in methods
        for block in blocks
    ]
    return make_dataframe(spark, READS, rows)


def select_outcomes(responses_df):
    return responses_df.select("method", "status", "attempts", "result", "error")


def test_recorded_node_returns_first_success_within_attempt_limit(spark):
    def make_log_entry(method, result, **overrides):
        return make_call_attempt(
            "silo", 1, "0xC", method, result, ["a", None], **overrides
        )

    call_log = [
        make_log_entry("retried", "3", attempt=3),
        make_log_entry("retried", "2", attempt=2),
        make_log_entry("retried", "1", attempt=2),
        make_log_entry("retried", None),
        make_log_entry("late", "1", ok=False, attempt=4, error="timeout"),
        make_log_entry("late", "5", attempt=5),
        make_log_entry("Unknown", "1"),
    ]
    node = RecordedNode(make_dataframe(spark, CALL_RESULTS, call_log * 2))
    assert_rows_equal(
        select_outcomes(
            node.fetch(reads(spark, ["retried", "late", "unknown"], args="a,"))
        ),
        [
            ("retried", "answered", 2, "2", None),
            ("late", "failed", 4, None, "timeout"),
            ("unknown", "absent", 0, None, None),
        ],
    )


def test_live_node_retries_each_call_three_times(spark):
    def connect():
        attempts = Counter()

        def send(_block, calls):
            attempts.update(calls)
            return [
                (
                    "+".join(call.args)
                    if attempts[call] > int(call.method)
                    else TimeoutError("slow")
                )
                for call in calls
            ]

        return send

    node = LiveNode(connect, concurrency=2, retry_delay=0)
    assert_rows_equal(
        select_outcomes(node.fetch(reads(spark, ["0", "3", "4"], args="a,b"))),
        [
            ("0", "answered", 1, "a+b", None),
            ("3", "answered", 4, "a+b", None),
            ("4", "failed", 4, None, "TimeoutError: slow"),
        ],
    )


def test_client_exception_fails_only_its_batch(spark):
    def send(block, calls):
        if block == 1:
            raise ConnectionError("refused")
        return ["7"] * len(calls)

    node = LiveNode(lambda: send, concurrency=1, retries=1, retry_delay=0)
    assert_rows_equal(
        select_outcomes(node.fetch(reads(spark, ["m"], blocks=[1, 2]))),
        [
            ("m", "failed", 2, None, "ConnectionError: refused"),
            ("m", "answered", 1, "7", None),
        ],
    )


def test_refused_connection_is_retried_like_a_failed_call(spark):
    def make_node(num_refusals):
        attempts = iter(range(99))

        def connect():
            if next(attempts) < num_refusals:
                raise ConnectionRefusedError("down")
            return lambda _block, calls: ["7"] * len(calls)

        return LiveNode(connect, concurrency=1, retry_delay=0)

    reads_df = reads(spark, ["m"], blocks=[1, 2])
    assert_rows_equal(
        select_outcomes(make_node(2).fetch(reads_df)),
        [("m", "answered", 3, "7", None)] * 2,
    )
    expected_failure = ("m", "failed", 4, None, "ConnectionRefusedError: down")
    assert_rows_equal(
        select_outcomes(make_node(4).fetch(reads_df)), [expected_failure] * 2
    )


def test_live_node_reconnects_after_client_failure(spark):
    def connect():
        responses = iter([["7"]])
        return lambda _block, _calls: next(responses)

    responses_df = LiveNode(connect, concurrency=1, retry_delay=0).fetch(
        reads(spark, ["m"], [1, 2, 3])
    )
    assert_rows_equal(responses_df.select("status"), [("answered",)] * 3)


def test_incomplete_response_fails_only_its_batch(spark):
    node = LiveNode(lambda: lambda _block, _calls: ["7"], concurrency=1, retries=0)
    assert_rows_equal(
        select_outcomes(node.fetch(reads(spark, ["a", "b"]))),
        [
            (method, "failed", 1, None, "ValueError: 1 replies to 2 calls")
            for method in "ab"
        ],
    )


def test_live_node_limits_concurrency_and_batch_size(spark):
    def connect():
        client_id = uuid.uuid4().hex
        return lambda block, calls: [f"{client_id} {block} {len(calls)}"] * len(calls)

    node = LiveNode(connect, concurrency=3, batch_size=5)
    responses = node.fetch(
        reads(spark, [f"m{n}" for n in range(60)], blocks=[1, 2])
    ).collect()
    client_ids, blocks, batch_sizes = zip(
        *(row.result.split() for row in responses), strict=True
    )
    assert (
        len(responses) == 120
        and len(set(client_ids)) == 3
        and max(map(int, batch_sizes)) == 5
    )
    assert list(map(int, blocks)) == [row.block for row in responses]


def test_live_node_batches_calls_by_contract(spark):
    def send(_block, calls):
        return [str(len({call.contract for call in calls}))] * len(calls)

    rows = [
        dict(zip(READ_KEY, ("silo", 1, f"0x{n}", method, "")))
        for method in "abcd"
        for n in range(8)
    ]
    responses_df = LiveNode(lambda: send, concurrency=1, batch_size=4).fetch(
        make_dataframe(spark, READS, rows)
    )
    assert_rows_equal(responses_df.select("result"), [("1",)] * 32)


def test_recorded_node_shuffles_reads_and_call_log_once_each(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    node = RecordedNode(
        make_dataframe(
            spark, CALL_RESULTS, [make_call_attempt("silo", 1, "0xC", "m", "7")]
        )
    )
    assert (
        get_physical_plan(node.fetch(reads(spark, ["m", "n"])), "simple").count(
            "Exchange"
        )
        == 2
    )


def test_recorded_responses_for_the_same_call_are_contiguous(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    node = RecordedNode(
        make_dataframe(
            spark, CALL_RESULTS, [make_call_attempt("silo", 1, "0xC", "a", "7")]
        )
    )
    responses = node.fetch(reads(spark, "abc", blocks=range(50))).collect()
    assert [
        len(list(group)) for _, group in groupby(row.method for row in responses)
    ] == [50] * 3

"""Tests for capture jobs: block completeness, idempotency, crash recovery and downstream tables."""

import os

import pytest
from pyspark import TaskContext

from tests.building import (
    SimulatedCrash,
    make_call_attempt,
    make_dataframe,
    make_store,
    corrupt_files,
    inject_store_failure,
    make_timeline_rows,
    written_files,
)
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    load_tables,
    get_physical_plan,
)
from tests.stepwise import capture_in_duckdb
from yieldloom.jobs.capture import (
    backfill_markets,
    capture,
    get_missing_blocks_incrementally,
    count_rows_by_block,
    get_withheld_blocks,
)
from yieldloom.jobs.daily_index import DAILY_INDEX, merge_daily_index
from yieldloom.jobs.publishing import register_views
from yieldloom.plans import capture as plans
from yieldloom.plans.inputs import load_recorded_node
from yieldloom.plans.sql import statement
from yieldloom.protocols import COMPOUND, FLUID, SILO
from yieldloom.sources.blocks import BLOCKS_PER_BUCKET
from yieldloom.sources.node import LiveNode, RecordedNode
from yieldloom.sources.schemas import (
    COMPOUND_RAW,
    FLUID_FTOKEN_RAW,
    FLUID_VAULT_RAW,
    SILO_RAW,
)
from yieldloom.sources.store import Store

SILOS = [
    {
        "market": name,
        "protocol": "silo",
        "contract": "0xLens",
        "underlying": "0xU",
        "block_live": 0,
    }
    for name in "ab"
]


def make_silo_attempts(market, block, result=7):
    return [
        make_call_attempt("silo", block, "0xLens", r.method, result, [market, "0xU"])
        for r in SILO.reads
    ]


def test_bad_response_withholds_only_its_block_and_rerun_is_idempotent(spark, tmp_path):
    call_log = [
        *make_silo_attempts("a", 1),
        *make_silo_attempts("b", 1),
        *make_silo_attempts("a", 2),
        *make_silo_attempts("b", 2, 10**38),
        *make_silo_attempts("a", 3),
    ]
    store = make_store(
        spark,
        tmp_path,
        markets=SILOS,
        hourly_blocks=make_timeline_rows(1, 1, 2, 3),
        call_results=call_log,
    )
    run = capture(store, load_recorded_node(store), [SILO])
    assert_rows_equal(
        run.appended[SILO_RAW], [("a", 7, 7, 7, 7, 1), ("b", 7, 7, 7, 7, 1)]
    )
    assert_rows_equal(
        get_withheld_blocks(store).select("block", "reason").distinct(),
        [(2, "invalid"), (3, "absent")],
    )
    files_before = written_files(tmp_path, "silo_raw")
    capture(store, load_recorded_node(store), [SILO])
    assert written_files(tmp_path, "silo_raw") == files_before


def test_withheld_blocks_are_tracked_across_protocols_until_captured(spark, tmp_path):
    fluid_market = {
        "market": "s",
        "protocol": "fluid",
        "contract": "0xT",
        "vault_contract": "0xR",
    }
    late_attempts = [attempt | {"attempt": 5} for attempt in make_silo_attempts("b", 1)]
    call_log = [
        *make_silo_attempts("a", 1),
        *late_attempts,
        *make_silo_attempts("a", 2),
    ]
    store = make_store(
        spark,
        tmp_path,
        markets=[*SILOS, fluid_market],
        hourly_blocks=make_timeline_rows(1, 2),
        call_results=call_log,
    )

    def assert_withheld(*silo_blocks):
        expected = [
            ("fluid", 1),
            ("fluid", 2),
            *(("silo", block) for block in silo_blocks),
        ]
        assert_rows_equal(
            get_withheld_blocks(store).select("protocol", "block"), expected
        )

    node = load_recorded_node(store)
    capture(store, node, [FLUID])
    capture(store, node, [SILO])
    assert_withheld(1, 2)
    capture(store, RecordedNode(node.log, max_attempts=8), [SILO])
    assert_withheld(2)
    backfill_markets(store, node, SILO)
    assert_withheld()


def test_known_stored_blocks_are_not_rescanned(spark, tmp_path):
    store = make_store(
        spark, tmp_path, hourly_blocks=make_timeline_rows(1, BLOCKS_PER_BUCKET)
    )
    store.append(
        SILO_RAW, make_dataframe(spark, SILO_RAW, [{"silo_address": "a", "block": 1}])
    )
    assert_rows_equal(
        get_missing_blocks_incrementally(store, [SILO]).select("block"),
        [(BLOCKS_PER_BUCKET,)],
    )
    corrupt_files(tmp_path, "silo_raw", bucket=0)
    assert_rows_equal(
        get_missing_blocks_incrementally(store, [SILO]).select("block"),
        [(BLOCKS_PER_BUCKET,)],
    )


def test_task_failure_during_node_call_does_not_drop_or_duplicate_rows(spark, tmp_path):
    def send(block, calls):
        if block == 1 and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return ["7"] * len(calls)

    store = make_store(
        spark, tmp_path, markets=SILOS, hourly_blocks=make_timeline_rows(1, 2)
    )
    capture(store, LiveNode(lambda: send, concurrency=1), [SILO])
    assert_rows_equal(
        store.read(SILO_RAW), [(name, 7, 7, 7, 7, b) for name in "ab" for b in (1, 2)]
    )


def test_empty_backlog_skips_node_calls_and_writes(spark, tmp_path):
    stored_rows = [{"silo_address": "a", "block": 1}]
    store = make_store(
        spark,
        tmp_path,
        markets=SILOS,
        hourly_blocks=make_timeline_rows(1),
        silo_raw=stored_rows,
    )
    assert capture(store, node=None).appended[SILO_RAW].isEmpty()
    assert not any(path.is_file() for path in written_files(tmp_path, ""))


def test_compound_rate_arguments_must_match_block_utilization(spark, tmp_path):
    utilization = 10**37 + 1

    def make_attempts(block, rate_argument):
        arguments = {"getPrice": ["0xFeed"]} | dict.fromkeys(
            ["getSupplyRate", "getBorrowRate"], [str(rate_argument)]
        )
        return [
            make_call_attempt(
                "compound",
                block,
                "0xC",
                read.method,
                utilization,
                arguments.get(read.method, ()),
            )
            for read in COMPOUND.reads
        ]

    comet = {
        "market": "c",
        "protocol": "compound",
        "contract": "0xC",
        "price_feed": "0xFeed",
    }
    store = make_store(
        spark,
        tmp_path,
        markets=[comet | {"block_live": 0}],
        hourly_blocks=make_timeline_rows(1, 2),
        call_results=make_attempts(1, utilization) + make_attempts(2, utilization - 1),
    )
    run = capture(store, load_recorded_node(store), [COMPOUND])
    assert_rows_equal(run.appended[COMPOUND_RAW], [("c", *[utilization] * 11, 1)])


def test_crash_between_fluid_writes_does_not_duplicate_tokens(
    spark, tmp_path, monkeypatch
):
    token = [0, 0, 0, "Pooled", "fUSDC", 6, "0xU", 11, 10, 0, 0, 2, 3]
    vault = ["0xV", 0, 0, [*[0] * 8, ["0xPledge"], ["0xU"]], 0, [*[0] * 9, 500], [0, 9]]
    store = make_store(
        spark,
        tmp_path,
        markets=[
            {
                "market": "s",
                "protocol": "fluid",
                "contract": "0xT",
                "vault_contract": "0xR",
            }
        ],
        hourly_blocks=make_timeline_rows(1),
        call_results=[
            make_call_attempt(
                "fluid", 1, "0xT", "getFTokensEntireData", [token, token]
            ),
            make_call_attempt("fluid", 1, "0xR", "getVaultsEntireData", [vault]),
        ],
    )
    inject_store_failure(monkeypatch, "append", "fluid_vault_raw")
    with pytest.raises(SimulatedCrash):
        capture(store, load_recorded_node(store), [FLUID])
    assert (
        store.read(FLUID_FTOKEN_RAW).count(),
        store.read(FLUID_VAULT_RAW).count(),
    ) == (1, 0)

    capture(store, load_recorded_node(store), [FLUID])
    assert_rows_equal(
        store.read(FLUID_FTOKEN_RAW), [("Pooled", "fUSDC", 6, "0xU", 11, 10, 2, 3, 1)]
    )
    assert_rows_equal(
        store.read(FLUID_VAULT_RAW), [("0xV", 9, 500, "0xU", "0xPledge", 1)]
    )


def test_market_backfill_fills_gaps_idempotently(spark, tmp_path):
    store = make_store(
        spark,
        tmp_path,
        markets=SILOS,
        hourly_blocks=make_timeline_rows(1, 2),
        silo_raw=[{"silo_address": "a", "block": 1, "borrow_apy": 1}],
        call_results=[
            *make_silo_attempts("a", 1),
            *make_silo_attempts("b", 1),
            *make_silo_attempts("a", 2),
        ],
    )
    backfill_markets(store, load_recorded_node(store), SILO)
    assert backfill_markets(store, load_recorded_node(store), SILO).isEmpty()
    assert_rows_equal(
        store.read(SILO_RAW).select("silo_address", "block", "borrow_apy"),
        [("a", 1, 1), ("b", 1, 7), ("a", 2, 7)],
    )
    assert_rows_equal(
        store.read_undeclared("pending_market_blocks"), [("silo", "b", 2)]
    )


def test_refresh_resumes_after_crash(spark, data_dir, tmp_path, monkeypatch):
    conn = load_tables(data_dir)
    conn.execute(f"INSERT INTO hourly_blocks {statement('extend_hourly_blocks')}")
    expected_report = conn.sql(f"""
        SELECT protocol, count(*) FILTER (verdict = 'complete' AND protocol = 'silo'),
               count(*) FILTER (verdict != 'complete')
        FROM ({statement("complete_blocks")}) GROUP BY protocol""").fetchall()
    capture_in_duckdb(conn)

    register_views(Store(spark, data_dir, str(tmp_path)))
    inject_store_failure(monkeypatch, "append", "silo_raw")
    with pytest.raises(SimulatedCrash):
        plans.scheduled_refresh(spark, data_dir, str(tmp_path))
    index_df = plans.scheduled_refresh(spark, data_dir, str(tmp_path))

    read_published = Store(spark, data_dir, str(tmp_path)).read_undeclared
    assert_matches_sql(index_df, conn, statement("hourly_rate_index"))
    assert_matches_sql(read_published("all_markets"), conn, statement("all_markets"))
    assert_matches_sql(spark.table("all_markets"), conn, statement("all_markets"))
    assert_rows_equal(
        read_published("run_report").drop("appended_rows"), expected_report
    )


def test_backfill_captures_each_block_in_earliest_possible_run(
    spark, data_dir, tmp_path
):
    conn = load_tables(data_dir)
    conn.execute("ALTER TABLE call_results RENAME TO whole_log")
    expected = {}
    for run in (1, 2, 3):
        # The SQL only allows four attempts, so renumber them to include this run's attempts.
        conn.execute(f"""
            CREATE OR REPLACE TABLE call_results AS
            SELECT * REPLACE (1 AS attempt,
                              dense_rank() OVER (ORDER BY attempt, call_id) AS call_id)
            FROM whole_log WHERE whole_log.attempt <= {4 * run}""")
        for protocol, block, status, row_count in conn.sql(f"""
            SELECT protocol, b.block, verdict, coalesce(sum(rows_added), 0)
            FROM ({statement("complete_blocks")}) b LEFT JOIN ({statement("captured_rows")}) r
                ON r.block = b.block AND starts_with(table_name, protocol)
            GROUP BY ALL""").fetchall():
            expected[protocol, block] = (
                run if status == "complete" else None,
                row_count,
            )
        capture_in_duckdb(conn)

    assert {run for run, _ in expected.values()} == {1, 2, 3, None}
    assert_rows_equal(
        plans.backfill_until_settled(spark, data_dir, str(tmp_path)),
        [(*key, *outcome) for key, outcome in expected.items()],
    )
    unsettled_df = Store(spark, data_dir, str(tmp_path)).read_undeclared(
        "unsettled_blocks"
    )
    assert_rows_equal(
        unsettled_df.select("protocol", "block"),
        [key for key, (run, _) in expected.items() if run is None],
    )


def test_merged_daily_index_matches_full_rebuild(spark, data_dir, tmp_path):
    conn = load_tables(data_dir)
    daily_sql = f"""
        SELECT hour::DATE AS day, protocol, count(*) AS market_hours,
               sum(supply_w * supply_rate_f) / sum(supply_w) AS supply_index,
               sum(borrow_w * borrow_rate_f) / sum(borrow_w) AS borrow_index
        FROM ({statement("index_terms")}) GROUP BY ALL"""
    conn.execute(
        f"CREATE TABLE before AS SELECT day, protocol, true AS existed FROM ({daily_sql})"
    )
    conn.execute(
        f"""
        CREATE TABLE touched AS
        SELECT DISTINCT hour::DATE AS day, split_part(table_name, '_', 1) AS protocol, true AS hit
        FROM ({statement("captured_rows")}) JOIN hourly_blocks ON block = first_block"""
    )
    capture_in_duckdb(conn)

    assert_matches_sql(
        plans.incremental_index_merge(spark, data_dir, str(tmp_path)),
        conn,
        f"""SELECT d.*, if(existed, if(hit, 'updated', 'kept'), 'inserted') AS change
            FROM ({daily_sql}) d
            LEFT JOIN before USING (day, protocol) LEFT JOIN touched USING (day, protocol)""",
    )
    store = Store(spark, data_dir, str(tmp_path))
    merge_daily_index(store, count_rows_by_block(store.read_appended))
    assert_matches_sql(store.read(DAILY_INDEX), conn, daily_sql)


def test_snapshots_are_built_without_joining_failed_reads(spark, tmp_path, writes):
    call_log = [
        *make_silo_attempts("a", 1),
        *make_silo_attempts("b", 1),
        *make_silo_attempts("a", 2),
    ]
    store = make_store(
        spark,
        tmp_path,
        markets=SILOS,
        hourly_blocks=make_timeline_rows(1, 2),
        call_results=call_log,
    )
    run = capture(store, load_recorded_node(store), [SILO])
    assert_rows_equal(
        run.appended[SILO_RAW].select("silo_address", "block"), [("a", 1), ("b", 1)]
    )
    (snapshots,) = writes["silo_raw"]
    assert not [
        file for file in snapshots.inputFiles() if "silo_blocking_reads" in file
    ]


def test_second_capture_keeps_unattempted_blocks_without_broadcast(
    spark, tmp_path, writes
):
    store = make_store(
        spark,
        tmp_path,
        markets=SILOS,
        hourly_blocks=make_timeline_rows(1, 2),
        call_results=[],
    )
    capture(store, load_recorded_node(store), [SILO])
    retry_blocks = spark.sql("SELECT 'silo' AS protocol, 2L AS block")
    capture(store, load_recorded_node(store), [SILO], retry_blocks)
    assert_rows_equal(
        get_withheld_blocks(store).select("block", "bad_reads"), [(1, 8), (2, 8)]
    )
    assert "Broadcast" not in get_physical_plan(writes["silo_blocking_reads"][-1])


def test_capture_without_complete_blocks_builds_no_snapshots(spark, tmp_path, writes):
    store = make_store(
        spark,
        tmp_path,
        markets=SILOS,
        hourly_blocks=make_timeline_rows(1),
        call_results=make_silo_attempts("a", 1),
    )
    run = capture(store, load_recorded_node(store), [SILO])
    assert_rows_equal(get_withheld_blocks(store).select("block", "bad_reads"), [(1, 4)])
    assert run.appended[SILO_RAW].isEmpty() and not writes["silo_raw"]

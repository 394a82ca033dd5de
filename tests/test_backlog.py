"""Tests for computing the capture backlog and planning its contract calls."""

from datetime import datetime

from tests.building import make_timeline_row, make_store, make_timeline_rows
from tests.comparing import assert_rows_equal, get_physical_plan
from yieldloom.operators import backlog, calls
from yieldloom.protocols import PROTOCOLS, SILO
from yieldloom.sources.blocks import BlockScope
from yieldloom.sources.schemas import SILO_RAW


def market(protocol, name, block_live=None):
    return {
        "market": name,
        "protocol": protocol,
        "contract": "0xC",
        "block_live": block_live,
    }


def test_history_start_is_exclusive_for_fluid_only(spark, tmp_path):
    hours = [datetime(2023, 12, 31, 23), datetime(2024, 1, 1), datetime(2025, 1, 1)]
    timeline_rows = [
        make_timeline_row(hour, n)
        for n, hour in enumerate([*hours, datetime(2025, 1, 1, 1)])
    ]
    missing_df = backlog.missing_blocks(
        make_store(spark, tmp_path, hourly_blocks=timeline_rows).read
    )
    assert_rows_equal(
        missing_df.groupBy("protocol").min("block"),
        [("aave", 0), ("compound", 1), ("dolomite", 1), ("silo", 1), ("fluid", 3)],
    )


def test_launch_block_is_inclusive_for_aave_only(spark, tmp_path):
    market_rows = [
        market("aave", "reserve", 10),
        market("compound", "comet", 10),
        market("silo", "silo", 10),
        market("silo", "silo", 10),
        market("silo", "never launched"),
        market("dolomite", "7"),
    ]
    store = make_store(
        spark,
        tmp_path,
        markets=market_rows,
        hourly_blocks=make_timeline_rows(10, 11, 11, None),
    )
    assert_rows_equal(
        backlog.pending_work(store.read).select("market", "block"),
        [
            ("reserve", 10),
            ("reserve", 11),
            ("comet", 11),
            ("silo", 11),
            ("7", 10),
            ("7", 11),
        ],
    )


def test_flags_missing_markets_in_partially_stored_blocks(spark, tmp_path):
    store = make_store(
        spark,
        tmp_path,
        markets=[market("silo", "a", 0), market("silo", "b", 0)],
        hourly_blocks=make_timeline_rows(10, 11),
        silo_raw=[
            {"silo_address": "a", "block": 10},
            {"silo_address": "B", "block": 10},
        ],
    )
    assert_rows_equal(
        backlog.pending_market_blocks(store.read).drop("protocol"),
        [("b", 10, True), ("a", 11, False), ("b", 11, False)],
    )


def test_plan_calls_deduplicates_reads_and_maps_null_addresses_to_empty_strings(
    spark, tmp_path
):
    market_rows = [
        market("dolomite", "1"),
        market("dolomite", "2"),
        market("aave", "reserve", 0),
        market("silo", "s", 0),
    ]
    store = make_store(
        spark, tmp_path, markets=market_rows, hourly_blocks=make_timeline_rows(10)
    )
    planned_calls = calls.plan_calls(backlog.pending_work(store.read), PROTOCOLS)
    assert_rows_equal(
        planned_calls.filter(
            "method IN ('getEarningsRate', 'totalSupply', 'borrowAPY')"
        ),
        [
            ("dolomite", 10, "0xC", "getEarningsRate", ""),
            ("aave", 10, "", "totalSupply", ""),
            ("silo", 10, "0xC", "borrowAPY", "s,"),
        ],
    )


def test_single_protocol_work_is_distributed_across_partitions(spark, tmp_path):
    market_rows = [market("silo", f"silo {i}", 0) for i in range(400)]
    store = make_store(
        spark, tmp_path, markets=market_rows, hourly_blocks=make_timeline_rows(10)
    )
    work_df = backlog.pending_work(store.read, [SILO]).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        row["count"] for row in work_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 400 and max(partition_sizes) < 400 / 3


def test_splitting_block_into_batches_preserves_all_markets(spark):
    work_df = spark.range(90).selectExpr(
        "'silo' AS protocol", "1L AS block", "id AS market"
    )
    batches = backlog.batch_markets_by_block(work_df, items_per_block=3).collect()
    assert len(batches) == 3
    assert sorted(address for batch in batches for address in batch.addresses) == list(
        range(90)
    )


def test_block_scope_is_pushed_down_and_exact_at_any_size(spark, tmp_path):
    store = make_store(
        spark, tmp_path, silo_raw=[{"block": block} for block in range(20_000)]
    )
    for condition, expected_count in (
        ("block IN (2, 4, 7)", 3),
        ("block % 3 = 0", 6_667),
    ):
        filtered_df = store.read(
            SILO_RAW, BlockScope(store.read(SILO_RAW).filter(condition))
        )
        assert "LessThanOrEqual(block" in get_physical_plan(filtered_df)
        assert (
            filtered_df.count()
            == filtered_df.filter(condition).count()
            == expected_count
        )
    assert not BlockScope(store.read(SILO_RAW).filter("block < 0"))


def test_block_scope_excludes_exactly_its_blocks_at_any_size(spark):
    df = spark.range(-3, 9_000).selectExpr("nullif(id, 1) AS block")
    for condition in ("false", "block IN (-2, 4, 7)", "block % 3 = 0"):
        remaining_df = BlockScope(df.filter(condition)).exclude(df)
        assert_rows_equal(
            remaining_df, df.filter(f"({condition}) IS NOT TRUE").collect()
        )

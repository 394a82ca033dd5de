"""Tests for repairing the timeline and restating the index for the repaired hours."""

import pytest

from tests.building import (
    SimulatedCrash,
    at,
    make_dataframe,
    make_store,
    corrupt_files,
    inject_store_failure,
    make_timeline_rows,
    written_files,
)
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.stepwise import expected_timeline_repair
from yieldloom.jobs.capture import get_missing_blocks_incrementally
from yieldloom.jobs.rate_tables import (
    ALL_MARKETS,
    HOURLY_RATE_INDEX,
    update_rate_tables,
)
from yieldloom.jobs.repair import REPAIR_BACKLOG, repair_timeline
from yieldloom.plans.sql import statement
from yieldloom.protocols import PROTOCOL_NAMES
from yieldloom.sources.blocks import BLOCKS_PER_BUCKET
from yieldloom.sources.schemas import HOURLY_BLOCKS, SILO_RAW, SNAPSHOT_TABLES
from yieldloom.sources.store import Store

NEXT_BUCKET_BLOCK = BLOCKS_PER_BUCKET

# Hour 1's block lookup failed, hour 2's block is too late, hour 3's is too early,
# and no block header covers hours 4 and 5.
EXPECTED_REPORT = [
    (at(0), 10, 10, "kept", 1, 1, 0.10, 0.10, 4),
    (at(1), None, 20, "filled", 0, 1, 0.20, 0.20, 4),
    (at(2), 31, 30, "corrected", 1, 0, None, None, 5),
    (at(3), 31, 40, "corrected", 1, 2, 0.40, 0.40, 4),
    (at(4), None, None, "unresolved", 0, 0, None, None, 0),
    (
        at(5),
        NEXT_BUCKET_BLOCK,
        NEXT_BUCKET_BLOCK,
        "kept",
        1,
        1,
        NEXT_BUCKET_BLOCK / 100,
        NEXT_BUCKET_BLOCK / 100,
        4,
    ),
]


def make_silo_row(silo_address, block):
    return dict.fromkeys(SILO_RAW.columns, block * 10**16) | {
        "silo_address": silo_address,
        "block": block,
    }


@pytest.fixture
def store(spark, tmp_path):
    hour_offset_by_block = {10: 0, 20: 1.1, 30: 2, 31: 2.5, 40: 3.9}
    seeded_store = make_store(
        spark,
        tmp_path,
        hourly_blocks=make_timeline_rows(10, None, 31, 31, None, NEXT_BUCKET_BLOCK),
        block_headers=[
            {"block": block, "ts": at(hours)}
            for block, hours in hour_offset_by_block.items()
        ]
        * 2,
        silo_raw=[
            *(make_silo_row("a", block) for block in (10, 20, 31, 40, 40)),
            make_silo_row("b", 40),
        ],
    )
    seeded_store.append(
        SILO_RAW,
        make_dataframe(spark, SILO_RAW, [make_silo_row("a", NEXT_BUCKET_BLOCK)]),
    )
    return seeded_store


def assert_repaired(store, report_df):
    assert_rows_equal(report_df, EXPECTED_REPORT)
    timeline_df = store.read(HOURLY_BLOCKS)
    assert_rows_equal(
        timeline_df,
        [
            row.values()
            for row in make_timeline_rows(10, 20, 30, 40, None, NEXT_BUCKET_BLOCK)
        ],
    )
    index_df = store.read(HOURLY_RATE_INDEX).select("hour", "markets")
    assert_rows_equal(index_df, [(at(0), 1), (at(1), 1), (at(3), 2), (at(5), 1)])
    backlog_candidates = {
        (protocol, block) for protocol in PROTOCOL_NAMES for block in (20, 30, 40)
    }
    assert_rows_equal(
        store.read(REPAIR_BACKLOG), backlog_candidates - {("silo", 20), ("silo", 40)}
    )


def test_repair_restates_only_affected_hours_and_is_idempotent(spark, store, tmp_path):
    update_rate_tables(store)
    get_missing_blocks_incrementally(store)
    for name in ("silo_raw", "all_markets", "rate_history"):
        corrupt_files(tmp_path, name, bucket=1)
    assert_repaired(store, repair_timeline(store))
    upserts_df = spark.read.parquet(f"{tmp_path}/output/hourly_rate_index/*-upsert-*")
    assert_rows_equal(upserts_df.select("hour"), [(at(1),), (at(2),), (at(3),)])

    table_names = ("hourly_blocks", "hourly_rate_index", "silo_raw")
    files_before = [written_files(tmp_path, name) for name in table_names]
    assert_repaired(store, repair_timeline(store))
    assert [written_files(tmp_path, name) for name in table_names] == files_before


@pytest.mark.parametrize(
    "step", [("upsert", "hourly_blocks"), ("delete", "hourly_rate_index")]
)
def test_repair_recovers_after_a_crash(store, monkeypatch, step):
    inject_store_failure(monkeypatch, *step)
    with pytest.raises(SimulatedCrash):
        repair_timeline(store)
    assert_repaired(store, repair_timeline(store))


def test_sample_repair_matches_reference_implementation(spark, data_dir, tmp_path):
    store = Store(spark, data_dir, str(tmp_path))
    expected_report, repaired_db = expected_timeline_repair(data_dir)
    assert {"kept", "corrected"} <= {action for _, _, _, action, *_ in expected_report}
    assert_rows_equal(repair_timeline(store), expected_report)
    for table in (HOURLY_RATE_INDEX, ALL_MARKETS):
        assert_matches_sql(store.read(table), repaired_db, statement(table.name))
    newly_missing_sql = f"""SELECT protocol, block FROM ({statement("missing_blocks")})
              ANTI JOIN missing_before USING (protocol, block)"""
    assert_matches_sql(store.read(REPAIR_BACKLOG), repaired_db, newly_missing_sql)
    assert not any((tmp_path / table.name).exists() for table in SNAPSHOT_TABLES)

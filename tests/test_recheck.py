"""Tests for rechecking stored snapshots against a node and correcting mismatches."""

import pytest

from tests.building import (
    SimulatedCrash,
    make_call_attempt,
    make_dataframe,
    make_store,
    inject_store_failure,
    make_timeline_rows,
    written_files,
)
from tests.comparing import assert_rows_equal
from tests.stepwise import expected_corrected_fields, expected_recheck_report
from yieldloom.jobs.rate_tables import ALL_MARKETS, update_rate_tables
from yieldloom.jobs.recheck import (
    REPLACED_TABLES,
    correction_log,
    recheck_snapshots,
    restore_snapshots,
)
from yieldloom.operators.rates import build_market_rates
from yieldloom.plans.inputs import load_recorded_node
from yieldloom.plans.quality import recheck_stored_snapshots, snapshot_corrections
from yieldloom.protocols import SILO
from yieldloom.quality.differences import compare_snapshots
from yieldloom.sources.blocks import BlockScope
from yieldloom.sources.node import LiveNode
from yieldloom.sources.schemas import FLUID_VAULT_RAW, SILO_RAW

CORRECT_VALUE = 10**38 - 1
CORRECT_VALUES = (CORRECT_VALUE,) * 4
# Block 2 has a failed read, block 3 was never stored, block 9 is off the timeline.
STORED_ROWS = [
    ("a", *CORRECT_VALUES, 1),
    *[("b", None, None, CORRECT_VALUE - 1, CORRECT_VALUE, 1)] * 3,
    ("unlisted", 1, 1, 1, 1, 1),
    *[("a", None, 1, 1, 1, 2)] * 2,
    ("a", 1, 1, 1, 1, 9),
]
CORRECTED_ROWS = [
    ("b", *CORRECT_VALUES, 1),
    *(row for row in STORED_ROWS if row[0] != "b"),
]


@pytest.fixture
def store(spark, tmp_path):
    market_defaults = {"protocol": "silo", "contract": "0xLens", "block_live": 0}
    call_log = [
        make_call_attempt(
            "silo",
            block,
            "0xLens",
            r.method,
            CORRECT_VALUE,
            [market, ""],
            ok=(market, block) != ("c", 2),
        )
        for r in SILO.reads
        for market in "abc"
        for block in (1, 2, 3, 9)
    ]
    return make_store(
        spark,
        tmp_path,
        markets=[market_defaults | {"market": market} for market in "abc"],
        hourly_blocks=make_timeline_rows(1, 1, 2, 3),
        silo_raw=[dict(zip(SILO_RAW.columns, row, strict=True)) for row in STORED_ROWS],
        call_results=call_log,
    )


def run_recheck(store, blocks=None):
    return recheck_snapshots(store, load_recorded_node(store), [SILO], blocks).drop(
        "table_name"
    )


def assert_corrected(store):
    assert_rows_equal(store.read(SILO_RAW), CORRECTED_ROWS)
    assert_rows_equal(
        store.read(REPLACED_TABLES[SILO_RAW]),
        [(*STORED_ROWS[1], 3, list(SILO_RAW.columns)[1:4], 1)],
    )


def test_incorrect_row_and_its_duplicates_are_replaced_once(store, tmp_path):
    update_rate_tables(store)
    unchanged_report_rows = [(2, 1, 0, 0, 1, 0), (9, 1, 0, 0, 1, 0)]
    assert_rows_equal(run_recheck(store), [(1, 3, 1, 1, 1, 2), *unchanged_report_rows])
    assert_corrected(store)
    update_rate_tables(store)
    assert_rows_equal(store.read(ALL_MARKETS), build_market_rates(store.read).collect())

    table_names = ("silo_raw", "silo_raw_replaced")
    files_before = [written_files(tmp_path, name) for name in table_names]
    assert_rows_equal(run_recheck(store), [(1, 3, 2, 0, 1, 0), *unchanged_report_rows])
    assert [written_files(tmp_path, name) for name in table_names] == files_before


def test_crash_after_quarantine_causes_no_data_loss_or_duplicates(store, monkeypatch):
    inject_store_failure(monkeypatch, "upsert", "silo_raw")
    with pytest.raises(SimulatedCrash):
        run_recheck(store)
    assert_rows_equal(store.read(SILO_RAW), STORED_ROWS)
    run_recheck(store)
    assert_corrected(store)


def test_recheck_processes_only_blocks_in_scope(spark, store):
    assert_rows_equal(
        run_recheck(store, BlockScope(spark.sql("SELECT 2L AS block"))),
        [(2, 1, 0, 0, 1, 0)],
    )
    assert_rows_equal(store.read(SILO_RAW), STORED_ROWS)


def test_recheck_against_a_faulty_node_is_logged_and_can_be_rolled_back(
    spark, store, tmp_path
):
    def get_borrow_rate_corrections():
        corrections_df = correction_log(store).filter("field = 'borrow_apy'")
        return corrections_df.select(
            "market", "block", "generation", "old_value", "new_value"
        )

    run_recheck(store)
    # Simulate a faulty node that returns 7 for every call.
    recheck_snapshots(
        store, LiveNode(lambda: lambda _, calls: ["7"] * len(calls)), [SILO]
    )
    valid_correction = ("b", 1, 1, None, str(CORRECT_VALUE))
    unverified_correction = ("a", 2, 1, None, "7")
    invalid_corrections = [
        ("a", 1, 1, str(CORRECT_VALUE), "7"),
        ("b", 1, 2, str(CORRECT_VALUE), "7"),
    ]
    assert_rows_equal(
        get_borrow_rate_corrections(),
        [valid_correction, unverified_correction, *invalid_corrections],
    )

    restore_snapshots(store, [SILO], BlockScope(spark.sql("SELECT 1L AS block")))
    assert_rows_equal(
        get_borrow_rate_corrections(), [valid_correction, unverified_correction]
    )
    restore_snapshots(store)
    assert_rows_equal(store.read(SILO_RAW), set(CORRECTED_ROWS))
    files_before = written_files(tmp_path, "silo_raw")
    restore_snapshots(store, [SILO])
    assert written_files(tmp_path, "silo_raw") == files_before


def test_comparison_is_null_safe_and_skips_conflicting_refetched_rows(spark):
    def make_vaults_df(*rows):
        records = [
            {"vault": vault, "borrow_rate": rate, "block": 1} for vault, rate in rows
        ]
        return make_dataframe(spark, FLUID_VAULT_RAW, records)

    stored_df = make_vaults_df(("same", None), ("twice", 1), ("rivals", 1), ("CASE", 1))
    refetched_df = make_vaults_df(
        ("same", None), *[("twice", 2)] * 2, ("rivals", 1), ("rivals", 2), ("case", 2)
    )
    comparison_df = compare_snapshots(FLUID_VAULT_RAW, stored_df, refetched_df)
    assert_rows_equal(
        comparison_df.select("vault", "changed"),
        [("same", []), ("twice", ["borrow_rate"])],
    )


def test_sample_matches_a_capture_into_empty_tables(spark, data_dir):
    expected = expected_recheck_report(data_dir)
    assert any(corrected for *_, corrected, _, _ in expected)
    assert_rows_equal(recheck_stored_snapshots(spark, data_dir), expected)


def test_sample_correction_log_includes_every_changed_field(spark, data_dir):
    assert_rows_equal(
        snapshot_corrections(spark, data_dir), expected_corrected_fields(data_dir)
    )

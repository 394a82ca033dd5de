"""Tests for concurrent captures of different protocols that share an output directory."""

from threading import Barrier

import pytest

from tests.building import (
    make_call_attempt,
    make_store,
    make_timeline_rows,
    written_files,
)
from tests.comparing import assert_rows_equal
from yieldloom.jobs.capture import (
    get_blocking_reads,
    capture,
    capture_concurrently,
    get_withheld_blocks,
)
from yieldloom.plans.inputs import load_recorded_node
from yieldloom.plans.sql import statement
from yieldloom.protocols import AAVE, FLUID, SILO
from yieldloom.sources.schemas import SILO_RAW
from yieldloom.sources.store import Store


def test_concurrent_writes_preserve_records_of_other_jobs(
    spark, data_dir, database, tmp_path, monkeypatch
):
    barrier = Barrier(2, timeout=120)
    original_replace = Store.replace

    def synchronized_replace(store, table, df):
        barrier.wait()
        return original_replace(store, table, df)

    store = Store(spark, data_dir, str(tmp_path / "output"))
    with monkeypatch.context() as patch:
        patch.setattr(Store, "replace", synchronized_replace)
        capture_concurrently(store, load_recorded_node(store), [AAVE, SILO])
    expected = database.sql(f"""
        SELECT protocol, block, verdict FROM ({statement("complete_blocks")})
        WHERE verdict != 'complete' AND protocol IN ('aave', 'silo')""").fetchall()
    assert_rows_equal(
        get_withheld_blocks(store).select("protocol", "block", "verdict"), expected
    )

    def get_silo_files():
        return {path for path in written_files(tmp_path, "") if "/silo_" in str(path)}

    files_before = get_silo_files()
    capture(store, load_recorded_node(store), [AAVE])
    assert get_silo_files() == files_before
    assert_rows_equal(
        get_withheld_blocks(store).select("protocol", "block", "verdict"), expected
    )


def test_failed_job_does_not_stop_other_jobs(spark, tmp_path):
    markets = [
        {"market": "a", "protocol": "silo", "contract": "0xLens", "block_live": 0},
        {
            "market": "s",
            "protocol": "fluid",
            "contract": "0xT",
            "vault_contract": "0xR",
        },
    ]
    call_log = [
        make_call_attempt("silo", 1, "0xLens", read.method, 7, ["a", ""])
        for read in SILO.reads
    ]
    store = make_store(
        spark,
        tmp_path,
        markets=markets,
        hourly_blocks=make_timeline_rows(1, 2),
        call_results=call_log,
    )

    class FluidFailingNode:
        def fetch(self, reads, scope=None):
            if reads.first().protocol == "fluid":
                raise ConnectionError
            return load_recorded_node(store).fetch(reads, scope)

    with pytest.raises(ExceptionGroup) as exc_info:
        capture_concurrently(store, FluidFailingNode(), [FLUID, SILO])
    assert [error.__notes__ for error in exc_info.value.exceptions] == [
        ["while capturing fluid"]
    ]
    assert_rows_equal(store.read(SILO_RAW), [("a", 7, 7, 7, 7, 1)])
    blocking_reads_df = get_blocking_reads(store).select(
        "protocol", "block", "method", "reason"
    )
    assert_rows_equal(
        blocking_reads_df, [("silo", 2, read.method, "absent") for read in SILO.reads]
    )

"""Tests that SQL views reflect subsequent writes without being registered again."""

import subprocess
import sys
from pathlib import Path

import pytest

from tests.building import (
    at,
    make_dataframe,
    make_timeline_row,
    make_store,
    corrupt_files,
    make_timeline_rows,
)
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.stepwise import view_totals_by_stage
from yieldloom.jobs.maintenance import compact
from yieldloom.jobs.publishing import register_views
from yieldloom.plans.rates import views_stay_current
from yieldloom.plans.sql import statement
from yieldloom.sources import store as storage
from yieldloom.sources.blocks import BLOCKS_PER_BUCKET
from yieldloom.sources.schemas import HOURLY_BLOCKS, SILO_RAW
from yieldloom.sources.store import Store
from yieldloom.sources.views import expose_tables

DISTANT_BUCKET_BLOCK = 3 * BLOCKS_PER_BUCKET


def silos(spark, *rows):
    columns = ("silo_address", "block", "borrow_apy")
    return make_dataframe(spark, SILO_RAW, [dict(zip(columns, row)) for row in rows])


def test_views_match_stepwise_rebuild_at_each_stage(spark, data_dir):
    assert_rows_equal(
        views_stay_current(spark, data_dir), view_totals_by_stage(data_dir)
    )


def test_view_matches_store_after_each_write_operation(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "FOLD_AFTER_UPSERTS", 3)
    input_rows = [{"silo_address": "a", "block": 1}] * 2
    expose_tables(make_store(spark, tmp_path, silo_raw=input_rows), [SILO_RAW])
    # Write from a separate session so the writer and the views share only the data directories.
    writer_session = spark.newSession()
    store = Store(writer_session, str(tmp_path / "input"), str(tmp_path / "output"))
    for write in [
        lambda: store.append(
            SILO_RAW,
            silos(
                writer_session,
                ("b", 1),
                ("b", DISTANT_BUCKET_BLOCK),
                ("c", DISTANT_BUCKET_BLOCK),
            ),
        ),
        lambda: store.upsert(SILO_RAW, silos(writer_session, ("a", 1, 5))),
        lambda: store.delete(
            SILO_RAW, silos(writer_session, ("b", DISTANT_BUCKET_BLOCK))
        ),
        lambda: compact(store, SILO_RAW),
        lambda: [
            store.upsert(SILO_RAW, silos(writer_session, ("b", 1, apy)))
            for apy in (6, 7, 8)
        ],
    ]:
        write()
        assert_rows_equal(spark.table("silo_raw"), store.read(SILO_RAW).collect())
    assert list(tmp_path.glob("output/silo_raw/*-fold-*"))
    current_df = spark.sql("SELECT silo_address, block, borrow_apy FROM silo_raw")
    assert_rows_equal(
        current_df, [("a", 1, 5), ("b", 1, 8), ("c", DISTANT_BUCKET_BLOCK, None)]
    )


def test_views_include_tables_first_written_after_registration(spark, tmp_path):
    store = make_store(spark, tmp_path)
    register_views(store)
    before_write_df = spark.table("silo_rates")
    store.append(SILO_RAW, silos(spark, ("a", 1), ("a", 2)))
    store.append(
        HOURLY_BLOCKS, make_dataframe(spark, HOURLY_BLOCKS, make_timeline_rows(1))
    )
    assert_rows_equal(
        spark.sql("SELECT block_number, hour FROM all_markets"), [(1, at(0)), (2, None)]
    )
    store.upsert(
        HOURLY_BLOCKS,
        make_dataframe(spark, HOURLY_BLOCKS, [make_timeline_row(at(0), 2)]),
    )
    assert_rows_equal(
        spark.sql("SELECT block_number, hour FROM silo_rates"), [(1, None), (2, at(0))]
    )
    assert before_write_df.count() == 0


def test_views_reflect_data_captured_by_another_application(spark, tmp_path):
    market = {"market": "s", "protocol": "silo", "contract": "0xLens", "block_live": 0}
    register_views(
        make_store(
            spark, tmp_path, markets=[market], hourly_blocks=make_timeline_rows(1, 2)
        )
    )
    assert spark.table("all_markets").isEmpty()
    command = [sys.executable, "-m", "yieldloom", "capture", "--master", "local[2]"]
    command += ["--data", tmp_path / "input", "--output", tmp_path / "output"]
    command += ["--client", "tests.test_cli:constant_client", "--protocols", "silo"]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=600)
    result = spark.sql("SELECT hour, total_supply_f FROM all_markets")
    assert_rows_equal(result, [(at(0), 1.0), (at(1), 1.0)])


def test_uncommitted_write_is_hidden_and_missing_receipt_is_recovered(
    spark, tmp_path, monkeypatch
):
    store = make_store(spark, tmp_path)
    expose_tables(store, [SILO_RAW])
    uncommitted_path = (
        tmp_path / "output/silo_raw/00000001-append-killed/block_bucket=0"
    )
    silos(spark, ("ghost", 1)).write.parquet(str(uncommitted_path))
    with monkeypatch.context() as patch:
        patch.setattr(Store, "issue_receipts", lambda *_: None)
        store.append(SILO_RAW, silos(spark, ("a", 1)))
    store.append(SILO_RAW, silos(spark))
    assert_rows_equal(spark.sql("SELECT silo_address FROM silo_raw"), [("a",)])


def test_view_pushes_down_filters_and_skips_replaced_files(spark, tmp_path):
    store = make_store(spark, tmp_path)
    store.append(SILO_RAW, silos(spark, ("a", 1)))
    store.replace(SILO_RAW, silos(spark, ("a", DISTANT_BUCKET_BLOCK)))
    corrupt_files(tmp_path, "silo_raw", bucket=0)
    expose_tables(store, [SILO_RAW])
    df = spark.sql("SELECT block FROM silo_raw WHERE block > 0")
    assert_rows_equal(df, [(DISTANT_BUCKET_BLOCK,)])
    assert "GreaterThan(block,0)" in get_physical_plan(
        df
    ) and "deposit_apy" not in get_physical_plan(df)


@pytest.fixture
def database_session(spark, tmp_path):
    session = spark.newSession()
    session.sql(f"CREATE DATABASE published LOCATION '{tmp_path}/database'")
    session.catalog.setCurrentDatabase("published")
    yield session
    spark.sql("DROP DATABASE published CASCADE")


def test_permanent_views_are_visible_to_other_sessions(
    spark, database_session, tmp_path
):
    store = make_store(database_session, tmp_path)
    register_views(store, permanent=True)
    store.append(SILO_RAW, silos(database_session, ("a", 1)))
    assert spark.newSession().table("published.silo_rates").count() == 1

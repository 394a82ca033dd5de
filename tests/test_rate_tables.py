"""Tests that incremental updates of the published rate tables match a full rebuild."""

import pytest

from tests.building import (
    SimulatedCrash,
    at,
    make_dataframe,
    make_timeline_row,
    make_store,
    corrupt_files,
    inject_store_failure,
    written_files,
)
from tests.comparing import assert_rows_equal
from yieldloom.analytics.indexes import hourly_rate_index
from yieldloom.jobs.maintenance import compact
from yieldloom.jobs.rate_tables import (
    ALL_MARKETS,
    HOURLY_RATE_INDEX,
    RATE_HISTORY,
    read_published_history,
    update_rate_tables,
)
from yieldloom.operators.history import market_history
from yieldloom.operators.rates import build_market_rates
from yieldloom.plans import inputs
from yieldloom.sources.blocks import BLOCKS_PER_BUCKET
from yieldloom.sources.schemas import HOURLY_BLOCKS, MARKETS, SILO_RAW


def make_silo_row(silo_address, block):
    return dict.fromkeys(SILO_RAW.columns, block * 10**9) | {
        "silo_address": silo_address,
        "block": block,
    }


@pytest.fixture
def store(spark, tmp_path):
    published_store = make_store(
        spark,
        tmp_path,
        hourly_blocks=[make_timeline_row(at(0), 1), make_timeline_row(at(1), 2)],
        silo_raw=[make_silo_row("a", 1), make_silo_row("a", 2), make_silo_row("a", 3)],
    )
    update_rate_tables(published_store)
    return published_store


def assert_up_to_date(store):
    expected_index_df = hourly_rate_index(market_history(store.read))
    assert_rows_equal(store.read(HOURLY_RATE_INDEX), expected_index_df.collect())
    assert_rows_equal(store.read(ALL_MARKETS), build_market_rates(store.read).collect())
    assert_rows_equal(store.read(RATE_HISTORY), market_history(store.read).collect())


def test_only_blocks_with_new_snapshots_or_hours_are_rewritten(
    spark, store, tmp_path, monkeypatch
):
    store.append(SILO_RAW, make_dataframe(spark, SILO_RAW, [make_silo_row("b", 2)]))
    store.append(
        HOURLY_BLOCKS,
        make_dataframe(spark, HOURLY_BLOCKS, [make_timeline_row(at(2), 3)]),
    )
    inject_store_failure(monkeypatch, "upsert", ALL_MARKETS.name)
    with pytest.raises(SimulatedCrash):
        update_rate_tables(store)
    update_rate_tables(store)

    assert_up_to_date(store)
    (upsert_dir,) = tmp_path.glob("output/all_markets/*-upsert-*")
    assert_rows_equal(
        spark.read.parquet(str(upsert_dir)).select("block_number"), [(2,), (2,), (3,)]
    )

    files_before = written_files(tmp_path, "")
    update_rate_tables(store)
    assert written_files(tmp_path, "") == files_before


def test_many_off_timeline_blocks_do_not_rewrite_unaffected_hours(
    spark, store, tmp_path
):
    off_timeline_rows = [make_silo_row("a", block) for block in (0, *range(10, 6_010))]
    store.append(
        SILO_RAW,
        make_dataframe(spark, SILO_RAW, [*off_timeline_rows, make_silo_row("b", 2)]),
    )
    update_rate_tables(store)
    (upsert_dir,) = tmp_path.glob("output/hourly_rate_index/*-upsert-*")
    assert_rows_equal(
        spark.read.parquet(str(upsert_dir)).select("hour", "markets"), [(at(1), 2)]
    )


def test_new_block_neither_reads_nor_rewrites_other_buckets(spark, tmp_path):
    timeline_rows = [
        make_timeline_row(at(0), 1),
        make_timeline_row(at(1), BLOCKS_PER_BUCKET),
    ]
    store = make_store(spark, tmp_path, hourly_blocks=timeline_rows)
    store.append(SILO_RAW, make_dataframe(spark, SILO_RAW, [make_silo_row("a", 1)]))
    update_rate_tables(store)
    for table in (SILO_RAW, ALL_MARKETS, RATE_HISTORY):
        corrupt_files(tmp_path, table.name, bucket=0)
    partitions_before = set(tmp_path.glob("output/*/*/block_bucket=0"))

    store.append(
        SILO_RAW,
        make_dataframe(spark, SILO_RAW, [make_silo_row("a", BLOCKS_PER_BUCKET)]),
    )
    update_rate_tables(store)
    assert_rows_equal(
        store.read(HOURLY_RATE_INDEX).select("hour"), [(at(0),), (at(1),)]
    )
    assert set(tmp_path.glob("output/*/*/block_bucket=0")) == partitions_before


def test_analyses_read_the_published_history_only_while_it_is_current(
    spark, store, tmp_path
):
    def load_history():
        return inputs.load_market_history(
            spark, str(tmp_path / "input"), str(tmp_path / "output")
        )

    assert {RATE_HISTORY.name in file for file in load_history().inputFiles()} == {True}
    store.append(SILO_RAW, make_dataframe(spark, SILO_RAW, [make_silo_row("b", 2)]))
    assert load_history().count() == 3


@pytest.mark.parametrize(
    ("table", "row"),
    [
        (MARKETS, {"market": "a", "protocol": "silo", "market_name": "Named at last"}),
        (HOURLY_BLOCKS, make_timeline_row(at(1), 99)),
    ],
)
def test_market_or_timeline_update_propagates_to_published_rows(
    spark, store, tmp_path, table, row
):
    store.upsert(table, make_dataframe(spark, table, [row]))
    update_rate_tables(store)
    assert_up_to_date(store)
    assert len(list(tmp_path.glob("output/all_markets/*-full-*"))) == 1


def test_delisted_market_is_deleted_from_all_rate_tables(spark, tmp_path):
    market_rows = [{"market": "0xM", "protocol": "compound"}]
    store = make_store(
        spark,
        tmp_path,
        markets=market_rows,
        hourly_blocks=[make_timeline_row(at(0), 1)],
        compound_raw=[{"market": "0xM", "block_number": 1}],
    )
    update_rate_tables(store)
    store.delete(MARKETS, make_dataframe(spark, MARKETS, market_rows))
    update_rate_tables(store)
    assert all(
        store.read(t).isEmpty() for t in (ALL_MARKETS, RATE_HISTORY, HOURLY_RATE_INDEX)
    )


def get_restated_blocks(spark, tmp_path):
    assert len(list(tmp_path.glob("output/all_markets/*-full-*"))) == 1
    upsert_dirs = map(str, tmp_path.glob("output/all_markets/*-upsert-*"))
    return {
        row.block_number
        for path in upsert_dirs
        for row in spark.read.parquet(path).collect()
    }


def test_compaction_restates_only_deduplicated_or_unprocessed_blocks(spark, tmp_path):
    store = make_store(
        spark,
        tmp_path,
        hourly_blocks=[make_timeline_row(at(n), n + 1) for n in range(3)],
        silo_raw=[make_silo_row("a", 1), make_silo_row("a", 2), make_silo_row("a", 2)],
    )
    update_rate_tables(store)
    store.append(SILO_RAW, make_dataframe(spark, SILO_RAW, [make_silo_row("a", 3)]))
    compact(store, SILO_RAW)
    update_rate_tables(store)
    assert get_restated_blocks(spark, tmp_path) == {2, 3}
    assert_up_to_date(store)

    files_before = written_files(tmp_path, ALL_MARKETS.name)
    compact(store, SILO_RAW)
    update_rate_tables(store)
    assert written_files(tmp_path, ALL_MARKETS.name) == files_before
    assert read_published_history(store) is not None


def test_overwritten_table_is_diffed_by_block_even_after_a_crash(
    spark, tmp_path, monkeypatch
):
    old_row, new_row = (
        make_silo_row("a", 2) | {column: None}
        for column in ("deposit_apy", "borrow_apy")
    )
    store = make_store(
        spark,
        tmp_path,
        hourly_blocks=[make_timeline_row(at(n), n + 1) for n in range(3)],
        silo_raw=[make_silo_row("a", 1), old_row, old_row, make_silo_row("a", 3)],
    )
    update_rate_tables(store)
    store.replace(
        SILO_RAW,
        make_dataframe(spark, SILO_RAW, [make_silo_row("a", 1), new_row, new_row]),
    )
    inject_store_failure(monkeypatch, "upsert", HOURLY_RATE_INDEX.name)
    with pytest.raises(SimulatedCrash):
        update_rate_tables(store)
    update_rate_tables(store)
    assert get_restated_blocks(spark, tmp_path) == {2, 3}
    assert_up_to_date(store)

"""Tests for colocated copies of the Fluid tables, bucketed by block."""

import pytest

from tests.building import (
    USDC,
    SimulatedCrash,
    make_dataframe,
    make_store,
    corrupt_files,
    inject_store_failure,
    written_files,
)
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.stepwise import query_after_capture
from yieldloom.analytics.liquidity import stablecoin_sides, token_liquidity
from yieldloom.plans.rates import incremental_token_liquidity
from yieldloom.protocols import FLUID
from yieldloom.sources import colocated
from yieldloom.sources.colocated import colocate, read_colocated, update_colocated
from yieldloom.sources.schemas import FLUID_VAULT_RAW

MAX_DECIMAL_38 = 10**38 - 1
TOKENS = [
    {"underlying": USDC, "symbol": "fUSDC", "total_assets": 300, "block": 1},
    {"underlying": USDC.lower(), "total_assets": 100, "block": 1},
    {"underlying": USDC, "symbol": "fUSDC", "total_assets": 50, "block": 2},
    {"underlying": "0xempty", "total_assets": 0, "block": 2},
]
VAULTS = [
    dict(
        zip(
            ("vault", "debt_token", "total_borrowed", "borrow_rate", "block"),
            row,
            strict=True,
        )
    )
    for row in [
        ("a", USDC, 600, 400, 1),
        ("b", USDC.upper(), 200, None, 1),
        ("c", None, 5, 5, 1),
        ("d", "0xHuge", MAX_DECIMAL_38, MAX_DECIMAL_38, 3),
        ("e", "0xHuge", MAX_DECIMAL_38, 0, 3),
    ]
]


def colocated_store(spark, tmp_path):
    store = make_store(
        spark, tmp_path, fluid_ftoken_raw=TOKENS * 2, fluid_vault_raw=VAULTS * 2
    )
    colocate(store, FLUID.tables, buckets=3)
    return store


def test_copies_match_deduplicated_source_and_produce_token_liquidity(spark, tmp_path):
    store = colocated_store(spark, tmp_path)
    colocated_dfs = [read_colocated(store, table) for table in FLUID.tables]
    for table, colocated_df in zip(FLUID.tables, colocated_dfs, strict=True):
        assert_rows_equal(colocated_df, store.read(table).distinct().collect())
    assert_rows_equal(
        token_liquidity(*colocated_dfs),
        [
            (1, USDC.lower(), 2, 2, 400.0, 800.0, 0.03, 2.0),
            (2, USDC.lower(), 1, 0, 50.0, 0.0, 0.0, 0.0),
            (2, "0xempty", 1, 0, 0.0, 0.0, 0.0, None),
            (3, "0xhuge", 0, 2, None, 2e38, 5e33, None),
        ],
    )


def test_new_application_aggregates_and_joins_copies_without_shuffle(
    spark, tmp_path, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = colocated_store(spark, tmp_path)
    for table_dir in tmp_path.glob("output/colocated/*"):
        spark.sql(f"DROP TABLE {table_dir.name}")
    colocated_dfs = [read_colocated(store, table) for table in FLUID.tables]
    for result in (
        token_liquidity(*colocated_dfs),
        stablecoin_sides(*colocated_dfs, {"USDC": USDC}),
    ):
        assert result.collect()
        assert "Exchange" not in get_physical_plan(
            result
        ) and "Bucketed: false" not in get_physical_plan(result)


def test_rebuild_replaces_copy_without_breaking_existing_readers(spark, tmp_path):
    store = colocated_store(spark, tmp_path)
    before_df = read_colocated(store, FLUID_VAULT_RAW)
    store.append(
        FLUID_VAULT_RAW,
        make_dataframe(spark, FLUID_VAULT_RAW, [{"vault": "f", "block": 4}]),
    )
    colocate(store, FLUID.tables)
    assert (before_df.count(), read_colocated(store, FLUID_VAULT_RAW).count()) == (5, 6)


def assert_copy_up_to_date(store):
    update_colocated(store, [FLUID_VAULT_RAW])
    colocated_df = read_colocated(store, FLUID_VAULT_RAW)
    assert_rows_equal(colocated_df, store.read(FLUID_VAULT_RAW).distinct().collect())
    return {file.split("/")[-2] for file in colocated_df.inputFiles()}


def test_appends_are_added_then_compacted_and_upsert_triggers_rewrite(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(colocated, "MERGE_AFTER_ADDITIONS", 3)
    store = make_store(spark, tmp_path, fluid_vault_raw=VAULTS[:1])
    base_dirs = assert_copy_up_to_date(store)
    for rows, expected_dir_count in [
        (VAULTS[:2] * 2, 2),
        (VAULTS[1:3], 3),
        (VAULTS, 2),
    ]:
        store.append(FLUID_VAULT_RAW, make_dataframe(spark, FLUID_VAULT_RAW, rows))
        current_dirs = assert_copy_up_to_date(store)
        assert base_dirs < current_dirs and len(current_dirs) == expected_dir_count

    files_before = written_files(tmp_path, "colocated")
    update_colocated(store, [FLUID_VAULT_RAW])
    assert written_files(tmp_path, "colocated") == files_before
    store.upsert(
        FLUID_VAULT_RAW,
        make_dataframe(spark, FLUID_VAULT_RAW, [VAULTS[0] | {"borrow_rate": 1}]),
    )
    assert base_dirs.isdisjoint(assert_copy_up_to_date(store))


def test_retried_update_does_not_duplicate_rows_or_rescan_old_snapshots(
    spark, tmp_path, monkeypatch
):
    store = make_store(spark, tmp_path)
    store.append(FLUID_VAULT_RAW, make_dataframe(spark, FLUID_VAULT_RAW, VAULTS[:2]))
    update_colocated(store, [FLUID_VAULT_RAW])
    before_df = read_colocated(store, FLUID_VAULT_RAW)
    corrupt_files(tmp_path, "fluid_vault_raw", bucket=0)
    store.append(FLUID_VAULT_RAW, make_dataframe(spark, FLUID_VAULT_RAW, VAULTS))
    inject_store_failure(monkeypatch, "replace", "fluid_vault_raw_seen_by_colocation")
    with pytest.raises(SimulatedCrash):
        update_colocated(store, [FLUID_VAULT_RAW])
    update_colocated(store, [FLUID_VAULT_RAW])
    assert (before_df.count(), read_colocated(store, FLUID_VAULT_RAW).count()) == (2, 5)


def test_incrementally_updated_copies_match_full_rebuild_without_shuffle(
    spark, data_dir
):
    result = incremental_token_liquidity(spark, data_dir)
    assert_rows_equal(result, query_after_capture("fluid_token_liquidity", data_dir))
    assert len({file.split("/")[-2] for file in result.inputFiles()}) == 4
    assert "Exchange" not in get_physical_plan(result)

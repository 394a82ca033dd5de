"""Tests for the versioned market parameter history (SCD Type 2)."""

import random
from itertools import groupby

import pytest

from tests.building import (
    SimulatedCrash,
    at,
    make_dataframe,
    make_store,
    corrupt_files,
    inject_store_failure,
    make_timeline_rows,
)
from tests.comparing import assert_rows_equal
from tests.stepwise import query_after_capture
from yieldloom.jobs.maintenance import compact
from yieldloom.jobs.parameters import update_parameter_history
from yieldloom.operators.versions import PARAMETER_HISTORY, build_parameter_history
from yieldloom.plans.markets import (
    hourly_market_parameters,
    incremental_parameter_history,
    market_parameter_history,
)
from yieldloom.sources.blocks import BLOCKS_PER_BUCKET, BLOCKS_PER_RANGE
from yieldloom.sources.schemas import DOLOMITE_RAW

HIGH, NEXT = 10**38 - 2, 10**38 - 1
DISTANT_BUCKET_BLOCK = 2 * BLOCKS_PER_BUCKET


def make_earnings_rate_rows(rates_by_block, market=7):
    return [
        {"asset_index": market, "block": b, "get_earnings_rate": rates_by_block[b]}
        for b in rates_by_block
    ]


def make_earnings_rate_df(store, rates_by_block):
    return make_dataframe(
        store.spark, DOLOMITE_RAW, make_earnings_rate_rows(rates_by_block)
    )


def run_history_update(store):
    return update_parameter_history(store).select(
        "from_block", "to_block", "value", "snapshots"
    )


def test_versions_span_block_ranges_and_reverted_value_starts_new_version(
    spark, tmp_path
):
    step = BLOCKS_PER_RANGE
    kinks = {
        1: HIGH,
        2: None,
        step: HIGH,
        5 * step: HIGH,
        6 * step: NEXT,
        6 * step + 1: HIGH,
    }
    rows = [
        {"market": "0xA", "block_number": b, "borrow_kink": v} for b, v in kinks.items()
    ]
    rows += [rows[0], {"market": "0xa", "block_number": 3, "base_index_scale": 0}]
    store = make_store(spark, tmp_path, compound_raw=reversed(rows))
    market_parameter_history(spark, str(tmp_path / "input"), str(tmp_path / "output"))
    assert_rows_equal(
        store.read(PARAMETER_HISTORY).drop("protocol"),
        [
            ("0xA", "borrow_kink", 1, 6 * step, HIGH, None, 3),
            ("0xA", "borrow_kink", 6 * step, 6 * step + 1, NEXT, HIGH, 1),
            ("0xA", "borrow_kink", 6 * step + 1, None, HIGH, NEXT, 1),
            ("0xa", "base_index_scale", 3, None, 0, None, 1),
        ],
    )


@pytest.mark.parametrize("stretch_blocks", [1, 7, 10**6])
def test_history_is_independent_of_block_range_size(
    spark, tmp_path, many_tasks, stretch_blocks
):
    rng = random.Random(1)
    blocks = sorted(rng.sample(range(-100, 400), 300))
    series = [
        (block, rng.choices([1, 2, 3, None], [8, 1, 1, 2])[0]) for block in blocks
    ]
    non_null_readings = (reading for reading in series if reading[1])
    runs = [
        (value, [b for b, _ in run])
        for value, run in groupby(non_null_readings, lambda reading: reading[1])
    ]
    prev_runs = [(None, []), *runs]
    next_runs = [*runs[1:], (None, [None])]

    rows = [
        {"asset_index": 7, "block": b, "get_earnings_rate": value}
        for b, value in series
    ]
    store = make_store(spark, tmp_path, dolomite_raw=rng.sample(rows * 2, 600))
    assert_rows_equal(
        build_parameter_history(store.read, stretch_blocks),
        [
            (
                "dolomite",
                "7",
                "get_earnings_rate",
                run_blocks[0],
                next_blocks[0],
                value,
                prev_value,
                len(run_blocks),
            )
            for (value, run_blocks), (prev_value, _), (_, next_blocks) in zip(
                runs, prev_runs, next_runs
            )
        ],
    )


def test_late_row_splits_version_and_corrections_merge_and_remove_versions(
    spark, tmp_path
):
    store = make_store(
        spark, tmp_path, dolomite_raw=make_earnings_rate_rows({1: 5, 9: 5})
    )
    assert_rows_equal(run_history_update(store), [(1, None, 5, 2)])
    store.append(
        DOLOMITE_RAW,
        make_earnings_rate_df(store, {1: 5, 4: 6, DISTANT_BUCKET_BLOCK: 8}),
    )
    assert_rows_equal(
        run_history_update(store),
        [
            (1, 4, 5, 1),
            (4, 9, 6, 1),
            (9, DISTANT_BUCKET_BLOCK, 5, 1),
            (DISTANT_BUCKET_BLOCK, None, 8, 1),
        ],
    )
    store.upsert(DOLOMITE_RAW, make_earnings_rate_df(store, {4: 5}))
    store.delete(DOLOMITE_RAW, make_earnings_rate_df(store, {DISTANT_BUCKET_BLOCK: 8}))
    assert_rows_equal(run_history_update(store), [(1, None, 5, 3)])
    store.append(DOLOMITE_RAW, make_earnings_rate_df(store, {-1: 5}))
    compact(store, DOLOMITE_RAW)
    assert_rows_equal(run_history_update(store), [(-1, None, 5, 4)])


def test_update_skips_unchanged_ranges_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    store = make_store(spark, tmp_path)
    store.append(DOLOMITE_RAW, make_earnings_rate_df(store, {1: 5}))
    run_history_update(store)
    corrupt_files(tmp_path, "dolomite_raw", bucket=0)
    store.append(
        DOLOMITE_RAW,
        make_earnings_rate_df(
            store, {DISTANT_BUCKET_BLOCK: 5, DISTANT_BUCKET_BLOCK + 1: 6}
        ),
    )
    inject_store_failure(monkeypatch, "replace", "dolomite_raw_seen_by_parameters")
    with pytest.raises(SimulatedCrash):
        run_history_update(store)
    assert_rows_equal(
        run_history_update(store),
        [(1, DISTANT_BUCKET_BLOCK + 1, 5, 2), (DISTANT_BUCKET_BLOCK + 1, None, 6, 1)],
    )


def test_incremental_update_after_capture_matches_full_rebuild(spark, data_dir):
    expected = query_after_capture("market_parameter_history", data_dir)
    assert_rows_equal(incremental_parameter_history(spark, data_dir), expected)


def test_hourly_parameters_use_version_effective_at_block(spark, tmp_path, many_tasks):
    # Value 6 is only effective between two hourly blocks, and market 8 starts after the last one.
    rows = make_earnings_rate_rows(
        {10: 5, 12: 6, 14: 7, 20: None, 30: HIGH}
    ) + make_earnings_rate_rows({99: 1}, market=8)
    timeline_rows = make_timeline_rows(9, 10, None, 20, 20, 40, 30)
    make_store(spark, tmp_path, dolomite_raw=rows * 2, hourly_blocks=timeline_rows)
    hourly_df = hourly_market_parameters(spark, str(tmp_path / "input"))
    assert_rows_equal(
        hourly_df.select("hour", "value", "from_block"),
        [
            (at(1), 5, 10),
            (at(3), 7, 14),
            (at(4), 7, 14),
            (at(5), HIGH, 30),
            (at(6), HIGH, 30),
        ],
    )

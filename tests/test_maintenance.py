"""Tests for validating and compacting the snapshot tables."""

import json
from tests.building import (
    make_dataframe,
    make_store,
    get_scanned_buckets,
    make_timeline_rows,
)
from tests.comparing import assert_rows_equal, get_physical_plan
from yieldloom.jobs.maintenance import append_new_snapshots, compact, validate_snapshots
from yieldloom.quality.snapshots import find_accrual_index_regressions
from yieldloom.sources.blocks import BLOCKS_PER_BUCKET, BlockScope
from yieldloom.sources.schemas import AAVE_RAW, DOLOMITE_RAW, SILO_RAW

MAX_DECIMAL_38 = 10**38 - 1
VALID_ROW = dict.fromkeys(SILO_RAW.columns, MAX_DECIMAL_38) | {
    "silo_address": "a",
    "block": 1,
}


def test_invalid_rows_are_counted_per_rule_and_quarantined(spark, tmp_path):
    invalid_row = VALID_ROW | {"silo_address": "A", "block": 2, "borrow_apy": None}
    store = make_store(
        spark,
        tmp_path,
        hourly_blocks=make_timeline_rows(1, 1, None),
        markets=[{"market": "a", "protocol": "silo"}] * 2
        + [{"market": "A", "protocol": "aave"}],
        silo_raw=[VALID_ROW, invalid_row, invalid_row, invalid_row],
    )
    assert_rows_equal(
        validate_snapshots(store).filter("table_name = 'silo_raw'").drop("table_name"),
        [
            ("null_value", 4, 3),
            ("repeat", 4, 2),
            ("off_timeline", 4, 3),
            ("unknown_market", 4, 3),
        ],
    )
    (quarantined,) = store.read_undeclared("quarantine").collect()
    assert (
        json.loads(quarantined.row),
        quarantined.copies,
        len(quarantined.rules),
    ) == (invalid_row, 3, 4)


def test_append_to_compacted_table_skips_existing_snapshots(spark, tmp_path):
    later_row = VALID_ROW | {"block": BLOCKS_PER_BUCKET}
    new_row = VALID_ROW | {"silo_address": "b"}
    store = make_store(spark, tmp_path, silo_raw=[VALID_ROW, VALID_ROW, later_row])
    compact(store, SILO_RAW)
    append_new_snapshots(
        store,
        SILO_RAW,
        make_dataframe(spark, SILO_RAW, [VALID_ROW, later_row, new_row, new_row]),
    )

    assert_rows_equal(
        store.read(SILO_RAW), [row.values() for row in (VALID_ROW, later_row, new_row)]
    )
    buckets = {path.name for path in tmp_path.glob("output/silo_raw/*/block_bucket=*")}
    assert buckets == {"block_bucket=0", "block_bucket=1"}

    scoped_df = store.read(
        SILO_RAW, BlockScope(make_dataframe(spark, SILO_RAW, [later_row]))
    )
    assert_rows_equal(scoped_df, [later_row.values()])
    assert get_scanned_buckets(scoped_df, "silo_raw") == {"block_bucket=1"}


def test_index_running_max_spans_block_ranges_at_full_precision(spark):
    step = BLOCKS_PER_BUCKET // 2
    values = [
        5,
        MAX_DECIMAL_38,
        MAX_DECIMAL_38,
        None,
        None,
        None,
        MAX_DECIMAL_38 - 1,
        MAX_DECIMAL_38,
        0,
    ]
    rows = [
        {"name": "r", "block": i * step, "liquidity_index": value}
        for i, value in enumerate(values)
    ]
    regressions_df = find_accrual_index_regressions(
        make_dataframe(spark, AAVE_RAW, rows * 2),
        make_dataframe(spark, DOLOMITE_RAW, []),
    )
    assert_rows_equal(
        regressions_df.select("block", "index_value", "earlier_peak", "peak_block"),
        [
            (6 * step, MAX_DECIMAL_38 - 1, MAX_DECIMAL_38, step),
            (8 * step, 0, MAX_DECIMAL_38, step),
        ],
    )


def test_compaction_uses_a_single_shuffle(spark, tmp_path, writes, monkeypatch):
    monkeypatch.setattr(
        "yieldloom.jobs.maintenance.tasks_for", lambda _df: 3, raising=False
    )
    rows = [
        VALID_ROW | {"silo_address": name, "block": block}
        for name in "abc"
        for block in range(9)
    ]
    store = make_store(spark, tmp_path, silo_raw=rows * 2)
    compact(store, SILO_RAW)
    assert_rows_equal(store.read(SILO_RAW), [row.values() for row in rows])
    assert get_physical_plan(writes["silo_raw"][0], "simple").count("Exchange") == 1


def test_append_detects_new_snapshots_with_many_blocks_per_bucket(spark, tmp_path):
    blocks = [*range(-70, 200), BLOCKS_PER_BUCKET]
    rows = [
        VALID_ROW | {"silo_address": name, "block": block}
        for name in "ab"
        for block in blocks
    ]
    existing_rows = [row for i, row in enumerate(rows) if i % 7]
    incoming_rows = [row | {"borrow_apy": 1} for row in rows]
    store = make_store(spark, tmp_path, silo_raw=existing_rows)
    append_new_snapshots(
        store, SILO_RAW, make_dataframe(spark, SILO_RAW, incoming_rows * 2)
    )
    assert_rows_equal(
        store.read(SILO_RAW),
        [row.values() for row in existing_rows + incoming_rows[::7]],
    )

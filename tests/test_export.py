"""Tests for the CSV export."""

import csv

from tests.building import at, make_store, make_timeline_rows
from tests.comparing import assert_rows_equal
from yieldloom.jobs.publishing import export_rates

EDGE_CASE_NAMES = [
    "a,b",
    'say "hi"',
    " padded ",
    "Größe",
    "😀",
    "￮",
    "x\ny",
    "x\r\ny",
    "\\",
    "#",
    '""',
    "B",
]


def test_export_preserves_special_characters_and_sort_order(
    spark, tmp_path, many_tasks
):
    store = make_store(
        spark,
        tmp_path,
        hourly_blocks=make_timeline_rows(1, 2, 3),
        markets=[
            {"market": name, "protocol": "silo", "market_name": name}
            for name in EDGE_CASE_NAMES
        ],
        silo_raw=[
            {"silo_address": name, "block": block}
            for name in EDGE_CASE_NAMES
            for block in (1, 2, 3)
        ],
    )
    exported_df = export_rates(store.read, str(tmp_path / "csv"))

    expected_order = [
        (at(hour), name) for hour in (2, 1, 0) for name in sorted(EDGE_CASE_NAMES)
    ]
    assert_rows_equal(
        exported_df.select("sort_rank", "hour", "market_name"),
        [(rank, *row) for rank, row in enumerate(expected_order, start=1)],
    )
    files = sorted(tmp_path.glob("csv/*.csv"))
    names = []
    for file in files:
        with file.open(newline="", encoding="utf-8") as csv_file:
            names += [row["market_name"] for row in csv.DictReader(csv_file)]
    assert len(files) > 1 and names == [name for _, name in expected_order]


def test_ties_share_a_rank_and_empty_string_differs_from_null(spark, tmp_path):
    reserve = {"name": "r", "symbol": "dai", "block": 1}
    store = make_store(
        spark,
        tmp_path,
        hourly_blocks=make_timeline_rows(1),
        aave_raw=[reserve, reserve | {"underlying_asset": ""}],
        silo_raw=[{"silo_address": "unknown", "block": 99}],
    )
    exported_df = export_rates(store.read, str(tmp_path / "csv"))
    assert_rows_equal(
        exported_df.selectExpr(
            "sort_rank", "year(hour)", "market_name", "debt_asset_address"
        ),
        [(1, 2025, "dai", None), (1, 2025, "dai", ""), (3, 1970, "", "0xUsdC")],
    )

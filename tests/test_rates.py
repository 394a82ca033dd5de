"""Tests for the protocol rate views against hand-calculated expected values."""

import pytest

from tests.building import (
    ASSET_ROWS,
    DAI,
    USDC,
    USDT,
    at,
    make_dataframe,
    make_store,
    make_timeline_rows,
)
from tests.comparing import assert_rows_equal, get_physical_plan
from yieldloom.analytics.indexes import hourly_rate_index
from yieldloom.jobs.publishing import VIEW_NAMES, publish_history, register_views
from yieldloom.operators import rates
from yieldloom.operators.history import market_history
from yieldloom.plans.inputs import load_market_history
from yieldloom.plans.rates import all_markets
from yieldloom.protocols import AAVE, COMPOUND, DOLOMITE, FLUID, SILO
from yieldloom.sources.schemas import FLUID_VAULT_RAW

BLOCK = 5_000_000_000
MARKETS = [
    {
        "market": "0xComet",
        "protocol": "compound",
        "market_name": "USDC",
        "underlying": USDC,
    },
    {"market": "0xSilo", "protocol": "silo", "market_name": "Silo one"},
]
RESERVE = {
    "name": "usdc",
    "symbol": "usdc",
    "underlying_asset": USDC.lower(),
    "decimals": 6,
    "total_supply": 5 * 10**12,
    "total_variable_debt": 4 * 10**12,
    "liquidity_rate": 5 * 10**25,
    "variable_borrow_rate": 7 * 10**25,
    "block": BLOCK,
}
COMET = {
    "market": "0xComet",
    "total_supply": 10**13,
    "total_borrow": 8 * 10**12,
    "get_supply_rate": 15 * 10**8,
    "get_borrow_rate": 2 * 10**9,
    "base_tracking_supply_speed": 2 * 10**11,
    "base_tracking_borrow_speed": 10**11,
    "get_price": 5 * 10**9,
    "block_number": BLOCK,
}
MARGIN_MARKET = {
    "asset_index": 1,
    "asset_address": DAI.upper(),
    "supply_par": 2 * 10**24,
    "supply_index": 105 * 10**16,
    "borrow_par": 15 * 10**23,
    "borrow_index": 11 * 10**17,
    "borrow_rate_per_second": 3 * 10**9,
    "get_earnings_rate": 85 * 10**16,
    "block": BLOCK,
}
TOKEN = {
    "symbol": "fUSDC",
    "underlying": USDC,
    "decimals": 6,
    "total_supply": 6 * 10**12,
    "supply_rate": 600,
    "rewards_rate": 2 * 10**12,
    "block": BLOCK,
}
SILO_ROW = {
    "silo_address": "0xSilo",
    "total_deposits_with_interest": 10**12,
    "total_borrow_amount_with_interest": 5 * 10**11,
    "deposit_apy": 4 * 10**16,
    "borrow_apy": 9 * 10**16,
    "block": BLOCK,
}


def make_vault_row(vault, borrowed, borrow_rate, debt_token=USDC, block=BLOCK):
    return {
        "vault": vault,
        "total_borrowed": borrowed,
        "borrow_rate": borrow_rate,
        "debt_token": debt_token,
        "block": block,
    }


def make_all_protocols_store(spark, base_dir, copies=1, hours=(BLOCK,)):
    return make_store(
        spark,
        base_dir,
        hourly_blocks=make_timeline_rows(*hours),
        markets=MARKETS * copies,
        aave_raw=[RESERVE] * copies,
        compound_raw=[COMET] * copies,
        dolomite_raw=[MARGIN_MARKET] * copies,
        fluid_ftoken_raw=[TOKEN] * copies,
        fluid_vault_raw=[make_vault_row("a", 10**12, 800)] * copies
        + [make_vault_row("b", 3 * 10**12, 1000)],
        silo_raw=[SILO_ROW] * copies,
    )


def test_each_protocol_is_converted_to_common_units(spark, tmp_path):
    dolomite_supply_rate = 0.06318462857142858
    expected = [
        ("aave", "usdc", USDC.lower(), 5e6, 4e6, 0.05, 0.07, 0.05, 0.07),
        ("compound", "USDC", USDC, 1e7, 8e6, 0.047304, 0.063072, 0.0788616, 0.0433485),
        (
            "dolomite",
            "DAI",
            DAI.upper(),
            2.1e6,
            1.65e6,
            dolomite_supply_rate,
            0.094608,
            dolomite_supply_rate,
            0.094608,
        ),
        ("fluid", "USDC", USDC, 6e6, 4e6, 0.06, 0.095, 0.08, 0.095),
        ("silo", "Silo one", USDC, 1e6, 5e5, 0.04, 0.09, 0.04, 0.09),
    ]
    assert_rows_equal(
        rates.build_market_rates(make_all_protocols_store(spark, tmp_path).read),
        [(protocol, at(0), BLOCK, *values) for protocol, *values in expected],
    )


def test_index_ignores_duplicates_and_includes_every_hour_that_shares_a_block(
    spark, tmp_path
):
    store = make_all_protocols_store(
        spark, tmp_path, copies=3, hours=(BLOCK, None, BLOCK)
    )
    expected_indexes = (
        0.0521048846473029,
        0.07524403305785124,
        0.07017857759336099,
        0.06655047933884298,
    )
    assert_rows_equal(
        hourly_rate_index(market_history(store.read)),
        [(at(hour), 5, 24.1e6, 18.15e6, *expected_indexes) for hour in (0, 2)],
    )


def test_views_preserve_duplicates_and_off_timeline_rows(spark, tmp_path):
    rates_df = rates.build_market_rates(
        make_all_protocols_store(spark, tmp_path, copies=2, hours=(1,)).read
    )
    expected_counts = {"aave": 2, "compound": 4, "dolomite": 2, "fluid": 2, "silo": 4}
    assert_rows_equal(
        rates_df.groupBy("protocol", "hour").count(),
        [(p, None, n) for p, n in expected_counts.items()],
    )


@pytest.mark.parametrize(
    ("protocol", "snapshot"),
    [
        (AAVE, RESERVE | {"symbol": "usdc "}),
        (AAVE, RESERVE | {"symbol": None}),
        (COMPOUND, COMET | {"market": "0xcomet"}),
        (COMPOUND, COMET | {"market": "0xSilo"}),
        (DOLOMITE, MARGIN_MARKET | {"asset_address": "0xOther"}),
        (FLUID, TOKEN | {"symbol": "fusdc"}),
    ],
)
def test_unmatched_symbols_and_addresses_are_filtered_out(
    spark, tmp_path, protocol, snapshot
):
    store = make_store(
        spark, tmp_path, markets=MARKETS, **{protocol.tables[0].name: [snapshot]}
    )
    assert rates.build_market_rates(store.read, [protocol]).isEmpty()


def test_unknown_silo_is_kept_with_null_market_name(spark, tmp_path):
    store = make_store(spark, tmp_path, silo_raw=[SILO_ROW])
    assert_rows_equal(
        rates.build_market_rates(store.read, [SILO]).select("market_name"), [(None,)]
    )


def test_missing_asset_has_null_address_and_duplicate_asset_raises(spark, tmp_path):
    missing_asset_store = make_store(
        spark, tmp_path / "unlisted", assets=[], silo_raw=[SILO_ROW]
    )
    assert_rows_equal(
        rates.build_market_rates(missing_asset_store.read).select("debt_asset_address"),
        [(None,)],
    )
    duplicate_asset_store = make_store(
        spark, tmp_path, assets=[*ASSET_ROWS, ASSET_ROWS[0] | {"addr": "0xOther"}]
    )
    with pytest.raises(ValueError, match="more than once"):
        rates.build_market_rates(duplicate_asset_store.read)


def test_zero_supply_nulls_only_the_rates_that_divide_by_it(spark, tmp_path):
    store = make_store(
        spark,
        tmp_path,
        markets=MARKETS,
        compound_raw=[COMET | {"total_supply": 0}],
        dolomite_raw=[MARGIN_MARKET | {"supply_par": 0}],
    )
    rates_df = rates.build_market_rates(store.read)
    assert_rows_equal(
        rates_df.select("supply_rate_f", "net_supply_rate_f", "borrow_rate_f"),
        [(0.047304, None, 0.063072), (None, None, 0.094608)],
    )


def test_token_without_vaults_has_zero_debt_and_repaid_vaults_have_null_rate(
    spark, tmp_path
):
    store = make_store(
        spark,
        tmp_path,
        fluid_ftoken_raw=[TOKEN, TOKEN | {"symbol": "fUSDT", "underlying": USDT}],
        fluid_vault_raw=[
            make_vault_row("a", 0, 800),
            make_vault_row("b", 10**12, 800, USDT.lower()),
        ],
    )
    assert_rows_equal(
        rates.build_market_rates(store.read).select(
            "market_name", "total_borrow_f", "borrow_rate_f"
        ),
        [("USDC", 0.0, None), ("USDT", 0.0, 0.0)],
    )


def test_vault_debt_aggregation_handles_overflow_and_nulls(spark):
    max_decimal = 10**38 - 1
    vault_rows = [
        make_vault_row("a", max_decimal, 500, block=1),
        make_vault_row("b", max_decimal, 700, block=1),
        make_vault_row("c", 1, 1, block=1),
        make_vault_row("a", 10**6, 600, block=2),
        make_vault_row("b", 10**6, None, block=2),
        make_vault_row("a", None, 600, block=3),
    ]
    stablecoin_vaults_df = rates.filter_stablecoin_vaults(
        make_dataframe(spark, FLUID_VAULT_RAW, vault_rows), {"USDC": USDC}
    )
    assert_rows_equal(
        rates.aggregate_vault_debt(stablecoin_vaults_df).select(
            "block", "total_debt_f", "rate"
        ),
        [(1, 2e32, 0.06), (2, 2.0, 0.03), (3, None, None)],
    )


def test_registering_again_replaces_the_views(spark, tmp_path):
    register_views(make_store(spark, tmp_path / "old"))
    register_views(make_all_protocols_store(spark, tmp_path / "new"))
    assert [spark.table(name).count() for name in VIEW_NAMES] == [1, 1, 1, 1, 1, 5]


def test_history_is_partitioned_by_day(spark, tmp_path):
    store = make_all_protocols_store(
        spark, tmp_path, hours=[BLOCK, *[None] * 23, BLOCK]
    )
    assert publish_history(store).count() == 10
    partitions = {path.name for path in tmp_path.glob("output/market_history/*/day=*")}
    assert partitions == {"day=2025-03-09", "day=2025-03-10"}


def test_combined_view_avoids_python_udfs_and_prunes_other_protocols(spark, data_dir):
    combined_df = all_markets(spark, data_dir)
    assert not any(
        operator in get_physical_plan(combined_df)
        for operator in ("Python", "Arrow", "rangepartitioning")
    )
    pruned_plan = get_physical_plan(
        combined_df.filter("protocol = 'aave'").select("borrow_rate_f")
    )
    assert "silo_raw" not in pruned_plan and "total_variable_debt" not in pruned_plan
    assert "hashpartitioning" not in pruned_plan


def test_selecting_history_supply_columns_skips_the_vault_scan(spark, data_dir):
    history_df = load_market_history(spark, data_dir)
    assert "fluid_vault_raw" not in get_physical_plan(
        history_df.select("hour", "total_supply_f", "supply_rate_f")
    )
    assert "In(debt_token" in get_physical_plan(
        history_df.select("hour", "total_borrow_f")
    )

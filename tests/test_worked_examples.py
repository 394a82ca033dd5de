"""Tests for analytics against small hand-computed examples, covering both sides of each threshold."""

from dataclasses import replace
from datetime import date

import pytest

from tests.building import (
    ASSET_ROWS,
    HISTORY,
    USDC,
    at,
    make_dataframe,
    make_store,
    make_timeline_rows,
)
from tests.comparing import assert_rows_equal
from yieldloom.analytics import comparison, indexes, markets, robust, trends, vaults
from yieldloom.operators.backlog import market_coverage
from yieldloom.operators.rates import compute_compound_incentives
from yieldloom.quality import continuity
from yieldloom.sources import schemas

SUNDAY = date(2025, 3, 9)
MONDAY = date(2025, 3, 10)
COLUMNS = {
    "supply": "total_supply_f",
    "debt": "total_borrow_f",
    "earns": "supply_rate_f",
    "costs": "borrow_rate_f",
    "net_earns": "net_supply_rate_f",
    "net_costs": "net_borrow_rate_f",
}


def row(market, hour, protocol="aave", coin="USDC", **values):
    metrics = {COLUMNS.get(name, name): value for name, value in values.items()}
    return {
        "protocol": protocol,
        "market_id": market,
        "hour": at(hour),
        "coin": coin,
    } | metrics


@pytest.fixture
def history(spark):
    table = replace(HISTORY, columns={**HISTORY.columns, "unit_value": "double"})
    return lambda *rows: make_dataframe(spark, table, rows)


def test_index_weights_rates_by_supply_and_ignores_null_rates(history):
    df = history(
        row("a", 0, supply=100, earns=0.02),
        row("b", 0, supply=300, earns=0.06),
        row("c", 0, supply=50),
    )
    index_df = indexes.hourly_rate_index(df)
    assert_rows_equal(
        index_df.select("markets", "total_supply", "supply_index"), [(3, 450.0, 0.05)]
    )


def test_breakdown_counts_market_once_when_its_coin_changes(history):
    df = history(
        row("a", 0, supply=10),
        row("a", 1, coin="DAI", supply=30),
        row("b", 1, supply=20),
    )
    weekly_df = indexes.rate_breakdown(df).filter(
        "period = 'week' AND protocol = 'all'"
    )
    assert_rows_equal(
        weekly_df.select("coin", "hours", "markets", "avg_supply"),
        [("all", 2, 2, 30.0), ("USDC", 2, 2, 15.0), ("DAI", 1, 1, 30.0)],
    )


@pytest.mark.parametrize(
    ("limit", "last_hour"), [({}, 24), ({"max_age_hours": 25}, 25)]
)
def test_forward_fill_stops_after_max_age(spark, history, limit, last_hour):
    timeline_df = make_dataframe(
        spark, schemas.HOURLY_BLOCKS, make_timeline_rows(*range(30))
    )
    filled_df = indexes.gap_filled_index(
        history(row("a", 0, supply=5, earns=0.1)), timeline_df, **limit
    )
    assert_rows_equal(
        filled_df.select("hour", "carried_markets", "supply_index"),
        [(at(hour), int(hour > 0), 0.1) for hour in range(last_hour + 1)],
    )


def test_spike_requires_12_prior_hours_and_rate_above_three_times_median(history):
    cases = {"eleven": (11, 1.0), "twelve": (12, 1.0), "threefold": (12, 0.75)}
    df = history(
        *(
            row(name, hour, costs=0.25)
            for name, (hours, _) in cases.items()
            for hour in range(hours)
        ),
        *(row(name, 24, costs=rate) for name, (_, rate) in cases.items()),
    )
    assert_rows_equal(
        markets.rate_spikes(df), [("aave", "twelve", at(24), 1.0, 0.25, 12, 4.0)]
    )
    assert markets.rate_spikes(df, min_history=11).count() == 2


def test_frozen_run_requires_six_consecutive_unchanged_hours(history):
    hours = {"five": range(5), "six": range(6), "broken": [0, 1, 2, 4, 5, 6]}
    df = history(
        *(row(m, h, supply=9, debt=4, costs=0.1) for m in hours for h in hours[m])
    )
    assert_rows_equal(
        continuity.frozen_market_runs(df), [("aave", "six", at(0), at(5), 6, 4.0)]
    )
    assert continuity.frozen_market_runs(df, min_hours=5).count() == 2


def test_gap_counts_as_outage_only_when_protocol_has_no_data(history):
    df = history(row("a", 0), row("a", 4), row("b", 2), row("c", 1, protocol="silo"))
    assert_rows_equal(
        continuity.capture_gap_runs(df), [("aave", "a", at(1), at(3), 3, 2)]
    )


def test_restated_index_reclassifies_silos_and_revalues_fluid(history):
    silo_row = row("s", 0, "silo", supply=100, earns=0.08)
    published_df = history(silo_row, row("f", 0, "fluid", supply=300, earns=0.04))
    revalued_df = history(row("f", 0, "fluid", supply=330, earns=0.04))
    assert_rows_equal(
        indexes.restated_coin_index(published_df, revalued_df, "USDC.e"),
        [
            (SUNDAY, "USDC", 0.05, 0.04, 400.0, 330.0),
            (SUNDAY, "USDC.e", None, 0.08, None, 100.0),
        ],
    )


def test_attribution_decomposes_index_change_into_four_components(history):
    df = history(
        row("stays", 0, supply=1, earns=0.04),
        row("leaves", 0, supply=1, earns=0.02),
        row("stays", 1, supply=1, earns=0.08),
        row("enters", 1, supply=3, earns=0.04),
    )
    assert_rows_equal(
        indexes.index_change_attribution(df),
        [(at(1), "aave", 0.02, -0.02, 0.03, -0.01)],
    )


def test_supply_concentration_of_six_markets(history):
    df = history(
        *(row(str(n), 0, supply=size) for n, size in enumerate([5, 1, 1, 1, 1, 1, 0]))
    )
    assert_rows_equal(
        robust.supply_concentration(df), [(at(0), "USDC", 6, 0.3, 0.5, 0.9)]
    )


def test_moving_average_window_excludes_lower_bound(history):
    df = history(
        *(row("a", h, supply=1, earns=r) for h, r in {0: 0.9, 1: 0.1, 24: 0.2}.items())
    )
    averages_df = trends.index_moving_averages(df).filter(
        "coin = 'all' AND day(hour) = 10"
    )
    assert_rows_equal(
        averages_df.select("window_days", "hours", "avg_supply_index"),
        [(1, 2, 0.15), (7, 3, 0.4), (30, 3, 0.4)],
    )


def test_daily_candles_use_first_and_last_hour_for_open_and_close(history):
    rates = {0: 0.3, 5: 0.5, 9: 0.1, 23: 0.2, 24: 0.4}
    candles_df = trends.index_daily_candles(
        history(*(row("a", h, supply=1, earns=rates[h]) for h in rates))
    )
    assert_rows_equal(
        candles_df.filter("protocol = 'all' AND coin = 'all'").drop(
            "protocol", "coin", "measure"
        ),
        [(SUNDAY, 4, 0.3, 0.5, 0.1, 0.2, None), (MONDAY, 1, 0.4, 0.4, 0.4, 0.4, 0.2)],
    )


def test_total_return_forward_fills_rate_across_gap(history):
    df = history(*(row("a", hour, supply=1, net_earns=0.876) for hour in (0, 10, 11)))
    returns_df = (
        trends.index_total_return(df)
        .filter("coin = 'all'")
        .select("deposit_value", "debt_value")
    )
    assert_rows_equal(returns_df, [(1.0, 1.0), (1.001, 1.0), (1.0011001, 1.0)])


def test_lead_lag_requires_24_paired_observations(history):
    df = history(
        *(row("a", hour, debt=1, costs=hour**2) for hour in range(24)),
        *(row("s", hour + 2, "silo", debt=1, costs=-(hour**2)) for hour in range(24)),
    )
    assert_rows_equal(
        trends.protocol_lead_lag(df),
        [(c, "aave", "silo", 2, 24, -1.0) for c in ("all", "USDC")],
    )


def test_market_share_and_spread_between_two_protocols(history):
    df = history(
        row("a", 0, supply=1, net_earns=0.02),
        row("s", 0, "silo", supply=3, net_earns=0.05),
        row("a", 168, supply=7),
    )
    shares_df = comparison.protocol_market_share(df).filter("coin = 'all'")
    assert_rows_equal(
        shares_df.select("protocol", "supply_share", "supply_share_week_ago"),
        [("aave", 0.25, None), ("silo", 0.75, None), ("aave", 1.0, 0.25)],
    )
    matrix_df = comparison.protocol_rate_matrix(df).filter("spread IS NOT NULL")
    assert_rows_equal(
        matrix_df, [(SUNDAY, "USDC", "supply", 0.02, None, None, None, 0.05, 0.03)]
    )


def test_interest_and_rewards_for_single_hour(history):
    df = history(
        row("a", 0, supply=876_000, debt=87_600, earns=0.02, net_earns=0.03, costs=0.5)
    )
    assert_rows_equal(
        comparison.daily_interest_and_rewards(df),
        [(SUNDAY, "aave", "USDC", 1, 5.0, 2.0, 1.0, 0.0)],
    )


def test_best_markets_require_min_supply_and_carry_requires_two_protocols(history):
    df = history(
        row("small", 0, supply=99_999, net_earns=0.9),
        row("a", 0, supply=100_000, net_earns=0.05, net_costs=0.01),
        row("s", 0, "silo", supply=100_000, net_earns=0.01, net_costs=0.02),
    )
    best_df = comparison.best_markets(df).filter("side = 'supply'")
    assert_rows_equal(best_df.select("place", "market_id"), [(1, "a"), (2, "s")])
    assert_rows_equal(
        comparison.cross_protocol_carry(df),
        [(at(0), "USDC", 1, 0.03, "silo", "s", "aave", "a")],
    )


def test_day_ago_rate_is_at_least_24_hours_old(history):
    df = history(
        *(row("a", hour, net_earns=hour + 1) for hour in (0, 1, 2, 25)), row("b", 28)
    )
    latest_df = markets.latest_market_rates(df)
    assert_rows_equal(
        latest_df.select("age_hours", "net_supply_rate_day_ago"), [(3, 2.0), (0, None)]
    )


def test_risk_profile_measures_drawdown_from_running_peak(history):
    series = [(50, 0.1), (200, 0.2), (150, 0.3)]
    df = history(
        *(row("a", h, supply=s, debt=1, costs=r) for h, (s, r) in enumerate(series))
    )
    assert_rows_equal(
        markets.market_risk_profile(df), [("aave", "a", 3, 0.2, 0.1, None, 0.25)]
    )


def test_utilization_episode_starts_at_95_percent_and_last_bucket_at_100(history):
    df = history(
        *(
            row("a", h, utilization=u, costs=u)
            for h, u in enumerate([0.949, 0.95, 1, 1.5])
        )
    )
    assert_rows_equal(
        markets.high_utilization_episodes(df),
        [("aave", "a", at(1), at(3), 3, 1.5, 1.5)],
    )
    assert_rows_equal(
        markets.utilization_rate_curve(df).select("bucket", "mean_borrow_rate"),
        [(18, 0.949), (19, 0.95), (20, 1.25)],
    )


def test_net_flows_compare_closing_supply_on_consecutive_days(history):
    supplies = [
        ("a", 0, 1),
        ("a", 23, 10),
        ("a", 30, 15),
        ("a", 72, 99),
        ("b", 5, 9),
        ("b", 24, 7),
    ]
    df = history(*(row(name, hour, supply=supply) for name, hour, supply in supplies))
    assert_rows_equal(
        markets.daily_net_flows(df), [(MONDAY, "aave", "USDC", 2, 5.0, 2.0, 3.0)]
    )


def test_smoothing_has_12_hour_half_life(history):
    df = history(row("a", 0, costs=0.8), row("a", 12, costs=0), row("a", 36, costs=0))
    assert_rows_equal(
        markets.smoothed_market_rates(df).select("smoothed_rate"),
        [(0.8,), (0.4,), (0.1,)],
    )


def test_realized_yield_requires_24_hour_span_within_week(history):
    df = history(
        *(row(name, 24, unit_value=1000, earns=0.2) for name in ("23", "24")),
        *(row(str(span), 24 + span, unit_value=1001, earns=0.4) for span in (23, 24)),
    )
    assert_rows_equal(
        markets.realized_vs_quoted_yield(df), [("aave", "24", MONDAY, 24, 0.365, 0.3)]
    )
    assert markets.realized_vs_quoted_yield(df, min_span_hours=23).count() == 2


def test_collateral_exposure_uses_latest_daily_debt_per_vault(spark):
    debts = [
        ("v", 1, 9, "0xE"),
        ("v", 2, 3, "0xE"),
        ("w", 1, 1, None),
        ("x", 1, 5, "0xE"),
        ("x", 2, 0, "0xE"),
    ]
    snapshots = [
        {
            "vault": vault,
            "block": block,
            "total_borrowed": debt * 10**6,
            "debt_token": USDC,
            "collateral_token": collateral_token,
        }
        for vault, block, debt, collateral_token in debts
    ]
    exposure_df = vaults.collateral_exposure(
        make_dataframe(spark, schemas.FLUID_VAULT_RAW, snapshots),
        make_dataframe(spark, schemas.SILO_RAW, []),
        make_dataframe(spark, schemas.MARKETS, []),
        make_dataframe(spark, schemas.ASSETS, ASSET_ROWS),
        make_dataframe(spark, schemas.HOURLY_BLOCKS, make_timeline_rows(1, 2)),
    )
    assert_rows_equal(
        exposure_df.drop("day", "protocol", "coin"),
        [("0xe", 1, 3.0, 0.75), ("unknown", 1, 1.0, 0.25)],
    )


def test_coverage_counts_blocks_after_silo_launch(spark, tmp_path):
    store = make_store(
        spark,
        tmp_path,
        markets=[
            {"market": "s", "protocol": "silo", "contract": "0xLens", "block_live": 10}
        ],
        hourly_blocks=make_timeline_rows(10, 20, 20, 30),
        silo_raw=[{"silo_address": "s", "block": block} for block in (10, 20, 20)],
    )
    assert_rows_equal(
        market_coverage(store.read), [("silo", "s", None, 2, 1, 0.5, at(2), 1)]
    )


def test_compound_incentives_for_one_token_per_second_at_two_dollars(spark):
    snapshot = {
        "market": "c",
        "block_number": 1,
        "get_utilization": 8 * 10**17,
        "borrow_kink": 8 * 10**17,
        "base_tracking_supply_speed": 10**15,
        "base_tracking_borrow_speed": 10**15,
        "get_price": 2 * 10**8,
        "total_supply": 172_800_000 * 10**6,
        "total_borrow": 0,
    }
    assert_rows_equal(
        compute_compound_incentives(
            make_dataframe(spark, schemas.COMPOUND_RAW, [snapshot] * 2)
        ),
        [("c", 1, 0.8, False, 172_800.0, 172_800.0, 0.36525, None)],
    )

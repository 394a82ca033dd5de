"""Tests comparing the analytics with their reference SQL on ties, nulls, zeros and gaps."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import duckdb
import pytest

from tests.building import HISTORY, make_arrow_table, at, make_dataframe
from tests.comparing import assert_matches_sql, assert_rows_equal, get_physical_plan
from yieldloom.analytics import comparison, indexes, markets, robust, trends
from yieldloom.operators.ordered import add_running_totals
from yieldloom.plans.sql import statement
from yieldloom.protocols import PROTOCOL_NAMES
from yieldloom.quality import continuity
from yieldloom.sources.scratch import stage

ANALYSES = [
    indexes.hourly_rate_index,
    indexes.rate_breakdown,
    indexes.index_change_attribution,
    robust.weighted_rate_percentiles,
    robust.supply_concentration,
    trends.index_moving_averages,
    trends.index_daily_candles,
    trends.index_total_return,
    trends.protocol_lead_lag,
    comparison.protocol_rate_matrix,
    comparison.protocol_market_share,
    comparison.daily_interest_and_rewards,
    comparison.best_markets,
    comparison.cross_protocol_carry,
    markets.latest_market_rates,
    markets.market_risk_profile,
    markets.rate_spikes,
    markets.high_utilization_episodes,
    markets.daily_net_flows,
    markets.utilization_rate_curve,
    markets.smoothed_market_rates,
    continuity.capture_gap_runs,
    continuity.frozen_market_runs,
]


def make_edge_case_history():
    """Build history rows from a few exact binary fractions, so ties are common and sums exact."""
    rng = random.Random(7)
    rates = [None, 0.0, 1 / 64, 1 / 64, 1 / 32, 1 / 16, 1 / 2]
    amounts = [None, 0.0, 1.0, 99_999.0, 100_000.0, 100_000.0, 400_000.0, 2.0**30]
    hours = [*range(-30, 50), *range(160, 170), *range(730, 740)]
    rows = []
    for i in range(30):
        values = {}
        for hour in hours:
            if not values or rng.random() < (0.15 if i % 3 else 1):
                supply = rng.choice(amounts)
                borrow = rng.choice(amounts)
                values = {
                    "coin": rng.choice(["USDC"] * 8 + ["DAI", "other"]),
                    "total_supply_f": supply,
                    "total_borrow_f": borrow,
                    "supply_rate_f": rng.choice(rates),
                    "borrow_rate_f": rng.choice(rates),
                    "net_supply_rate_f": rng.choice(rates),
                    "net_borrow_rate_f": rng.choice([*rates, -1 / 32, -64.0]),
                    "utilization": (
                        borrow / supply if supply and borrow is not None else None
                    ),
                }
            market = {"protocol": PROTOCOL_NAMES[i % 5], "market_id": "aBcDéF"[i // 5]}
            if rng.random() < 0.9 and not (i % 5 == 0 and 10 <= hour < 14):
                rows.append(market | {"hour": at(hour)} | values)
    return rows


@pytest.fixture(scope="module")
def history(spark):
    return stage(make_dataframe(spark, HISTORY, make_edge_case_history()))


@pytest.mark.parametrize("analysis", ANALYSES, ids=lambda analysis: analysis.__name__)
def test_analysis_matches_reference_sql(history, many_tasks, analysis):
    conn = duckdb.connect()
    conn.from_arrow(make_arrow_table(HISTORY, make_edge_case_history())).create(
        "market_history"
    )
    sql = statement(analysis.__name__, given=["market_history"])
    assert conn.sql(sql).fetchall()
    assert_matches_sql(analysis(history), conn, sql)


def test_weighted_percentile_threshold_is_inclusive(spark, many_tasks):
    debts = [0.1, 0.7, 2851384.023841, 1e30 / 3]
    rows = [
        {
            "hour": at(hour),
            "coin": "DAI",
            "total_borrow_f": debt,
            "borrow_rate_f": float(rank),
        }
        for hour, debt in enumerate(debts)
        for rank in range(1, 101)
    ]
    result = robust.weighted_rate_percentiles(make_dataframe(spark, HISTORY, rows))
    assert_rows_equal(
        result.select("p01", "p25", "p50", "p75", "p99"),
        [(1.0, 25.0, 50.0, 75.0, 99.0)] * 8,
    )


def reference_capped_index(constituents):
    """Return the capped count and index of (supply, rate) pairs by exact weight redistribution."""
    cap, capped = Fraction(3, len(constituents)), set()
    while True:
        uncapped_supply = sum(
            Fraction(supply)
            for n, (supply, _) in enumerate(constituents)
            if n not in capped
        )
        weights = [
            (
                cap
                if n in capped
                else Fraction(supply) / uncapped_supply * (1 - cap * len(capped))
            )
            for n, (supply, _) in enumerate(constituents)
        ]
        above_cap = {n for n, weight in enumerate(weights) if weight > cap}
        if not above_cap:
            return len(capped), sum(
                w * rate for w, (_, rate) in zip(weights, constituents, strict=True)
            )
        capped |= above_cap


def test_capped_index_matches_iterative_capping(spark, many_tasks):
    rng = random.Random(3)
    supplies = [
        [5.0],
        [9.0, 1.0, 1.0],
        [9.0, 1.0, 1.0, 1.0],
        [2.0**n for n in range(60)],
    ]
    supplies += [
        rng.choices([1.0, 1.0, 1.0, 2.0, 3.0, 9.0, 1e9], k=n) for n in range(1, 60)
    ]
    hourly_constituents = [
        [(supply, rng.random()) for supply in hour_supplies]
        for hour_supplies in supplies
    ]
    rows = [
        {"hour": at(hour), "total_supply_f": supply, "supply_rate_f": rate}
        for hour, constituents in enumerate(hourly_constituents)
        for supply, rate in [*constituents, (0.0, 1.0), (1.0, None)]
    ]
    assert_rows_equal(
        robust.capped_weight_index(make_dataframe(spark, HISTORY, rows)).drop(
            "uncapped_index"
        ),
        [
            (at(n), len(pairs), *reference_capped_index(pairs))
            for n, pairs in enumerate(hourly_constituents)
        ],
    )


def test_exponential_smoothing_matches_recurrence_over_multiple_years(spark):
    rng = random.Random(5)
    steps = rng.choices([1, 5, 40, 9000], weights=[300, 300, 400, 2], k=3000)
    rows, expected, smoothed = [], [], None
    for hour, step in zip(accumulate(steps), steps, strict=True):
        rate, decay = rng.random(), 0.5 ** (step / 12)
        smoothed = rate if smoothed is None else decay * smoothed + (1 - decay) * rate
        rows.append(
            {
                "protocol": "silo",
                "market_id": "s",
                "hour": at(hour),
                "borrow_rate_f": rate,
            }
        )
        expected.append((at(hour), smoothed))
    result = markets.smoothed_market_rates(make_dataframe(spark, HISTORY, rows))
    assert_rows_equal(result.select("hour", "smoothed_rate"), expected)


def test_running_totals_split_skewed_key_across_partitions(spark, many_tasks):
    df = spark.range(3000).selectExpr("IF(id < 2900, -1, id) AS key", "id", "1L AS one")
    totals = add_running_totals(df, ["key"], ["id"], ["one"])
    assert_rows_equal(
        totals.select("id", "one_before", "one_total"),
        [(n, n, 2900) if n < 2900 else (n, 0, 1) for n in range(3000)],
    )
    rows = totals.selectExpr("spark_partition_id() AS task", "one_before").collect()
    assert max(Counter(row.task for row in rows).values()) < 1500


def test_running_totals_scale_partitions_with_row_count(spark, settings):
    settings("spark.sql.shuffle.partitions", "2")
    df = spark.range(1_000_000).selectExpr("id DIV 1000 AS key", "id", "1L AS one")
    totals = add_running_totals(df, ["key"], ["id"], ["one"]).filter(
        "one_before = id % 1000"
    )
    partition_sizes = dict(
        totals.selectExpr("spark_partition_id() AS id").groupBy("id").count().collect()
    )
    assert (
        sum(partition_sizes.values()) == 1_000_000
        and max(partition_sizes.values()) < 320_000
    )


@pytest.mark.parametrize(
    "analysis", [comparison.best_markets, robust.supply_concentration]
)
def test_top_n_limit_is_applied_before_shuffle(history, analysis):
    assert re.search(
        r"row_number\(\), \d, Partial", get_physical_plan(analysis(history))
    )

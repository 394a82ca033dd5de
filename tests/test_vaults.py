"""Tests for collateral chain traversal and the accuracy of approximate aggregations."""

from collections import defaultdict

import numpy as np

from tests.building import ASSET_ROWS, DAI, USDC, make_dataframe
from tests.comparing import assert_rows_equal
from yieldloom.analytics import vaults
from yieldloom.plans.markets import approx_active_vaults, approx_rate_quantiles
from yieldloom.plans.quality import approx_call_latency
from yieldloom.sources.schemas import ASSETS, FLUID_VAULT_RAW


def make_vault_row(debt_token, collateral_token, borrowed=1, block=1):
    return {
        "vault": f"{debt_token}>{collateral_token}",
        "debt_token": debt_token,
        "collateral_token": collateral_token,
        "total_borrowed": borrowed,
        "block": block,
    }


def test_collateral_chain_depth_handles_cycles_and_ties(spark):
    usdc = USDC.lower()
    edges = [
        make_vault_row(USDC, "B"),
        make_vault_row(usdc, "a"),
        make_vault_row("b", "t2"),
        make_vault_row("A", "t2"),
        *(make_vault_row(f"t{depth}", f"t{depth + 1}") for depth in range(2, 11)),
        make_vault_row("t11", USDC),
        make_vault_row("t5", "t5"),
        make_vault_row(DAI, "repaid"),
        make_vault_row(DAI, "repaid", borrowed=0, block=2),
        make_vault_row(DAI, None),
    ]
    result = vaults.collateral_chain_depth(
        make_dataframe(spark, FLUID_VAULT_RAW, edges * 2),
        make_dataframe(spark, ASSETS, ASSET_ROWS),
    )
    assert_rows_equal(
        result,
        [
            ("USDC", "a", 1, usdc),
            ("USDC", "b", 1, usdc),
            ("USDC", "t2", 2, "a"),
            *(("USDC", f"t{depth}", depth, f"t{depth - 1}") for depth in range(3, 12)),
        ],
    )


def test_collateral_chain_depth_handles_high_fanout_with_long_chain(spark):
    usdc = USDC.lower()
    fanout_edges = [make_vault_row(USDC, f"s{i}") for i in range(5_000)]
    chain_edges = [
        make_vault_row(f"s{depth}" if depth == 0 else f"t{depth}", f"t{depth + 1}")
        for depth in range(17)
    ]
    result = vaults.collateral_chain_depth(
        make_dataframe(spark, FLUID_VAULT_RAW, fanout_edges + chain_edges),
        make_dataframe(spark, ASSETS, ASSET_ROWS),
    )
    assert_rows_equal(
        result,
        [
            *(("USDC", f"s{i}", 1, usdc) for i in range(5_000)),
            ("USDC", "t1", 2, "s0"),
            *(("USDC", f"t{i}", i + 1, f"t{i - 1}") for i in range(2, 18)),
        ],
    )


def assert_quantiles(estimates, probabilities, values):
    values = np.array(values)
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in values
        assert (values <= estimate).mean() >= probability - 0.005
        assert (values < estimate).mean() <= probability + 0.005


def test_rate_quantile_rank_error_is_within_half_a_percent(spark, data_dir, database):
    rates_by_token = dict(database.sql("""
            SELECT lower(debt_token), list(borrow_rate / 1e4) FROM fluid_vault_raw
            WHERE debt_token IS NOT NULL AND borrow_rate IS NOT NULL AND total_borrowed > 0
            GROUP BY ALL""").fetchall())
    rows = approx_rate_quantiles(spark, data_dir).collect()
    assert {row[0]: row.snapshots for row in rows} == {
        k: len(v) for k, v in rates_by_token.items()
    }
    for row in rows:
        assert_quantiles(row[2:], (0.5, 0.9, 0.99), rates_by_token[row.debt_token])


def test_rate_quantiles_are_accurate_for_single_large_group(spark):
    df = spark.range(0, 300_000, numPartitions=16).selectExpr(
        "'t' AS debt_token", "1 AS total_borrowed", "id * id AS borrow_rate"
    )
    estimates = vaults.approx_rate_quantiles(df).first()[2:]
    assert_quantiles(estimates, (0.5, 0.9, 0.99), np.arange(300_000) ** 2 / 1e4)


def test_latency_quantiles_deduplicate_calls(spark, data_dir, database):
    latencies = defaultdict(list)
    for *group_key, latency, _ in database.sql("""
        SELECT DISTINCT protocol, method, ok, latency_ms, call_id
        FROM call_results WHERE latency_ms IS NOT NULL""").fetchall():
        latencies[tuple(group_key)].append(latency)
    rows = approx_call_latency(spark, data_dir).collect()
    assert_rows_equal(
        [row[:5] for row in rows], [(*k, len(v), max(v)) for k, v in latencies.items()]
    )
    for row in rows:
        assert_quantiles(row[5:], (0.5, 0.95, 0.99), latencies[row[:3]])


def test_approx_active_vault_counts_are_within_tolerance(spark, data_dir, database):
    exact_counts = database.sql("""
        SELECT period, date_trunc(period, hour)::DATE, token, count(DISTINCT vault)
        FROM (SELECT *, unnest([lower(debt_token), 'all']) AS token FROM fluid_vault_raw
              WHERE total_borrowed > 0 AND debt_token IS NOT NULL)
        JOIN (SELECT *, unnest(['day', 'week', 'month']) AS period FROM hourly_blocks)
            ON block = first_block
        GROUP BY ALL""").fetchall()
    estimates = {
        row[:3]: row[3] for row in approx_active_vaults(spark, data_dir).collect()
    }
    assert estimates.keys() == {row[:3] for row in exact_counts}
    assert all(
        abs(estimates[row[:3]] - row[3]) <= max(2, 0.05 * row[3])
        for row in exact_counts
    )

"""Tests for wide-integer arithmetic, using Python integers as the reference."""

import random
from itertools import product

import pytest
from pyspark.errors import PySparkException

from tests import stepwise
from tests.building import DAI, USDC, make_dataframe, write_tables
from tests.comparing import assert_rows_equal, get_physical_plan
from yieldloom.operators.wide_integers import multiply, subtract, sum_by_group
from yieldloom.plans.rates import exact_balances, exact_coin_totals
from yieldloom.sources.schemas import Table

PAIRS = Table("pairs", {"a": "string", "b": "string"}, key=())


def test_multiply_and_subtract_are_exact_up_to_78_digits(spark):
    rng = random.Random(1)
    edge_cases = [
        0,
        1,
        10**9 - 1,
        10**9,
        10**18,
        10**38 - 1,
        10**72,
        2**256 - 1,
        10**78 - 1,
    ]
    random_values = [rng.randrange(10 ** rng.randint(1, 78)) for _ in range(25)]
    pairs = list(
        product(
            [
                sign * number
                for number in edge_cases + random_values
                for sign in (1, -1)
            ],
            repeat=2,
        )
    )
    df = make_dataframe(
        spark, PAIRS, [*({"a": str(a), "b": str(b)} for a, b in pairs), {"a": "5"}]
    )
    result = subtract(
        multiply(df.repartition(2), "times", "a", "b", 78), "less", "a", "b", 78
    )
    expected = [tuple(map(str, (a, b, a * b, a - b))) for a, b in pairs]
    assert_rows_equal(result, [*expected, ("5", None, None, None)])


def test_signed_sums_are_exact_and_use_partial_aggregation(spark, many_tasks):
    rng = random.Random(2)
    groups = {
        "mixed": [
            rng.randrange(-(10**78) + 1, 10 ** rng.randint(1, 78)) for _ in range(500)
        ],
        "carried": [10**78 - 1] * 3000,
        "borrowed": [10**77, -1, None],
        "cancelled": [2**256 - 1, 1 - 2**256],
        None: [-(10**9), 1],
    }
    rows = [
        {"a": name, "b": n and str(n)}
        for name, values in groups.items()
        for n in values
    ]
    df = make_dataframe(spark, PAIRS, [*rows, {"a": "unknown"}]).repartition(5)
    totals_df = sum_by_group(df, ["a"], ["b"], "count(*) AS n", digits=78)
    expected = [
        (name, len(values), str(sum(filter(None, values))))
        for name, values in groups.items()
    ]
    assert_rows_equal(totals_df, [*expected, ("unknown", 1, None)])
    assert "partial_sum" in get_physical_plan(
        totals_df
    ) and "collect_list" not in get_physical_plan(totals_df)


def test_raises_when_operand_exceeds_declared_digits(spark):
    df = make_dataframe(spark, PAIRS, [{"a": "1" * 39, "b": "1"}])
    with pytest.raises(PySparkException, match="more than 38 digits"):
        multiply(df, "times", "a", "b").collect()


def test_balances_match_hand_computed_values(spark, tmp_path):
    columns = (
        "asset_address",
        "supply_par",
        "supply_index",
        "borrow_par",
        "borrow_index",
    )
    max_decimal = 10**38 - 1
    snapshots = [
        (USDC.upper(), 2_500_000, 2 * 10**18, 1, 1),
        (USDC, 0, 5, 3, 4),
        (DAI, max_decimal, max_decimal, max_decimal, max_decimal),
        (DAI, None, 1, 10**18, 10**18),
        ("0xUnlisted", 6, 7, 0, 0),
    ]
    rows = [
        dict(zip(columns, row), asset_index=n, block=1)
        for n, row in enumerate(snapshots)
    ]
    max_squared = str(max_decimal**2)
    dai_amount = f"{max_squared[:40]}.{max_squared[40:]}"
    zero_prefix = f"0.{'0' * 22}"
    assert_rows_equal(
        exact_balances(spark, write_tables(tmp_path, dolomite_raw=rows * 2)).drop(
            "block"
        ),
        [
            (
                0,
                "USDC",
                "5" + "0" * 24,
                "1",
                "5." + "0" * 24,
                f"{zero_prefix}01",
                "4." + "9" * 24,
            ),
            (
                1,
                "USDC",
                "0",
                "12",
                f"{zero_prefix}00",
                f"{zero_prefix}12",
                f"-{zero_prefix}12",
            ),
            (
                2,
                "DAI",
                max_squared,
                max_squared,
                dai_amount,
                dai_amount,
                "0." + "0" * 36,
            ),
            (3, "DAI", None, "1" + "0" * 36, None, "1." + "0" * 36, None),
            (4, None, "42", "0", None, None, None),
        ],
    )


def test_sample_balances_are_exact_and_use_no_python_udfs(spark, data_dir):
    balances_df = exact_balances(spark, data_dir)
    assert_rows_equal(balances_df, stepwise.expected_exact_balances(data_dir))
    assert "Python" not in get_physical_plan(balances_df)


def test_coin_totals_match_hand_computed_values(spark, tmp_path):
    columns = (
        "block",
        "asset_address",
        "supply_par",
        "supply_index",
        "borrow_par",
        "borrow_index",
    )
    max_decimal = 10**38 - 1
    snapshots = [
        (1, USDC.upper(), 10**6, 10**18, 1, 1),
        (1, USDC, 1, 1, None, 5),
        (1, "0xUnlisted", 6, 7, 0, 0),
        (2, USDC, None, 1, 2, 3),
        *[(1, DAI, 0, 0, max_decimal, max_decimal)] * 2,
    ]
    rows = [dict(zip(columns, row), asset_index=n) for n, row in enumerate(snapshots)]
    debt, zeros = str(2 * max_decimal**2), "0" * 23
    dai_amount = f"{debt[:41]}.{debt[41:]}"
    assert_rows_equal(
        exact_coin_totals(spark, write_tables(tmp_path, dolomite_raw=rows * 2)),
        [
            (1, "USDC", 2, f"1.{zeros}1", f"0.{zeros}1", f"1.{zeros}0"),
            (2, "USDC", 1, None, f"0.{zeros}6", None),
            (1, "DAI", 2, "0." + "0" * 36, dai_amount, f"-{dai_amount}"),
        ],
    )


def test_sample_totals_are_exact_and_use_no_python_udfs(spark, data_dir):
    totals_df = exact_coin_totals(spark, data_dir)
    assert_rows_equal(totals_df, stepwise.expected_exact_coin_totals(data_dir))
    assert "Python" not in get_physical_plan(totals_df)

"""Tests for the formulas registered as SQL functions."""

from tests.building import ASSET_ROWS, DAI, USDC, USDT, make_dataframe, write_tables
from tests.comparing import assert_rows_equal, get_physical_plan
from yieldloom.operators.formulas import build_formulas, register_formulas
from yieldloom.plans.rates import sql_rate_formulas
from yieldloom.sources.schemas import ASSETS

MAX_DECIMAL_38_STR = "9" * 38
FORMULA_CASES = {
    "scale_fixed_point(2500000, 6)": 2.5,
    "scale_fixed_point(1, NULL)": None,
    "annualize_rate(1000000000)": 0.031536,
    "incentive_rate(1e15, 1e8, 86400)": 365.25,
    "incentive_rate(1, 1, 0)": None,
    f"indexed_balance({MAX_DECIMAL_38_STR}, {MAX_DECIMAL_38_STR}, 18)": 1e40,
    "utilization(3, 4)": 0.75,
    "utilization(3, 0)": None,
    "derived_supply_rate(0.1, 0.5, 9e17)": 0.045,
    "net_supply_rate(0.03, 0.01)": 0.04,
    "net_borrow_rate(0.03, 0.05)": -0.02,
    f"label_token('{USDT}')": "USDT",
    f"label_token('{USDT.lower()}')": "other",
    f"label_token('{DAI}')": "other",
    "label_token(NULL)": "other",
    "underlying_symbol('fUSDC')": "USDC",
}


def test_every_formula_can_be_called_by_name(spark):
    register_formulas(make_dataframe(spark, ASSETS, ASSET_ROWS))
    assert {call.partition("(")[0] for call in FORMULA_CASES} == build_formulas(
        {}
    ).keys()
    assert_rows_equal(
        spark.sql(f"SELECT {', '.join(FORMULA_CASES)}"), [FORMULA_CASES.values()]
    )


def test_registering_again_replaces_existing_formulas(spark):
    register_formulas(make_dataframe(spark, ASSETS, ASSET_ROWS))
    register_formulas(
        make_dataframe(spark, ASSETS, [{"addr": "0xIt's", "symbol": "USDC"}])
    )
    labels_df = spark.sql("SELECT label_token(?), label_token(?)", ["0xIt's", USDC])
    assert_rows_equal(labels_df, [("USDC", "other")])


def test_rates_match_hand_computed_values_for_markets_excluded_from_views(
    spark, tmp_path
):
    snapshots = {
        "aave_raw": {
            "name": "weth",
            "total_supply": 8,
            "total_variable_debt": 2,
            "block": 1,
        }
        | {"liquidity_rate": 10**25, "variable_borrow_rate": 5 * 10**25},
        "compound_raw": {
            "market": "0xM",
            "total_supply": 86400 * 10**6,
            "total_borrow": 0,
        }
        | {"get_supply_rate": 10**9, "get_borrow_rate": 2 * 10**9, "get_price": 10**8}
        | {"base_tracking_supply_speed": 10**11, "base_tracking_borrow_speed": 1}
        | {"block_number": 1},
        "dolomite_raw": {
            "asset_index": 54,
            "supply_par": 10**37,
            "supply_index": 10**37,
        }
        | {
            "borrow_par": 10**37,
            "borrow_index": 5 * 10**36,
            "borrow_rate_per_second": 10**9,
        }
        | {"get_earnings_rate": 5 * 10**17, "block": 1},
        "fluid_ftoken_raw": {"underlying": "0xW", "symbol": "fWETH", "supply_rate": 300}
        | {"rewards_rate": 10**12, "block": 1},
        "fluid_vault_raw": {
            "vault": "0xV",
            "debt_token": USDC,
            "borrow_rate": 700,
            "block": 1,
        },
        "silo_raw": {"silo_address": "0xS", "borrow_apy": 10**17, "block": 1},
    }
    input_dir = write_tables(
        tmp_path, **{name: [row, row] for name, row in snapshots.items()}
    )
    rates_df = sql_rate_formulas(spark, input_dir)
    assert_rows_equal(
        rates_df.drop("table_name", "block"),
        [
            ("weth", None, 0.25, 0.01, 0.05, 0.01, 0.05),
            ("0xM", None, 0.0, 0.031536, 0.063072, 0.031536 + 0.036525, None),
            ("54", None, 0.5, 0.007884, 0.031536, 0.007884, 0.031536),
            ("0xW", "WETH", None, 0.03, None, 0.04, None),
            ("0xV", "USDC", None, None, 0.07, None, 0.07),
            ("0xS", None, None, None, 0.1, None, 0.1),
        ],
    )
    assert "Python" not in get_physical_plan(rates_df)

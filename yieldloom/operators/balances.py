"""Full-precision Dolomite balances, which the rate tables only provide as doubles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.operators.wide_integers import (
    multiply,
    subtract,
    sum_by_group,
    format_fixed_point,
)
from yieldloom.sources.schemas import DOLOMITE_RAW

_INDEX_DIGITS = 18
_PRODUCT_COLUMNS = ("supply_product", "borrow_product")


def compute_exact_balances(snapshots: DataFrame, assets: DataFrame) -> DataFrame:
    """Multiply supply and borrow principal by their accrual indexes, per market and block.

    Results are decimal strings. For listed coins, both products and their difference
    (``available``) are also given in token units at full precision. A null input propagates only to
    the values derived from it.
    """
    products = _compute_products(snapshots, assets, "left")
    return _to_token_units(
        products, [*DOLOMITE_RAW.key, "symbol AS coin", *_PRODUCT_COLUMNS], digits=76
    )


def compute_exact_coin_totals(snapshots: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute exact total deposits, debt and their difference per listed coin and block.

    Snapshots are deduplicated first. Each sum ignores nulls, and is null if all its inputs are.
    """
    products = _compute_products(snapshots, assets, "inner")
    totals = sum_by_group(
        products,
        ["block", "symbol", "decimals"],
        _PRODUCT_COLUMNS,
        "count(*) AS markets",
    )
    return _to_token_units(totals, ["block", "symbol AS coin", "markets"], digits=99)


def _compute_products(snapshots: DataFrame, assets: DataFrame, how: str) -> DataFrame:
    rows = snapshots.dropDuplicates(DOLOMITE_RAW.key).join(
        assets, F.expr("lower(asset_address) = lower(addr)"), how
    )
    for side in ("supply", "borrow"):
        rows = multiply(rows, f"{side}_product", f"{side}_par", f"{side}_index")
    return rows


def _to_token_units(rows: DataFrame, passthrough: list[str], digits: int) -> DataFrame:
    scale = f"{_INDEX_DIGITS} + decimals"
    return subtract(rows, "unlent", *_PRODUCT_COLUMNS, digits).selectExpr(
        *passthrough,
        f"{format_fixed_point('supply_product', scale)} AS total_supply",
        f"{format_fixed_point('borrow_product', scale)} AS total_borrow",
        f"{format_fixed_point('unlent', scale)} AS available",
    )

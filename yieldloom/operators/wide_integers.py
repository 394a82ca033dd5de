"""Exact integer arithmetic beyond the 38-digit decimal limit, using native Spark expressions.

Numbers are base-10 strings with a leading minus sign if negative; decimal and integer columns are
also accepted. Each is split into nine-digit limbs, so limb products and their sums fit in a long.
Each step is a separate projection so that it is evaluated only once. A null operand returns null,
and an operand with more digits than declared raises an error rather than giving a wrong result.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from yieldloom.frames import aggregate

_LIMB_DIGITS = 9
_BASE = 10**_LIMB_DIGITS
# Nine limb products plus a carry stay below 2^63, which covers 256-bit integers (78 digits).
MAX_FACTOR_DIGITS = 9 * _LIMB_DIGITS


class _Operand(NamedTuple):
    """Column names for a sign (1 or -1), zero-padded digits and limbs (least significant first)."""

    sign: str
    digits: str
    limbs: list[str]


def multiply(
    rows: DataFrame, name: str, left: str, right: str, digits: int = 38
) -> DataFrame:
    """Add ``left * right`` as the column ``name``. Each factor has at most ``digits`` digits."""
    if digits > MAX_FACTOR_DIGITS:
        raise ValueError(f"a factor may have at most {MAX_FACTOR_DIGITS} digits")
    with_limbs, (a, b) = _split_into_limbs(rows, [left, right], digits)
    terms = [["0"] for _ in (*a.limbs, *b.limbs)]
    for i, a_limb in enumerate(a.limbs):
        for j, b_limb in enumerate(b.limbs):
            terms[i + j].append(f"{a_limb} * {b_limb}")
    product = _propagate_carries(
        with_limbs, name, f"{a.sign} * {b.sign}", list(map(" + ".join, terms))
    )
    return product.select(*rows.columns, name)


def subtract(
    rows: DataFrame, name: str, left: str, right: str, digits: int = 76
) -> DataFrame:
    """Add ``left - right`` as the column ``name``. Each operand has at most ``digits`` digits."""
    with_limbs, (a, b) = _split_into_limbs(rows, [left, right], digits)
    # The larger magnitude determines the sign; factoring it out leaves a non-negative total.
    signed = _with_columns(
        with_limbs, {"_sign": f"IF({a.digits} >= {b.digits}, {a.sign}, -{b.sign})"}
    )
    limb_sums = [
        f"_sign * ({a.sign} * {a_limb} - {b.sign} * {b_limb})"
        for a_limb, b_limb in zip(a.limbs, b.limbs, strict=True)
    ]
    return _propagate_carries(signed, name, "_sign", [*limb_sums, "0"]).select(
        *rows.columns, name
    )


def sum_by_group(
    rows: DataFrame,
    group_keys: Sequence[str],
    columns: Sequence[str],
    *measures: str,
    digits: int = 76,
) -> DataFrame:
    """Sum ``columns`` per group, returning them under the same names after any other ``measures``.

    Like ``sum``, this ignores nulls and returns null if there are no values. Limbs are summed
    separately and carries propagated at the end, so groups of any size get map-side aggregation.
    """
    with_limbs, operands = _split_into_limbs(rows, columns, digits)
    sign_by_limb = {
        limb: operand.sign for operand in operands for limb in operand.limbs
    }
    limb_sums = (
        f"sum(({sign} * {limb})::decimal(18, 0)) AS {limb}"
        for limb, sign in sign_by_limb.items()
    )
    summed = aggregate(with_limbs, group_keys, *measures, *limb_sums)
    passthrough_columns = [name for name in summed.columns if name not in sign_by_limb]

    # Carry each sum's overflow into the next limb so it fits in a long. Limb signs may differ.
    for name, operand in zip(columns, operands, strict=True):
        remainders = [*(f"bigint({limb} % {_BASE})" for limb in operand.limbs), "0"]
        carries = ["0", *(f"{limb} DIV {_BASE}" for limb in operand.limbs)]
        limbs = ", ".join(map(" + ".join, zip(remainders, carries, strict=True)))
        summed = _with_columns(summed, {f"_{name}_limbs": f"array({limbs})"})
    summed = summed.drop(*sign_by_limb)

    positions = range(len(operands[0].limbs) + 1)
    for name in columns:
        for subtotal_column, sign in (("_gains", "+"), ("_losses", "-")):
            limbs = (f"{sign}_{name}_limbs[{position}]" for position in positions)
            clamped_limbs = [
                *(f"IF({limb} < 0, 0, {limb})" for limb in limbs),
                "0",
                "0",
            ]
            summed = _propagate_carries(
                summed, subtotal_column, "1", clamped_limbs
            ).select(*summed.columns, subtotal_column)
        summed = subtract(
            summed, name, "_gains", "_losses", (len(positions) + 2) * _LIMB_DIGITS
        )
        summed = summed.drop("_gains", "_losses")
    return summed.select(*passthrough_columns, *columns)


def format_fixed_point(number: str, scale: str) -> str:
    """Return SQL formatting ``number / 10^scale`` with an integer part and ``scale`` decimals."""
    digits = f"trim(LEADING '-' FROM {number})"
    integer_part = f"IF(length({digits}) > {scale}, left({digits}, length({digits}) - ({scale})), '0')"
    fractional_part = f"lpad(right({digits}, {scale}), {scale}, '0')"
    return f"concat(IF(startswith({number}, '-'), '-', ''), {integer_part}, '.', {fractional_part})"


def _with_columns(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    return rows.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in columns.items())
    )


def _split_into_limbs(
    rows: DataFrame, exprs: Sequence[str], digits: int
) -> tuple[DataFrame, list[_Operand]]:
    num_limbs = math.ceil(digits / _LIMB_DIGITS)
    operands = []
    for index, expr in enumerate(exprs):
        column = f"_operand{index}"
        operand = _Operand(
            f"{column}_sign",
            f"{column}_digits",
            [f"{column}_{n}" for n in range(num_limbs)],
        )
        magnitude = f"trim(LEADING '-' FROM {column})"
        overflow_error = f"raise_error('a number has more than {digits} digits')"
        padded = f"lpad({magnitude}, {num_limbs * _LIMB_DIGITS}, '0')"
        sign_and_digits = {
            operand.sign: f"IF(startswith({column}, '-'), -1, 1)",
            operand.digits: f"IF(length({magnitude}) > {digits}, {overflow_error}, {padded})",
        }
        limbs = {
            limb: f"bigint(substr({operand.digits}, {-_LIMB_DIGITS * position}, {_LIMB_DIGITS}))"
            for position, limb in enumerate(operand.limbs, 1)
        }
        rows = _with_columns(
            _with_columns(
                _with_columns(rows, {column: f"string({expr})"}), sign_and_digits
            ),
            limbs,
        )
        operands.append(operand)
    return rows, operands


def _propagate_carries(
    rows: DataFrame, name: str, sign: str, limb_sums: Sequence[str]
) -> DataFrame:
    """Build a number from ``limb_sums``, least significant first. Each may carry or borrow one."""
    columns = {f"_sum_{position}": total for position, total in enumerate(limb_sums)}
    limbs, carry = [], "0"
    for column in columns:
        limbs.insert(
            0, f"lpad(string(pmod({column} + {carry}, {_BASE})), {_LIMB_DIGITS}, '0')"
        )
        carry = f"({column} + {carry} + {_BASE}L) DIV {_BASE} - 1"
    magnitude = {"_magnitude": f"trim(LEADING '0' FROM concat({', '.join(limbs)}))"}
    result_expr = (
        f"IF(_magnitude = '', '0', concat(IF({sign} < 0, '-', ''), _magnitude))"
    )
    return _with_columns(
        _with_columns(_with_columns(rows, columns), magnitude), {name: result_expr}
    )

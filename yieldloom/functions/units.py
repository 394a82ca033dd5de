"""Convert on-chain fixed-point integers to token amounts and annual rates.

Operands are cast to double first, because multiplying two 38-digit decimals overflows and dividing
them keeps only six decimal places. A null input or a zero divisor returns null.
"""

SECONDS_PER_DAY = 86_400
SECONDS_PER_YEAR = 31_536_000

# Reward programmes use a 365.25-day year, with speeds scaled by 1e15 and prices by 1e8.
REWARD_DAYS_PER_YEAR = 365.25
REWARD_VALUE_EXPONENT = 23


def scale_fixed_point(value: str, exponent: int | str) -> str:
    """Return ``value / 10^exponent``, where the exponent is a constant or a column."""
    if isinstance(exponent, int):
        return f"(double({value}) / 1e{exponent})"
    return f"try_divide(double({value}), pow(10, {exponent}))"


def annualize_rate(rate_per_second: str) -> str:
    """Convert a per-second rate scaled by 1e18 to a simple annual rate."""
    return f"({scale_fixed_point(rate_per_second, 18)} * {SECONDS_PER_YEAR})"


def daily_rewards(speed: str, price: str) -> str:
    """Return the value of the reward tokens emitted per day."""
    value = f"double({speed}) * {SECONDS_PER_DAY} * double({price})"
    return scale_fixed_point(value, REWARD_VALUE_EXPONENT)


def incentive_rate(speed: str, price: str, balance: str) -> str:
    """Return the annual reward yield on a balance given in token units."""
    return f"try_divide({daily_rewards(speed, price)} * {REWARD_DAYS_PER_YEAR}D, {balance})"


def indexed_balance(principal: str, index: str, decimals: str) -> str:
    """Apply an accrual index (scaled by 1e18) to a principal and convert it to token units."""
    accrued_balance = scale_fixed_point(f"double({index}) * double({principal})", 18)
    return scale_fixed_point(accrued_balance, decimals)


def utilization(borrowed: str, supplied: str) -> str:
    """Return the ratio of the borrowed amount to the supplied amount."""
    return f"try_divide(double({borrowed}), double({supplied}))"


def derived_supply_rate(
    borrow_rate: str, utilization_rate: str, earnings_share: str
) -> str:
    """Return the supply rate when lenders receive ``earnings_share`` (scaled by 1e18) of interest."""
    return scale_fixed_point(
        f"{borrow_rate} * {utilization_rate} * double({earnings_share})", 18
    )


def net_supply_rate(rate: str, incentive: str | None) -> str:
    """Add the incentive rate, if any, to the supply rate."""
    return f"({rate} + {incentive})" if incentive else rate


def net_borrow_rate(rate: str, incentive: str | None) -> str:
    """Subtract the incentive rate, if any, from the borrow rate. The result may be negative."""
    return f"({rate} - {incentive})" if incentive else rate


def underlying_symbol(symbol: str) -> str:
    """Extract the underlying asset's symbol from a lending token's, e.g. ``fUSDC`` to ``USDC``."""
    return f"substring({symbol}, 2)"

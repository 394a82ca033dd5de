"""Statistical expressions that return null when undefined, avoiding errors and rounding noise."""

MIN_VALUE_RANGE = 1e-12

# Added before the log transform so that near-zero rates do not dominate the result.
_RATE_OFFSET = 0.01


def _is_non_constant(column: str) -> str:
    return f"max({column}) - min({column}) >= {MIN_VALUE_RANGE}"


def correlation(x: str, y: str) -> str:
    """Aggregate two non-null columns into their Pearson correlation; null if either is constant."""
    pearson = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"IF({_is_non_constant(x)} AND {_is_non_constant(y)}, {pearson}, NULL)"


def slope(y: str, x: str) -> str:
    """Build an aggregate expression for the least-squares slope of ``y`` on ``x``.

    ``x`` must be null wherever ``y`` is null.
    """
    return f"IF({_is_non_constant(x)}, try_divide(covar_pop({x}, {y}), var_pop({x})), NULL)"


def array_median(values: str) -> str:
    """Return the exact median of a small array, or null if it is empty."""
    lower = f"get(sort_array({values}), int((size({values}) - 1) DIV 2))"
    upper = f"get(sort_array({values}), int(size({values}) DIV 2))"
    return f"(({lower} + {upper}) / 2)"


def log_rate(rate: str) -> str:
    """Convert a rate to a log2 scale so that deviations are comparable across markets."""
    return f"log2(IF({rate} < 0, 0, {rate}) + {_RATE_OFFSET}D)"


def rate_from_log(log_value: str) -> str:
    """Convert a :func:`log_rate` value back to a rate."""
    return f"(pow(2, {log_value}) - {_RATE_OFFSET}D)"

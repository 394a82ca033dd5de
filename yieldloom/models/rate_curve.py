"""Piecewise linear (kinked) regression of borrow rate on utilisation for each market."""

from pyspark.sql import DataFrame

from yieldloom.frames import aggregate, get_shuffle_partitions
from yieldloom.operators.history import MARKET_KEY

KINKS = tuple(percent / 100 for percent in range(50, 100, 5))

# Tolerances below which a regressor is treated as constant, or two regressors as collinear.
_MIN_VARIANCE = 1e-24
_MIN_INDEPENDENCE = 1e-12


def fit_rate_curves(history: DataFrame, min_points: int = 48) -> DataFrame:
    """Fit each market's base rate and two slopes by least squares, using the best of ``KINKS``.

    For a given kink the fit has a closed form in the points' variances and covariances, so one
    aggregation fits all markets and kinks. RMSE is then computed directly from the residuals,
    because the closed form loses precision when the fit is close.
    """
    points = (
        history.filter("borrow_rate_f IS NOT NULL AND utilization BETWEEN 0 AND 1")
        .selectExpr(*MARKET_KEY, "utilization", "borrow_rate_f AS rate")
        .repartition(get_shuffle_partitions(history.sparkSession), *MARKET_KEY)
    )
    low = "least(utilization, kink)"
    high = "greatest(utilization - kink, 0)"
    kinks = ", ".join(f"{kink}D" for kink in KINKS)
    moments = aggregate(
        points.selectExpr("*", f"explode(array({kinks})) AS kink"),
        [*MARKET_KEY, "kink"],
        "avg(rate) AS mean_rate",
        f"avg({low}) AS mean_low",
        f"avg({high}) AS mean_high",
        f"var_pop({low}) AS low_low",
        f"var_pop({high}) AS high_high",
        f"covar_pop({low}, {high}) AS low_high",
        f"covar_pop({low}, rate) AS low_rate",
        f"covar_pop({high}, rate) AS high_rate",
    )
    # Residual variance of the upper regressor after regressing it on the lower one.
    beta = f"IF(low_low > {_MIN_VARIANCE}, try_divide(low_high, low_low), 0)"
    residual_var = f"(high_high - {beta} * low_high)"
    fits = moments.selectExpr(
        "*",
        f"""IF({residual_var} > greatest({_MIN_VARIANCE}, {_MIN_INDEPENDENCE} * high_high),
               try_divide(high_rate - {beta} * low_rate, {residual_var}), 0) AS slope_high""",
    ).selectExpr(
        "*",
        f"""IF(low_low > {_MIN_VARIANCE}, try_divide(low_rate - slope_high * low_high, low_low), 0)
            AS slope_low""",
    )
    best_fits = aggregate(
        fits,
        MARKET_KEY,
        """max(struct(slope_low * low_rate + slope_high * high_rate AS explained,
                      kink,
                      mean_rate - slope_low * mean_low - slope_high * mean_high AS base_rate,
                      slope_low,
                      slope_high)) AS curve""",
    ).selectExpr(*MARKET_KEY, "curve.*")

    curve_columns = ["kink", "base_rate", "slope_low", "slope_high"]
    residual = f"(base_rate + slope_low * {low} + slope_high * {high} - rate)"
    return (
        aggregate(
            points.join(best_fits, list(MARKET_KEY)),
            [*MARKET_KEY, *curve_columns],
            "count(*) AS points",
            f"sqrt(avg({residual} * {residual})) AS rmse",
        )
        .filter(f"points >= {min_points}")
        .selectExpr(*MARKET_KEY, "points", *curve_columns, "rmse")
    )

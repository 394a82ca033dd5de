"""Anomaly scores per market-hour, used to flag rows for review before publication.

Jump signals compare a market with its preceding hours to detect the start of an incident, while
rate level signals keep a long incident flagged until it ends. The model fits a normal band per
market and signal, so a market that usually operates near the kink of its rate curve is not flagged
for that alone. Bands exclude a market's most extreme hours, and a new market's band is shrunk
heavily towards its protocol's, so an incident cannot mask itself by widening the band. The distance
outside the band is scaled by the typical variation of the protocol's markets.

Debt accrues interest every block, so values that are unchanged for hours indicate a stale response.
Each hour in such a run gets the run length as its score.
"""

from pyspark.sql import DataFrame

from yieldloom.frames import aggregate
from yieldloom.functions.statistics import array_median, log_rate
from yieldloom.operators.history import (
    PARTITION_BY_MARKET,
    MARKET_KEY,
    select_market_series,
    market_window_clause,
)
from yieldloom.sources.scratch import stage
from yieldloom.sources.store import Store

ANOMALY_THRESHOLD = 6.0

# Lookback window per jump signal. Balances drift, so theirs is short; rates are mean-reverting.
_BASELINE_HOURS = {"supply": 5, "debt": 5, "borrow_rate": 24}
_JUMP_SIGNALS = tuple(f"{name}_jump" for name in _BASELINE_HOURS)
_LEVEL_SIGNALS = ("supply_rate_level", "borrow_rate_level")
SIGNALS = (*_JUMP_SIGNALS, *_LEVEL_SIGNALS)

# Distance between the 5% and 95% quantiles of a normal distribution, in standard deviations.
_BAND_WIDTH_STDDEVS = 3.29
_IQR_STDDEVS = 1.349

# With fewer hours than this, one incident can fill an entire 5% tail. Around this threshold, the
# band blends smoothly from an IQR-based estimate to the empirical tail quantiles.
_MIN_HOURS_FOR_TAILS = 120

# Hours of history at which a market's own band and its protocol's have equal weight.
_PRIOR_WEIGHT_HOURS = 24

# A floor of about 1.4%, so that small moves in near-constant series are not flagged.
_MIN_SPREAD = 0.02


def compute_anomaly_signals(history: DataFrame) -> DataFrame:
    """Compute the log2-scale ``SIGNALS``, ``frozen_hours`` and ``incomplete`` per market-hour."""
    levels = select_market_series(
        history,
        "log2(1 + total_supply_f) AS supply",
        "log2(1 + total_borrow_f) AS debt",
        f"{log_rate('supply_rate_f')} AS supply_rate",
        f"{log_rate('borrow_rate_f')} AS borrow_rate",
        """IF(total_borrow_f > 0 AND total_supply_f + borrow_rate_f IS NOT NULL,
              struct(total_supply_f, total_borrow_f, borrow_rate_f), NULL) AS answer""",
    )
    changed = f"(answer = lag(answer) {market_window_clause()}) IS NOT TRUE AS changed"
    levels = levels.selectExpr("*", changed).selectExpr(
        "*", f"count_if(changed) {market_window_clause()} AS run"
    )
    baselines = (
        f"collect_list({name}) {market_window_clause(-hours, -1)} AS earlier_{name}"
        for name, hours in _BASELINE_HOURS.items()
    )
    return levels.selectExpr("*", *baselines).selectExpr(
        *MARKET_KEY,
        "hour",
        "supply + debt + supply_rate + borrow_rate IS NULL AS incomplete",
        f"nullif(count(*) OVER ({PARTITION_BY_MARKET}, run), 1) AS frozen_hours",
        *(
            f"{name} - {array_median(f'earlier_{name}')} AS {name}_jump"
            for name in _BASELINE_HOURS
        ),
        "supply_rate AS supply_rate_level",
        "borrow_rate AS borrow_rate_level",
    )


def fit_norms(signals: DataFrame) -> DataFrame:
    """Fit the normal ``band`` and the protocol-level ``spread`` for each market and signal."""
    probabilities = "array(0.05, 0.25, 0.5, 0.75, 0.95)"
    quantiles = (
        f"percentile_approx({signal}, {probabilities}) AS {signal}"
        for signal in SIGNALS
    )
    sides = [(signal, side) for signal in SIGNALS for side in ("below", "above")]

    def market_margin_sql(signal: str, side: str) -> str:
        tail = (
            f"{signal}[2] - {signal}[0]"
            if side == "below"
            else f"{signal}[4] - {signal}[2]"
        )
        stddev = f"({signal}[3] - {signal}[1]) / {_IQR_STDDEVS}"
        weight = f"pow(hours / {_MIN_HOURS_FOR_TAILS}, 6)"
        return f"({weight} * ({tail}) + {stddev} * {_BAND_WIDTH_STDDEVS} / 2) / ({weight} + 1)"

    def shrunk_margin_sql(signal: str, side: str) -> str:
        weighted_sum = (
            f"hours * {signal}_{side} + {_PRIOR_WEIGHT_HOURS} * usual_{signal}_{side}"
        )
        return f"({weighted_sum}) / (hours + {_PRIOR_WEIGHT_HOURS})"

    def spread_sql(signal: str) -> str:
        width = f"usual_{signal}_below + usual_{signal}_above"
        return f"greatest(({width}) / {_BAND_WIDTH_STDDEVS}, {_MIN_SPREAD})"

    markets = stage(
        aggregate(signals, MARKET_KEY, "count(*) AS hours", *quantiles).selectExpr(
            *MARKET_KEY,
            "hours",
            *(
                f"{s}[2] AS {s}" if s in _LEVEL_SIGNALS else f"0D AS {s}"
                for s in SIGNALS
            ),
            *(
                f"{market_margin_sql(signal, side)} AS {signal}_{side}"
                for signal, side in sides
            ),
        )
    )
    priors = (
        f"percentile_approx({s}_{side}, 0.5) AS usual_{s}_{side}" for s, side in sides
    )
    return markets.join(
        aggregate(markets, ["protocol"], *priors), "protocol", "left"
    ).selectExpr(
        *MARKET_KEY,
        *(
            f"array({s} - {shrunk_margin_sql(s, 'below')}, {s} + {shrunk_margin_sql(s, 'above')}) AS {s}_band"
            for s in SIGNALS
        ),
        *(f"{spread_sql(signal)} AS {signal}_spread" for signal in SIGNALS),
    )


def score_anomalies(signals: DataFrame, norms: DataFrame) -> DataFrame:
    """Return each row's largest distance outside a band, in spreads (``score``), and its ``signal``.

    A row is ``suspect`` if it scores at least ``ANOMALY_THRESHOLD`` or has a missing value. A jump
    that reaches the threshold is reported in preference to a level, because it marks the start of
    an incident.
    """

    def score_sql(signal: str) -> str:
        distance = f"greatest({signal}_band[0] - {signal}, {signal} - {signal}_band[1])"
        return f"struct(greatest({distance} / {signal}_spread, 0) AS score, '{signal}' AS signal)"

    stale_score = (
        "struct(double(coalesce(frozen_hours, 0)) AS score, 'frozen' AS signal)"
    )
    return (
        signals.join(norms, list(MARKET_KEY), "left")
        .selectExpr(
            "*", f"greatest({', '.join(map(score_sql, _JUMP_SIGNALS))}) AS jump"
        )
        .selectExpr(
            "*",
            f"greatest(jump, {', '.join(map(score_sql, _LEVEL_SIGNALS))}, {stale_score}) AS worst",
        )
        .selectExpr(
            *MARKET_KEY,
            "hour",
            "worst.score",
            f"""CASE WHEN jump.score >= {ANOMALY_THRESHOLD} THEN jump.signal
                     WHEN worst.score > 0 THEN worst.signal END AS signal""",
            "incomplete",
            f"incomplete OR worst.score >= {ANOMALY_THRESHOLD} AS suspect",
        )
    )


def find_anomalies(store: Store, history: DataFrame) -> DataFrame:
    """Fit the norms, publish them as ``anomaly_norms``, and use them to score every market-hour."""
    signals = stage(compute_anomaly_signals(history))
    return score_anomalies(signals, store.publish("anomaly_norms", fit_norms(signals)))

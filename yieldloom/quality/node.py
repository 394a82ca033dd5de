"""Health metrics for the chain node, computed from the log of call attempts."""

from pyspark.sql import DataFrame

from yieldloom.frames import aggregate


def call_failure_report(call_log: DataFrame) -> DataFrame:
    """Report attempts, failures, retries and most frequent error per day, protocol and method."""
    group_keys = ["day", "protocol", "method"]
    is_failure = "(NOT ok OR result IS NULL)"
    attempts = call_log.selectExpr(
        "call_id",
        "date(fetched_at) AS day",
        "protocol",
        "method",
        "attempt > 1 AS retried",
        f"IF({is_failure}, block, NULL) AS failed_block",
        f"IF({is_failure}, lower(trim(error)), NULL) AS error",
    ).distinct()
    totals = aggregate(
        attempts,
        group_keys,
        "count(*) AS attempts",
        "count(failed_block) AS failures",
        "count(failed_block) / count(*) AS failure_rate",
        "count_if(retried) AS retries",
        "count(DISTINCT failed_block) AS blocks_hit",
    )
    error_counts = aggregate(attempts, [*group_keys, "error"], "count(error) AS times")
    top_errors = aggregate(
        error_counts, group_keys, "min(struct(-times, error)).error AS top_error"
    )
    return totals.join(top_errors, group_keys)


def approx_call_latency(call_log: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Return approximate latency percentiles per protocol, method and call outcome.

    The relative rank error is at most ``1 / accuracy``.
    """
    group_keys = ["protocol", "method", "ok"]
    attempts = call_log.filter("latency_ms IS NOT NULL").selectExpr(
        "call_id", *group_keys, "latency_ms"
    )
    return aggregate(
        attempts.distinct(),
        group_keys,
        "count(*) AS attempts",
        "max(latency_ms) AS max_ms",
        f"percentile_approx(latency_ms, array(0.5, 0.95, 0.99), {accuracy}) AS ms",
    ).selectExpr(
        *group_keys,
        "attempts",
        "max_ms",
        "ms[0] AS p50_ms",
        "ms[1] AS p95_ms",
        "ms[2] AS p99_ms",
    )

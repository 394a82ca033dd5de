"""Time series checks for timeline inconsistencies, gaps in market history and stale data."""

from pyspark.sql import DataFrame

from yieldloom.functions.clock import epoch_hours, hour_start
from yieldloom.operators.history import (
    MARKET_KEY,
    aggregate_consecutive_runs,
    select_market_series,
    market_window_clause,
)
from yieldloom.operators.timeline import min_block_per_hour, build_timeline_rows


def timeline_audit(timeline: DataFrame, headers: DataFrame) -> DataFrame:
    """Return one row per stored hour and failed check. The windows run over one row per hour."""
    hours = timeline.selectExpr(
        "hour", "first_block", f"{epoch_hours('hour')} AS hour_number"
    )
    asc_window = "OVER (ORDER BY hour_number)"
    desc_window = "OVER (ORDER BY hour_number DESC)"
    checks = {
        "no_block": "first_block IS NULL",
        "gap_after": f"lead(hour_number) {asc_window} > hour_number + 1",
        "backwards": f"max(first_block) {asc_window} > first_block",
        "not_first": "first_header < first_block",
        "shared_block": "count(first_block) OVER (PARTITION BY first_block) > 1",
    }
    inconsistent_df = (
        hours.join(min_block_per_hour(headers), "hour_number", "full")
        .selectExpr("*", f"min(block) {desc_window} AS first_header")
        .filter("hour IS NOT NULL")
        .selectExpr(
            "*", *(f"{condition} AS {name}" for name, condition in checks.items())
        )
        .unpivot(["hour", "first_block"], list(checks), "finding", "applies")
        .filter("applies")
        .selectExpr("hour", "finding", "first_block")
    )
    too_early_df = (
        hours.join(headers.selectExpr("block AS first_block", "ts"), "first_block")
        .filter("ts < hour")
        .selectExpr("hour", "'too_early' AS finding", "first_block")
        .distinct()
    )
    return inconsistent_df.unionByName(too_early_df)


def find_timeline_corrections(timeline: DataFrame, headers: DataFrame) -> DataFrame:
    """Return corrected timeline rows for lookups that failed or conflict with a block header.

    ``old_block`` is the stored block, which is retained for hours outside the headers' range.
    """
    findings = timeline_audit(timeline, headers)
    invalid_hours = findings.filter("finding IN ('no_block', 'not_first', 'too_early')")
    rebuilt_df = build_timeline_rows(headers).selectExpr(
        "hour", "first_block AS header_block"
    )
    return (
        timeline.join(invalid_hours, "hour", "left_semi")
        .join(rebuilt_df, "hour", "left")
        .selectExpr(
            "timestamp",
            "hour",
            "first_block AS old_block",
            "coalesce(header_block, first_block) AS first_block",
        )
    )


def capture_gap_runs(history: DataFrame) -> DataFrame:
    """Return the gaps in each market's history, with the protocol-wide outage hours in each.

    Each hour in which a protocol has data gets a row number. The row numbers at a gap's boundaries
    then give the count of such hours inside it, regardless of the gap's length.
    """
    market_series = select_market_series(history)
    hour_ranks = (
        market_series.selectExpr("protocol", "hour_number")
        .distinct()
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY protocol ORDER BY hour_number) AS seen",
        )
    )
    prev_ranks = hour_ranks.selectExpr(
        "protocol", "hour_number AS previous", "seen AS seen_before"
    )
    return (
        market_series.selectExpr(
            "*", f"lag(hour_number) {market_window_clause()} AS previous"
        )
        .filter("hour_number - previous > 1")
        .join(hour_ranks, ["protocol", "hour_number"])
        .join(prev_ranks, ["protocol", "previous"])
        .selectExpr(
            *MARKET_KEY,
            f"{hour_start('previous + 1')} AS gap_start",
            f"{hour_start('hour_number - 1')} AS gap_end",
            "hour_number - previous - 1 AS missing_hours",
            "hour_number - previous - (seen - seen_before) AS outage_hours",
        )
    )


def frozen_market_runs(history: DataFrame, min_hours: int = 6) -> DataFrame:
    """Return periods in which a market with debt was unchanged, a sign of stale node responses."""
    metrics = ["total_borrow_f", "total_supply_f", "borrow_rate_f"]
    condition = "total_borrow_f > 0 AND total_supply_f IS NOT NULL AND borrow_rate_f IS NOT NULL"
    return (
        aggregate_consecutive_runs(
            select_market_series(history, *metrics, where=condition), metrics
        )
        .filter(f"hours >= {min_hours}")
        .selectExpr(*MARKET_KEY, "start_hour", "end_hour", "hours", "total_borrow_f")
    )

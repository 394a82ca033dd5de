"""Utilisation alerts with hysteresis: open at one threshold and close only below a lower one."""

from pyspark.sql import DataFrame

from yieldloom.analytics.markets import HIGH_UTILIZATION_THRESHOLD
from yieldloom.frames import aggregate
from yieldloom.functions.units import utilization
from yieldloom.operators.ordered import PRECEDING_ROWS_FRAME
from yieldloom.sources.blocks import BLOCKS_PER_RANGE, block_bucket

RECOVERED_UTILIZATION = 0.90

# The block range within which readings are aggregated.
SCOPE_EXPR = f"{block_bucket('block', BLOCKS_PER_RANGE)} AS scope"
_FINALIZED_CONDITION = "stretch > 0 AND closed_block IS NOT NULL"


def silo_utilization(snapshots_df: DataFrame) -> DataFrame:
    """Compute utilisation for silo snapshots with a non-null borrow amount and positive deposits."""
    borrowed_col = "total_borrow_amount_with_interest"
    deposits_col = "total_deposits_with_interest"
    return snapshots_df.filter(
        f"{borrowed_col} IS NOT NULL AND {deposits_col} > 0"
    ).selectExpr(
        "silo_address",
        "block",
        f"{utilization(borrowed_col, deposits_col)} AS utilization",
    )


def utilization_alerts(
    readings_df: DataFrame,
    opens_at: float = HIGH_UTILIZATION_THRESHOLD,
    closes_below: float = RECOVERED_UTILIZATION,
) -> DataFrame:
    """Return one row per alert from :func:`silo_utilization` readings, per silo in block order.

    A reading below ``closes_below`` ends the current segment (the ``stretch`` column), so each
    segment contains at most one alert. Segments are first aggregated within each block range.
    Only a range's first and last segments can cross a range boundary, so only those are merged
    in a window over the whole silo.
    """
    return build_alerts_from_summaries(
        summarize_block_ranges(readings_df, opens_at, closes_below)
    )


def summarize_block_ranges(
    readings_df: DataFrame,
    opens_at: float = HIGH_UTILIZATION_THRESHOLD,
    closes_below: float = RECOVERED_UTILIZATION,
) -> DataFrame:
    """Aggregate readings into segments per silo and block range (``SCOPE_EXPR``).

    Keep only segments that contain an alert or may cross a range boundary.
    """
    if closes_below > opens_at:
        raise ValueError("an alert cannot close above the level at which it opens")
    open_condition = f"utilization >= {opens_at}D"
    close_condition = f"utilization < {closes_below}D"
    segments_df = readings_df.distinct().selectExpr(
        "silo_address",
        SCOPE_EXPR,
        "block AS first_block",
        f"IF({open_condition}, block, NULL) AS opened_block",
        f"IF({close_condition}, block, NULL) AS closed_block",
        f"IF({close_condition}, 0L, 1L) AS readings",
        f"IF({open_condition}, 1L, 0L) AS snapshots",
        "utilization AS peak_utilization",
    )
    return _merge_segments(segments_df).filter(
        f"opened_block IS NOT NULL OR NOT ({_FINALIZED_CONDITION})"
    )


def build_alerts_from_summaries(summaries_df: DataFrame) -> DataFrame:
    """Merge the output of :func:`summarize_block_ranges` into alerts.

    The input must include all range summaries for each silo it contains.
    """
    regrouped_df = summaries_df.selectExpr(
        f"IF({_FINALIZED_CONDITION}, scope, NULL) AS scope", "* EXCEPT (scope, stretch)"
    )
    return (
        _merge_segments(regrouped_df)
        .filter("opened_block IS NOT NULL")
        .selectExpr(
            "silo_address",
            "opened_block",
            "closed_block",
            "snapshots",
            "peak_utilization",
        )
    )


def _merge_segments(segments_df: DataFrame) -> DataFrame:
    """Merge consecutive segments per silo and ``scope``, up to and including each closing segment.

    ``readings`` counts a segment's readings at or above the close threshold, and ``snapshots``
    counts those from its first opening reading onward. If an earlier segment already opened the
    alert, all of the segment's ``readings`` count towards the merged ``snapshots``.
    """
    preceding_window = f"ORDER BY first_block {PRECEDING_ROWS_FRAME}"
    numbered_df = segments_df.selectExpr(
        "*",
        f"count(closed_block) OVER (PARTITION BY silo_address, scope {preceding_window}) AS stretch",
    ).selectExpr(
        "*",
        f"""count(opened_block) OVER (PARTITION BY silo_address, scope, stretch {preceding_window}) > 0
            AS already_open""",
    )
    return aggregate(
        numbered_df,
        ["silo_address", "scope", "stretch"],
        "min(first_block) AS first_block",
        "min(opened_block) AS opened_block",
        "min(closed_block) AS closed_block",
        "sum(readings) AS readings",
        "sum(IF(already_open, readings, snapshots)) AS snapshots",
        "max(peak_utilization) AS peak_utilization",
    )

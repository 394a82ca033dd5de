"""Market parameter history as SCD Type 2 versions, each valid for a range of blocks.

Blocks outside the hourly timeline are included, so a market's series is unbounded. Versions are
therefore computed within fixed-size block ranges first. Only the first and last version of a range
can continue into an adjacent range, so only those two are merged across the whole series.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.frames import aggregate, union_all
from yieldloom.operators.ordered import PRECEDING_ROWS_FRAME, add_running_totals
from yieldloom.protocols import COMPOUND, DOLOMITE, Protocol
from yieldloom.sources.blocks import BLOCKS_PER_RANGE, block_bucket
from yieldloom.sources.schemas import WIDE_DECIMAL, Table, TableReader
from yieldloom.sources.scratch import stage

# Snapshot columns that are set by governance rather than driven by market activity.
TRACKED_PARAMETERS = {
    COMPOUND: (
        "base_tracking_supply_speed",
        "base_tracking_borrow_speed",
        "borrow_kink",
        "tracking_index_scale",
        "base_index_scale",
    ),
    DOLOMITE: ("get_earnings_rate",),
}

_SERIES_KEY = ("protocol", "market_id", "parameter")

PARAMETER_HISTORY = Table(
    "market_parameter_history",
    {
        **dict.fromkeys(_SERIES_KEY, "string"),
        **dict.fromkeys(("from_block", "to_block"), "bigint"),
        **dict.fromkeys(("value", "previous_value"), WIDE_DECIMAL),
        "snapshots": "bigint",
    },
    key=(*_SERIES_KEY, "from_block"),
)


def build_parameter_history(
    read: TableReader, blocks_per_range: int = BLOCKS_PER_RANGE
) -> DataFrame:
    """Return one row per run of consecutive equal values for each market and parameter.

    A version is valid from ``from_block`` (inclusive) to ``to_block`` (exclusive, null if current).
    Nulls and gaps do not close a version, duplicate rows count once, and reverting to an earlier
    value opens a new one. ``blocks_per_range`` limits rows per task and does not affect the result.
    """
    runs = (
        compute_runs_by_block_range(read(p.table), p, blocks_per_range)
        for p in TRACKED_PARAMETERS
    )
    return merge_runs(stage(union_all(runs)))


def expand_versions_by_hour(versions: DataFrame, timeline: DataFrame) -> DataFrame:
    """Explode each stored version to one row per hour whose block falls in its validity range.

    Hours without a snapshot are included; hours without a block, or before a series' first value,
    are not. To avoid a range join, each version's boundaries are ranked among the sampled blocks
    and the ranks between them are exploded. The timeline (8,760 rows a year) is broadcast.
    """
    hours = timeline.selectExpr("hour", "first_block AS block").dropna()
    boundaries = versions.selectExpr(
        "explode(array(from_block, to_block)) AS block", "0L AS sampled"
    )
    blocks = boundaries.dropna().unionByName(hours.selectExpr("block", "1L AS sampled"))
    blocks = aggregate(blocks, ["block"], "max(sampled) AS sampled")
    ranks = stage(add_running_totals(blocks, [], ["block"], ["sampled"]))

    start_ranks = ranks.selectExpr(
        "block AS from_block", "sampled_before AS first", "sampled_total"
    )
    end_ranks = ranks.selectExpr("block AS to_block", "sampled_before AS beyond")
    ranked_hours = hours.join(
        ranks.selectExpr("block", "sampled_before AS rank"), "block"
    )
    return (
        versions.join(start_ranks, "from_block")
        .join(end_ranks, "to_block", "left")
        .selectExpr("*", "coalesce(beyond, sampled_total) - 1 AS last")
        .filter("first <= last")
        .selectExpr("*", "explode(sequence(first, last)) AS rank")
        # Broadcast explicitly: Spark's size estimate for the left side ignores the explode.
        .join(F.broadcast(ranked_hours), "rank")
        .select(*_SERIES_KEY, "hour", "block", "value", "from_block")
    )


def merge_runs(runs: DataFrame) -> DataFrame:
    """Merge the stored runs of all block ranges into complete versions."""
    is_boundary = "previous_value IS NULL OR to_block IS NULL"
    return runs.filter(f"NOT ({is_boundary})").unionByName(
        _merge_boundary_runs(runs.filter(is_boundary))
    )


def compute_runs_by_block_range(
    snapshots: DataFrame, protocol: Protocol, blocks_per_range: int = BLOCKS_PER_RANGE
) -> DataFrame:
    """Compute versions within each block range, emitting a row only when a parameter changes."""
    table = protocol.table
    parameters = TRACKED_PARAMETERS[protocol]
    range_partition = "PARTITION BY market_id, stretch"
    bucketed = snapshots.selectExpr(
        f"string({table.market}) AS market_id",
        f"{block_bucket(table.block, blocks_per_range)} AS stretch",
        f"{table.block} AS block",
        *parameters,
    )
    preceding_window = f"OVER ({range_partition} ORDER BY block {PRECEDING_ROWS_FRAME})"
    parameter_structs = ", ".join(
        f"""struct('{name}' AS parameter,
                   {name} AS value,
                   last({name}, true) {preceding_window} AS previous_value,
                   count({name}) {preceding_window} AS seen,
                   count({name}) OVER ({range_partition}) AS total)"""
        for name in parameters
    )
    changes = (
        bucketed.distinct()
        .selectExpr(
            "market_id", "stretch", "block", f"array({parameter_structs}) AS readings"
        )
        .selectExpr("market_id", "stretch", "block", "inline(readings)")
        .filter("value IS NOT NULL AND value IS DISTINCT FROM previous_value")
    )
    parameter_window = f"OVER ({range_partition}, parameter ORDER BY block)"
    return changes.selectExpr(
        f"'{protocol.name}' AS protocol",
        "market_id",
        "parameter",
        "block AS from_block",
        f"lead(block) {parameter_window} AS to_block",
        "value",
        "previous_value",
        f"coalesce(lead(seen) {parameter_window}, total) - seen AS snapshots",
    )


def _merge_boundary_runs(boundary_runs: DataFrame) -> DataFrame:
    """Link each block range's last run to the next range's first, merging runs of equal value."""
    series_window = f"OVER (PARTITION BY {', '.join(_SERIES_KEY)} ORDER BY from_block)"
    linked = boundary_runs.selectExpr(
        "* EXCEPT (previous_value, to_block)",
        f"coalesce(previous_value, lag(value) {series_window}) AS previous_value",
        f"coalesce(to_block, lead(from_block) {series_window}) AS to_block",
    )
    version_expr = (
        f"count_if(value IS DISTINCT FROM previous_value) {series_window} AS version"
    )
    return aggregate(
        linked.selectExpr("*", version_expr),
        [*_SERIES_KEY, "version", "value"],
        "min(from_block) AS from_block",
        "max_by(to_block, from_block) AS to_block",
        "min_by(previous_value, from_block) AS previous_value",
        "sum(snapshots) AS snapshots",
    ).drop("version")

"""The deduplicated hourly market history used by every analysis.

A market has at most one row per timeline hour (8,760 a year) regardless of table size, so windows
partitioned by market are always small. Windows partitioned by hour, coin or protocol are not, so
the analyses aggregate or use :mod:`yieldloom.operators.ordered` instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.frames import aggregate
from yieldloom.functions.clock import epoch_hours
from yieldloom.functions.units import utilization
from yieldloom.operators.rates import MEASURES, attach_hour, normalize
from yieldloom.protocols import PROTOCOLS, Protocol
from yieldloom.sources.schemas import ASSETS, HOURLY_BLOCKS, TableReader

MARKET_KEY = ("protocol", "market_id")
HISTORY_COLUMNS = (
    *MARKET_KEY,
    "hour",
    "block_number",
    "market_name",
    "coin",
    *MEASURES,
    "utilization",
)

# market_id comes first because sort comparisons are fastest on the leading key.
PARTITION_BY_MARKET = "PARTITION BY market_id, protocol"

# A compact final sort key that lets range partitioning split many markets with equal values.
MARKET_HASH = "hash(protocol, market_id) AS market_hash"


def to_history(
    rates: DataFrame,
    timeline: DataFrame,
    assets: DataFrame,
    where: str = "true",
    by_market: bool = False,
    named: bool = True,
) -> DataFrame:
    """Return one row per market and hour from normalised snapshots, with coin and utilisation."""
    coins = assets.selectExpr("lower(addr) AS coin_address", "symbol")
    enriched = attach_hour(rates, timeline, how="inner").join(
        coins, F.expr("lower(debt_asset_address) = coin_address"), "left"
    )
    history = enriched.selectExpr(
        *MARKET_KEY,
        "hour",
        "block_number",
        "market_name",
        "coalesce(symbol, 'other') AS coin",
        *MEASURES,
        f"{utilization('total_borrow_f', 'total_supply_f')} AS utilization",
        "unit_value",
    ).filter(where)
    if by_market:
        history = history.repartition("market_id", "protocol")
    # Duplicates share their coin and name. Using both as keys leaves only numbers in the aggregation
    # buffer, which keeps this a hash aggregation. Unused measures are still pruned from the scans.
    if named:
        return history.dropDuplicates([*MARKET_KEY, "hour", "coin", "market_name"])
    return history.drop("market_name").dropDuplicates([*MARKET_KEY, "hour", "coin"])


def market_history(
    read: TableReader,
    protocols: Sequence[Protocol] = PROTOCOLS,
    where: str = "true",
    by_market: bool = False,
    named: bool = True,
) -> DataFrame:
    """Build the history from the raw tables, with ``HISTORY_COLUMNS`` and ``unit_value``.

    Pass selective filters on the measures as ``where``, since Spark cannot push them below the
    deduplication shuffle. With ``by_market``, downstream windows partitioned by market reuse that
    shuffle. Set ``named=False`` to keep ``market_name`` out of the shuffle, since Spark cannot
    prune it.
    """
    rates = normalize(read, protocols, distinct_lookups=True)
    return to_history(rates, read(HOURLY_BLOCKS), read(ASSETS), where, by_market, named)


def select_market_series(
    history: DataFrame, *columns: str, where: str = "true"
) -> DataFrame:
    """Select market key, hour and ``columns`` of matching rows for :func:`market_window_clause`."""
    return history.filter(where).selectExpr(
        *MARKET_KEY, "hour", f"{epoch_hours('hour')} AS hour_number", *columns
    )


def market_window_clause(start: int | None = None, end: int = 0) -> str:
    """Build a per-market, time-ordered ``OVER`` clause for :func:`select_market_series` output.

    The range frame spans ``start`` to ``end`` hours relative to the current row, negative being
    earlier. The default frame is unbounded preceding, which also works with ``lag`` and ``lead``.
    """
    frame = (
        ""
        if start is None
        else f"RANGE BETWEEN {_frame_bound(start)} AND {_frame_bound(end)}"
    )
    return f"OVER ({PARTITION_BY_MARKET} ORDER BY hour_number {frame})"


def aggregate_consecutive_runs(
    series: DataFrame, group_cols: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Aggregate each market's maximal runs of consecutive hours with equal ``group_cols``.

    Uses gaps and islands: hour minus row number is constant within a run and serves as its ID.
    """
    partition_cols = [*group_cols, *MARKET_KEY]
    row_number = f"row_number() OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY hour_number)"
    return aggregate(
        series.selectExpr("*", f"hour_number - {row_number} AS run"),
        [*partition_cols, "run"],
        "min(hour) AS start_hour",
        "max(hour) AS end_hour",
        "count(*) AS hours",
        *agg_exprs,
    ).drop("run")


def _frame_bound(offset: int) -> str:
    if offset == 0:
        return "CURRENT ROW"
    return f"{-offset} PRECEDING" if offset < 0 else f"{offset} FOLLOWING"

"""Checks on the raw snapshot tables for rule violations and accrual index regressions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.frames import aggregate, union_all
from yieldloom.functions.literals import quote_all
from yieldloom.operators.history import PARTITION_BY_MARKET, MARKET_KEY
from yieldloom.operators.ordered import PRECEDING_ROWS_FRAME
from yieldloom.operators.registry import get_registered_markets
from yieldloom.protocols import AAVE, DOLOMITE, REGISTERED_PROTOCOLS, Protocol
from yieldloom.sources.blocks import BLOCKS_PER_RANGE, block_bucket
from yieldloom.sources.schemas import SNAPSHOT_TABLES, SnapshotTable, TableReader

_REGISTERED_PROTOCOL_BY_TABLE = {
    protocol.table: protocol for protocol in REGISTERED_PROTOCOLS
}


def _violation_conditions(table: SnapshotTable) -> dict[str, str]:
    """Map each of the table's rules to a SQL predicate matching distinct rows that violate it."""
    rules = {
        "null_value": " OR ".join(f"{column} IS NULL" for column in table.columns),
        "repeat": "copies > 1",
        "off_timeline": "sampled_block IS NULL",
    }
    if table in _REGISTERED_PROTOCOL_BY_TABLE:
        rules["unknown_market"] = "listed_market IS NULL"
    return rules


def find_rule_violations(
    table: SnapshotTable, snapshots: DataFrame, timeline: DataFrame, markets: DataFrame
) -> DataFrame:
    """Return each distinct invalid row as JSON, with its ``copies`` and the violated ``rules``."""
    sampled_blocks = timeline.selectExpr("first_block AS sampled_block").distinct()
    df = aggregate(snapshots, table.columns, "count(*) AS copies").join(
        sampled_blocks, F.expr(f"{table.block} = sampled_block"), "left"
    )
    if protocol := _REGISTERED_PROTOCOL_BY_TABLE.get(table):
        registry = get_registered_markets(markets, [protocol]).selectExpr(
            "market AS listed_market"
        )
        df = df.join(
            registry, F.expr(f"string({table.market}) = listed_market"), "left"
        )
    rules = _violation_conditions(table)
    rule_exprs = ", ".join(
        f"IF({condition}, '{rule}', NULL)" for rule, condition in rules.items()
    )
    return df.filter(" OR ".join(rules.values())).selectExpr(
        f"'{table.name}' AS table_name",
        f"array_compact(array({rule_exprs})) AS rules",
        "copies",
        f"to_json(struct({', '.join(table.columns)}), map('ignoreNullFields', 'false')) AS row",
    )


def count_violations(read: TableReader, violations: DataFrame) -> DataFrame:
    """Count checked and failed rows for every snapshot table and rule, including zero counts."""
    checked_counts = union_all(
        read(table)
        .selectExpr("count(*) AS rows_checked")
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"explode(array({quote_all(_violation_conditions(table))})) AS rule",
            "rows_checked",
        )
        for table in SNAPSHOT_TABLES
    )
    failed_counts = aggregate(
        violations.selectExpr("table_name", "copies", "explode(rules) AS rule"),
        ["table_name", "rule"],
        "sum(IF(rule = 'repeat', copies - 1, copies)) AS rows_failed",
    )
    return checked_counts.join(failed_counts, ["table_name", "rule"], "left").fillna(0)


def find_accrual_index_regressions(
    aave_df: DataFrame, dolomite_df: DataFrame
) -> DataFrame:
    """Return snapshots whose accrual index is below its maximum over earlier blocks.

    Blocks that are not on the timeline are included, so a market's series is unbounded. Maxima are
    therefore computed within each block range first, and only one per range feeds the running
    maximum over the whole series.
    """

    def select_indexes(
        df: DataFrame, protocol: Protocol, supply_col: str, borrow_col: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{protocol.name}' AS protocol",
            f"string({protocol.table.market}) AS market_id",
            "block",
            f"{supply_col} AS supply",
            f"{borrow_col} AS borrow",
        )

    accrual_indexes = (
        select_indexes(aave_df, AAVE, "liquidity_index", "variable_borrow_index")
        .unionByName(
            select_indexes(dolomite_df, DOLOMITE, "supply_index", "borrow_index")
        )
        .selectExpr("*", f"{block_bucket('block', BLOCKS_PER_RANGE)} AS bucket")
    )
    bucket_keys = ["market_id", "protocol", "bucket"]
    peak_exprs = {
        side: f"max(struct({side} AS value, -block AS age))"
        for side in ("supply", "borrow")
    }
    bucket_window = (
        f"OVER ({PARTITION_BY_MARKET} ORDER BY bucket {PRECEDING_ROWS_FRAME})"
    )
    block_window = (
        f"OVER ({PARTITION_BY_MARKET}, bucket ORDER BY block {PRECEDING_ROWS_FRAME})"
    )
    prior_bucket_peaks = aggregate(
        accrual_indexes,
        bucket_keys,
        *(f"{expr} AS {side}" for side, expr in peak_exprs.items()),
    ).selectExpr(
        *bucket_keys,
        *(f"max({side}) {bucket_window} AS {side}_carried" for side in peak_exprs),
    )
    indexes_with_peaks = (
        accrual_indexes.distinct()
        .join(prior_bucket_peaks, bucket_keys)
        .selectExpr(
            "*",
            *(
                f"greatest({side}_carried, {expr} {block_window}) AS {side}_peak"
                for side, expr in peak_exprs.items()
            ),
        )
    )
    stack_args = ", ".join(f"'{side}', {side}, {side}_peak" for side in peak_exprs)
    return (
        indexes_with_peaks.selectExpr(
            "*", f"stack(2, {stack_args}) AS (side, index_value, peak)"
        )
        .filter("index_value < peak.value")
        .selectExpr(
            *MARKET_KEY,
            "side",
            "block",
            "index_value",
            "peak.value AS earlier_peak",
            "-peak.age AS peak_block",
        )
    )

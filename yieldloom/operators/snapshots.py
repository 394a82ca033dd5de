"""Build snapshot rows from decoded contract call results."""

from pyspark.sql import DataFrame

from yieldloom.frames import aggregate
from yieldloom.operators.calls import plan_market_reads, phase_condition
from yieldloom.protocols import Protocol, ContractRead
from yieldloom.sources.node import HASHED_READ_KEY, with_read_hash
from yieldloom.sources.schemas import SnapshotTable


def build_snapshots(
    protocol: Protocol, table: SnapshotTable, work_items: DataFrame, decoded: DataFrame
) -> DataFrame:
    """Build the rows of ``table`` for which every required call result is present and valid."""
    valid_results = decoded.filter(f"protocol = '{protocol.name}' AND usable")
    for read in protocol.reads:
        if read.lists is table:
            return _explode_list_results(protocol, read, valid_results)
    return _pivot_market_reads(
        protocol, work_items.filter(f"protocol = '{protocol.name}'"), valid_results
    )


def _field_cast_exprs(protocol: Protocol, read: ContractRead) -> dict[str, str]:
    return {
        name: f"CAST(record[{index}] AS {sql_type})"
        for index, (name, sql_type) in enumerate(protocol.field_types(read).items())
    }


def _explode_list_results(
    protocol: Protocol, read: ContractRead, valid_results: DataFrame
) -> DataFrame:
    """Explode list results into one row per distinct element and block."""
    cast_exprs = _field_cast_exprs(protocol, read)
    return (
        valid_results.filter(f"method = '{read.method}'")
        .selectExpr("block", "explode(records) AS record")
        .selectExpr(
            *(f"{expr} AS {name}" for name, expr in cast_exprs.items()), "block"
        )
        .distinct()
    )


def _pivot_market_reads(
    protocol: Protocol, work_items: DataFrame, valid_results: DataFrame
) -> DataFrame:
    """Pivot each market's read results into one row per market and block."""
    label_exprs = [f"{expr} AS {name}" for name, expr in protocol.labels.items()]
    # A dependent read runs once per contract and block, so the join ignores its argument.
    is_dependent = phase_condition([protocol], dependent=True) or "false"
    results = valid_results.selectExpr(
        "* EXCEPT (args)",
        f"IF({is_dependent}, '', args) AS args",
        "records[0] AS record",
    )
    # Spark's size estimate ignores the fan-out from work items to reads, so it would broadcast them.
    reads = plan_market_reads(work_items, [protocol], *label_exprs).hint("merge")
    pivoted = aggregate(
        with_read_hash(reads).join(with_read_hash(results), HASHED_READ_KEY),
        [*protocol.labels, f"block AS {protocol.table.block}"],
        "count(*) AS answered",
        *(
            f"max(IF(read_number = {read_number}, {expr}, NULL)) AS {name}"
            for read_number, read in enumerate(protocol.reads)
            for name, expr in _field_cast_exprs(protocol, read).items()
        ),
    )
    return pivoted.filter(f"answered >= {len(protocol.reads)}").selectExpr(
        *protocol.table.columns
    )

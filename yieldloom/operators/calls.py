"""Planning of contract reads for pending work, and decoding and validation of the responses."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from yieldloom.frames import aggregate
from yieldloom.functions.json_values import (
    validated_value,
    item_at,
    nested_array,
    parse_array,
)
from yieldloom.functions.literals import quote_all
from yieldloom.operators.backlog import PROTOCOL_BLOCK_KEY
from yieldloom.protocols import WHOLE_RESULT, Protocol, ContractRead
from yieldloom.sources.node import RESPONSE_COLUMNS, READ_KEY

DECODED_COLUMNS = RESPONSE_COLUMNS | {
    "records": "array<array<string>>",
    "usable": "boolean",
}


def plan_market_reads(
    work: DataFrame, protocols: Sequence[Protocol], *passthrough: str
) -> DataFrame:
    """Return one row per market, block and read, plus the ``passthrough`` expressions on ``work``.

    ``read_number`` is the read's index in its protocol's list. A ``dependent`` read has no
    argument yet.
    """

    def read_struct_sql(index: int, read: ContractRead) -> str:
        args = "".join(f", coalesce({column}, '')" for column in read.args)
        return f"""struct(
            {index} AS read_number,
            {read.after is not None} AS dependent,
            coalesce({read.target}, '') AS contract,
            '{read.method}' AS method,
            concat_ws(','{args}) AS args)"""

    def when_clause_sql(protocol: Protocol) -> str:
        reads = ", ".join(
            read_struct_sql(index, read) for index, read in enumerate(protocol.reads)
        )
        return f"WHEN '{protocol.name}' THEN array({reads})"

    protocol_reads = f"CASE protocol {' '.join(map(when_clause_sql, protocols))} END"
    return work.selectExpr(
        *PROTOCOL_BLOCK_KEY, *passthrough, f"inline({protocol_reads})"
    )


def plan_calls(work: DataFrame, protocols: Sequence[Protocol]) -> DataFrame:
    """Return the first-phase reads, deduplicating those shared by several markets."""
    return (
        plan_market_reads(work, protocols)
        .filter("NOT dependent")
        .selectExpr(*READ_KEY)
        .distinct()
    )


def plan_dependent_calls(
    decoded: DataFrame, protocols: Sequence[Protocol]
) -> DataFrame:
    """Return the second-phase reads, each taking a valid first-phase result as its argument."""
    dependent_methods = ", ".join(
        f"IF(protocol = '{protocol.name}' AND method = '{read.after}', '{read.method}', NULL)"
        for protocol in protocols
        for read in protocol.reads
        if read.after
    )
    return decoded.filter("usable").selectExpr(
        *PROTOCOL_BLOCK_KEY,
        "contract",
        f"explode(array_compact(CAST(array({dependent_methods}) AS ARRAY<STRING>))) AS method",
        "records[0][0] AS args",
    )


def phase_condition(protocols: Sequence[Protocol], dependent: bool) -> str | None:
    """Return a SQL predicate for the protocols' reads in a phase, or ``None`` if there are none."""
    return _methods_condition(
        {
            p.name: [r.method for r in p.reads if bool(r.after) == dependent]
            for p in protocols
        }
    )


def prerequisites_condition(protocols: Sequence[Protocol]) -> str | None:
    """Return a SQL predicate for the reads that others depend on, or ``None`` if there are none."""
    return _methods_condition(
        {p.name: [read.after for read in p.reads if read.after] for p in protocols}
    )


def _methods_condition(methods_by_protocol: Mapping[str, Sequence[str]]) -> str | None:
    predicates = [
        f"(protocol = '{protocol}' AND method IN ({quote_all(names)}))"
        for protocol, names in methods_by_protocol.items()
        if names
    ]
    return f"({' OR '.join(predicates)})" if predicates else None


def _records_sql(protocol: Protocol, read: ContractRead) -> str:
    """Build SQL that parses a read's ``result`` into one array per record, nulling invalid values."""
    types = protocol.field_types(read)
    if WHOLE_RESULT in read.fields.values():
        (sql_type,) = types.values()
        return f"array(array({validated_value('result', sql_type)}))"
    values = ", ".join(
        validated_value(item_at("items", position), types[name])
        for name, position in read.fields.items()
    )
    if read.lists:
        tuples = (
            f"transform({parse_array('result')}, element -> {nested_array('element')})"
        )
    else:
        tuples = f"array({parse_array('result')})"
    return f"transform({tuples}, items -> array({values}))"


def decode_answers(responses: DataFrame, protocols: Sequence[Protocol]) -> DataFrame:
    """Add ``records``: the values a snapshot requires, as strings, in the read's field order.

    A list result has one record per element; any other result has exactly one. A response is
    ``usable`` if every required value is present and fits its column type. Other positions are not
    validated.
    """
    reads_by_sql = defaultdict(list)
    for protocol in protocols:
        for read in protocol.reads:
            reads_by_sql[_records_sql(protocol, read)].append(
                f"{protocol.name}.{read.method}"
            )
    branches = " ".join(
        f"WHEN concat(protocol, '.', method) IN ({quote_all(names)}) THEN {records_expr}"
        for records_expr, names in reads_by_sql.items()
    )
    return responses.selectExpr(
        "*", f"CASE WHEN result IS NULL THEN NULL {branches} END AS records"
    ).selectExpr(
        "*",
        "coalesce(forall(flatten(records), value -> value IS NOT NULL), false) AS usable",
    )


def find_failed_reads(decoded: DataFrame) -> DataFrame:
    """Return the reads that prevent a snapshot, with a ``reason``: failed, absent or invalid."""
    return decoded.filter("NOT usable").selectExpr(
        *READ_KEY,
        "IF(status = 'answered', 'invalid', status) AS reason",
        "error",
        "result",
    )


def summarise_failed_blocks(failed_reads: DataFrame) -> DataFrame:
    """Aggregate :func:`find_failed_reads` output by block, with counts and one example failure."""
    return aggregate(
        failed_reads,
        PROTOCOL_BLOCK_KEY,
        "IF(every(reason = 'invalid'), 'invalid', 'unanswered') AS verdict",
        "count(*) AS bad_reads",
        "count_if(reason != 'invalid') AS unanswered_reads",
        "max(struct(reason, contract, method, args, error)) AS example",
    ).selectExpr("* EXCEPT (example)", "example.*")


def complete_blocks(decoded: DataFrame) -> DataFrame:
    """Count each block's reads by status and report whether the block can be stored in full."""
    return aggregate(
        decoded,
        PROTOCOL_BLOCK_KEY,
        "count(*) AS planned",
        *(
            f"count_if(status = '{name}') AS {name}"
            for name in ("answered", "failed", "absent")
        ),
        """CASE WHEN bool_or(status != 'answered') THEN 'unanswered'
                WHEN bool_or(NOT usable) THEN 'invalid'
                ELSE 'complete' END AS verdict""",
    )

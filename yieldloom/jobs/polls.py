"""Ingest polled API responses into a table with schema evolution, quarantining rejected polls."""

import pyarrow as pa
from pyspark.sql import DataFrame

from yieldloom.frames import aggregate, run_concurrently
from yieldloom.operators import wide_table
from yieldloom.operators.documents import parse_polls
from yieldloom.operators.flattening import STORED
from yieldloom.sources.schemas import API_POLLS, Table
from yieldloom.sources.scratch import staged
from yieldloom.sources.store import IdRange, Store

API_DOCUMENTS = "api_documents"
_IDS_PER_SPAN = 4096

# The merged document schema, stored so that reads do not have to infer it from every file.
API_COLUMNS = Table(
    "api_columns", {"name": "string", "kind": "string"}, key=("name", "kind")
)

API_QUARANTINE = Table(
    "api_quarantine", {**API_POLLS.columns, "outcome": "string"}, key=("poll_id",)
)

API_LEDGER = Table(
    "api_ledger",
    {
        "poll_id": "bigint",
        "ingest_timestamp": "bigint",
        "outcome": "string",
        "documents": "bigint",
        "filled_columns": "bigint",
    },
    key=("poll_id",),
)


def read_stored_documents(store: Store) -> DataFrame:
    """Read the document table in its storage format, using the merged schema of all polls."""
    return store.read(
        _build_document_table(wide_table.collect_kinds_by_name(store.read(API_COLUMNS)))
    )


def ingest_polls(store: Store, polls: DataFrame) -> None:
    """Store or quarantine each poll that is not yet recorded in the ledger.

    The ledger is written last, so polls from an interrupted run are reprocessed, and writes to the
    other tables are idempotent. Each write records its poll ID range for file skipping: new polls
    read no older files, and a late-arriving poll reads only the writes that may contain it.
    """
    with staged(
        parse_polls(
            _filter_new_polls(polls, store, API_LEDGER, _compute_id_spans(polls))
        )
    ) as parsed:
        if not (id_ranges := _compute_id_spans(parsed)):
            return
        rejected = _filter_new_polls(
            parsed.filter(f"outcome != '{STORED}'"), store, API_QUARANTINE, id_ranges
        )
        accepted = _filter_new_polls(
            parsed, store, _build_document_table({}), id_ranges
        )
        batch_range = IdRange(id_ranges[0].lowest, id_ranges[-1].highest)
        run_concurrently(
            store.spark,
            [
                lambda: _append_documents(store, accepted, batch_range),
                lambda: store.append(API_QUARANTINE, rejected, batch_range),
            ],
        )
        store.append(API_LEDGER, _build_ledger_rows(parsed), batch_range)


def _compute_id_spans(polls: DataFrame) -> list[IdRange]:
    """Return sorted ranges covering the poll IDs, at most one per ``_IDS_PER_SPAN`` IDs."""
    bounds = aggregate(
        polls, [f"poll_id DIV {_IDS_PER_SPAN}"], "min(poll_id)", "max(poll_id)"
    )
    return sorted(
        IdRange(min_id, max_id) for _, min_id, max_id in bounds.dropna().collect()
    )


def _filter_new_polls(
    polls: DataFrame, store: Store, table: Table, id_ranges: list[IdRange]
) -> DataFrame:
    stored_ids = store.read_spans(table, id_ranges).selectExpr("poll_id").distinct()
    return polls.join(stored_ids, "poll_id", "left_anti")


def _build_document_table(kinds_by_name: dict[str, list[str]]) -> Table:
    return Table(
        API_DOCUMENTS,
        wide_table.column_types(kinds_by_name),
        key=("poll_id", "position"),
    )


def _append_documents(store: Store, parsed: DataFrame, id_range: IdRange) -> None:
    known_kinds = wide_table.collect_kinds_by_name(store.read(API_COLUMNS))
    rows = wide_table.to_wide_table(parsed, list(known_kinds))
    batch_kinds = wide_table.get_stored_kinds(rows)
    new_columns = [
        {"name": name, "kind": kind}
        for name, kinds in batch_kinds.items()
        for kind in kinds
        if kind not in known_kinds.get(name, ())
    ]
    if new_columns:
        store.append(
            API_COLUMNS,
            store.spark.createDataFrame(pa.Table.from_pylist(new_columns)).coalesce(1),
        )
    store.append(_build_document_table(batch_kinds), rows, id_range)


def _build_ledger_rows(parsed: DataFrame) -> DataFrame:
    non_null_fields = "filter(shape, field -> field.kind != 'null').name"
    return parsed.selectExpr(
        "poll_id",
        "ingest_timestamp",
        "outcome",
        "document_count AS documents",
        f"bigint(size(array_distinct({non_null_fields}))) AS filled_columns",
    )

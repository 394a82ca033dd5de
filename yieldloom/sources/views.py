"""SQL views over a store's tables that always reflect the latest committed writes.

A view created from a DataFrame caches its file listing. These views are instead defined as SQL over
glob patterns, which Spark resolves on every query. A row is visible if the commit markers show that
its write is committed and not superseded, so the views are consistent with ``Store.read``
regardless of which session or application wrote the data.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from yieldloom.frames import empty_dataframe, empty_query, run_concurrently
from yieldloom.sources.blocks import BUCKET_COLUMN
from yieldloom.sources.schemas import Table
from yieldloom.sources.store import (
    APPEND,
    FOLD,
    FULL,
    REVISION_COLUMNS,
    UPSERT,
    Store,
    commit_markers_path,
)

# Rows from the input folder are treated as a batch that precedes all other writes.
_INPUT_BATCH_NAME = "00000000-input"


def create_view(
    spark: SparkSession, name: str, query: str, permanent: bool = False
) -> None:
    """Create or replace a temporary view, or a view in the current database if ``permanent``."""
    spark.sql(
        f"CREATE OR REPLACE {'' if permanent else 'TEMPORARY'} VIEW {name} AS {query}"
    )


def expose_tables(
    store: Store, tables: Sequence[Table], permanent: bool = False
) -> None:
    """Register a view named after each table that always returns the table's current rows.

    Files already superseded by a full rewrite are pruned. Files superseded later are still scanned,
    although their rows are filtered out, so recreate a table's view after compacting it.
    """

    def register_view(table: Table) -> None:
        if store.output:
            _init_commit_markers(store, table)
        query = (
            _current_rows_sql(store, table)
            if store.output
            else _input_rows_sql(store, table)
        )
        create_view(store.spark, table.name, query, permanent)

    run_concurrently(store.spark, [partial(register_view, table) for table in tables])


def _ensure_schema_placeholder(table: Table) -> str:
    """Return the relative path of the folder for the table's empty schema placeholder file.

    The path sorts before any table folder, so Spark infers the schema from that file.
    """
    return f"SQL/{table.name}/columns"


def _init_commit_markers(store: Store, table: Table) -> None:
    input_marker_path = f"{commit_markers_path(table.name)}/{_INPUT_BATCH_NAME}"
    if not store.output.exists(input_marker_path):
        placeholder_df = empty_dataframe(
            store.spark, {**table.columns, **REVISION_COLUMNS}
        )
        placeholder_df.write.mode("append").parquet(
            store.output / _ensure_schema_placeholder(table)
        )
        store.output.put(input_marker_path, _INPUT_BATCH_NAME)
    store.issue_receipts(table.name)


def _declared_columns_sql(table: Table) -> str:
    casts = (
        f"CAST(`{name}` AS {dtype}) AS `{name}`"
        for name, dtype in table.columns.items()
    )
    return ", ".join(casts)


def _input_rows_sql(store: Store, table: Table) -> str:
    if paths := store.input_paths(table):
        return f"SELECT {_declared_columns_sql(table)} FROM parquet.`{paths[0]}`"
    return empty_query(table.columns)


def _written_rows_sql(
    store: Store, table: Table, write_kinds: Sequence[str], *extra_columns: str
) -> str:
    """Build SQL over all writes of the given kinds, committed or not.

    The ``_part`` column holds each row's source folder.
    """
    partition_glob = f"/{BUCKET_COLUMN}=*" if table.block else ""
    depth = 1 + partition_glob.count("/")
    globs = ",".join(
        [
            _ensure_schema_placeholder(table),
            *(f"{table.name}/*-{kind}-*{partition_glob}" for kind in write_kinds),
        ]
    )
    part_expr = f"substring_index(substring_index(_metadata.file_path, '/', -{depth + 1}), '/', {depth})"
    return f"""
        SELECT {", ".join([_declared_columns_sql(table), *extra_columns])}, {part_expr} AS _part
        FROM parquet.`{store.output.path}/{{{globs}}}`
        WHERE {part_expr} >= '{store.last_rewrite(table.name):08d}'"""


def _current_rows_sql(store: Store, table: Table) -> str:
    """Build SQL that selects the table's current rows.

    The commit markers appear first in the query, so Spark lists them before the data files and no
    marker refers to a file missing from the query's listing.
    """
    columns = ", ".join(f"`{name}`" for name in table.columns)
    key_columns = ", ".join(table.key)
    base_sql = _written_rows_sql(store, table, [FULL, FOLD, APPEND])
    if not store.last_rewrite(table.name):
        base_sql += f" UNION ALL SELECT *, '{_INPUT_BATCH_NAME}' FROM ({_input_rows_sql(store, table)})"
    upserts_sql = _written_rows_sql(store, table, [UPSERT], *REVISION_COLUMNS)
    return f"""
        WITH finished AS (
            SELECT value AS _part,
                   int(split_part(value, '-', 1)) AS number,
                   split_part(value, '-', 2) AS kind,
                   split_part(value, '/', 2) AS bucket
            FROM text.`{store.output / commit_markers_path(table.name)}`),
        standing AS (
            SELECT _part
            FROM (SELECT *,
                         max(IF(kind = '{FULL}', number, 0)) OVER () AS rewritten,
                         max(IF(kind = '{FOLD}', number, 0)) OVER (PARTITION BY bucket) AS folded
                  FROM (SELECT /*+ COALESCE(1) */ * FROM finished))
            WHERE number >= greatest(rewritten, folded)),
        revisions AS (SELECT * FROM ({upserts_sql}) SEMI JOIN standing USING (_part))
        SELECT {columns}
        FROM ({base_sql}) SEMI JOIN standing USING (_part) ANTI JOIN revisions USING ({key_columns})
        UNION ALL
        SELECT {columns}
        FROM (SELECT *, max(_revision) OVER (PARTITION BY {key_columns}) AS _newest FROM revisions)
        WHERE _revision = _newest AND _removed IS NOT TRUE"""

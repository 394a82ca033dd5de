"""Co-located copies of snapshot tables, bucketed by block so the planner can avoid shuffles.

The copies are Spark bucketed tables, all bucketed and sorted by block in the same way. Grouping by
block, within one table or across several, therefore needs no shuffle. Rows captured later are
appended as segments with the same bucketing, which are read as partitions of a single table.
"""

import math
import uuid
from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from yieldloom.frames import get_shuffle_partitions, run_concurrently, union_all
from yieldloom.functions.literals import quote, quote_all
from yieldloom.sources.blocks import BlockScope
from yieldloom.sources.changes import ChangeLevel, unseen
from yieldloom.sources.schemas import SnapshotTable, Table
from yieldloom.sources.store import Store

# Tracks the location of each table's latest copy, so that a new catalog can register it.
COLOCATED_COPIES = Table(
    "colocated_copies",
    {
        "source": "string",
        "copy": "string",
        "buckets": "int",
        "additions": "array<string>",
    },
    key=("source",),
)

MERGE_AFTER_ADDITIONS = 32

_BYTES_PER_BUCKET = 128 << 20


class _BucketedCopy(NamedTuple):
    table: SnapshotTable
    base: str
    buckets: int
    additions: Sequence[str] = ()


def colocate(
    store: Store, tables: Sequence[SnapshotTable], buckets: int | None = None
) -> None:
    """Write a deduplicated copy of each table, with one file per bucket.

    By default the bucket count is estimated from the tables' size. The new copies are committed
    together once all of them are written, replacing the previous ones.
    """
    buckets = buckets or _estimate_bucket_count(store, tables)

    def write_copy(table: SnapshotTable) -> _BucketedCopy:
        # Deduplicate before bucketing so that heavily duplicated rows do not skew a bucket's task.
        rows = store.read(table).distinct()
        return _BucketedCopy(
            table, _write_segment(store, table, rows, buckets), buckets
        )

    _commit_copies(
        store,
        run_concurrently(store.spark, [partial(write_copy, table) for table in tables]),
    )


def update_colocated(store: Store, tables: Sequence[SnapshotTable]) -> None:
    """Incrementally update the tables' copies in one commit, writing only the missing rows.

    The copies are fully rebuilt on the first run and after a table is corrected or compacted.
    Appended segments are merged into one when their count reaches ``MERGE_AFTER_ADDITIONS``. An
    interrupted update is safe to rerun.
    """
    with ExitStack() as stack:
        deltas = [
            stack.enter_context(unseen(store, table, "colocation")) for table in tables
        ]
        if any(change > ChangeLevel.APPENDED for change, _ in deltas):
            colocate(store, tables)
        elif appends := [
            (t, delta.rows)
            for t, delta in zip(tables, deltas, strict=True)
            if delta.change
        ]:
            append_tasks = [
                partial(_append_to_copy, store, table, rows) for table, rows in appends
            ]
            _commit_copies(store, run_concurrently(store.spark, append_tasks))


def read_colocated(store: Store, table: SnapshotTable) -> DataFrame:
    """Read the table's latest copy, registering it in the session catalog if needed."""
    return _read_copy(store, _get_latest_copy(store, table))


def _get_latest_copy(store: Store, table: SnapshotTable) -> _BucketedCopy:
    entry = store.read(COLOCATED_COPIES).filter(f"source = '{table.name}'").first()
    if entry is None:
        raise FileNotFoundError(f"table {table.name} has no co-located copy")
    return _BucketedCopy(
        table, entry["copy"], entry["buckets"], entry["additions"] or ()
    )


def _read_copy(store: Store, copy: _BucketedCopy) -> DataFrame:
    """Register and read the copy, named after its latest segment to isolate active readers."""
    table = copy.table
    segments = [copy.base, *copy.additions]
    name = f"{segments[-1]}_whole"
    store.spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {name} ({table.ddl}, piece string) USING parquet
        PARTITIONED BY (piece)
        CLUSTERED BY ({table.block}) SORTED BY ({table.block}) INTO {copy.buckets} BUCKETS
        LOCATION {quote(_qualified_segment_path(store, copy.base))}""")
    partition_specs = (
        f"PARTITION (piece = '{s}') LOCATION {quote(_qualified_segment_path(store, s))}"
        for s in segments
    )
    store.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partition_specs)}")
    return store.spark.table(name).drop("piece")


def _append_to_copy(
    store: Store, table: SnapshotTable, appended: DataFrame
) -> _BucketedCopy:
    copy = _get_latest_copy(store, table)
    scope = BlockScope(appended.selectExpr(f"{table.block} AS block"))
    rows, segments = (
        appended.subtract(scope.restrict(_read_copy(store, copy), table.block)),
        copy.additions,
    )
    if len(segments) + 1 >= MERGE_AFTER_ADDITIONS:
        existing_rows = store.read_files(
            table, [_qualified_segment_path(store, segment) for segment in segments]
        )
        rows, segments = rows.unionByName(existing_rows), ()
    return copy._replace(
        additions=[*segments, _write_segment(store, table, rows, copy.buckets)]
    )


def _write_segment(
    store: Store, table: SnapshotTable, rows: DataFrame, buckets: int
) -> str:
    segment = f"{table.name}_by_block_{uuid.uuid4().hex[:12]}"
    writer = rows.repartition(buckets, table.block).write.bucketBy(buckets, table.block)
    writer.sortBy(table.block).saveAsTable(
        segment, "parquet", path=_qualified_segment_path(store, segment)
    )
    return segment


def _commit_copies(store: Store, copies: Sequence[_BucketedCopy]) -> None:
    entries = ", ".join(
        f"('{table.name}', '{base}', {buckets}, array({quote_all(additions)})::array<string>)"
        for table, base, buckets, additions in copies
    )
    entries_df = store.spark.sql(f"VALUES {entries}").toDF(*COLOCATED_COPIES.columns)
    store.upsert(COLOCATED_COPIES, entries_df.coalesce(1))


def _qualified_segment_path(store: Store, segment: str) -> str:
    """Return a fully qualified path; the catalog resolves relative ones against its warehouse."""
    return store.output.qualified(f"colocated/{segment}")


def _estimate_bucket_count(store: Store, tables: Sequence[SnapshotTable]) -> int:
    total_bytes = (
        union_all(map(store.list_files, tables)).selectExpr("sum(length)").first()[0]
        or 0
    )
    max_buckets = int(store.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(
        max(
            math.ceil(total_bytes / _BYTES_PER_BUCKET),
            get_shuffle_partitions(store.spark),
        ),
        max_buckets,
    )

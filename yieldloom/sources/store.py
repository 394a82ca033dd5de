"""Parquet table store: a read-only input directory overlaid with writes to an output directory.

Each write creates a numbered batch directory, ``<output>/<table>/<number>-<kind>-<id>``, and is
committed only once Spark writes its ``_SUCCESS`` marker. Writes are therefore atomic, active
readers are unaffected, and creating a working copy of a table copies no data. Each table supports
one writer at a time.

A table with a block column is partitioned by block bucket in every batch. Operations on a few
blocks read only the matching partitions and rewrite no others.

SQL queries cannot see ``_SUCCESS`` markers, so a table exposed by :mod:`yieldloom.sources.views`
also gets a separate commit marker for each committed batch.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yieldloom.frames import aggregate, empty_dataframe
from yieldloom.sources.blocks import BUCKET_COLUMN, BlockScope, block_bucket
from yieldloom.sources.folder import Folder
from yieldloom.sources.schemas import Table
from yieldloom.sources.scratch import scratch_path

FOLD_AFTER_UPSERTS = 32

# A FOLD batch is a compaction: it holds the full contents of each bucket it covers.
FULL = "full"
FOLD = "fold"
APPEND = "append"
UPSERT = "upsert"
REVISION_COLUMNS = {"_revision": "bigint", "_removed": "boolean"}

_ID_RANGE_PATTERN = re.compile(r"@(-?\d+)_(-?\d+)$")
_FILE_COLUMNS = {"path": "string", "length": "bigint", "modificationTime": "timestamp"}


class SchemaMismatch(ValueError):
    """Raised when a stored table is missing a declared column."""


class IdRange(NamedTuple):
    """An inclusive range of IDs."""

    lowest: int
    highest: int


class _Batch(NamedTuple):
    number: int
    kind: str
    path: str
    bucket: int | None = None


class Store:
    """Reads and writes the tables of one deployment. Read-only without ``output_dir``."""

    def __init__(
        self, spark: SparkSession, input_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self._input = Folder(spark, input_dir)
        self.output = Folder(spark, output_dir) if output_dir else None

    @classmethod
    def working_copy(
        cls, spark: SparkSession, input_dir: str, output_dir: str | None = None
    ) -> "Store":
        """Create a writable store. ``output_dir`` defaults to a new shared scratch directory."""
        return cls(spark, input_dir, output_dir or scratch_path(spark, "output"))

    def output_path(self, name: str) -> str:
        """Return the path of ``name`` in the output directory."""
        if self.output is None:
            raise ValueError("this store is read-only; give it an output folder")
        return self.output / name

    def new_path(self, name: str) -> str:
        """Return a unique path under ``name`` for non-table output. Paths sort chronologically."""
        return self.output_path(
            f"{name}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        )

    def read(self, table: Table, blocks: BlockScope | None = None) -> DataFrame:
        """Read the table's current rows with its declared schema.

        If the table has a block column, ``blocks`` restricts the read to those blocks.
        """
        if blocks is None or table.block is None:
            return self._combined(table, self._parts(table))
        return blocks.restrict(self.read_buckets(table, blocks.buckets), table.block)

    def read_buckets(self, table: Table, buckets: Collection[int]) -> DataFrame:
        """Read the table's current rows in the given block buckets, pruning all others."""
        parts = [part for part in self._parts(table) if part.bucket in {None, *buckets}]
        rows = self._combined(table, parts)
        return rows.filter(F.expr(block_bucket(table.block)).isin(*buckets))

    def read_spans(self, table: Table, id_ranges: Collection[IdRange]) -> DataFrame:
        """Read the table, skipping appends whose recorded range overlaps none of ``id_ranges``."""

        def may_overlap(part: _Batch) -> bool:
            range_match = _ID_RANGE_PATTERN.search(part.path)
            return not range_match or any(
                int(range_match[1]) <= id_range.highest
                and id_range.lowest <= int(range_match[2])
                for id_range in id_ranges
            )

        return self._combined(table, list(filter(may_overlap, self._parts(table))))

    def list_files(self, table: Table) -> DataFrame:
        """List each file's ``path``, ``length`` and ``modificationTime`` without opening it."""
        paths = [part.path for part in self._parts(table)]
        if not paths:
            return empty_dataframe(self.spark, _FILE_COLUMNS)
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load(paths).select(*_FILE_COLUMNS)

    def read_files(self, table: Table, paths: Sequence[str]) -> DataFrame:
        """Read the given files or directories with the table's schema."""
        if not paths:
            return empty_dataframe(self.spark, table.columns)
        rows = self._parquet(table.ddl, paths)
        # Partition discovery may add a column, or move one to the end.
        return (
            rows
            if rows.columns == list(table.columns)
            else rows.selectExpr(*_quoted_columns(table))
        )

    def read_input(self, table: Table) -> DataFrame:
        """Read the table from the input directory, ignoring later writes."""
        return self.read_files(table, self.input_paths(table))

    def read_appended(self, table: Table) -> DataFrame:
        """Read the rows appended since the table's last full write."""
        return self.read_files(table, _batch_paths(self._parts(table), APPEND))

    def read_undeclared(self, name: str) -> DataFrame | None:
        """Read an output table with schema merging, or return ``None`` if it was never written."""
        batches = self._current_batches(name)
        if _batch_paths(batches, UPSERT):
            raise ValueError(
                f"table {name} has revised rows; read it with its declared key"
            )
        paths = [part.path for part in self._by_bucket(name, batches)]
        return (
            self.spark.read.option("mergeSchema", True).parquet(*paths)
            if paths
            else None
        )

    def check_columns(self, table: Table) -> None:
        """Raise if the input table lacks a declared column, which would silently read as null."""
        for path in self.input_paths(table):
            stored_columns = {
                name.lower() for name in self.spark.read.parquet(path).columns
            }
            if missing := [
                name for name in table.columns if name not in stored_columns
            ]:
                raise SchemaMismatch(
                    f"table {table.name} lacks columns: {', '.join(missing)}"
                )

    def publish(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> DataFrame:
        """Overwrite a table with ``rows`` and read them back.

        With ``partition_by``, rows are rebalanced first: a small partition becomes one file and a
        large one is split across tasks. Disable ``rebalance`` if the rows are already distributed
        that way. ``sort_by`` orders the rows within each file.
        """
        if partition_by and rebalance:
            rows = rows.hint("rebalance", *partition_by)
        if sort_by:
            rows = rows.sortWithinPartitions(*partition_by, *sort_by)
        batch_path = _new_batch_path(name, FULL, self._next_number(name))
        self._write(batch_path, rows, partition_by)
        self.issue_receipts(name)
        written_df = self._parquet(rows.schema, [self.output_path(batch_path)])
        return written_df.selectExpr(*rows.columns) if partition_by else written_df

    def replace(
        self, table: Table, rows: DataFrame, rebalance: bool = True
    ) -> DataFrame:
        """Overwrite a declared table with ``rows`` and read them back."""
        if table.block is None:
            return self.publish(table.name, rows.selectExpr(*_quoted_columns(table)))
        bucketed_df = rows.selectExpr(*_quoted_columns(table), _bucket_expr(table))
        written_df = self.publish(
            table.name, bucketed_df, [BUCKET_COLUMN], [table.block], rebalance
        )
        return written_df.drop(BUCKET_COLUMN)

    def append(
        self, table: Table, rows: DataFrame, id_range: IdRange | None = None
    ) -> DataFrame:
        """Atomically append ``rows`` and read them back.

        If given, ``id_range`` must cover the rows' IDs. It is recorded in the directory name so
        that :meth:`read_spans` can skip the batch.
        """
        if rows.columns != list(table.columns):
            rows = rows.selectExpr(*_quoted_columns(table))
        return self._add(table, APPEND, self._next_number(table.name), rows, id_range)

    def upsert(self, table: Table, rows: DataFrame) -> DataFrame:
        """Upsert ``rows``, replacing stored rows with the same key, and read them back.

        Only the given rows are written, and revisions are merged on read. Buckets with revisions
        are compacted every ``FOLD_AFTER_UPSERTS`` calls.
        """
        return self._revise(table, rows, removed=False)

    def delete(self, table: Table, keys: DataFrame) -> None:
        """Delete the rows with the given keys by writing tombstones."""
        empty_df = empty_dataframe(self.spark, table.columns)
        tombstones = empty_df.unionByName(
            keys.select(*table.key).distinct(), allowMissingColumns=True
        )
        self._revise(table, tombstones, removed=True)

    def input_paths(self, table: Table) -> list[str]:
        """Return the table's input path as a list, which is empty for a missing optional table."""
        filename = f"{table.name}.parquet"
        if self._input.exists(filename):
            return [self._input / filename]
        if table.required or not self._input.exists():
            raise FileNotFoundError(
                f"table {table.name} not found at {self._input / filename}"
            )
        return []

    def last_rewrite(self, name: str) -> int:
        """Return the batch number of the latest full write, or 0 if none has replaced the input."""
        return max(
            (b.number for b in self._current_batches(name) if b.kind == FULL), default=0
        )

    def issue_receipts(self, name: str) -> None:
        """Write an exposed table's missing commit markers, each listing its batch's directories."""
        if not self._exposed(name):
            return
        existing_markers = {
            path.rpartition("/")[2]
            for path in self.output.glob(f"{commit_markers_path(name)}/*")
        }
        for batch in self._current_batches(name):
            batch_name = batch.path.rpartition("/")[2]
            if batch_name not in existing_markers:
                parts = self._by_bucket(name, [batch])
                relative_paths = (
                    batch_name + part.path.removeprefix(batch.path) for part in parts
                )
                self.output.put(
                    f"{commit_markers_path(name)}/{batch_name}",
                    "\n".join(relative_paths),
                )

    def _exposed(self, name: str) -> bool:
        return self.output.exists(commit_markers_path(name))

    def _revise(self, table: Table, rows: DataFrame, removed: bool) -> DataFrame:
        batch_number = self._next_number(table.name)
        rows = rows.selectExpr(
            *_quoted_columns(table),
            f"{batch_number}L AS _revision",
            f"{removed} AS _removed",
        )
        written_df = self._add(table, UPSERT, batch_number, rows)
        parts = self._parts(table)
        upsert_parts = [part for part in parts if part.kind == UPSERT]
        if len({part.number for part in upsert_parts}) < FOLD_AFTER_UPSERTS:
            return written_df
        if any(part.bucket is None for part in parts):
            self.replace(table, self.read(table))
        else:
            compacted_df = self.read_buckets(
                table, {part.bucket for part in upsert_parts}
            )
            self._add(
                table,
                FOLD,
                batch_number + 1,
                compacted_df.repartitionByRange(table.block),
            )
        return written_df

    def _current_batches(self, name: str) -> list[_Batch]:
        """Return the table's committed batches, starting from its latest full write."""
        batches: list[_Batch] = []
        for marker in self.output.glob(f"{name}/*/_SUCCESS") if self.output else []:
            path = marker.removesuffix("/_SUCCESS")
            batch_number, kind, _ = path.rpartition("/")[2].split("-", 2)
            if kind == FULL:
                batches.clear()
            batches.append(_Batch(int(batch_number), kind, path))
        return batches

    def _by_bucket(self, name: str, batches: Sequence[_Batch]) -> list[_Batch]:
        """Split the batches by bucket, dropping parts superseded by a later compaction."""
        bucket_paths_by_batch = defaultdict(dict)
        for path in self.output.glob(f"{name}/*/{BUCKET_COLUMN}=*") if batches else []:
            batch_path, _, bucket = path.rpartition(f"/{BUCKET_COLUMN}=")
            bucket_paths_by_batch[batch_path][int(bucket)] = path
        parts: list[_Batch] = []
        for batch in batches:
            bucket_paths = bucket_paths_by_batch[batch.path] or {None: batch.path}
            if batch.kind == FOLD:
                parts = [part for part in parts if part.bucket not in bucket_paths]
            parts += (
                batch._replace(path=path, bucket=bucket)
                for bucket, path in bucket_paths.items()
            )
        return parts

    def _parts(self, table: Table) -> list[_Batch]:
        """Return the table's input, unless a full write replaced it, and its batches by bucket."""
        batches = self._current_batches(table.name)
        input_paths = [] if _batch_paths(batches, FULL) else self.input_paths(table)
        return [
            *(_Batch(0, FULL, path) for path in input_paths),
            *self._by_bucket(table.name, batches),
        ]

    def _next_number(self, name: str) -> int:
        return (
            max((batch.number for batch in self._current_batches(name)), default=0) + 1
        )

    def _write(
        self, batch_path: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> None:
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(
            self.output_path(batch_path), partitionBy=list(partition_by) or None
        )

    def _add(
        self,
        table: Table,
        kind: str,
        batch_number: int,
        rows: DataFrame,
        id_range: IdRange | None = None,
    ) -> DataFrame:
        """Write ``rows`` as a new batch in the table's layout and read them back.

        An empty batch is deleted, unless a query on a view may already have listed its file.
        """
        partition_by = [BUCKET_COLUMN] if table.block else []
        if partition_by:
            rows = rows.selectExpr("*", _bucket_expr(table)).sortWithinPartitions(
                *partition_by, *table.clustered_by, table.block
            )
        batch_path = _new_batch_path(table.name, kind, batch_number, id_range)
        self._write(batch_path, rows, partition_by)
        written_df = self.read_files(table, [self.output_path(batch_path)])
        if written_df.isEmpty():
            if not (written_df.inputFiles() and self._exposed(table.name)):
                self.output.discard(batch_path)
            written_df = empty_dataframe(self.spark, table.columns)
        self.issue_receipts(table.name)
        return written_df

    def _parquet(self, schema: str | StructType, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths)

    def _combined(self, table: Table, parts: Sequence[_Batch]) -> DataFrame:
        rows = self.read_files(table, _batch_paths(parts, FULL))
        if incremental_paths := _batch_paths(parts, FOLD) + _batch_paths(parts, APPEND):
            rows = rows.unionByName(self.read_files(table, incremental_paths))
        upsert_paths = _batch_paths(parts, UPSERT)
        return self._revised(table, rows, upsert_paths) if upsert_paths else rows

    def _revised(
        self, table: Table, rows: DataFrame, upsert_paths: Sequence[str]
    ) -> DataFrame:
        revisions = self._parquet(
            f"{table.ddl}, _revision bigint, _removed boolean", upsert_paths
        )
        key = list(table.key)
        max_revisions = aggregate(revisions, key, "max(_revision) AS _revision")
        latest_rows = revisions.join(max_revisions, [*key, "_revision"], "left_semi")
        active_rows = latest_rows.filter("_removed IS NOT TRUE").drop(*REVISION_COLUMNS)
        return (
            rows.join(max_revisions, key, "left_anti")
            .unionByName(active_rows)
            .selectExpr(*_quoted_columns(table))
        )


def commit_markers_path(name: str) -> str:
    """Return the path of an exposed table's commit markers, relative to the output directory."""
    return f"SQL/{name}/receipts"


def _new_batch_path(
    name: str, kind: str, batch_number: int, id_range: IdRange | None = None
) -> str:
    range_suffix = f"@{id_range.lowest}_{id_range.highest}" if id_range else ""
    return f"{name}/{batch_number:08d}-{kind}-{uuid.uuid4().hex[:12]}{range_suffix}"


def _quoted_columns(table: Table) -> list[str]:
    return [f"`{name}`" for name in table.columns]


def _bucket_expr(table: Table) -> str:
    return f"{block_bucket(table.block)} AS {BUCKET_COLUMN}"


def _batch_paths(batches: Sequence[_Batch], kind: str) -> list[str]:
    return [batch.path for batch in batches if batch.kind == kind]

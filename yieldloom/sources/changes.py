"""Detect changes to a snapshot table since a downstream table last consumed it."""

from collections.abc import Iterator
from contextlib import contextmanager
from enum import IntEnum
from typing import NamedTuple

from pyspark.sql import DataFrame

from yieldloom.sources.schemas import SnapshotTable, Table
from yieldloom.sources.scratch import staged
from yieldloom.sources.store import UPSERT, Store


class ChangeLevel(IntEnum):
    """The extent of a table's changes. Each level may include changes from the lower levels."""

    NONE = 0
    APPENDED = 1
    REVISED = 2
    REWRITTEN = 3


class ChangeSet(NamedTuple):
    """The ``change`` level and the ``rows`` to process. A deleted row is represented by its key."""

    change: ChangeLevel
    rows: DataFrame


@contextmanager
def unseen(store: Store, table: SnapshotTable, follower: str) -> Iterator[ChangeSet]:
    """Yield the changes that ``follower`` has not processed, detected from file metadata alone.

    The checkpoint advances only when the ``with`` block exits without an error, so an interrupted
    consumer receives the changes again and must be idempotent. On the first run, or when a
    checkpointed file is missing (e.g. after compaction), the whole table is treated as rewritten.
    """
    columns = {"path": "string", "version": "bigint"}
    checkpoint = Table(f"{table.name}_seen_by_{follower}", columns, key=("path",))
    file_versions = store.list_files(table).selectExpr(
        "path", "xxhash64(length, modificationTime) AS version"
    )
    with staged(file_versions) as current_files:
        change_set = _detect_changes(store, table, checkpoint, current_files)
        yield change_set
        if change_set.change:
            store.replace(checkpoint, current_files)


def _detect_changes(
    store: Store, table: SnapshotTable, checkpoint: Table, current_files: DataFrame
) -> ChangeSet:
    processed_files = store.read(checkpoint)
    if (
        not store.last_rewrite(checkpoint.name)
        or not processed_files.subtract(current_files).isEmpty()
    ):
        return ChangeSet(ChangeLevel.REWRITTEN, store.read(table))
    new_paths = [
        file.path for file in current_files.subtract(processed_files).collect()
    ]
    suffixes = (path.rpartition(f"/{table.name}")[2] for path in new_paths)
    levels = (
        ChangeLevel.REVISED if f"-{UPSERT}-" in suffix else ChangeLevel.APPENDED
        for suffix in suffixes
    )
    return ChangeSet(
        max(levels, default=ChangeLevel.NONE), store.read_files(table, new_paths)
    )

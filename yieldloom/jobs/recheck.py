"""Refetch stored blocks and replace snapshots that differ from the node's responses.

Capture skips blocks that already have a row, so null or stale values would otherwise persist.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from yieldloom.frames import aggregate, run_concurrently, union_all
from yieldloom.jobs.capture import fetch_responses
from yieldloom.operators import backlog, calls
from yieldloom.operators.backlog import PROTOCOL_BLOCK_KEY
from yieldloom.operators.snapshots import build_snapshots
from yieldloom.protocols import PROTOCOLS, Protocol
from yieldloom.quality.differences import (
    find_changed_fields,
    compare_snapshots,
    row_digest,
)
from yieldloom.sources.blocks import BlockScope
from yieldloom.sources.node import Node
from yieldloom.sources.schemas import (
    HOURLY_BLOCKS,
    SNAPSHOT_TABLES,
    SnapshotTable,
    TableReader,
)
from yieldloom.sources.scratch import stage, staged
from yieldloom.sources.store import Store

# One quarantine table per raw table, holding the replaced rows. A snapshot's generations start at 1.
REPLACED_TABLES = {
    table: SnapshotTable(
        f"{table.name}_replaced",
        {
            **table.columns,
            "copies": "bigint",
            "changed": "array<string>",
            "generation": "int",
        },
        table.key,
    )
    for table in SNAPSHOT_TABLES
}

_TABLE_BLOCK_KEY = ["table_name", "block"]


def recheck_snapshots(
    store: Store,
    node: Node,
    protocols: Sequence[Protocol] = PROTOCOLS,
    blocks: BlockScope | None = None,
) -> DataFrame:
    """Reconcile the protocols' stored snapshots with the node, optionally limited to ``blocks``.

    Only blocks that pass capture's completeness check are compared, so a failed read changes
    nothing. A stored row with exactly one refetched match is ``confirmed`` if they are equal, or
    ``corrected`` if they differ, in which case the match replaces it and its duplicates. All other
    rows are ``unverified``. No markets or blocks are added. Publishes and returns
    ``recheck_report``, which counts distinct rows per table and block by outcome.
    """
    with staged(
        _count_distinct_stored_rows(partial(store.read, blocks=blocks), protocols)
    ) as counts:
        sampled = backlog.sampled_blocks(store.read(HOURLY_BLOCKS), protocols)
        blocks_to_recheck = sampled.join(counts, PROTOCOL_BLOCK_KEY, "left_semi")
        outcomes = _correct_blocks(store, node, protocols, blocks_to_recheck)
        report = (
            counts.join(outcomes, _TABLE_BLOCK_KEY, "left")
            .fillna(0)
            .selectExpr(
                *_TABLE_BLOCK_KEY,
                "stored",
                "confirmed",
                "corrected",
                "stored - confirmed - corrected AS unverified",
                "nulls_filled",
            )
        )
        return store.publish("recheck_report", report)


def restore_snapshots(
    store: Store,
    protocols: Sequence[Protocol] = PROTOCOLS,
    blocks: BlockScope | None = None,
) -> None:
    """Roll back each snapshot's latest correction, optionally limited to ``blocks``.

    Use this after a recheck against a node that returned incorrect data. Rows are restored without
    their duplicates and remain in the quarantine table, so the operation is idempotent.
    """

    def restore(table: SnapshotTable) -> None:
        replaced = store.read(REPLACED_TABLES[table], blocks)
        if scope := BlockScope(replaced.selectExpr(f"{table.block} AS block")):
            latest = _get_latest_generation(table, replaced).select(*table.columns)
            store.upsert(table, latest.subtract(store.read(table, scope)))

    run_concurrently(
        store.spark, [partial(restore, table) for p in protocols for table in p.tables]
    )


def correction_log(store: Store) -> DataFrame:
    """Return every field changed by a recheck, with ``old_value`` and ``new_value`` as strings.

    Each quarantined row is compared with its next generation, and the latest with the stored row,
    so rolled-back corrections are omitted. Only blocks with a correction are read.
    """

    def build_log(table: SnapshotTable) -> DataFrame:
        replaced = store.read(REPLACED_TABLES[table])
        scope = BlockScope(replaced.selectExpr(f"{table.block} AS block"))
        current = (
            store.read(table, scope)
            .join(replaced, list(table.key), "left_semi")
            .distinct()
        )
        return find_changed_fields(
            table, replaced.unionByName(current, allowMissingColumns=True)
        )

    return union_all(
        run_concurrently(store.spark, [partial(build_log, t) for t in SNAPSHOT_TABLES])
    )


def _count_distinct_stored_rows(
    read: TableReader, protocols: Sequence[Protocol]
) -> DataFrame:
    """Count rows per table and block, deduplicated by market and row hash."""
    row_digests = union_all(
        read(table).selectExpr(
            f"'{protocol.name}' AS protocol",
            f"'{table.name}' AS table_name",
            f"{table.block} AS block",
            f"string({table.market}) AS market",
            f"{row_digest(table)} AS content",
        )
        for protocol in protocols
        for table in protocol.tables
    )
    return aggregate(
        row_digests.distinct(), ["protocol", *_TABLE_BLOCK_KEY], "count(*) AS stored"
    )


def _correct_blocks(
    store: Store, node: Node, protocols: Sequence[Protocol], blocks: DataFrame
) -> DataFrame:
    with staged(backlog.pending_work(store.read, protocols, blocks)) as work:
        responses = fetch_responses(
            store, node, work, BlockScope(work), protocols, "recheck_answers"
        )
        with staged(
            calls.complete_blocks(responses).filter("verdict = 'complete'")
        ) as complete:

            def correct_table(protocol: Protocol, table: SnapshotTable) -> DataFrame:
                scope = BlockScope(complete.filter(f"protocol = '{protocol.name}'"))
                refetched = build_snapshots(
                    protocol, table, *map(scope.restrict, (work, responses))
                )
                return _replace_rows(store, table, store.read(table, scope), refetched)

            jobs = [
                partial(correct_table, p, table)
                for p in protocols
                for table in p.tables
            ]
            return union_all(run_concurrently(store.spark, jobs))


def _replace_rows(
    store: Store, table: SnapshotTable, stored: DataFrame, refetched: DataFrame
) -> DataFrame:
    """Quarantine and then replace mismatched rows, returning outcome counts per block."""
    comparison = stage(
        compare_snapshots(table, stored, refetched).selectExpr(
            f"{table.block} AS block",
            "nulls_filled",
            "IF(size(changed) > 0, struct(stored, fresh, copies, changed), NULL) AS correction",
        )
    )
    corrections = comparison.filter("correction IS NOT NULL").selectExpr(
        "block", "correction.*"
    )
    if scope := BlockScope(corrections):
        old_rows = corrections.selectExpr("stored.*", "copies", "changed")
        _quarantine_rows(store, table, old_rows, scope)
        store.upsert(table, corrections.selectExpr("fresh.*").distinct())
    return aggregate(
        comparison,
        ["block"],
        "count_if(correction IS NULL) AS confirmed",
        "count(correction) AS corrected",
        "sum(nulls_filled) AS nulls_filled",
    ).selectExpr(f"'{table.name}' AS table_name", "*")


def _quarantine_rows(
    store: Store, table: SnapshotTable, old_rows: DataFrame, scope: BlockScope
) -> None:
    """Append rows as a new generation, skipping any already written by an interrupted run."""
    latest = _get_latest_generation(table, store.read(REPLACED_TABLES[table], scope))
    key_cols = list(table.key)
    to_append = old_rows.subtract(latest.select(old_rows.columns))
    to_append = to_append.join(latest.select(*key_cols, "generation"), key_cols, "left")
    next_generation = "coalesce(generation, 0) + 1 AS generation"
    store.append(
        REPLACED_TABLES[table], to_append.selectExpr(*old_rows.columns, next_generation)
    )


def _get_latest_generation(table: SnapshotTable, replaced: DataFrame) -> DataFrame:
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(table.key)} ORDER BY generation DESC)"
    return (
        replaced.selectExpr("*", f"{rank_expr} AS place")
        .filter("place = 1")
        .drop("place")
    )

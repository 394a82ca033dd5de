"""Snapshot capture: find missing blocks, query the node, validate responses, append complete blocks.

Responses are persisted before any table is derived from them, so recomputation after an executor
loss cannot leave tables inconsistent. :func:`get_withheld_blocks` reports the blocks left pending
by any run, with the reason.

A capture writes only to its own protocols' tables, so jobs for different protocols can run
concurrently against the same output directory.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from yieldloom.frames import (
    aggregate,
    empty_dataframe,
    run_concurrently,
    tasks_for,
    union_all,
)
from yieldloom.operators import backlog, calls
from yieldloom.operators.backlog import MARKET_BLOCK_KEY, PROTOCOL_BLOCK_KEY
from yieldloom.operators.snapshots import build_snapshots
from yieldloom.protocols import PROTOCOLS, REGISTERED_PROTOCOLS, Protocol
from yieldloom.sources.blocks import BlockScope
from yieldloom.sources.node import READ_KEY, Node
from yieldloom.sources.schemas import HOURLY_BLOCKS, SnapshotTable, Table, TableReader
from yieldloom.sources.scratch import staged
from yieldloom.sources.store import Store

_BLOCK_COLUMNS = {"protocol": "string", "block": "bigint"}
_WORK_ROWS_PER_TASK = 100_000

KNOWN_BLOCKS = {
    protocol: Table(
        f"{protocol.name}_known_blocks", _BLOCK_COLUMNS, key=tuple(PROTOCOL_BLOCK_KEY)
    )
    for protocol in PROTOCOLS
}

# Failed reads from the latest capture attempt for each block that is still withheld.
BLOCKING_READS = {
    protocol: Table(
        f"{protocol.name}_blocking_reads",
        _BLOCK_COLUMNS
        | dict.fromkeys(
            ("contract", "method", "args", "reason", "error", "result"), "string"
        ),
        key=tuple(READ_KEY),
    )
    for protocol in PROTOCOLS
}


@dataclass(frozen=True)
class CaptureRun:
    """Result of a capture run: decoded responses, withheld blocks and appended rows per table."""

    answers: DataFrame
    withheld: DataFrame
    appended: dict[SnapshotTable, DataFrame]


def get_missing_blocks_incrementally(
    store: Store,
    protocols: Sequence[Protocol] = PROTOCOLS,
    timeline: Table = HOURLY_BLOCKS,
) -> DataFrame:
    """Return the missing blocks, skipping those that earlier runs confirmed as captured.

    Captured blocks are recorded in ``KNOWN_BLOCKS`` and never checked again, so the snapshot
    tables are read only for blocks that are new or were still missing in the previous run.
    """
    sampled = backlog.sampled_blocks(store.read(timeline), protocols)

    def get_unconfirmed_blocks() -> DataFrame:
        known_blocks = union_all(
            store.read(KNOWN_BLOCKS[protocol]) for protocol in protocols
        )
        return sampled.join(known_blocks, PROTOCOL_BLOCK_KEY, "left_anti")

    def update_known_blocks(protocol: Protocol, candidates: DataFrame) -> None:
        if scope := BlockScope(candidates.filter(f"protocol = '{protocol.name}'")):
            stored_keys = backlog.snapshot_keys(
                store.read(protocol.table, scope), protocol
            )
            store.append(KNOWN_BLOCKS[protocol], backlog.captured_blocks(stored_keys))

    with staged(get_unconfirmed_blocks()) as candidates:
        run_concurrently(
            store.spark,
            [
                partial(update_known_blocks, protocol, candidates)
                for protocol in protocols
            ],
        )
    return get_unconfirmed_blocks()


def fetch_responses(
    store: Store,
    node: Node,
    work: DataFrame,
    blocks: BlockScope,
    protocols: Sequence[Protocol],
    name: str = "call_answers",
) -> DataFrame:
    """Execute the contract reads for ``work`` at ``blocks`` and return the decoded responses.

    First-phase responses are published as ``name`` and second-phase responses as
    ``dependent_<name>``. For a subset of protocols, both are prefixed with the protocol names.
    """
    if not blocks:
        return empty_dataframe(store.spark, calls.DECODED_COLUMNS)

    prefix = (
        ""
        if set(protocols) == set(PROTOCOLS)
        else "".join(f"{p.name}_" for p in protocols)
    )

    def fetch_and_publish(
        table_name: str, reads: DataFrame, method_filter: str
    ) -> DataFrame:
        responses = node.fetch(
            reads, lambda log: blocks.restrict(log.filter(method_filter))
        )
        return store.publish(
            prefix + table_name, calls.decode_answers(responses, protocols)
        )

    # The staged work is small on disk, so Spark would read it into only a few partitions, which
    # would spill once expanded into contract reads.
    num_partitions = tasks_for(work, _WORK_ROWS_PER_TASK)
    if num_partitions > store.spark.sparkContext.defaultParallelism:
        work = work.repartition(num_partitions, "market")
    first_phase_filter = calls.phase_condition(protocols, dependent=False)
    responses = fetch_and_publish(
        name, calls.plan_calls(work, protocols), first_phase_filter
    )
    if second_phase_filter := calls.phase_condition(protocols, dependent=True):
        reads = calls.plan_dependent_calls(responses, protocols)
        responses = responses.unionByName(
            fetch_and_publish(f"dependent_{name}", reads, second_phase_filter)
        )
    return responses


def capture(
    store: Store,
    node: Node,
    protocols: Sequence[Protocol] = PROTOCOLS,
    blocks: DataFrame | None = None,
) -> CaptureRun:
    """Capture all of the protocols' missing blocks, or the ``blocks`` known to be missing.

    Each block is all-or-nothing per protocol: if any read fails, the block is withheld and stays
    pending for the next run.
    """
    with staged(backlog.pending_work(store.read, protocols, blocks)) as work:
        scope = BlockScope(work)
        responses = fetch_responses(store, node, work, scope, protocols)
        withheld_blocks = calls.summarise_failed_blocks(
            calls.find_failed_reads(responses)
        )
        if not scope:
            tables = [table for protocol in protocols for table in protocol.tables]
            empty_dfs = {
                table: empty_dataframe(store.spark, table.columns) for table in tables
            }
            return CaptureRun(responses, withheld_blocks, empty_dfs)

        writes = [partial(_append_blocks, store, p, work, responses) for p in protocols]
        write_results = run_concurrently(store.spark, writes)
    appended = {
        table: rows for tables in write_results for table, rows in tables.items()
    }
    return CaptureRun(responses, withheld_blocks, appended)


def capture_concurrently(
    store: Store, node: Node, protocols: Sequence[Protocol] = PROTOCOLS
) -> dict[Protocol, CaptureRun]:
    """Run one capture job per protocol concurrently. A failed job does not stop the others.

    Raises:
        ExceptionGroup: The errors of the failed jobs, raised after all jobs have finished.
    """

    def capture_protocol(protocol: Protocol) -> CaptureRun | Exception:
        # With fair scheduling, separate pools keep a slow node call from blocking other protocols.
        store.spark.sparkContext.setLocalProperty("spark.scheduler.pool", protocol.name)
        try:
            return capture(
                store,
                node,
                [protocol],
                get_missing_blocks_incrementally(store, [protocol]),
            )
        except Exception as error:
            error.add_note(f"while capturing {protocol.name}")
            return error

    outcomes = run_concurrently(
        store.spark, [partial(capture_protocol, protocol) for protocol in protocols]
    )
    if errors := [outcome for outcome in outcomes if isinstance(outcome, Exception)]:
        raise ExceptionGroup("some captures failed; the others are stored", errors)
    return dict(zip(protocols, outcomes, strict=True))


def get_blocking_reads(store: Store, blocks: BlockScope | None = None) -> DataFrame:
    """Return the failed reads of all protocols' withheld blocks, optionally limited to ``blocks``."""
    reads = union_all(map(store.read, BLOCKING_READS.values()))
    return reads if blocks is None else blocks.restrict(reads)


def get_withheld_blocks(store: Store, blocks: BlockScope | None = None) -> DataFrame:
    """Return the blocks left pending by their latest capture attempt, with the failure reason."""
    return calls.summarise_failed_blocks(get_blocking_reads(store, blocks))


def _append_blocks(
    store: Store, protocol: Protocol, work: DataFrame, answers: DataFrame
) -> dict[SnapshotTable, DataFrame]:
    blocking_table = BLOCKING_READS[protocol]
    protocol_filter = f"protocol = '{protocol.name}'"
    work = work.filter(protocol_filter)
    answers = answers.filter(protocol_filter)
    # Filter by scope instead of joining: millions of work rows or failed reads compress so well
    # that Spark would broadcast them.
    retained_failures = BlockScope(work).exclude(store.read(blocking_table))
    blocking_reads = store.replace(
        blocking_table, retained_failures.unionByName(calls.find_failed_reads(answers))
    )
    if not (complete_blocks := BlockScope(BlockScope(blocking_reads).exclude(work))):
        return {
            table: empty_dataframe(store.spark, table.columns)
            for table in protocol.tables
        }
    work, answers = map(complete_blocks.restrict, (work, answers))

    appended = {}
    for table in protocol.tables:
        rows = build_snapshots(protocol, table, work, answers)
        # A pending block has no rows in the table written last, but an interrupted run may have
        # written some to an earlier table.
        if table is not protocol.table:
            stored_keys = (
                store.read(table, complete_blocks).selectExpr(*table.key).distinct()
            )
            rows = rows.join(stored_keys, list(table.key), "left_anti")
        appended[table] = store.append(table, rows)
    return appended


def backfill_markets(store: Store, node: Node, protocol: Protocol) -> DataFrame:
    """Backfill individual markets, such as those listed after their blocks were captured.

    A failed read withholds only the affected market, not the whole block. Market-block pairs that
    remain pending are published as ``pending_market_blocks``. Returns the appended rows.
    """
    if protocol not in REGISTERED_PROTOCOLS:
        raise ValueError(f"{protocol.name} markets are not listed in the registry")
    with staged(backlog.pending_market_work(store.read, [protocol])) as work:
        responses = fetch_responses(store, node, work, BlockScope(work), [protocol])
        rows = build_snapshots(protocol, protocol.table, work, responses)
        appended = store.append(protocol.table, rows)
        pending = work.join(
            backlog.snapshot_keys(appended, protocol), MARKET_BLOCK_KEY, "left_anti"
        )
        store.publish("pending_market_blocks", pending.selectExpr(*MARKET_BLOCK_KEY))
    _clear_resolved_blocking_reads(store, protocol)
    return appended


def _clear_resolved_blocking_reads(store: Store, protocol: Protocol) -> None:
    """Remove blocking reads for blocks that now have a snapshot and therefore count as captured."""
    blocking_reads = store.read(BLOCKING_READS[protocol])
    if scope := BlockScope(blocking_reads):
        stored_keys = backlog.snapshot_keys(store.read(protocol.table, scope), protocol)
        store.replace(
            BLOCKING_READS[protocol], BlockScope(stored_keys).exclude(blocking_reads)
        )


def count_rows_by_block(
    read: TableReader, protocols: Sequence[Protocol] = PROTOCOLS
) -> DataFrame:
    """Count the rows returned by ``read`` per protocol, snapshot table and block."""
    rows = union_all(
        read(table).selectExpr(
            f"'{protocol.name}' AS protocol",
            f"'{table.name}' AS table_name",
            f"{table.block} AS block",
        )
        for protocol in protocols
        for table in protocol.tables
    )
    return aggregate(
        rows, ["protocol", "table_name", "block"], "count(*) AS rows_added"
    )


def with_stored_row_count(
    store: Store, blocks: DataFrame, output_col: str
) -> DataFrame:
    """Add the current raw row count per protocol and block as ``output_col``.

    ``blocks`` should be a materialized DataFrame.
    """
    counts = count_rows_by_block(partial(store.read, blocks=BlockScope(blocks)))
    totals = aggregate(counts, PROTOCOL_BLOCK_KEY, f"sum(rows_added) AS {output_col}")
    return blocks.join(totals, PROTOCOL_BLOCK_KEY, "left").fillna({output_col: 0})

"""Streaming capture that retries withheld blocks, even when no new timeline rows arrive.

Each (protocol, block) key has a processing-time timer in group state that emits retry rounds at a
fixed delay and is removed after the last round. The node reads run as a Spark job per micro-batch,
whose outcome is not visible to the timer. The ledger therefore determines which blocks to retry,
and rounds for completed or abandoned blocks are skipped.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from yieldloom.jobs.capture import capture, with_stored_row_count, get_withheld_blocks
from yieldloom.operators import backlog
from yieldloom.operators.backlog import PROTOCOL_BLOCK_KEY
from yieldloom.protocols import PROTOCOLS, Protocol
from yieldloom.sources.blocks import BlockScope
from yieldloom.sources.node import ATTEMPTS_PER_RUN, Node, RecordedNode
from yieldloom.sources.schemas import HOURLY_BLOCKS, Table
from yieldloom.sources.scratch import staged
from yieldloom.sources.store import Store
from yieldloom.streaming.landing import LandingZone

_ROUND_COLUMNS = {
    "protocol": "string",
    "block": "bigint",
    "round": "int",
    "last": "boolean",
}
_RETRY_STATUS_COLUMNS = {
    "protocol": "string",
    "block": "bigint",
    "rounds": "int",
    "verdict": "string",
}

CAPTURE_LEDGER = Table(
    "capture_ledger",
    _RETRY_STATUS_COLUMNS
    | {"waiting": "boolean", "rows_before": "bigint", "rows_added": "bigint"},
    key=tuple(PROTOCOL_BLOCK_KEY),
)

ABANDONED_BLOCKS = Table(
    "abandoned_blocks",
    _RETRY_STATUS_COLUMNS
    | dict.fromkeys(("reason", "contract", "method", "args", "error"), "string"),
    key=tuple(PROTOCOL_BLOCK_KEY),
)

# Factory that returns the node to query for a DataFrame of ``protocol``, ``block`` and ``round``.
type NodeForRounds = Callable[[DataFrame], Node]


@dataclass(frozen=True)
class RetryPolicy:
    """Allow at most ``rounds`` capture rounds per block, starting at least ``delay`` apart."""

    delay: timedelta = timedelta(minutes=15)
    rounds: int = 8

    def __post_init__(self):
        if self.rounds < 1 or self.delay_ms < 1:
            raise ValueError(
                "a policy needs at least one round and a delay of a millisecond"
            )

    @property
    def delay_ms(self) -> int:
        """The delay in whole milliseconds."""
        return self.delay // timedelta(milliseconds=1)


def stream_capture_retries(
    store: Store,
    landing: LandingZone,
    node_for: NodeForRounds,
    policy: RetryPolicy = RetryPolicy(),
    protocols: Sequence[Protocol] = PROTOCOLS,
) -> StreamingQuery:
    """Capture pending blocks from incoming timeline rows, retrying each until stored or abandoned.

    ``CAPTURE_LEDGER`` tracks each block's status, and ``ABANDONED_BLOCKS`` records why the final
    round failed. The stream runs indefinitely; :func:`await_settled` stops it once no blocks are
    pending.
    """
    hours = backlog.sampled_hours(landing.stream(store.spark, HOURLY_BLOCKS), protocols)

    def process_batch(batch_df: DataFrame) -> None:
        with staged(batch_df, store.spark) as rounds:
            if not rounds.isEmpty():
                _record_pending_blocks(store, rounds.where("round = 1"), protocols)
                _run_retry_rounds(store, rounds, node_for, protocols)

    polling_landing = replace(
        landing, interval=landing.interval or f"{policy.delay_ms // 4} milliseconds"
    )
    return polling_landing.start(
        store, "capture_retries", _schedule_retry_rounds(hours, policy), process_batch
    )


def await_settled(
    store: Store, query: StreamingQuery, poll_seconds: float = 0.2
) -> None:
    """Wait until all available files are read and no retries are pending, then stop the query."""
    last_checked_batch_id = None
    while not query.awaitTermination(poll_seconds):
        # Skip the first batch: it may only replay an unfinished batch without listing new files.
        for progress in query.recentProgress[1:][-1:]:
            caught_up = all(
                source.startOffset == source.endOffset for source in progress.sources
            )
            if caught_up and progress.batchId != last_checked_batch_id:
                last_checked_batch_id = progress.batchId
                if store.read(CAPTURE_LEDGER).where("waiting").isEmpty():
                    query.stop()
                    return


def recorded_rounds(attempt_log: DataFrame) -> NodeForRounds:
    """Return a node factory that replays the log, exposing one more run's attempts each round."""

    def node_for(due_rounds: DataFrame) -> Node:
        attempts_with_round = attempt_log.join(
            due_rounds.select(*PROTOCOL_BLOCK_KEY, "round"), PROTOCOL_BLOCK_KEY
        )
        return RecordedNode(
            attempts_with_round.where(f"attempt <= {ATTEMPTS_PER_RUN}L * round"),
            2**31 - 1,
        )

    return node_for


def count_recorded_rounds(attempt_log: DataFrame) -> int:
    """Return how many rounds :func:`recorded_rounds` needs to replay the log (at least one)."""
    return attempt_log.selectExpr(
        f"greatest(ceil(max(attempt) / {ATTEMPTS_PER_RUN}), 1)"
    ).first()[0]


def _schedule_retry_rounds(hours: DataFrame, policy: RetryPolicy) -> DataFrame:
    delay_ms = policy.delay_ms
    max_rounds = policy.rounds

    def update_retry_state(
        key: tuple, _hours: Iterator, state: GroupState
    ) -> Iterator[pd.DataFrame]:
        now_ms = state.getCurrentProcessingTimeMs()
        round_number, due_ms = state.get if state.exists else (0, now_ms)
        # Another hour with the same block can invoke this early, which only re-registers the timeout.
        if now_ms >= due_ms:
            round_number = round_number + 1
            due_ms = now_ms + delay_ms
            yield pd.DataFrame(
                [(*key, round_number, round_number >= max_rounds)],
                columns=list(_ROUND_COLUMNS),
            )
            if round_number >= max_rounds:
                state.remove()
                return
        state.update((round_number, due_ms))
        state.setTimeoutDuration(due_ms - now_ms)

    return (
        hours.select(*PROTOCOL_BLOCK_KEY)
        .groupBy(*PROTOCOL_BLOCK_KEY)
        .applyInPandasWithState(
            update_retry_state,
            outputStructType=", ".join(map(" ".join, _ROUND_COLUMNS.items())),
            stateStructType="round int, due bigint",
            outputMode="append",
            timeoutConf=GroupStateTimeout.ProcessingTimeTimeout,
        )
    )


def _find_uncaptured_blocks(
    store: Store, blocks: DataFrame, protocols: Sequence[Protocol]
) -> DataFrame:
    stored_keys = backlog.stored_snapshot_keys(
        partial(store.read, blocks=BlockScope(blocks)), protocols
    )
    return blocks.join(
        backlog.captured_blocks(stored_keys), PROTOCOL_BLOCK_KEY, "left_anti"
    )


def _record_pending_blocks(
    store: Store, incoming_blocks: DataFrame, protocols: Sequence[Protocol]
) -> None:
    """Add pending blocks to the ledger before capture, so an interrupted batch cannot lose them."""
    if incoming_blocks.isEmpty():
        return
    untracked_blocks = incoming_blocks.join(
        store.read(CAPTURE_LEDGER), PROTOCOL_BLOCK_KEY, "left_anti"
    )
    uncaptured_blocks = _find_uncaptured_blocks(store, untracked_blocks, protocols)
    with staged(
        backlog.pending_blocks(store.read, protocols, uncaptured_blocks)
    ) as pending_blocks:
        ledger_entries = with_stored_row_count(
            store, pending_blocks, "rows_before"
        ).selectExpr(
            "*",
            "0 AS rounds",
            "string(NULL) AS verdict",
            "true AS waiting",
            "0L AS rows_added",
        )
        store.upsert(CAPTURE_LEDGER, ledger_entries)


def _run_retry_rounds(
    store: Store,
    rounds: DataFrame,
    node_for: NodeForRounds,
    protocols: Sequence[Protocol],
) -> None:
    """Capture the pending blocks whose next round is due. The ledger is written last."""
    pending_rounds = (
        store.read(CAPTURE_LEDGER).where("waiting").join(rounds, PROTOCOL_BLOCK_KEY)
    )
    with staged(
        pending_rounds.where("round > rounds").select(*rounds.columns, "rows_before")
    ) as due_rounds:
        protocol_names = {
            row.protocol for row in due_rounds.select("protocol").distinct().collect()
        }
        if not (
            due_protocols := [
                protocol for protocol in protocols if protocol.name in protocol_names
            ]
        ):
            return
        capture(
            store,
            node_for(due_rounds),
            due_protocols,
            _find_uncaptured_blocks(store, due_rounds, due_protocols),
        )
        outcomes = (
            with_stored_row_count(store, due_rounds, "rows_now")
            .join(
                get_withheld_blocks(store, BlockScope(due_rounds)),
                PROTOCOL_BLOCK_KEY,
                "left",
            )
            .fillna({"verdict": "complete"})
            .selectExpr(
                "*",
                "round AS rounds",
                "verdict != 'complete' AND NOT last AS waiting",
                "rows_now - rows_before AS rows_added",
            )
        )
        with staged(outcomes) as staged_outcomes:
            store.upsert(
                ABANDONED_BLOCKS,
                staged_outcomes.where("verdict != 'complete' AND last"),
            )
            store.upsert(CAPTURE_LEDGER, staged_outcomes)

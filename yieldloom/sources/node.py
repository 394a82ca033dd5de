"""Blockchain nodes that resolve a DataFrame of contract reads into a DataFrame of responses.

A read is identified by ``READ_KEY``, with its arguments joined by commas. Its response adds
``status`` (``answered``, ``failed`` or ``absent``), ``attempts``, ``result`` (a JSON string) and
``error``. A failed read is returned as a regular row and never fails the job.
"""

import sys
import time
import typing
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.frames import aggregate

READ_KEY = ["protocol", "block", "contract", "method", "args"]
HASHED_READ_KEY = ["read_hash", *READ_KEY]
RESPONSE_COLUMNS = {
    "protocol": "string",
    "block": "bigint",
    "contract": "string",
    "method": "string",
    "args": "string",
    "status": "string",
    "attempts": "int",
    "result": "string",
    "error": "string",
}
ATTEMPTS_PER_RUN = 4

_HASH_BITS = {"protocol": 8, "contract, args": 32, "method": 8, "block": 16}

# Pickle this module by value with each task closure, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_read_hash(reads: DataFrame) -> DataFrame:
    """Add ``read_hash``, the leading column of ``HASHED_READ_KEY``.

    Sorts compare their first key fastest, and no single key column is selective enough. Each key
    component has its own bit range, so reads of the same call sort together and compress well.
    """
    hash_expr = "0L"
    for columns, bits in _HASH_BITS.items():
        component_hash = f"shiftrightunsigned(xxhash64({columns}), {64 - bits})"
        hash_expr = f"shiftleft({hash_expr}, {bits}) | {component_hash}"
    return reads.selectExpr(f"{hash_expr} AS read_hash", "*")


ScopeFilter = Callable[[DataFrame], DataFrame]


class Node(typing.Protocol):
    """Interface for fetching responses to contract reads."""

    def fetch(self, reads: DataFrame, scope: ScopeFilter | None = None) -> DataFrame:
        """Return one response per read. ``scope`` is a filter that all reads are known to pass."""


@dataclass(frozen=True)
class RecordedNode:
    """Replays a call log, returning the first success among attempts 1 to ``max_attempts``."""

    log: DataFrame
    max_attempts: int = ATTEMPTS_PER_RUN

    def fetch(self, reads: DataFrame, scope: ScopeFilter | None = None) -> DataFrame:
        """Filter the log by ``scope``, aggregate to one row per read, and join it to ``reads``."""
        log = scope(self.log) if scope else self.log
        attempts = log.filter(f"attempt BETWEEN 1 AND {self.max_attempts}")
        keyed_attempts = attempts.selectExpr(
            "* EXCEPT (args)", "array_join(args, ',', '') AS args"
        )
        outcomes = aggregate(
            with_read_hash(keyed_attempts),
            HASHED_READ_KEY,
            "min(IF(ok AND result IS NOT NULL, struct(attempt, call_id, result), NULL)) AS answer",
            "max(struct(attempt, call_id, error)) AS latest",
        )
        # distinct() would choose its own key order, forcing another shuffle of the log to match.
        distinct_reads = aggregate(
            with_read_hash(reads), HASHED_READ_KEY, "true AS wanted"
        )
        return distinct_reads.join(outcomes, HASHED_READ_KEY, "left").selectExpr(
            *READ_KEY,
            """CASE WHEN answer IS NOT NULL THEN 'answered'
                    WHEN latest IS NOT NULL THEN 'failed'
                    ELSE 'absent' END AS status""",
            "coalesce(answer.attempt, latest.attempt, 0) AS attempts",
            "answer.result AS result",
            "IF(answer IS NULL, latest.error, NULL) AS error",
        )


class Call(typing.NamedTuple):
    """A single contract read, as passed to a node client."""

    protocol: str
    contract: str
    method: str
    args: tuple[str, ...]


Client = Callable[[int, Sequence[Call]], Sequence[str | Exception | None]]


@dataclass(frozen=True)
class LiveNode:
    """Fetches responses through a user-supplied client that runs on the executors.

    Attributes:
        connect: Client factory, called once per task and again after a failed batch. The client
            takes a block and a batch of calls. For each call it returns either the result as a JSON
            string, with tuples encoded as arrays, or an exception. The whole batch fails if
            connecting or calling raises, or if the client returns the wrong number of results.
        concurrency: Maximum number of concurrent clients.
        batch_size: Maximum number of calls per request.
        retries: Maximum number of retries for a failed call.
        retry_delay: Seconds to wait before each retry.
    """

    connect: Callable[[], Client]
    concurrency: int = 20
    batch_size: int = 100
    retries: int = ATTEMPTS_PER_RUN - 1
    retry_delay: float = 3.0

    def fetch(self, reads: DataFrame, scope: ScopeFilter | None = None) -> DataFrame:
        """Range-partition the reads evenly across clients and fetch them, latest block first.

        Calls to the same contract and block are adjacent, so each request touches little node
        state. Every evaluation of the result calls the node, so materialize it before reusing it.
        """
        sort_keys = [F.desc("block"), "protocol", "contract", "args", "method"]
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in RESPONSE_COLUMNS.items()
        )
        return (
            reads.select(*READ_KEY)
            .repartitionByRange(self.concurrency, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(self._answer_partition, schema)
        )

    def _answer_partition(
        self, record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        connection = _Connection(self.connect)
        for record_batch in record_batches:
            reads = record_batch.to_pylist()
            self._answer_with_retries(connection, reads)
            response_fields = [
                ("status", pa.string()),
                ("attempts", pa.int32()),
                ("result", pa.string()),
                ("error", pa.string()),
            ]
            schema = pa.schema([*record_batch.schema, *response_fields])
            for responses in batched(reads, self.batch_size):
                yield pa.RecordBatch.from_pylist(list(responses), schema)

    def _answer_with_retries(
        self, connection: "_Connection", reads: list[dict]
    ) -> None:
        """Add each read's response in place. Failed reads are retried together after one delay."""
        for attempt in range(1, self.retries + 2):
            connection.refusal = None
            for block, block_reads in groupby(reads, itemgetter("block")):
                for batch in batched(block_reads, self.batch_size):
                    for read, response in zip(
                        batch, connection.send(block, batch), strict=True
                    ):
                        read.update(_parse_response(response), attempts=attempt)
            reads = [read for read in reads if read["status"] == "failed"]
            if not reads or attempt > self.retries:
                return
            time.sleep(self.retry_delay)


class _Connection:
    """A client connection that is opened lazily and reset when a batch fails.

    While ``refusal`` holds a connection error, batches fail fast without reconnecting.
    """

    def __init__(self, connect: Callable[[], Client]):
        self._connect = connect
        self._client: Client | None = None
        self.refusal: Exception | None = None

    def send(
        self, block: int, reads: Sequence[dict]
    ) -> Sequence[str | Exception | None]:
        if self._client is None and self.refusal is None:
            try:
                self._client = self._connect()
            except Exception as error:
                self.refusal = error
        if self._client is None:
            return [self.refusal] * len(reads)
        try:
            responses = list(self._client(block, list(map(_build_call, reads))))
            if len(responses) != len(reads):
                raise ValueError(f"{len(responses)} replies to {len(reads)} calls")
        except Exception as error:
            self._client = None
            return [error] * len(reads)
        return responses


def _build_call(read: dict) -> Call:
    args = tuple(read["args"].split(",")) if read["args"] else ()
    return Call(read["protocol"], read["contract"], read["method"], args)


def _parse_response(response: str | Exception | None) -> dict:
    if isinstance(response, str):
        return {"status": "answered", "result": response, "error": None}
    error = (
        "no result" if response is None else f"{type(response).__name__}: {response}"
    )
    return {"status": "failed", "result": None, "error": error}

"""Pack documents into fixed-capacity sequences using shortest-pack-first histogram packing.

The plan is computed from the histogram of piece lengths (Krell et al., "Efficient Sequence Packing
without Cross-contamination", 2021), whose size depends on the capacity rather than the corpus. Each
piece is then assigned a slot by its rank among pieces of the same length.
"""

import heapq
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    rebatch_by_text_size,
)
from yieldloom.llm.columns import select_id_and_text
from yieldloom.llm.memory import tidy
from yieldloom.llm.tokenizing import ENCODE_CHUNK_BYTES, SharedTokenizer
from yieldloom.operators.ordered import add_running_totals
from yieldloom.sources.scratch import stage

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
]


class Pattern(NamedTuple):
    """A layout shared by ``count`` sequences of ``used`` tokens, as runs of (length, copies)."""

    used: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, copies: int, count: int) -> "Pattern":
        """Return a pattern for ``count`` sequences with ``copies`` more pieces of ``length``."""
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + copies
        return Pattern(self.used + length * copies, tuple(runs.items()), count)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Run :func:`split_into_pieces` and :func:`assign_to_sequences`. Empty input yields no rows."""
    return assign_to_sequences(
        split_into_pieces(docs, tokenizer_path, end_id, capacity), capacity
    )


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it every ``capacity`` tokens.

    Each piece has ``doc_id``, ``start``, ``length``, its document's ``doc_tokens``, and its ``ids``
    as little-endian 32-bit integers. Every input row is a separate document, regardless of its id.
    Null or empty text yields only ``end_id``. Other columns are ignored.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)
    split_batches = tidy(partial(_tokenize_and_split, tokenizer, end_id, capacity))
    return select_id_and_text(docs).mapInArrow(split_batches, _PIECE_SCHEMA)


def assign_to_sequences(
    pieces: DataFrame, capacity: int = 4096, bucket_size: int = 256
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``start`` and ``length``.

    Sequences are numbered from 0 and have no gaps. Pieces of the same length are ranked in hash
    buckets (``lane``) of about ``bucket_size`` rows, which spreads the most common length across
    many tasks and makes the result independent of partitioning. Existing ``sequence_id`` and
    ``offset`` columns are replaced.
    """
    pieces = stage(pieces.drop("sequence_id", "offset"))
    histogram = dict(pieces.groupBy("length").count().take(capacity + 1))
    slots = np.array(list(_slots(plan_patterns(histogram, capacity))), np.int64)
    spark = pieces.sparkSession
    plan = spark.createDataFrame(pa.table(list(slots.reshape(-1, 6).T), _SLOT_COLUMNS))

    num_buckets = [
        histogram.get(length, 0) // bucket_size + 1 for length in range(capacity + 1)
    ]
    bucket_counts = spark.createDataFrame(
        pa.table({"length": range(capacity + 1), "lanes": num_buckets})
    )
    bucketed = (
        pieces.select("length", F.struct("*").alias("piece"))
        .join(F.broadcast(bucket_counts), "length")
        .selectExpr(
            "length",
            "pmod(xxhash64(piece.doc_id, piece.start), lanes) AS lane",
            "piece",
        )
    )
    piece_counts = bucketed.groupBy("length", "lane").agg(F.count("*").alias("pieces"))
    bucket_offsets = add_running_totals(piece_counts, ["length"], ["lane"], ["pieces"])
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "piece.doc_id", "piece.start"
    )
    return (
        bucketed.join(bucket_offsets, ["length", "lane"])
        .withColumn(
            "rank", F.col("pieces_before") + F.row_number().over(bucket_window) - 1
        )
        .join(F.broadcast(plan), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) div copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(
    assigned_pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per sequence with ``ids`` padded to ``capacity`` and the piece ``lengths``."""
    padding = F.lit(pad_id.to_bytes(4, "little"))
    token_ids = F.unhex(
        F.array_join(F.transform("pieces.ids", lambda ids: F.hex(ids)), "")
    )
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
                "pieces"
            )
        )
        .select(
            "sequence_id",
            F.col("pieces.length").alias("lengths"),
            F.rpad(token_ids, 4 * capacity, padding).alias("ids"),
        )
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign pieces, longest first, to the emptiest sequence, or to a new one if they do not fit.

    Sequences with the same layout are processed together. Each length adds at most two patterns,
    each with fewer than ``sqrt(2 * capacity)`` runs, so the plan is small enough to broadcast.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"piece lengths must be between 1 and {capacity}")
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            num_assigned = min(shortest.count, remaining)
            remaining -= num_assigned
            heapq.heappush(patterns, shortest.extended(length, 1, num_assigned))
            if num_assigned < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - num_assigned)
                )
        # No existing sequence has room, so fill each new sequence before starting the next.
        num_full, remainder = divmod(remaining, capacity // length)
        for copies, count in ((capacity // length, num_full), (remainder, 1)):
            if copies and count:
                heapq.heappush(
                    patterns, Pattern(length * copies, ((length, copies),), count)
                )
    return sorted(patterns, reverse=True)


def _slots(patterns: Iterable[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield ``_SLOT_COLUMNS`` per run, mapping a range of piece ranks to sequences and offsets."""
    next_rank: dict[int, int] = {}
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.runs:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + copies * pattern.count
            yield length, first_rank, next_rank[length], copies, sequence_id, offset
            offset += length * copies
        sequence_id += pattern.count


def _tokenize_and_split(
    tokenizer: SharedTokenizer,
    end_id: int,
    capacity: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_text_size(batches, ENCODE_CHUNK_BYTES):
        token_ids, offsets = tokenizer.get().encode(chunk["text"], end_id)
        doc_tokens = np.diff(offsets)
        piece_counts = -(-doc_tokens // capacity)
        row_idx = offsets_to_segment_ids(lengths_to_offsets(piece_counts))
        start = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
        length = np.minimum(doc_tokens[row_idx] - start, capacity)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_idx),
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[row_idx],
                "ids": to_binary_array(token_ids, lengths_to_offsets(length)),
            }
        )

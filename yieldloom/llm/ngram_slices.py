"""Hash-partition n-grams into slices, packing hundreds of them into each shuffled row.

One row per n-gram would cost several times its eight bytes. However, terabytes of text need more
slices than there are n-grams in a chunk, so a single shuffle would leave nothing to pack. The
shuffle therefore runs in rounds with bounded fan-out: each round routes an n-gram to a narrower
span of slices, until the span is a single slice.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from yieldloom.frames import get_shuffle_partitions
from yieldloom.llm.arrays import (
    to_binary_array,
    from_binary_array,
    run_offsets,
    rebatch_by_text_size,
)
from yieldloom.llm.memory import tidy
from yieldloom.llm.shingles import mix64, shingle_sets

_ROW_SCHEMA = "slice int, ngrams binary, holders binary"


@dataclass(frozen=True)
class SlicePartitioner:
    """Route all occurrences of an n-gram to one slice, except ``hot`` n-grams, which are salted.

    Each shuffle splits a batch of n-grams into at most ``fan_out`` rows.
    """

    slices: int
    hot: np.ndarray
    fan_out: int

    def is_hot(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a mask of the hot n-grams, which are salted by document."""
        return pc.is_in(ngrams, pa.array(self.hot)).to_numpy(zero_copy_only=False)

    def spans(self) -> list[int]:
        """Return, for each shuffle round, the number of adjacent slices an n-gram may land in."""
        if self.fan_out < 2:
            raise ValueError("a shuffle must split its n-grams at least two ways")
        num_rounds = next(n for n in count(1) if self.fan_out**n >= self.slices)
        branching_factor = min(self.fan_out, math.ceil(self.slices ** (1 / num_rounds)))
        return [
            branching_factor**rounds_left for rounds_left in reversed(range(num_rounds))
        ]

    def shingle(
        self, words: int, span: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the texts' ``words``-word shingles, packed for the first shuffle."""
        for chunk in rebatch_by_text_size(batches):
            ngrams, offsets = shingle_sets(chunk["text"], words)
            doc_ids = chunk["doc_id"].to_numpy().repeat(np.diff(offsets))
            yield self.pack(ngrams, doc_ids, chunk["sender"][0].as_py(), span)

    def pack(
        self, ngrams: np.ndarray, doc_ids: np.ndarray, source_id: int, span: int
    ) -> pa.RecordBatch:
        """Pack n-grams into one row per non-empty span.

        Sources are assigned to the slices of a span round-robin by ``source_id``.
        """
        salted = ngrams + mix64(doc_ids.view(np.uint64)) * self.is_hot(ngrams)
        span_ids = (salted % self.slices // span).astype(
            np.min_scalar_type(self.slices // span)
        )
        order = np.argsort(span_ids, kind="stable")
        span_ids, doc_ids = span_ids[order], doc_ids[order]
        offsets = run_offsets(span_ids)
        first_slice = span_ids[offsets[:-1]].astype(np.int32) * span
        packed_ids = [_pack_ids(doc_ids[start:end]) for start, end in pairwise(offsets)]
        return pa.record_batch(
            {
                "slice": first_slice
                + source_id % np.minimum(span, self.slices - first_slice),
                "ngrams": to_binary_array(ngrams[order], offsets),
                "holders": pa.array(packed_ids, pa.binary()),
            }
        )


def partition_ngrams(
    texts: DataFrame, words: int, partitioner: SlicePartitioner
) -> GroupedData:
    """Group ``words``-word shingles by ``slice``, as packed rows for :func:`unpack_ngrams`."""
    first_span, *remaining_spans = partitioner.spans()
    # Routing must not depend on row order, which may change when a lost task is retried.
    rows = texts.withColumn("sender", F.spark_partition_id()).mapInArrow(
        tidy(partial(partitioner.shingle, words, first_span)), _ROW_SCHEMA
    )
    for span in remaining_spans:
        rows = _reshuffle(rows, partitioner, span)
    return _group_by_slice(rows)


def unpack_ngrams(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed ``rows`` into parallel arrays of n-grams and document ids."""
    ngrams, offsets = from_binary_array(rows["ngrams"].combine_chunks(), "=u8")
    return ngrams, np.concatenate(
        [*map(_unpack_ids, rows["holders"].to_pylist(), np.diff(offsets))]
    )


def _reshuffle(rows: DataFrame, partitioner: SlicePartitioner, span: int) -> DataFrame:
    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield partitioner.pack(
                *unpack_ngrams(pa.table(batch)), batch["slice"][0].as_py(), span
            )

    return _group_by_slice(rows).applyInArrow(repack, _ROW_SCHEMA)


def _group_by_slice(rows: DataFrame) -> GroupedData:
    return rows.repartitionById(
        get_shuffle_partitions(rows.sparkSession), "slice"
    ).groupBy("slice")


def _pack_ids(ids: np.ndarray) -> bytes:
    """Delta-encode and compress ids. Adjacent ids are equal or close, so deltas compress well."""
    return pa.compress(np.diff(ids, prepend=0), "zstd", asbytes=True)


def _unpack_ids(packed: bytes, length: int) -> np.ndarray:
    return np.cumsum(np.frombuffer(pa.decompress(packed, 8 * length, "zstd"), np.int64))

"""Generate candidate pairs of sets that share a bucket, pruned with a bitmap filter.

Each n-gram flips one bit of its set's bitmap, so the Hamming distance between two bitmaps is a lower
bound on the size of the sets' symmetric difference (Sandes et al., 2020). A bitmap has one or two
bits per n-gram, so the filter is as effective for long texts as for short ones. Bitmap lengths are
powers of two, and a longer bitmap is XOR-folded to match a shorter one.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from yieldloom.frames import aggregate, get_shuffle_partitions
from yieldloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    concat_ranges,
    run_offsets,
)

_MIN_BITMAP_BITS = 512
_POSTINGS_PER_SHARD = 100_000
_WORDS_PER_BATCH = 1 << 20


def parity_bitmaps(ranks: pa.Array) -> pa.Array:
    """Build a parity bitmap for each list of ranks."""
    sizes = pc.list_value_length(ranks).to_numpy()
    num_bits = 1 << np.frexp(np.maximum(sizes, _MIN_BITMAP_BITS) - 1)[1].astype(
        np.int64
    )
    offsets = lengths_to_offsets(num_bits)
    values = ranks.flatten().to_numpy()
    bit_positions = offsets[:-1].repeat(sizes) + (values & (num_bits - 1).repeat(sizes))
    bitmaps = np.zeros(offsets[-1] // 8, np.uint8)
    np.bitwise_xor.at(
        bitmaps, bit_positions >> 3, (1 << (bit_positions & 7)).astype(np.uint8)
    )
    return to_binary_array(bitmaps, offsets // 8)


def find_candidate_pairs(
    postings: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return cross-component id pairs that share a bucket and may be ``threshold_pct`` % similar.

    ``postings`` is a materialized table of ``bucket``, ``doc_id``, ``reach`` and ``seeks``. Probe
    postings (``seeks`` is true) are matched against index postings (``seeks`` is false). ``sets``
    has each id's ``component_id``, ``n_shingles``, ``shared`` n-gram count and ``bitmap``. Buckets
    are partitioned into shards, and a set's bitmap is shuffled once to each shard with its postings.
    """
    num_partitions = get_shuffle_partitions(postings.sparkSession)
    num_shards = num_partitions * (
        postings.count() // (_POSTINGS_PER_SHARD * num_partitions) + 1
    )
    sharded = aggregate(
        postings,
        [f"int(pmod(bucket, {num_shards})) AS lane", "doc_id"],
        "collect_list(struct(bucket, reach, seeks)) AS postings",
    )
    metadata = sets.select("doc_id", "component_id", "n_shingles", "shared", "bitmap")
    by_shard = (
        sharded.join(metadata, "doc_id")
        .repartitionById(num_partitions, "lane")
        .groupBy("lane")
    )

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _generate_shard_pairs(threshold_pct, pa.Table.from_batches(batches))

    return by_shard.applyInArrow(generate_pairs, "a long, b long")


class _FoldedBitmaps:
    """A shard's bitmaps, XOR-folded on demand and cached by width."""

    def __init__(self, bitmaps: pa.Array):
        self._words, self._bounds = from_binary_array(bitmaps, "=u8")
        self.widths = np.diff(self._bounds)
        self._folded = {}

    def differing(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the Hamming distance of each bitmap pair, folded to the smaller width."""
        min_widths = np.minimum(self.widths[left], self.widths[right])
        distances = np.zeros_like(min_widths)
        for width in np.unique(min_widths):
            if width not in self._folded:
                self._folded[width] = self._fold(width)
            (folded, row_idx), mask = self._folded[width], min_widths == width
            diff_bits = folded[row_idx[left[mask]]] ^ folded[row_idx[right[mask]]]
            distances[mask] = np.bitwise_count(diff_bits).sum(axis=1)
        return distances

    def _fold(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        is_foldable = self.widths >= width
        segments = self._words[is_foldable.repeat(self.widths)].reshape(-1, width)
        starts = lengths_to_offsets(self.widths[is_foldable] // width)[:-1]
        return np.bitwise_xor.reduceat(segments, starts), np.cumsum(is_foldable) - 1


def _generate_shard_pairs(
    threshold_pct: int, shard: pa.Table
) -> Iterator[pa.RecordBatch]:
    ids, component, size, n_shared = (
        shard[name].to_numpy()
        for name in ("doc_id", "component_id", "n_shingles", "shared")
    )
    bitmaps = _FoldedBitmaps(shard["bitmap"].combine_chunks())
    postings = shard["postings"].combine_chunks()
    doc_idx = pc.list_parent_indices(postings).to_numpy()
    bucket, max_size, is_probe = map(np.asarray, postings.flatten().flatten())

    probes, indexed = np.flatnonzero(is_probe), np.flatnonzero(~is_probe)
    indexed = indexed[np.argsort(bucket[indexed])]
    starts, ends = (
        bucket[indexed].searchsorted(bucket[probes], side) for side in ("left", "right")
    )
    cumulative_words = np.cumsum((ends - starts) * bitmaps.widths[doc_idx[probes]])
    for start, end in pairwise(run_offsets(cumulative_words // _WORDS_PER_BATCH)):
        n_hits = ends[start:end] - starts[start:end]
        left = probes[start:end].repeat(n_hits)
        right = indexed[concat_ranges(starts[start:end], n_hits)]
        a, b = doc_idx[left], doc_idx[right]
        eligible = (
            (component[a] != component[b])
            & (max_size[left] >= size[b])
            & (max_size[right] >= size[a])
        )
        a, b = a[eligible], b[eligible]
        max_overlap = (n_shared[a] + n_shared[b] - bitmaps.differing(a, b)) // 2
        is_candidate = 100 * max_overlap >= threshold_pct * (
            size[a] + size[b] - max_overlap
        )
        yield pa.record_batch({"a": ids[a[is_candidate]], "b": ids[b[is_candidate]]})

"""Compute exact intersection sizes for pairs of sets, per fragment of the global n-gram order.

Pairs are hashed into buckets (the ``lane`` column), and each (bucket, fragment) group is one unit
of work. A group receives each segment it needs once, however many pairs a set appears in, and emits
only ids and counts per pair. Buckets come from a grid partitioning on both ids of a pair, so a set
that appears in very many pairs is spread over many buckets.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from yieldloom.frames import aggregate
from yieldloom.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from yieldloom.llm.memory import release_freed_memory
from yieldloom.llm.ngram_order import HASH_BITS

# The starting rank of each fragment, at document frequencies of 2, 4, 16 and 256.
_FRAGMENT_BOUNDS = [
    *(frequency.bit_length() << HASH_BITS for frequency in (2, 4, 16, 256)),
    2**63,
]
_PARTIAL_OVERLAP_SCHEMA = pa.schema(
    dict.fromkeys(("first", "second", "sizes", "overlap"), pa.int64())
)


def compute_overlaps(
    pairs: DataFrame, sets: DataFrame, ngrams_per_bucket: int
) -> DataFrame:
    """Return ``first``, ``second``, ``overlap`` and ``union`` for staged ``pairs`` that overlap.

    ``sets`` has each ``doc_id`` with its ``n_shingles``, and the count (``shared``) and sorted
    ``ranks`` of its shared n-grams. Each bucket holds about ``ngrams_per_bucket`` shared n-grams.
    """

    def get_bucket_sets(key_expr: str) -> DataFrame:
        endpoints = pairs.selectExpr(
            f"{key_expr} AS lane", "explode(array(first, second)) AS doc_id"
        )
        return endpoints.distinct().join(sets, "doc_id")

    def estimate_num_buckets(df: DataFrame) -> int:
        return (df.selectExpr("sum(shared)").first()[0] or 0) // ngrams_per_bucket + 1

    grid_size = estimate_num_buckets(sets)
    cell_expr = f"xxhash64(pmod(xxhash64(first), {grid_size}), pmod(xxhash64(second), {grid_size}))"
    bucket_expr = f"int(pmod({cell_expr}, {estimate_num_buckets(get_bucket_sets(cell_expr)) if grid_size > 1 else 1}))"

    segment_exprs = ", ".join(
        f"filter(ranks, rank -> rank BETWEEN {start} AND {end - 1})"
        for start, end in pairwise(_FRAGMENT_BOUNDS)
    )
    segments = get_bucket_sets(bucket_expr).selectExpr(
        "lane",
        "doc_id",
        "n_shingles",
        f"posexplode(array({segment_exprs})) AS (fragment, segment)",
    )
    fragment_pairs = pairs.selectExpr(
        "*",
        f"{bucket_expr} AS lane",
        f"explode(sequence(0, {len(_FRAGMENT_BOUNDS) - 2})) AS fragment",
    )
    grouped = [
        df.groupBy("lane", "fragment")
        for df in (fragment_pairs, segments.filter("size(segment) > 0"))
    ]
    partials = (
        grouped[0]
        .cogroup(grouped[1])
        .applyInArrow(
            _count_overlaps, "first long, second long, sizes long, overlap long"
        )
    )
    totals = aggregate(
        partials, ["first", "second", "sizes"], "sum(overlap) AS overlap"
    )
    return totals.selectExpr("first", "second", "overlap", "sizes - overlap AS union")


def _count_overlaps(pairs: pa.Table, segments: pa.Table) -> pa.Table:
    """Count overlaps by probing a bitmap of each segment's n-grams with its paired segments."""
    ids = segments["doc_id"].combine_chunks()
    rank_lists = segments["segment"].combine_chunks()
    indices = pa.table(
        {name: pc.index_in(pairs[name], ids) for name in ("first", "second")}
    )
    first, second = map(np.asarray, indices.drop_null().sort_by("first").columns)
    codes = rank_lists.flatten().dictionary_encode().indices.to_numpy()
    release_freed_memory()
    lengths = pc.list_value_length(rank_lists).to_numpy()
    offsets = lengths_to_offsets(lengths)

    bitmap = np.zeros(len(codes), bool)
    overlaps = np.zeros(len(first), np.int64)
    for start, end in pairwise(run_offsets(first)):
        build_codes = codes[offsets[first[start]] : offsets[first[start] + 1]]
        probe_idx = second[start:end]
        bitmap[build_codes] = True
        hits = bitmap[codes[concat_ranges(offsets[probe_idx], lengths[probe_idx])]]
        overlaps[start:end] = np.add.reduceat(
            hits, lengths_to_offsets(lengths[probe_idx])[:-1]
        )
        bitmap[build_codes] = False
    sizes = segments["n_shingles"].to_numpy()
    columns = [
        ids.take(first),
        ids.take(second),
        sizes[first] + sizes[second],
        overlaps,
    ]
    return pa.table(columns, schema=_PARTIAL_OVERLAP_SCHEMA).filter(overlaps > 0)

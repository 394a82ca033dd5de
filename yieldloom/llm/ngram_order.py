"""Rank each document's n-grams in a global order of increasing document frequency.

N-grams are counted across the corpus in slices of the hash space. Most occur in only one document;
these sort first, cannot contribute to an overlap, and are dropped during counting. Every other
n-gram is encoded as a ``rank``: the bit length of its document frequency, a hash of its document
ids, and then its own hash. This keeps the n-grams of a shared passage adjacent in the order.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.frames import aggregate, get_shuffle_partitions
from yieldloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    rebatch_by_text_size,
)
from yieldloom.llm.columns import select_id_and_text
from yieldloom.llm.memory import release_freed_memory, tidy
from yieldloom.llm.ngram_slices import SlicePartitioner, partition_ngrams, unpack_ngrams
from yieldloom.llm.shingles import mix64, shingle_sets
from yieldloom.llm.staging import stage_narrow
from yieldloom.sources.scratch import stage

HASH_BITS = 57
# Number of low bits in a rank that distinguish n-grams occurring in the same set of documents.
OWN_BITS = 25
_HOT_CLASS = 63
_SAMPLING_MODULUS = 1024
_MAX_HOT_NGRAMS = 1_000_000


class OrderedSets(NamedTuple):
    """The n-gram sets of a corpus.

    ``documents`` has ``doc_id``, ``n_shingles`` and ``set_id``, the smallest id with the same set.
    ``shared`` has the ``doc_id`` and ``rank`` of each n-gram that occurs in multiple documents.
    """

    documents: DataFrame
    shared: DataFrame


def order_ngrams(
    docs: DataFrame, words: int, slice_ngrams: int, fan_out: int
) -> OrderedSets:
    """Shingle all documents and count their n-grams, about ``slice_ngrams`` at a time."""
    texts = select_id_and_text(docs)
    profiles = stage(
        texts.mapInArrow(
            tidy(partial(_profile_sets, words)),
            "doc_id long, n_shingles long, high long, low long, sampled array<long>",
        )
    )
    total_ngrams = profiles.selectExpr("coalesce(sum(n_shingles), 0)").first()[0]
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    num_slices = num_partitions * (total_ngrams // (slice_ngrams * num_partitions) + 1)
    hot_ngrams = _find_hot_ngrams(
        profiles, min(slice_ngrams, total_ngrams // num_slices) // 4
    )
    partitioner = SlicePartitioner(num_slices, hot_ngrams, fan_out)
    shared = partition_ngrams(
        texts.filter("doc_id IS NOT NULL"), words, partitioner
    ).applyInArrow(
        lambda slice_rows: _rank_shared_ngrams(slice_rows, partitioner),
        "doc_id long, rank long",
    )
    return OrderedSets(_group_identical_sets(profiles.drop("sampled")), shared)


def _find_hot_ngrams(profiles: DataFrame, min_documents: int) -> np.ndarray:
    """Estimate from a sample which n-grams are frequent enough to skew their slice.

    These are salted by document and sort last in the global order. The links are the same whichever
    n-grams are selected, so the sample and the limit only affect how balanced the slices are.
    """
    hot_ngrams = (
        aggregate(
            profiles.selectExpr("explode(sampled) AS ngram"),
            ["ngram"],
            "count(*) AS seen",
        )
        .filter(F.col("seen") >= max(2, min_documents // _SAMPLING_MODULUS))
        .orderBy(F.desc("seen"), "ngram")
        .limit(_MAX_HOT_NGRAMS)
    )
    return hot_ngrams.toArrow()["ngram"].to_numpy().view(np.uint64)


def _group_identical_sets(profiles: DataFrame) -> DataFrame:
    linkable_expr = (
        "count(doc_id) OVER (PARTITION BY doc_id) = 1 AND n_shingles > 0 AS linkable"
    )
    documents = stage_narrow(profiles.distinct().selectExpr("*", linkable_expr))
    key_cols = ["high", "low", "linkable"]
    groups = aggregate(
        documents.filter("linkable"),
        key_cols,
        "min(doc_id) AS first",
        "count(*) AS copies",
    )
    return stage_narrow(
        documents.join(
            stage_narrow(groups.filter("copies > 1")), key_cols, "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "IF(linkable, coalesce(first, doc_id), NULL) AS set_id",
        )
    )


def _profile_sets(
    words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each set's size, 128-bit fingerprint and a small sample of its n-grams."""
    for chunk in rebatch_by_text_size(batches):
        ngrams, offsets = shingle_sets(chunk["text"], words)
        digests = (
            xxhash.xxh3_128_digest(ngrams[a:b]) for a, b in pairwise(offsets.tolist())
        )
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        doc_ids = chunk["doc_id"].fill_null(0).to_numpy().repeat(np.diff(offsets))
        sample_idx = np.flatnonzero(
            mix64(ngrams + doc_ids.view(np.uint64)) % _SAMPLING_MODULUS == 0
        )
        sampled = to_list_array(
            ngrams[sample_idx].view(np.int64), np.searchsorted(sample_idx, offsets)
        )
        columns = {
            "n_shingles": np.diff(offsets),
            "high": high,
            "low": low,
            "sampled": sampled,
        }
        yield pa.record_batch({"doc_id": chunk["doc_id"], **columns})


def _rank_shared_ngrams(
    slice_rows: pa.Table, partitioner: SlicePartitioner
) -> pa.Table:
    """Rank the slice's n-grams that occur in multiple documents, sorting the rows by ``doc_id``."""
    ngrams, doc_ids = unpack_ngrams(slice_rows)
    release_freed_memory()
    order = np.argsort(ngrams)
    ngrams = ngrams[order]
    runs = run_offsets(ngrams)
    _, bit_length = np.frexp(np.diff(runs))
    freq_classes = np.where(
        partitioner.is_hot(ngrams[runs[:-1]]), _HOT_CLASS, bit_length
    )

    shared = np.flatnonzero(freq_classes > 1)
    freq_classes = freq_classes[shared]
    ngrams = ngrams[runs[shared]]
    counts = np.diff(runs)[shared]
    doc_ids = doc_ids[order[concat_ranges(runs[shared], counts)]]
    doc_set_hash = np.add.reduceat(
        mix64(mix64(mix64(~doc_ids.view(np.uint64)))), lengths_to_offsets(counts)[:-1]
    )
    # A slice has only some of a hot n-gram's documents, so hash the n-gram itself instead.
    doc_set_hash = (
        np.where(freq_classes == _HOT_CLASS, mix64(ngrams), doc_set_hash)
        >> 64 - HASH_BITS + OWN_BITS
    )
    ranks = (
        freq_classes.astype(np.uint64) << HASH_BITS
        | doc_set_hash << OWN_BITS
        | ngrams >> 64 - OWN_BITS
    )
    order = np.argsort(doc_ids)
    return pa.table(
        {"doc_id": doc_ids[order], "rank": ranks.view(np.int64).repeat(counts)[order]}
    )

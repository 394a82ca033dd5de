"""Compute 64-bit word shingle hashes for batches of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from yieldloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from yieldloom.llm.words import WHITESPACE_BYTES, split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values * _HASH_MULTIPLIER
    values ^= values >> 32
    return values


def shingle_sets(
    texts: pa.Array, shingle_size: int = 5
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in a flat array, with per-text offsets.

    Words are split on whitespace, with A-Z lower-cased. A text with fewer than ``shingle_size``
    words produces one shingle, and a text with no words produces none.
    """
    words = split_words(texts, WHITESPACE_BYTES)
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )

    # Zero-pad each text so shingles never span two texts and short texts still fill a shingle.
    padded = np.zeros(len(words.codes) + shingle_size * (len(texts) + 1), np.uint64)
    padded[
        np.arange(len(words.codes))
        + shingle_size * offsets_to_segment_ids(words.bounds)
    ] = word_hashes[words.codes]
    window_hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for shift in range(shingle_size):
        window_hashes = mix64(window_hashes + padded[shift : shift - shingle_size])
    word_counts = np.diff(words.bounds)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_size, 0) + 1, 0
    )
    shingles = window_hashes[
        concat_ranges(
            words.bounds[:-1] + shingle_size * np.arange(len(texts)), shingle_counts
        )
    ]

    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]

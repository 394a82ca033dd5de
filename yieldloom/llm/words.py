"""Vectorised word splitting for batches of text, without creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yieldloom.llm.arrays import to_binary_array, lengths_to_offsets, from_binary_array

WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"
NON_ALPHANUMERIC_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_LOWERCASE_TABLE = bytes(range(256)).lower()


class Words(NamedTuple):
    """Dictionary-encoded words: text ``i`` has ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray


def isin_bytes(data: bytes, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``members``."""
    return np.frombuffer(
        data.translate(bytes(byte in members for byte in range(256))), bool
    )


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Lowercase A-Z and split on the ASCII ``separators``, which must include a space."""
    data, text_offsets = join_texts(texts)
    starts, ends = find_word_boundaries(data, separators)
    word_bytes = np.frombuffer(data.translate(_LOWERCASE_TABLE, separators), np.uint8)
    words = (
        to_binary_array(word_bytes, lengths_to_offsets(ends - starts))
        .view(pa.string())
        .dictionary_encode()
    )
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )


def word_offsets(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each :func:`split_words` word within its text."""
    data, text_offsets = join_texts(texts)
    starts, ends = find_word_boundaries(data, separators)
    text_starts = np.repeat(
        text_offsets[:-1], np.diff(np.searchsorted(starts, text_offsets))
    )
    return starts - text_starts, ends - text_starts


def join_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts with a space after each, returning the buffer and the text offsets.

    ``texts`` must not contain nulls.
    """
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    data, offsets = from_binary_array(padded, "u1")
    return data.tobytes(), offsets


def find_word_boundaries(
    data: bytes, separators: bytes, split_mask: np.ndarray | bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets; ``split_mask`` adds boundaries between adjacent bytes."""
    in_word = ~isin_bytes(data, separators)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = (in_word[1:] != in_word[:-1]) | split_mask
    return (
        np.flatnonzero(is_boundary[:-1] & in_word),
        np.flatnonzero(is_boundary[1:] & in_word) + 1,
    )

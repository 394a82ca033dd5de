"""Memoisation of an expensive function over short words, using a vectorised NumPy hash table."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from yieldloom.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges

_KEY_BYTES = 16
_MAX_PROBES = 3
# Key padding for each word length. 0xFF is safe because it never occurs in UTF-8.
_PADDING_MASKS = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    np.int64
)
_HASH_MULTIPLIERS = np.array([0x1E3779B97F4A7C15, 0x42B2AE3D27D4EB4F])


class WordCache:
    """A hash table that stores full words as keys, so collisions never cause false hits.

    ``compute_fn`` maps an array of words to one list of ``dtype`` values per word. Words of 16
    bytes or more, and words whose probe slots are all occupied, are recomputed on every call;
    frequent words tend to appear early enough to get a slot. The cache is reset once its stored
    values exceed ``max_bytes``.
    """

    def __init__(
        self,
        compute_fn: Callable[[pa.StringArray], pa.ListArray],
        dtype: str,
        slot_bits: int = 21,
        max_bytes: int = 48 << 20,
    ):
        self._answer = compute_fn
        self._dtype = np.dtype(dtype)
        self._slot_bits = slot_bits
        self._max_bytes = max_bytes
        self._slots = None

    def answers(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened values and their offsets for the words ``data[start:end]``.

        An empty word has no values.
        """
        if self._slots is None or len(self._known) > self._max_bytes:
            self._clear()
        lengths = ends - starts
        windows = np.ndarray(
            len(data), f"V{_KEY_BYTES}", data + bytes(_KEY_BYTES), strides=(1,)
        )
        keys = windows[starts].view(np.int64).reshape(-1, 2)
        keys |= _PADDING_MASKS.take(lengths, axis=0, mode="clip")
        hashes = (
            (keys[:, 0] + keys[:, 1] * _HASH_MULTIPLIERS[1]) * _HASH_MULTIPLIERS[0]
        ).view(np.uint64)
        slots = (hashes >> 64 - self._slot_bits).view(np.int64)

        spans, is_miss = self._probe(keys, slots)
        to_probe = np.flatnonzero(is_miss)
        for _ in range(_MAX_PROBES - 1):
            to_probe = to_probe[spans[to_probe] != 0]
            slots[to_probe] += 1
            spans[to_probe], is_miss[to_probe] = self._probe(
                keys[to_probe], slots[to_probe]
            )
            to_probe = to_probe[is_miss[to_probe]]

        misses = np.flatnonzero(is_miss)
        to_insert = misses[
            (spans[misses] == 0)
            & (lengths[misses] < _KEY_BYTES)
            & (lengths[misses] > 0)
        ]
        word_bytes = np.frombuffer(data, np.uint8)[
            concat_ranges(starts[misses], lengths[misses])
        ]
        spans[misses] = self._learn(
            to_binary_array(word_bytes, lengths_to_offsets(lengths[misses]))
        )
        self._slots[slots[to_insert]] = np.column_stack(
            [keys[to_insert], spans[to_insert]]
        )

        counts = spans & 0xFFFFFFFF
        values = np.frombuffer(self._known, self._dtype).take(
            concat_ranges(spans >> 32, counts)
        )
        return values, lengths_to_offsets(counts)

    def _clear(self) -> None:
        """Reset the cache. A slot holds a key and a span: its values' packed offset and count."""
        self._slots = np.tile(
            [*_PADDING_MASKS[0], 0], ((1 << self._slot_bits) + _MAX_PROBES, 1)
        )
        self._known = bytearray(self._dtype.itemsize)

    def _probe(
        self, keys: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each slot's span (0 if the slot is empty) and a mask of key mismatches."""
        head, tail, spans = self._slots.take(slots, axis=0).T
        return spans.copy(), (head != keys[:, 0]) | (tail != keys[:, 1])

    def _learn(self, words: pa.BinaryArray) -> np.ndarray:
        """Compute and store values once per distinct word, and return each input word's span."""
        encoded = words.view(pa.string()).dictionary_encode()
        results = self._answer(encoded.dictionary)
        offsets = results.offsets.to_numpy() + np.int64(
            len(self._known) // self._dtype.itemsize
        )
        self._known += results.values.to_numpy().astype(self._dtype).tobytes()
        return (offsets[:-1] << 32 | np.diff(offsets))[encoded.indices]

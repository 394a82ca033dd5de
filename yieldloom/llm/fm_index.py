"""An FM-index (Ferragina and Manzini, 2000) over a sequence of non-negative integers.

All operations are vectorized over arrays of queries.
"""

import numpy as np

from yieldloom.llm.arrays import lengths_to_offsets


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros(len(bits) // 64 * 8 + 8, np.uint8)
        packed[: -(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
        self._words = packed.view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        prefix_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & prefix_mask
        )


class WaveletTree:
    """A wavelet tree in wavelet matrix layout, from the least to the most significant bit.

    Each level stably partitions the symbols with zero bits first, so the leaves are sorted and a
    traversal ends at the number of smaller symbols plus the symbol's own rank.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & 1 << level != 0
            self._levels.append(_RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position (the LF mapping).

        ``symbols`` defaults to the symbol at each position.
        """
        for level, bits in enumerate(self._levels):
            is_set = bits.at(positions) if symbols is None else symbols >> level & 1
            ones = bits.rank(positions)
            positions = np.where(is_set, bits.zeros + ones, positions - ones)
        return positions


class FmIndex:
    """A phrase search index over ``text``, which must end with a unique sentinel symbol."""

    def __init__(self, text: np.ndarray, sample_every: int = 16):
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_every == 0
        self._preceding = WaveletTree(text[suffixes - 1])
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the half-open row range of suffixes starting with ``symbols[end - length:end]``.

        Phrase symbols must be non-negative and no larger than the largest symbol in the text.
        """
        rows = np.zeros((2, len(ends)), np.int64)
        rows[1] = self._sampled.zeros + len(self._samples)
        active = np.arange(len(ends))
        for step in range(1, lengths.max(initial=0) + 1):
            active = active[
                (rows[0, active] < rows[1, active]) & (lengths[active] >= step)
            ]
            rows[:, active] = self._preceding.sorted_rank(
                rows[:, active], symbols[ends[active] - step]
            )
        return rows

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            steps += 1
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    size = len(text)
    symbol_bits = max(1, int(text.max()).bit_length())
    prefix_len = 63 // symbol_bits
    padded = np.concatenate([text, np.zeros(prefix_len, np.int64)])
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_len):
        keys = keys << symbol_bits | padded[shift : shift + size]

    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        sort_idx = np.argsort(keys)
        keys = keys[sort_idx]
        suffixes = suffixes[sort_idx]
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        order[slots] = suffixes
        rank[suffixes] = np.maximum.accumulate(slots * is_boundary[:-1])
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_len]
        prefix_len *= 2
    return order

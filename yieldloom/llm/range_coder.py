"""An adaptive context-mixing range coder for blocks of token ids.

Every block starts from a fresh model and can be decoded independently. This also allows the coder
to be vectorised: a task processes many blocks in lockstep, one numpy lane per block.

A block contains, in order: the CRC-32 of its remaining bytes, the CRC-32 of its ids, the alphabet
size, the alphabet (its distinct ids, delta-encoded), and the coder's digits. Ranges are integers
stored as floats, and only correctly rounded operations are used, so results are identical across
machines.
"""

import struct
import zlib
from collections.abc import Sequence

import numpy as np

from yieldloom.llm.arrays import lengths_to_offsets

MAX_ID = 2**24 - 1
MAX_BLOCK_IDS = 2**14

_HEADER_BYTES = 12
_DIGIT_BITS = 24
_RADIX = float(1 << _DIGIT_BITS)
_LONG_GAP = 255

_PAIR_BITS = 10
_PAIR_HASH = np.uint16(11993)
_FIRST_RECOUNT_STEP = 128
_RECOUNT_GROWTH = 4
# Keeps the sum of two bonuses and all counts of the longest block below 2**16.
_MAX_BONUS = 20_000
_UPDATE_INTERVAL = 5
_LEARNING_RATE = np.float32(1 / 16)
# Initial odds of the order-1 and order-2 predictions, indexed by consecutive occurrences.
_INITIAL_ODDS = np.array([[0, 1 / 16, 1 / 4, 1], [0, 1 / 16, 1 / 2, 2]], np.float32)


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


class _ContextMixer:
    """Model each block's next-symbol probability as a weighted sum of three predictions.

    Order 0 gives every symbol a mass proportional to its count so far plus one. Orders 1 and 2
    each predict the symbol that last followed the same one- or two-symbol context, and add a bonus
    to its mass. Bonuses are learnt online, separately for each confidence level, from their
    contribution to the mass of the observed symbols.

    A symbol is four times an id's index in its block's alphabet. A stored prediction is a symbol
    with its confidence in the low two bits.
    """

    def __init__(self, alphabet_sizes: np.ndarray):
        lanes = np.arange(len(alphabet_sizes))
        self._sizes = alphabet_sizes
        self._first = lengths_to_offsets(alphabet_sizes)[:-1]
        self._counts = np.ones(alphabet_sizes.sum(), np.int64)
        self._counted = 0
        self._next_recount = _FIRST_RECOUNT_STEP

        # Store each symbol's cumulative count, count and order-1 prediction together so they load
        # in one memory access. Order-2 predictions, keyed by pair hash, follow all symbol entries.
        self._table = np.zeros(
            4 * len(self._counts) + (len(lanes) << _PAIR_BITS), np.uint16
        )
        pair_offsets = 4 * len(self._counts) + (lanes << _PAIR_BITS)
        self._first_cell = 4 * self._first
        self._first_context = np.stack([self._first_cell + 2, pair_offsets])
        self._contexts = self._first_context.copy()
        self._previous = np.zeros(len(lanes), np.uint16)
        self._tabulate()

        self._bonuses = _as_mass(
            np.ceil(_INITIAL_ODDS.ravel() * self._base[:, None])
        ).ravel()
        self._first_bonus = np.stack([8 * lanes, 8 * lanes + 4])
        # numpy compares two arrays much faster than an array and a scalar.
        self._confident = np.full((2, len(lanes)), 2, np.uint16)

    def predict(self, history: np.ndarray) -> np.ndarray:
        """Mix the predictions given ``history`` (steps by lanes) and return the total mass."""
        if len(history) == self._next_recount:
            self._recount(history)
        self._learning = len(history) % _UPDATE_INTERVAL == 0
        entries = self._table.take(self._contexts)
        self._confidence = entries & 3
        self._guess = entries - self._confidence
        self._bonus_slots = self._first_bonus + self._confidence
        self._bonus = self._bonuses.take(self._bonus_slots)
        self._total = self._base + self._bonus[0] + self._bonus[1]
        return self._total

    def locate(self, target: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains ``target`` in each lane."""
        if self._symbol_of_count is None:
            symbols = np.arange(len(self._counts)) - self._first.repeat(self._sizes)
            self._symbol_of_count = (4 * symbols.astype(np.uint16)).repeat(self._counts)
        # A bonus sits at the start of its symbol's interval, offset by the other bonus if that
        # prediction sorts first.
        starts = self._table.take(self._first_cell + self._guess)
        swapped = self._guess[1] < self._guess[0]
        starts[0] += self._bonus[1] * swapped
        starts[1] += self._bonus[0] * ~swapped
        bonus_below = np.minimum(np.maximum(target, starts) - starts, self._bonus)
        return self._symbol_of_count.take(
            self._first_count + (target - bonus_below[0] - bonus_below[1])
        )

    def accept(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with ``symbols`` and return their pre-update interval start and mass."""
        hit = self._guess == symbols
        confidence = np.minimum(self._confidence, self._confident) * hit
        self._table[self._contexts.ravel()] = (confidence + (symbols + 1)).ravel()

        offsets = self._first_cell + symbols
        hit_bonus = self._bonus * hit
        bonus_below = self._bonus * (self._guess < symbols)
        start = bonus_below[0] + bonus_below[1] + self._table.take(offsets)
        mass = hit_bonus[0] + hit_bonus[1] + self._table[1:].take(offsets)
        if self._learning:
            error = (
                hit_bonus * np.divide(self._total, mass, dtype=np.float32) - self._bonus
            )
            self._bonuses[self._bonus_slots] = _as_mass(
                self._bonus + _LEARNING_RATE * error
            )

        symbol_hash = symbols * _PAIR_HASH
        np.add(offsets, 2, out=self._contexts[0])
        pair_bucket = (self._previous + symbol_hash) // (1 << 16 - _PAIR_BITS)
        np.add(self._first_context[1], pair_bucket, out=self._contexts[1])
        self._previous = symbol_hash * _PAIR_HASH
        return start, mass

    def _recount(self, history: np.ndarray) -> None:
        recent_indices = (
            _blocked_transpose(history[self._counted :] // 4) + self._first[:, None]
        )
        self._counts += np.bincount(recent_indices.ravel(), minlength=len(self._counts))
        self._counted = len(history)
        self._next_recount *= _RECOUNT_GROWTH
        old_base = self._base
        self._tabulate()
        self._bonuses = _as_mass(
            self._bonuses * (self._base / old_base).repeat(_INITIAL_ODDS.size)
        )

    def _tabulate(self) -> None:
        totals = self._sizes + self._counted
        self._first_count = lengths_to_offsets(totals)[:-1]
        self._base = totals.astype(np.uint16)
        self._symbol_of_count = None
        # Cumulative sums can overflow uint16, but differences within a lane remain correct.
        counts = self._counts.astype(np.uint16)
        lane_offsets = self._first_count.astype(np.uint16).repeat(self._sizes)
        entries = self._table[: 4 * len(counts)].reshape(-1, 4)
        entries[:, 0] = np.cumsum(counts, dtype=np.uint16) - counts - lane_offsets
        entries[:, 1] = counts


def _as_mass(bonus: np.ndarray) -> np.ndarray:
    return np.rint(np.minimum(bonus, _MAX_BONUS)).astype(np.uint16)


def encode_blocks(blocks: Sequence[np.ndarray]) -> list[bytes]:
    """Compress equal-length blocks of little-endian 32-bit ids."""
    alphabets, symbols = _ids_to_symbols(blocks)
    n_steps, n_lanes = symbols.shape
    mixer = _ContextMixer(np.array([len(alphabet) for alphabet in alphabets]))
    digits = np.zeros((n_steps + 2) * n_lanes, np.uint32)
    cursors = np.arange(n_lanes)
    low = np.zeros(n_lanes)
    width = np.full(n_lanes, _RADIX * _RADIX)
    for step in range(n_steps):
        unit = np.floor(width / mixer.predict(symbols[:step]))
        start, mass = mixer.accept(symbols[step])
        low += unit * start
        width = unit * mass

        renorm_lanes = (width < _RADIX).nonzero()[0]
        scaled_low = low.take(renorm_lanes) / _RADIX
        offsets = cursors.take(renorm_lanes)
        digits[offsets] = digit = scaled_low.astype(np.uint32)
        cursors[renorm_lanes] = offsets + n_lanes
        low[renorm_lanes] = (scaled_low - digit) * (_RADIX * _RADIX)
        width[renorm_lanes] *= _RADIX

    # Flush: one more digit followed by a zero gives a value inside the final range.
    digits[cursors] = np.ceil(low / _RADIX)
    digit_counts = cursors // n_lanes + 2
    digits = digits.reshape(-1, n_lanes)[: digit_counts.max()]
    for i in range(len(digits) - 1, 0, -1):
        digits[i - 1] += digits[i] >> _DIGIT_BITS
    streams = (
        lane_digits[:count]
        for lane_digits, count in zip(
            _blocked_transpose(digits), digit_counts, strict=True
        )
    )
    return list(map(_pack_block, blocks, alphabets, streams))


def decode_blocks(blocks: Sequence[bytes], block_size: int) -> np.ndarray:
    """Decompress blocks of ``block_size`` ids into one row each, verifying their checksums."""
    checksums, alphabets, streams = zip(*map(_unpack_block, blocks), strict=True)
    mixer = _ContextMixer(np.array([len(alphabet) for alphabet in alphabets]))
    n_lanes = len(blocks)
    digits = np.zeros((n_lanes, max(map(len, streams))), np.uint32)
    for lane, stream in enumerate(streams):
        digits[lane, : len(stream)] = stream
    value = digits[:, 0] * _RADIX + digits[:, 1]
    digits = _blocked_transpose(digits).ravel()
    cursors = np.arange(n_lanes) + n_lanes
    width = np.full(n_lanes, _RADIX * _RADIX)
    symbols = np.empty((block_size, n_lanes), np.uint16)
    for step in range(block_size):
        unit = np.floor(width / mixer.predict(symbols[:step]))
        symbols[step] = mixer.locate((value / unit).astype(np.uint16))
        start, mass = mixer.accept(symbols[step])
        value -= unit * start
        width = unit * mass

        renorm_lanes = (width < _RADIX).nonzero()[0]
        cursors[renorm_lanes] = offsets = cursors.take(renorm_lanes) + n_lanes
        value[renorm_lanes] = value.take(renorm_lanes) * _RADIX + digits.take(offsets)
        width[renorm_lanes] *= _RADIX

    ids = np.empty((n_lanes, block_size), "<u4")
    for lane, lane_symbols in enumerate(_blocked_transpose(symbols)):
        ids[lane] = alphabets[lane].take(lane_symbols // 4)
        if zlib.crc32(ids[lane]) != checksums[lane]:
            raise CorruptBlockError("a block decodes to other ids than were written")
    return ids


def _blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, working in chunks that fit in the CPU cache."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), 32):
        result[:, start : start + 32] = matrix[start : start + 32].T
    return result


def _ids_to_symbols(
    blocks: Sequence[np.ndarray],
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each block's distinct ids, and all ids as symbols in a steps-by-lanes matrix."""
    max_id = int(max(block.max() for block in blocks))
    if max_id > MAX_ID or len(blocks[0]) > MAX_BLOCK_IDS:
        raise ValueError(
            f"a block holds at most {MAX_BLOCK_IDS} ids, none above {MAX_ID}"
        )
    alphabets = []
    symbols = np.empty((len(blocks), len(blocks[0])), np.uint16)
    present = np.zeros(max_id + 1, bool)
    id_to_symbol = np.empty(max_id + 1, np.uint16)
    for lane, block in enumerate(blocks):
        ids = block.astype(np.intp)
        present[ids] = True
        alphabet = present.nonzero()[0]
        present[alphabet] = False
        id_to_symbol[alphabet] = np.arange(0, 4 * len(alphabet), 4, dtype=np.uint16)
        symbols[lane] = id_to_symbol.take(ids)
        alphabets.append(alphabet.astype(np.uint32))
    return alphabets, _blocked_transpose(symbols)


def _pack_block(ids: np.ndarray, alphabet: np.ndarray, digits: np.ndarray) -> bytes:
    deltas = alphabet.copy()
    deltas[1:] -= alphabet[:-1]
    escape_counts = deltas // _LONG_GAP
    remainder_offsets = (escape_counts + 1).cumsum(dtype=np.intp) - 1
    gaps = np.full(remainder_offsets[-1] + 1, _LONG_GAP, np.uint8)
    gaps[remainder_offsets] = (deltas - escape_counts * _LONG_GAP).astype(np.uint8)
    byte_planes = [(digits >> shift).astype(np.uint8) for shift in (0, 8, 16)]
    body = b"".join(
        [struct.pack("<II", zlib.crc32(ids), len(gaps)), gaps, *byte_planes]
    )
    return struct.pack("<I", zlib.crc32(body)) + body


def _unpack_block(block: bytes) -> tuple[int, np.ndarray, np.ndarray]:
    if (
        len(block) < _HEADER_BYTES
        or struct.pack("<I", zlib.crc32(block[4:])) != block[:4]
    ):
        raise CorruptBlockError("a block's bytes do not match their checksum")
    checksum, n_gap_bytes = struct.unpack_from("<II", block, 4)
    payload = np.frombuffer(block, np.uint8, offset=_HEADER_BYTES)
    gaps = payload[:n_gap_bytes]
    low, middle, high = payload[n_gap_bytes:].reshape(3, -1).astype(np.uint32)
    alphabet = np.cumsum(gaps, dtype=np.uint32)[gaps != _LONG_GAP]
    return checksum, alphabet, low | middle << 8 | high << 16

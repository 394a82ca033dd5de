"""Run pretrained tokenizers in Python workers.

Words repeat heavily in a corpus, so when a tokenizer handles each word independently, the library
is called once per distinct word and the results are mapped back to every occurrence with Arrow.
"""

import json
import os
import re
import string
from collections.abc import Iterable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from yieldloom.llm.arrays import to_binary_array, to_list_array, from_binary_array
from yieldloom.llm.word_cache import WordCache
from yieldloom.llm.words import (
    WHITESPACE_BYTES,
    Words,
    isin_bytes,
    join_texts,
    find_word_boundaries,
)

ID_TYPE = "<u4"
# Bytes of text tokenized per chunk: small enough for its arrays to fit in the CPU cache.
ENCODE_CHUNK_BYTES = 1 << 20

_PRE_TOKEN_END = b"\xff"
# Sentinel for any added token in a list of pre-tokens; real pre-tokens are never empty.
_ADDED_TOKEN = ""

# Config of the lowercasing word tokenizers. With it, a run of Latin-1 letters is one pre-token,
# and a new pre-token starts after whitespace, at a digit, and at punctuation following a letter.
_WORD_SETTINGS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_LATIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# Byte-level vocabularies map bytes that are unprintable in Latin-1 to code points from U+0100 up.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
BYTE_TO_UNICODE[_UNPRINTABLE_BYTES] = 0x100 + np.arange(len(_UNPRINTABLE_BYTES))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class SharedTokenizer:
    """A ``.json`` or ``.model`` tokenizer, broadcast from the driver and loaded once per worker."""

    def __init__(self, spark: SparkSession, path: str):
        self._open = (
            _SentencePieceTokenizer if path.endswith(".model") else _JsonTokenizer
        )
        self._shared = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def get(self) -> "_CachingTokenizer":
        """Return this worker's tokenizer, whose caches persist across tasks."""
        worker_state = self._shared.value
        if "opened" not in worker_state:
            worker_state["opened"] = self._open(worker_state["file"])
        return worker_state["opened"]


class _CachingTokenizer:
    """Tokenizes batches in units: words if that gives identical results, otherwise whole texts."""

    def __init__(self):
        self._known_ids = WordCache(self._listed_ids, ID_TYPE)
        self._known_pre_tokens = WordCache(self._spelled_pre_tokens, "u1")

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` after each text, and per-text offsets."""
        ids, offsets = self._look_up(texts, self._known_ids)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def pre_tokenize(self, texts: pa.Array) -> Words:
        """Return the pre-tokens: the strings that the tokenizer's model would split into pieces."""
        data, text_offsets = self._look_up(texts, self._known_pre_tokens)
        pre_token_offsets = np.append(
            0, np.flatnonzero(data == ord(_PRE_TOKEN_END)) + 1
        )
        dict_array = to_binary_array(data, pre_token_offsets).dictionary_encode()
        vocabulary = pc.binary_slice(dict_array.dictionary, 0, -1).view(pa.string())
        return Words(
            vocabulary,
            dict_array.indices.to_numpy(),
            np.searchsorted(pre_token_offsets, text_offsets),
        )

    def count_pieces(self, pre_token: str) -> int:
        """Return the number of token ids that ``pre_token`` encodes to."""
        raise NotImplementedError

    def _listed_ids(self, units: pa.StringArray) -> pa.ListArray:
        return pa.array(self._ids(units), pa.list_(pa.uint32()), size=len(units))

    def _spelled_pre_tokens(self, units: pa.StringArray) -> pa.ListArray:
        pre_tokens = pa.array(
            self._pre_tokens(units), pa.list_(pa.binary()), size=len(units)
        )
        terminated = pc.binary_join_element_wise(pre_tokens.values, b"", _PRE_TOKEN_END)
        data, byte_offsets = from_binary_array(terminated, "u1")
        return to_list_array(data, byte_offsets[pre_tokens.offsets])

    def _look_up(
        self, texts: pa.Array, cache: WordCache
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ``cache`` values for all units, and per-text offsets."""
        data, text_offsets = join_texts(texts)
        starts, ends = self._units(data, text_offsets)
        values, unit_offsets = cache.answers(data, starts, ends)
        return values, unit_offsets[np.searchsorted(starts, text_offsets)]

    def _units(
        self, data: bytes, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return text_offsets[:-1], text_offsets[1:] - 1

    def _ids(self, units: pa.StringArray) -> Iterable[list[int]]:
        raise NotImplementedError

    def _pre_tokens(self, units: pa.StringArray) -> Iterable[list[str]]:
        raise NotImplementedError


class _JsonTokenizer(_CachingTokenizer):
    def __init__(self, file: bytes):
        super().__init__()
        self._library = Tokenizer.from_buffer(file)
        self._library.no_truncation()
        self._library.no_padding()
        self._pieces = self._library.model.tokenize

        settings = json.loads(file)
        added_tokens = settings["added_tokens"]
        added_strings = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._added = re.compile("|".join(map(re.escape, added_strings)) or "(?!)")
        self._added_verbatim = not any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or (token["normalized"] and settings["normalizer"])
            for token in added_tokens
        )
        self._by_word = (
            self._added_verbatim
            and all(settings[name] == value for name, value in _WORD_SETTINGS.items())
            and all(re.fullmatch(r"<[A-Za-z|>]*", content) for content in added_strings)
        )

    def count_pieces(self, pre_token: str) -> int:
        return 1 if pre_token == _ADDED_TOKEN else len(self._pieces(pre_token))

    def _units(
        self, data: bytes, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            return super()._units(data, text_offsets)
        byte_values = np.frombuffer(data, np.uint8)
        is_letter_end = (byte_values | 0x20) - ord("a") < 26
        is_letter_end[1:] |= (byte_values[:-1] == 0xC3) & (
            byte_values[1:] | 0x20 != "÷".encode()[1]
        )
        is_punctuation = isin_bytes(
            data, string.punctuation.encode().translate(None, b"|>")
        )
        is_digit = byte_values - ord("0") < 10
        return find_word_boundaries(
            data,
            WHITESPACE_BYTES,
            is_letter_end[:-1] & is_punctuation[1:] | is_digit[1:],
        )

    def _plain_or_whole(self, units: pa.StringArray) -> Iterable[tuple[bool, str]]:
        """Map each unit to ``(True, pre_token)`` if lowercasing suffices, or ``(False, unit)``."""
        is_plain = pc.and_(
            pc.match_substring_regex(units, _LATIN_WORD_PATTERN), self._by_word
        )
        data, offsets = from_binary_array(pc.utf8_lower(units.filter(is_plain)), "u1")
        byte_level_text = BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        strings = pc.if_else(is_plain, None, units).to_numpy(zero_copy_only=False)
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        strings[is_plain] = [
            byte_level_text[start:end] for start, end in pairwise(offsets.tolist())
        ]
        return zip(is_plain.tolist(), strings.tolist(), strict=True)

    def _ids(self, units: pa.StringArray) -> Iterable[list[int]]:
        for is_plain, unit in self._plain_or_whole(units):
            if is_plain:
                yield [piece.id for piece in self._pieces(unit)]
            else:
                yield self._library.encode(unit, add_special_tokens=False).ids

    def _pre_tokens(self, units: pa.StringArray) -> Iterable[list[str]]:
        for is_plain, unit in self._plain_or_whole(units):
            yield [unit] if is_plain else self._library_pre_tokens(unit)

    def _library_pre_tokens(self, unit: str) -> list[str]:
        if not self._added_verbatim:
            raise ValueError(
                "pre-tokens are undefined when added tokens depend on their context"
            )
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        pre_tokens = []
        for segment in self._added.split(unit):
            normalized = normalizer.normalize_str(segment) if normalizer else segment
            parts = (
                pre_tokenizer.pre_tokenize_str(normalized)
                if pre_tokenizer
                else [(normalized, None)]
            )
            pre_tokens += [*(part for part, _ in parts if part), _ADDED_TOKEN]
        return pre_tokens[:-1]


class _SentencePieceTokenizer(_CachingTokenizer):
    def __init__(self, file: bytes):
        super().__init__()
        self._library = SentencePieceProcessor(model_proto=file)
        pieces = map(self._library.id_to_piece, range(len(self._library)))
        has_multiword_pieces = any("▁" in piece.lstrip("▁") for piece in pieces)
        self._pre_token = re.compile(
            "(?s).+" if has_multiword_pieces else "▁+[^▁]*|[^▁]+"
        )
        self._added_prefix = self._library.normalize("a").removesuffix("a")

    def count_pieces(self, pre_token: str) -> int:
        return max(
            1, len(self._library.encode(pre_token.removeprefix(self._added_prefix)))
        )

    def _ids(self, units: pa.StringArray) -> Iterable[list[int]]:
        return map(self._library.encode, units.to_pylist())

    def _pre_tokens(self, units: pa.StringArray) -> Iterable[list[str]]:
        return map(
            self._pre_token.findall, map(self._library.normalize, units.to_pylist())
        )

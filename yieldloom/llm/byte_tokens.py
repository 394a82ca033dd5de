"""Lossless tokenizers whose tokens decode to the exact input bytes, applied word by word.

A word starts with a space and extends to the next space that follows a non-whitespace character.
Byte-level and SentencePiece tokenizers usually do not merge across these boundaries, in which case
each distinct word is tokenized only once.
"""

import json
import re
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from yieldloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
)
from yieldloom.llm.tokenizing import BYTE_TO_UNICODE
from yieldloom.llm.word_cache import WordCache
from yieldloom.llm.words import Words

_SPACE_PIECE = "▁"
# Non-ASCII characters that either tokenizer library may treat as whitespace.
_UNICODE_SPACES = [
    *filter(str.isspace, map(chr, range(0x80, 0x3001))),
    "\u180e",
    _SPACE_PIECE,
]
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:]) for space in _UNICODE_SPACES
]
_BYTE_TO_CODEPOINT = BYTE_TO_UNICODE.tolist()
_CODEPOINT_TO_BYTE = {
    codepoint: byte for byte, codepoint in enumerate(_BYTE_TO_CODEPOINT)
}
# The two groups are a matching word's pre-tokens. Tokenizing them directly is twice as fast.
_LATIN_WORD_PATTERN = re.compile("( [A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")


class Tokens(NamedTuple):
    """Token ids for a batch of words, where word ``i`` has ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray

    def only(self, mask: np.ndarray) -> "Tokens":
        """Keep the tokens of the words selected by ``mask``, leaving the other words empty."""
        counts = np.diff(self.bounds)
        return Tokens(self.ids[mask.repeat(counts)], lengths_to_offsets(counts * mask))


class ByteTokenizer:
    """Wraps a library's ``encode`` function and the bytes of each token id.

    ``by_word`` indicates whether text can safely be tokenized one word at a time.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], list[list[int]]],
        token_bytes: list[bytes],
        by_word: bool,
    ):
        self.by_word = by_word
        self.widths = np.array(list(map(len, token_bytes)), np.int32)
        self._encode = encode
        self._spellings = pa.array(token_bytes, pa.binary())
        self._known = WordCache(
            self._faithful_ids, "<i4", slot_bits=20, max_bytes=32 << 20
        )

    def tokenize(self, words: pa.Array) -> Tokens:
        """Tokenize each word, returning no tokens for words that do not round-trip."""
        data, offsets = from_binary_array(words, "u1")
        return Tokens(*self._known.answers(data.tobytes(), offsets[:-1], offsets[1:]))

    def _faithful_ids(self, words: pa.StringArray) -> pa.ListArray:
        encoded = pa.array(self._encode(words.to_pylist()), pa.list_(pa.int32()))
        tokens = Tokens(encoded.values.to_numpy(), encoded.offsets.to_numpy())
        decoded = pc.binary_join(
            to_list_array(self._spellings.take(tokens.ids), tokens.bounds), b""
        )
        is_lossless = pc.equal(decoded, words.view(pa.binary())).to_numpy(
            zero_copy_only=False
        )
        return to_list_array(*tokens.only(is_lossless))


class SharedByteTokenizer:
    """Broadcasts a byte-level ``.json`` or SentencePiece ``.model`` file for workers to load."""

    def __init__(self, spark: SparkSession, path: str):
        self._open = open_pieces if path.endswith(".model") else open_byte_level
        self._shared = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def get(self) -> ByteTokenizer:
        """Return this worker's tokenizer, whose word cache is reused across tasks."""
        state = self._shared.value
        if "opened" not in state:
            state["opened"] = self._open(state["file"])
        return state["opened"]


def split_with_prefix_space(texts: pa.Array, by_word: bool) -> Words:
    """Prepend a space to each text, then split it into words if ``by_word`` or keep it whole."""
    prefixed = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
    data, text_offsets = from_binary_array(prefixed, "u1")
    is_boundary = np.zeros(len(data) + 1, bool)
    if by_word:
        is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] > ord(" "))
        non_ascii_ends = np.flatnonzero(is_boundary[1:] & (data > 0x7F))
        suffixes = data[non_ascii_ends - 1].astype(int) << 8 | data[non_ascii_ends]
        is_boundary[non_ascii_ends[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)] + 1] = (
            False
        )
        # SentencePiece adds the prefix space itself, so it cannot encode a lone space.
        is_boundary[text_offsets[1:] - 1] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = to_binary_array(data, word_offsets).view(pa.string()).dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(word_offsets, text_offsets),
    )


def open_byte_level(file: bytes) -> ByteTokenizer:
    """Load a byte-level ``tokenizers`` file, encoding special token strings as plain text."""
    config = json.loads(file)
    pre_tokenizer = config["pre_tokenizer"] or {}
    if "ByteLevel" not in json.dumps(pre_tokenizer):
        raise ValueError("only the tokens of a byte-level vocabulary have bytes")
    tokenizer = Tokenizer.from_buffer(file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True

    id_to_token = {token_id: token for token, token_id in tokenizer.get_vocab().items()}
    token_bytes = [
        id_to_token.get(token_id, "")
        .translate(_CODEPOINT_TO_BYTE)
        .encode("latin-1", "replace")
        for token_id in range(max(id_to_token) + 1)
    ]
    for token in config["added_tokens"]:
        token_bytes[token["id"]] = token["content"].encode()
    by_word = (
        config["normalizer"] is None
        and pre_tokenizer["type"] == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and all(token["special"] for token in config["added_tokens"])
    )

    tokenize = tokenizer.model.tokenize

    def encode(word: str) -> list[int]:
        if by_word and (latin_match := _LATIN_WORD_PATTERN.fullmatch(word)):
            pre_token = (
                latin_match[1].encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
            )
            return [
                token.id for token in tokenize(pre_token) + tokenize(latin_match[2])
            ]
        return tokenizer.encode(word, add_special_tokens=False).ids

    return ByteTokenizer(lambda words: list(map(encode, words)), token_bytes, by_word)


def open_pieces(file: bytes) -> ByteTokenizer:
    """Load a SentencePiece model, which must add a prefix space to its input."""
    processor = SentencePieceProcessor(model_proto=file)
    if processor.normalize("a") != f"{_SPACE_PIECE}a":
        raise ValueError("the model must add a space before its input")
    pieces = [
        processor.id_to_piece(i).replace(_SPACE_PIECE, " ")
        for i in range(len(processor))
    ]
    token_bytes = [
        bytes.fromhex(piece[3:5]) if processor.is_byte(token_id) else piece.encode()
        for token_id, piece in enumerate(pieces)
    ]
    preserves_spaces = (
        processor.normalize(" a  b ").replace(_SPACE_PIECE, " ") == "  a  b "
    )
    by_word = preserves_spaces and not any(
        re.search("[^ ] ", piece) for piece in pieces
    )

    def encode(words: list[str]) -> list[list[int]]:
        return processor.encode([word[1:] for word in words], num_threads=1)

    return ByteTokenizer(encode, token_bytes, by_word)

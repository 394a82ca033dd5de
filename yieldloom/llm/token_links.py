"""Align two tokenizations of the same bytes, one batch of texts at a time."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yieldloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from yieldloom.llm.byte_tokens import ByteTokenizer, Tokens, split_with_prefix_space

# A pair of ids is packed into one integer, with the first tokenizer's id in the upper 32 bits.
ID_BITS = 32
_A_ENDS, _B_ENDS, _BOTH_END = 1, 2, 3
_SEPARATORS = ",|;"


class AlignedTexts(NamedTuple):
    """Token alignments for a batch of texts.

    Attributes:
        sizes: Each text's ``n_a``, ``n_b``, ``n_groups`` and ``n_links``.
        groups: Each text's alignment groups, formatted as ``a1,a2|b1;a3|b2,b3``.
        pairs: The distinct pairs of linked ids.
        held: Indices into ``pairs``, ascending within each text and concatenated across texts.
        uses: The number of links for each entry of ``held`` within its text.
        bounds: Per-text offsets into ``held`` and ``uses``.
    """

    sizes: dict[str, np.ndarray]
    groups: pa.StringArray
    pairs: np.ndarray
    held: np.ndarray
    uses: np.ndarray
    bounds: np.ndarray


def align_texts(
    texts: pa.Array, tokenizer_a: ByteTokenizer, tokenizer_b: ByteTokenizer
) -> AlignedTexts:
    """Align each distinct word once, then assemble each text's alignment from its words.

    A text produces no tokens unless both tokenizers can encode all of its words.
    """
    words = split_with_prefix_space(texts, tokenizer_a.by_word and tokenizer_b.by_word)
    a = tokenizer_a.tokenize(words.vocabulary)
    b = tokenizer_b.tokenize(words.vocabulary)
    is_encodable_word = (np.diff(a.bounds) > 0) & (np.diff(b.bounds) > 0)
    a = a.only(is_encodable_word)
    b = b.only(is_encodable_word)
    is_encodable_text = slice_sums(~is_encodable_word[words.codes], words.bounds) == 0
    codes, word_offsets = Tokens(words.codes, words.bounds).only(is_encodable_text)

    a_ends = np.cumsum(tokenizer_a.widths[a.ids])
    b_ends = np.cumsum(tokenizer_b.widths[b.ids])
    end_flags = np.zeros(a_ends.max(initial=0) + 1, np.int8)
    end_flags[a_ends] = _A_ENDS
    end_flags[b_ends] |= _B_ENDS
    a_is_group_end = end_flags[a_ends] == _BOTH_END
    b_is_group_end = end_flags[b_ends] == _BOTH_END
    # There is exactly one link between consecutive token boundaries.
    boundary_flags = end_flags[end_flags > 0]
    a_indices, b_indices = (
        lengths_to_offsets(boundary_flags & flag > 0)[:-1]
        for flag in (_A_ENDS, _B_ENDS)
    )
    links = pa.array(a.ids[a_indices].astype(np.int64) << ID_BITS | b.ids[b_indices])
    links = links.dictionary_encode()

    n_a = np.diff(a.bounds)
    n_b = np.diff(b.bounds)
    n_groups = slice_sums(a_is_group_end, a.bounds)
    word_sizes = {
        "n_a": n_a,
        "n_b": n_b,
        "n_groups": n_groups,
        "n_links": n_a + n_b - n_groups,
    }
    text_sizes = {
        name: slice_sums(size[codes], word_offsets) for name, size in word_sizes.items()
    }

    link_indices = concat_ranges(
        lengths_to_offsets(word_sizes["n_links"])[codes], word_sizes["n_links"][codes]
    )
    text_pair_keys = (
        offsets_to_segment_ids(lengths_to_offsets(text_sizes["n_links"])) << ID_BITS
        | links.indices.to_numpy()[link_indices]
    )
    text_pair_keys.sort()
    key_offsets = run_offsets(text_pair_keys)
    unique_keys = text_pair_keys[key_offsets[:-1]]

    formatted_groups = _concat_parts(
        _format_groups(a, a_is_group_end, b, b_is_group_end).take(codes), word_offsets
    )
    return AlignedTexts(
        text_sizes,
        pc.binary_slice(formatted_groups, 0, -1).view(pa.string()),
        links.dictionary.to_numpy(),
        unique_keys.astype(np.uint32),
        np.diff(key_offsets).astype(np.uint32),
        np.searchsorted(unique_keys, np.arange(len(texts) + 1) << ID_BITS),
    )


def slice_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the exact integer sum of each slice of ``values`` delimited by ``offsets``."""
    return np.diff(lengths_to_offsets(values)[offsets])


def _format_groups(
    a: Tokens, a_is_group_end: np.ndarray, b: Tokens, b_is_group_end: np.ndarray
) -> pa.BinaryArray:
    """Format each word's alignment groups as text, including a trailing semicolon."""
    group_sizes = [
        np.diff(np.flatnonzero(mask), prepend=-1)
        for mask in (a_is_group_end, b_is_group_end)
    ]
    is_from_a = np.tile([True, False], len(group_sizes[0])).repeat(
        np.column_stack(group_sizes).ravel()
    )
    entry_codes = np.empty(len(is_from_a), np.int32)
    entry_codes[is_from_a] = a.ids * len(
        _SEPARATORS
    ) + a_is_group_end * _SEPARATORS.index("|")
    entry_codes[~is_from_a] = b.ids * len(
        _SEPARATORS
    ) + b_is_group_end * _SEPARATORS.index(";")
    ids, separator_indices = np.divmod(
        np.arange(entry_codes.max(initial=0) + 1), len(_SEPARATORS)
    )
    entry_strings = pc.binary_join_element_wise(
        pa.array(ids).cast(pa.string()),
        pa.array(list(_SEPARATORS)).take(separator_indices),
        "",
    )
    return _concat_parts(entry_strings.take(entry_codes), a.bounds + b.bounds)


def _concat_parts(parts: pa.Array, offsets: np.ndarray) -> pa.BinaryArray:
    data, part_offsets = from_binary_array(parts, "u1")
    return to_binary_array(data, part_offsets[offsets])

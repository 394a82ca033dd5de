"""Tests for per-word tokenization and token counting against reference tokenizers on full texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.comparing import assert_rows_equal
from tests.llm.building import EDGE_CASE_TEXTS, documents, make_edge_case_rows
from yieldloom.llm import queries, token_counts
from yieldloom.llm.arrays import to_binary_array
from yieldloom.llm.token_counts import count_tokens
from yieldloom.llm.tokenizing import SharedTokenizer, tokenizer_file
from yieldloom.llm.word_cache import WordCache
from yieldloom.llm.words import find_word_boundaries

FRAGMENTS = [
    *"aAsStZé É×÷ßÿİΣ1.,'!<|\n\t\u00a0\u0301▁",
    "'re",
    "<|endoftext|>",
    "  ",
    "word",
]
texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=20
).map("".join)


@pytest.fixture(
    scope="module",
    params=[queries.TOKENIZER, "byte_bpe_50k.json", "piece_bpe_32k.model"],
)
def tokenizers(spark, request):
    """Return the tokenizer under test and the reference encode function for the same file."""
    path = tokenizer_file(request.param)
    tokenizer = SharedTokenizer(spark, path).get()
    if path.endswith(".model"):
        return tokenizer, SentencePieceProcessor(model_file=path).encode
    reference = Tokenizer.from_file(path)
    return tokenizer, lambda text: reference.encode(text, add_special_tokens=False).ids


def assert_matches_reference_tokenizer(tokenizers, batch):
    tokenizer, reference_encode = tokenizers
    expected = list(map(reference_encode, batch))
    ids, offsets = tokenizer.encode(pa.array(batch, pa.string()), end_id=7)
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        [*e, 7] for e in expected
    ]
    words = tokenizer.pre_tokenize(pa.array(batch, pa.string()))
    tokens_per_word = np.array(
        list(map(tokenizer.count_pieces, words.vocabulary.to_pylist()))
    )[words.codes]
    assert [
        tokens_per_word[start:end].sum() for start, end in pairwise(words.bounds)
    ] == list(map(len, expected))


def test_ids_and_counts_match_reference_for_edge_case_texts(tokenizers):
    assert_matches_reference_tokenizer(
        tokenizers, [text or "" for text in EDGE_CASE_TEXTS] * 2
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(texts, min_size=1, max_size=4))
def test_ids_and_counts_match_reference_for_arbitrary_texts(tokenizers, batch):
    assert_matches_reference_tokenizer(tokenizers, batch)


def test_word_cache_is_correct_under_collisions_and_resets():
    def reverse_bytes(words):
        return pa.array([list(word.encode()[::-1]) for word in words.to_pylist()])

    cache = WordCache(reverse_bytes, "u1", slot_bits=3, max_bytes=3_000)
    rng = np.random.default_rng(0)
    for _ in range(20):
        words = [f"{'w' * rng.integers(20)}{rng.integers(3)}" for _ in range(100)]
        data = " ".join(words).encode()
        actual = to_binary_array(
            *cache.answers(data, *find_word_boundaries(data, b" "))
        ).to_pylist()
        assert actual == [word[::-1].encode() for word in words]


def reference_token_counts(rows, library_ids):
    return [
        (doc_id, len((text or "").encode()), len(library_ids(text)) // 4 - 1)
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("broadcast_entries", [0, 50])
def test_edge_case_token_counts_match_reference_regardless_of_broadcast_size(
    spark, vocabulary, library_ids, broadcast_entries
):
    result_df = count_tokens(
        documents(spark, make_edge_case_rows()), vocabulary, broadcast_entries
    )
    assert_rows_equal(
        result_df, reference_token_counts(set(make_edge_case_rows()), library_ids)
    )


def test_sample_token_counts_match_reference(spark, data_dir, sample_rows, library_ids):
    expected = [
        (*row, row[2] > 2048)
        for row in reference_token_counts(sample_rows, library_ids)
    ]
    assert_rows_equal(queries.token_counts(spark, data_dir), expected)


def test_common_long_pre_token_is_not_shuffled(
    spark, vocabulary, library_ids, monkeypatch
):
    staged_dfs = []
    original_stage = token_counts.stage

    def stage_spy(rows):
        staged_dfs.append(original_stage(rows))
        return staged_dfs[-1]

    monkeypatch.setattr(token_counts, "stage", stage_spy)
    rows = [
        *((n, "=" * 200) for n in range(50)),
        *((n, "=" * n) for n in (64, 65, 201)),
    ]
    result_df = count_tokens(documents(spark, rows), vocabulary, broadcast_entries=1)
    assert_rows_equal(result_df, reference_token_counts(rows, library_ids))
    long_tail_df = staged_dfs[-1].filter("pre_token IS NOT NULL")
    assert_rows_equal(long_tail_df.select("doc_id"), [(64,), (65,), (201,)])

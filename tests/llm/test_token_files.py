"""Tests for the range coder and token files: lossless round trips and corruption detection."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from tests.comparing import assert_rows_equal
from tests.llm.building import documents, make_edge_case_rows, generate_text
from yieldloom.llm import queries
from yieldloom.llm.range_coder import (
    MAX_BLOCK_IDS,
    MAX_ID,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from yieldloom.llm.token_files import read_token_files, write_token_files

TOKEN_ID_STRATEGY = st.sampled_from([0, 1, 254, 255, 256, 510]) | st.integers(0, 70_000)


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    arrays(
        "<u4",
        array_shapes(min_dims=2, max_dims=2, max_side=140),
        elements=TOKEN_ID_STRATEGY,
    )
)
def test_arbitrary_blocks_round_trip(blocks):
    assert (decode_blocks(encode_blocks(blocks), blocks.shape[1]) == blocks).all()


def test_max_length_blocks_round_trip_with_low_and_high_entropy():
    positions = np.arange(MAX_BLOCK_IDS)
    blocks = np.array(
        [positions * 0 + MAX_ID, positions * 1021, positions % 5_000 == 4_999], "<u4"
    )
    assert (decode_blocks(encode_blocks(blocks), MAX_BLOCK_IDS) == blocks).all()
    with pytest.raises(ValueError, match="none above"):
        encode_blocks(blocks + 1)


def test_blocks_are_encoded_and_decoded_independently():
    blocks = (np.random.default_rng(1).zipf(1.3, (40, 600)) % 50_000).astype("<u4")
    encoded = encode_blocks(blocks)
    assert encode_blocks(blocks[37:38]) == encoded[37:38]
    assert (decode_blocks(encoded[::-3], 600) == blocks[::-3]).all()


def test_each_context_order_compresses_its_matching_pattern():
    rng = np.random.default_rng(2)
    blocks = {
        "nothing": rng.integers(0, 64, 4096),
        "order 0": rng.integers(0, 64, 4096) * (rng.random(4096) < 0.1),
        "order 1": (2 * rng.integers(0, 32, 2048)[:, None] + [0, 1]).ravel(),
        "order 2": np.resize(rng.integers(0, 64, 256), 4096),
    }
    encoded = encode_blocks(np.array(list(blocks.values()), "<u4"))
    bits_per_token = {
        name: 8 * len(block) / 4096 for name, block in zip(blocks, encoded, strict=True)
    }
    assert 6 < bits_per_token["nothing"] < 6.4
    assert (
        bits_per_token["order 0"] < 1.6
        and bits_per_token["order 1"] < 3.6
        and bits_per_token["order 2"] < 2.2
    )


def test_detects_corruption_at_every_byte():
    (block,) = encode_blocks(np.arange(50, dtype="<u4")[None] % 7)
    bit_flipped = (
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    )
    for corrupted in (*bit_flipped, block[:-1], b""):
        with pytest.raises(CorruptBlockError):
            decode_blocks([corrupted], 50)
    with pytest.raises(CorruptBlockError, match="other ids"):
        decode_blocks([block], 49)


def reference_token_layout(rows, library_ids):
    encoded_docs = [library_ids(text) for _, text in rows]
    offsets = accumulate((len(ids) // 4 for ids in encoded_docs), initial=0)
    return [
        (row[0], offset, len(ids) // 4, ids)
        for row, offset, ids in zip(rows, offsets, encoded_docs)
    ]


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tmp_path, vocabulary, library_ids, many_tasks
):
    rows = [*make_edge_case_rows(), (20, generate_text(2, 170_000)), (20, "zz")]
    path = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, rows), path, vocabulary, queries.END_ID, block_ids=256
    )
    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    actual = [
        (*row[:3], bytes(row.ids)) for row in read_token_files(spark, path).collect()
    ]
    assert_rows_equal(actual, reference_token_layout(rows, library_ids))


def test_sample_documents_compress_to_under_ten_bits_per_token(
    spark, data_dir, tmp_path, sample_rows, library_ids
):
    expected = [
        (*row, zlib.crc32(ids))
        for *row, ids in reference_token_layout(sample_rows, library_ids)
    ]
    assert_rows_equal(
        queries.token_files(spark, data_dir, str(tmp_path / "tokens")), expected
    )
    stored_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("tokens/*.parquet")
    )
    assert 8 * stored_bytes < 10 * sum(row[2] for row in expected)

"""Tests for sequence packing against a greedy reference packer and the reference tokenizer."""

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal
from tests.llm.building import documents, make_edge_case_rows
from yieldloom.llm import queries
from yieldloom.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_to_sequences,
    plan_patterns,
)


def reference_sequence_lengths(lengths, capacity):
    seq_lengths = []
    for length in sorted(lengths, reverse=True):
        if seq_lengths and min(seq_lengths) + length <= capacity:
            seq_lengths[seq_lengths.index(min(seq_lengths))] += length
        else:
            seq_lengths.append(length)
    return sorted(seq_lengths)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_plan_matches_worst_fit_decreasing(histogram):
    patterns = plan_patterns(histogram, 24)
    packed_counts = Counter()
    for pattern in patterns:
        assert pattern.used == sum(length * copies for length, copies in pattern.runs)
        packed_counts.update(
            {length: copies * pattern.count for length, copies in pattern.runs}
        )
    assert packed_counts == histogram and len(patterns) <= 2 * len(histogram)
    seq_lengths = sorted(
        pattern.used for pattern in patterns for _ in range(pattern.count)
    )
    assert seq_lengths == reference_sequence_lengths(Counter(histogram).elements(), 24)


def test_rejects_chunk_longer_than_capacity():
    with pytest.raises(ValueError, match="between 1 and 8"):
        plan_patterns({9: 1}, 8)


def get_validated_sequence_lengths(chunks, capacity):
    """Return token counts per sequence, asserting that sequence IDs and offsets are contiguous."""
    seq_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == seq_lengths[chunk.sequence_id]
        seq_lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= capacity
    )
    return seq_lengths


def reference_document_chunks(rows, library_ids, capacity):
    for doc_id, text in rows:
        ids = library_ids(text)
        for start in range(0, len(ids) // 4, capacity):
            yield doc_id, start, len(ids) // 4, ids[4 * start : 4 * (start + capacity)]


def test_edge_case_rows_round_trip_through_padded_sequences(
    spark, vocabulary, library_ids, many_tasks
):
    packed_df = pack_documents(
        documents(spark, make_edge_case_rows()), vocabulary, queries.END_ID, capacity=64
    )
    chunks = packed_df.collect()
    seq_lengths = get_validated_sequence_lengths(chunks, 64)
    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df, 9, 64).collect()
    }
    assert all(
        ids[4 * seq_lengths[seq_id] :] == b"\x09\0\0\0" * (64 - seq_lengths[seq_id])
        for seq_id, ids in sequences.items()
    )
    assert_rows_equal(
        [
            (
                chunk.doc_id,
                chunk.start,
                chunk.doc_tokens,
                sequences[chunk.sequence_id][4 * chunk.offset :][: 4 * chunk.length],
            )
            for chunk in chunks
        ],
        reference_document_chunks(make_edge_case_rows(), library_ids, 64),
    )


def test_equal_length_chunks_fill_sequences_regardless_of_partitioning(
    spark, many_tasks
):
    chunks_df = spark.range(3_000).selectExpr(
        "id AS doc_id", "0L AS start", "100L AS length"
    )
    assignments = assign_to_sequences(chunks_df).collect()
    assert (
        list(get_validated_sequence_lengths(assignments, 4096).values()) == [4_000] * 75
    )
    assert_rows_equal(assign_to_sequences(chunks_df.repartition(5)), assignments)


def test_packs_sample_documents_losslessly_with_high_utilization(
    spark, data_dir, sample_rows, library_ids
):
    chunks = queries.packed_pieces(spark, data_dir).collect()
    seq_lengths = get_validated_sequence_lengths(chunks, 4096)
    assert sum(seq_lengths.values()) > 0.99 * 4096 * len(seq_lengths)
    assert_rows_equal(
        [(c.doc_id, c.start, c.doc_tokens, c.length, c.ids_crc32) for c in chunks],
        [
            (*key, len(ids) // 4, zlib.crc32(ids))
            for *key, ids in reference_document_chunks(sample_rows, library_ids, 4096)
        ],
    )


def test_reassignment_overwrites_sequence_id_and_offset(spark):
    assigned_df = spark.sql(
        "SELECT 1L doc_id, 0L start, 5L length, 'old' offset, 9 sequence_id"
    )
    assert_rows_equal(
        assign_to_sequences(assigned_df).select("sequence_id", "offset"), [(0, 0)]
    )

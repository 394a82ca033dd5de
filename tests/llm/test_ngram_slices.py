"""Tests that n-grams are packed and partitioned without loss across any number of shuffles."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.building import documents, generate_words
from yieldloom.llm.columns import select_id_and_text
from yieldloom.llm.ngram_slices import SlicePartitioner, partition_ngrams, unpack_ngrams
from yieldloom.llm.shingles import shingle_sets

NO_HOT_KEYS = np.empty(0, np.uint64)


@pytest.mark.parametrize(
    ("slices", "spans"),
    [(1, [1]), (4096, [1]), (4097, [65, 1]), (12_000_000, [3465, 1])],
)
def test_millions_of_slices_need_at_most_two_shuffles(slices, spans):
    assert SlicePartitioner(slices, NO_HOT_KEYS, 4096).spans() == spans


def test_rejects_fan_out_below_two():
    with pytest.raises(ValueError, match="two ways"):
        SlicePartitioner(2, NO_HOT_KEYS, 1).spans()


@pytest.mark.parametrize(("fan_out", "most_rows"), [(50, 16), (8, 8), (4, 4)])
def test_assigns_each_ngram_to_its_slice_exactly_once(spark, fan_out, most_rows):
    def unpack_slice(table):
        ngrams, doc_ids = unpack_ngrams(table)
        slice_ids = np.full(len(ngrams), table["slice"][0].as_py())
        columns = [
            doc_ids,
            ngrams.view(np.int64),
            slice_ids,
            np.full(len(ngrams), len(table)),
        ]
        return pa.table(columns, ["doc_id", "ngram", "slice", "rows"])

    rng = random.Random(10)
    shared_prefix = "words that all texts share"
    texts = [
        " ".join([shared_prefix, *generate_words(rng, 60)]) for _ in range(200)
    ] + ["", "short"]
    ngrams, offsets = shingle_sets(pa.array(texts))
    hot_keys, _ = shingle_sets(pa.array([shared_prefix]))
    docs_df = select_id_and_text(documents(spark, list(enumerate(texts)))).repartition(
        16, "doc_id"
    )
    grouped = partition_ngrams(docs_df, 5, SlicePartitioner(50, hot_keys, fan_out))
    actual = grouped.applyInArrow(
        unpack_slice, "doc_id long, ngram long, slice long, rows long"
    ).toPandas()

    doc_ids = np.arange(len(texts)).repeat(np.diff(offsets))
    expected = zip(doc_ids, ngrams.view(np.int64), strict=True)
    assert sorted(zip(actual.doc_id, actual.ngram, strict=True)) == sorted(expected)
    hashes = actual.ngram.to_numpy().view(np.uint64)
    assert (actual.slice == hashes % 50)[hashes != hot_keys].all()
    assert actual.slice[hashes == hot_keys].nunique() > 25
    assert actual.rows.max() <= most_rows

"""Count tokens without materializing token ids.

A text's token count is the sum of frequency times piece count over its pre-tokens. The piece count
is computed once per distinct pre-token in the corpus.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.frames import aggregate
from yieldloom.llm.arrays import (
    to_list_array,
    offsets_to_segment_ids,
    rebatch_by_text_size,
)
from yieldloom.llm.bounded import approx_top_k
from yieldloom.llm.columns import select_id_and_text
from yieldloom.llm.tokenizing import ENCODE_CHUNK_BYTES, SharedTokenizer
from yieldloom.sources.scratch import stage

_DOCUMENT_COLUMNS = ["doc_id", "text_hash", "n_bytes"]
_FREQUENCY_SCHEMA = (
    "doc_id long, text_hash long, n_bytes long, "
    "frequencies array<struct<pre_token: string, uses: long>>"
)
# Long pre-tokens are joined on their hash. The prefix makes that key one byte longer than any
# short pre-token, so the two cannot collide.
_JOIN_KEY = "IF(octet_length(pre_token) <= 64, pre_token, '#' || sha2(pre_token, 256))"


def count_tokens(
    docs: DataFrame, tokenizer_path: str, broadcast_entries: int = 250_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per document, without adding special tokens.

    Word frequencies are heavily skewed, so up to ``broadcast_entries`` frequent pre-tokens of any
    length use a broadcast join, with join keys of at most 65 bytes. Only the long tail is shuffled
    to join with the rest of the vocabulary. ``broadcast_entries`` does not affect the result.

    Null text is treated as empty and has no tokens. The output has one row per distinct (id, text)
    pair, including null ids, and is empty for empty input. Long texts are not truncated. Other
    columns are ignored.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)
    texts = select_id_and_text(docs).selectExpr(
        "*", "xxhash64(text) AS text_hash", "bigint(octet_length(text)) AS n_bytes"
    )
    chunk_counts = texts.select("text").mapInArrow(
        partial(_chunk_frequencies, tokenizer), "pre_token string, uses long"
    )
    vocabulary = stage(
        aggregate(chunk_counts, ["pre_token"], "sum(uses) AS uses")
        .mapInArrow(
            partial(_with_piece_counts, tokenizer),
            "pre_token string, uses long, pieces long",
        )
        .withColumn("pre_token", F.expr(_JOIN_KEY))
    )
    top_pre_tokens = approx_top_k(vocabulary, "uses", broadcast_entries).drop("uses")
    frequencies = (
        texts.mapInArrow(partial(_document_frequencies, tokenizer), _FREQUENCY_SCHEMA)
        .selectExpr(
            *_DOCUMENT_COLUMNS, "posexplode_outer(frequencies) AS (place, entry)"
        )
        .selectExpr(
            *_DOCUMENT_COLUMNS, "entry.*", "coalesce(place, 0) = 0 AS starts_row"
        )
        .withColumn("pre_token", F.expr(_JOIN_KEY))
    )
    # Per document: one row for all broadcast join matches, plus one per unmatched pre-token.
    partial_sums = stage(
        aggregate(
            frequencies.join(F.broadcast(top_pre_tokens), "pre_token", "left"),
            [*_DOCUMENT_COLUMNS, "IF(pieces IS NULL, pre_token, NULL) AS pre_token"],
            "coalesce(sum(uses * coalesce(pieces, 1)), 0) AS amount",
            "count_if(starts_row) AS copies",
        )
    )
    long_tail = partial_sums.join(vocabulary, "pre_token")
    all_counts = partial_sums.filter("pre_token IS NULL").unionByName(
        long_tail, allowMissingColumns=True
    )
    n_tokens_expr = "sum(amount * coalesce(pieces, 1)) div sum(copies) AS n_tokens"
    return aggregate(all_counts, _DOCUMENT_COLUMNS, n_tokens_expr).drop("text_hash")


def _chunk_frequencies(
    tokenizer: SharedTokenizer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_text_size(batches, ENCODE_CHUNK_BYTES):
        pre_tokens = tokenizer.get().pre_tokenize(chunk["text"])
        counts = np.bincount(pre_tokens.codes, minlength=len(pre_tokens.vocabulary))
        yield pa.record_batch({"pre_token": pre_tokens.vocabulary, "uses": counts})


def _with_piece_counts(
    tokenizer: SharedTokenizer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        piece_counts = map(tokenizer.get().count_pieces, batch["pre_token"].to_pylist())
        yield batch.append_column("pieces", pa.array(piece_counts, pa.int64()))


def _document_frequencies(
    tokenizer: SharedTokenizer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_text_size(batches, ENCODE_CHUNK_BYTES):
        pre_tokens = tokenizer.get().pre_tokenize(chunk["text"])
        packed_keys, counts = np.unique(
            offsets_to_segment_ids(pre_tokens.bounds) << 32 | pre_tokens.codes,
            return_counts=True,
        )
        entries = pa.StructArray.from_arrays(
            [pre_tokens.vocabulary.take(packed_keys & 0xFFFFFFFF), counts],
            ["pre_token", "uses"],
        )
        offsets = np.searchsorted(packed_keys >> 32, np.arange(len(chunk) + 1))
        yield chunk.drop_columns("text").append_column(
            "frequencies", to_list_array(entries, offsets)
        )

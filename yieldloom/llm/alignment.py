"""Align two tokenizers over a corpus to transfer labels or logits between them.

Both tokenize the text with a leading space. Shared token boundaries split the tokens into groups,
and two tokens are linked if their byte spans overlap. The count of an id pair is its document
frequency: the number of documents in which the two ids are linked.

Documents are deduplicated with a shuffle on the full text, so each distinct text is tokenized and
aligned once, then weighted by its number of occurrences. Its links are staged until the counts are
available.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.frames import aggregate
from yieldloom.llm.arrays import to_list_array, lengths_to_offsets, rebatch_by_text_size
from yieldloom.llm.bounded import approx_top_k
from yieldloom.llm.byte_tokens import SharedByteTokenizer
from yieldloom.llm.columns import select_id_and_text
from yieldloom.llm.token_links import ID_BITS, align_texts, slice_sums
from yieldloom.llm.tokenizing import ENCODE_CHUNK_BYTES
from yieldloom.sources.scratch import stage

_SIZE_FIELDS = ("n_a", "n_b", "n_groups", "n_links")
_TEXT_FIELDS = ", ".join(f"{name}: bigint" for name in ("salts", *_SIZE_FIELDS))
_BATCH_SCHEMA = (
    f"texts array<struct<digest: binary, {_TEXT_FIELDS}, groups: string>>, n_pairs array<bigint>, "
    "pairs array<bigint>, documents array<bigint>, links binary"
)
_DIGEST_EXPR = "unhex(sha2(text, 256)) AS digest"
# Salt duplicate texts to limit join skew. Each salt maps to one bit of a long bitmask.
_NUM_SALTS = 64
_SALT_EXPR = f"int(pmod(xxhash64(doc_id), {_NUM_SALTS}))"


class Alignment(NamedTuple):
    """The result of aligning tokenizers A and B over a corpus.

    Attributes:
        documents: ``doc_id``, token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, the
            number of links that are best pairs (``n_best``), the sum of pair counts over all links
            (``count_sum``), and the ``groups`` of ids, formatted as ``a1,a2|b1;a3|b2,b3``.
        pairs: ``a_id``, ``b_id``, their document frequency (``documents``), and ``best``, which is
            true if no other pair with the same ``a_id`` has a higher count.
    """

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(
    docs: DataFrame,
    first: str,
    second: str,
    keep: Callable[[Column], Column] = lambda groups: groups,
    max_broadcast_pairs: int = 2_000_000,
) -> Alignment:
    """Align the tokenizers at paths ``first`` (A) and ``second`` (B) on each document's full text.

    A text that is null, empty, or not reproduced byte for byte by both tokenizers has no tokens:
    its metrics are 0 and its groups are empty. Long texts are not split; each is aligned in one
    task. Every input row produces an output row, including duplicates and rows with a null id.
    Extra columns are ignored, and empty input produces empty output.

    The groups are four times the size of the text, so only the result of applying ``keep`` to them
    is stored. Counts for up to ``max_broadcast_pairs`` of the most frequent pairs are broadcast and
    the rest are joined; this setting does not affect the result.
    """
    texts = select_id_and_text(docs)
    distinct_texts = aggregate(
        texts,
        ["text"],
        "count(*) AS copies",
        f"bit_or(shiftleft(1L, {_SALT_EXPR})) AS salts",
    ).selectExpr("*", _DIGEST_EXPR)
    tokenizers = [
        SharedByteTokenizer(docs.sparkSession, path) for path in (first, second)
    ]
    aligned = distinct_texts.mapInArrow(
        partial(_align_batches, *tokenizers), _BATCH_SCHEMA
    )
    texts_col = F.transform(
        "texts", lambda text: text.withField("groups", keep(text["groups"]))
    )
    batches = stage(aligned.withColumn("texts", texts_col))

    counts = stage(_count_token_pairs(batches))
    used_salts = (
        f"filter(sequence(0, {_NUM_SALTS - 1}), salt -> bit_get(salts, salt) = 1)"
    )
    metrics = _compute_text_metrics(batches, counts, max_broadcast_pairs)
    documents = texts.selectExpr("doc_id", _DIGEST_EXPR, f"{_SALT_EXPR} AS salt").join(
        metrics.selectExpr("*", f"explode({used_salts}) AS salt"), ["digest", "salt"]
    )
    return Alignment(
        documents.select("doc_id", *_SIZE_FIELDS, "n_best", "count_sum", "groups"),
        counts.selectExpr(
            "a_id", f"pair % {1 << ID_BITS} AS b_id", "documents", "best"
        ),
    )


def _count_token_pairs(batches: DataFrame) -> DataFrame:
    """Count documents per linked pair. Each ``a_id`` window is bounded by B's vocabulary size."""
    partial_counts = batches.selectExpr(
        "inline(arrays_zip(pairs, documents)) AS (pair, documents)"
    )
    return (
        aggregate(partial_counts, ["pair"], "sum(documents) AS documents")
        .selectExpr("*", f"shiftright(pair, {ID_BITS}) AS a_id")
        .selectExpr("*", "documents = max(documents) OVER (PARTITION BY a_id) AS best")
        # Batches also include pairs from words that occur only in texts with no tokens.
        .filter("documents > 0")
    )


def _compute_text_metrics(
    batches: DataFrame, counts: DataFrame, max_broadcast_pairs: int
) -> DataFrame:
    """Return each distinct text's fields with ``n_best`` and ``count_sum`` added."""
    common = approx_top_k(counts, "documents", max_broadcast_pairs).select(
        "pair", "documents", "best"
    )
    lookup = common.toArrow().sort_by("pair")
    lookup_bc = batches.sparkSession.sparkContext.broadcast(
        [col.to_numpy() for col in lookup.columns]
    )
    schema = (
        f"{batches.schema['texts'].dataType.elementType.toDDL()}, n_best bigint, count_sum bigint, "
        "rare array<struct<pair: bigint, uses: bigint>>"
    )
    scored = batches.drop("documents").mapInArrow(
        partial(_score_common_pairs, lookup_bc), schema
    )
    if len(lookup) == counts.count():
        return scored.drop("rare")

    scored = stage(scored)
    rare_scores = aggregate(
        scored.selectExpr("digest", "inline(rare)").join(counts, "pair"),
        ["digest"],
        "sum(IF(best, uses, 0)) AS rare_best",
        "sum(uses * documents) AS rare_sum",
    )
    return (
        scored.drop("rare")
        .join(rare_scores, "digest", "left")
        .withColumns(
            {
                "n_best": F.expr("n_best + coalesce(rare_best, 0)"),
                "count_sum": F.expr("count_sum + coalesce(rare_sum, 0)"),
            }
        )
    )


def _align_batches(
    first: SharedByteTokenizer,
    second: SharedByteTokenizer,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Align texts and yield one row per batch, with pairs deduplicated across the batch."""
    for chunk in rebatch_by_text_size(batches, ENCODE_CHUNK_BYTES):
        aligned = align_texts(chunk["text"], first.get(), second.get())
        n_pairs = np.diff(aligned.bounds)
        weights = chunk["copies"].to_numpy().repeat(n_pairs)
        fields = {"digest": chunk["digest"], "salts": chunk["salts"], **aligned.sizes}
        list_cols = {
            "texts": pa.record_batch(
                fields | {"groups": aligned.groups}
            ).to_struct_array(),
            "n_pairs": n_pairs,
            "pairs": aligned.pairs,
            "documents": np.bincount(aligned.held, weights, len(aligned.pairs)).astype(
                np.int64
            ),
        }
        row = {
            name: to_list_array(values, [0, len(values)])
            for name, values in list_cols.items()
        }
        yield pa.record_batch(
            row | {"links": [_encode_pair_counts(aligned.held, aligned.uses)]}
        )


def _score_common_pairs(
    common: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score each text's links against the ``common`` pairs and list unmatched pairs in ``rare``."""
    common_pairs, doc_counts, is_best = (
        np.append(column, 0) for column in common.value
    )
    common_pairs[-1] = np.iinfo(common_pairs.dtype).max
    for batch in batches:
        for texts, n_pairs, pairs, links in zip(*batch.columns, strict=True):
            offsets = lengths_to_offsets(n_pairs.values.to_numpy())
            pairs = pairs.values.to_numpy()
            pair_idx, counts = _decode_pair_counts(links.as_buffer(), offsets[-1])
            lookup_idx = np.searchsorted(common_pairs, pairs)
            lookup_idx[common_pairs[lookup_idx] != pairs] = -1
            rare_idx = np.flatnonzero((lookup_idx < 0)[pair_idx])
            rare_pairs = pa.record_batch(
                {"pair": pairs[pair_idx[rare_idx]], "uses": counts[rare_idx]}
            )
            rare_by_text = to_list_array(
                rare_pairs.to_struct_array(), rare_idx.searchsorted(offsets)
            )
            yield (
                pa.RecordBatch.from_struct_array(texts.values)
                .append_column(
                    "n_best",
                    slice_sums(is_best[lookup_idx][pair_idx] * counts, offsets),
                )
                .append_column(
                    "count_sum",
                    slice_sums(doc_counts[lookup_idx][pair_idx] * counts, offsets),
                )
                .append_column("rare", rare_by_text)
            )


def _encode_pair_counts(pair_idx: np.ndarray, counts: np.ndarray) -> bytes:
    """Delta-encode the pair indices, then byte-shuffle and compress them with the counts.

    Deltas and counts are small, so their high-order bytes compress well when stored together.
    """
    values = np.concatenate([np.diff(pair_idx, prepend=np.uint32(0)), counts]).astype(
        "<u4"
    )
    return pa.compress(
        values.view(np.uint8).reshape(-1, 4).tobytes("F"), "zstd", asbytes=True
    )


def _decode_pair_counts(
    encoded: pa.Buffer, length: int
) -> tuple[np.ndarray, np.ndarray]:
    byte_planes = np.frombuffer(
        pa.decompress(encoded, 8 * int(length), "zstd"), np.uint8
    ).reshape(4, -1)
    deltas, counts = np.column_stack(byte_planes).view("<u4").reshape(2, -1)
    return np.cumsum(deltas, dtype=np.uint32).astype(np.intp), counts.astype(np.int64)

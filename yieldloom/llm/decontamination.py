"""Detect and remove benchmark contamination in training documents.

Each task indexes its documents shard by shard and searches each index for all test phrases, so no
text is shuffled and the cost does not depend on how often a phrase is duplicated.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.frames import aggregate, union_all
from yieldloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    rebatch_by_text_size,
)
from yieldloom.llm.columns import (
    DOCUMENT_KEY,
    select_id_and_text,
    document_key_columns,
    let,
    document_join_condition,
    replace_text_columns,
)
from yieldloom.llm.fm_index import FmIndex
from yieldloom.llm.memory import tidy
from yieldloom.llm.words import NON_ALPHANUMERIC_BYTES, Words, split_words, word_offsets
from yieldloom.operators.ordered import add_running_totals
from yieldloom.sources.scratch import stage

_OFFSETS_TYPE = "array<struct<word: long, byte: long>>"
_HIT_SCHEMA = (
    "doc_id long, doc long, text_hash long, n_words long, "
    f"starts {_OFFSETS_TYPE}, ends {_OFFSETS_TYPE}, items array<string>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 8 << 20
) -> DataFrame:
    """Return each document's ``n_words``, ``n_hit``, matched ``items`` and ``spans`` to remove.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A test
    phrase is any ``window`` consecutive words of a ``benchmark`` item (``item_id``, ``text``), or
    the whole item if it is shorter. ``spans`` are the merged occurrences, each with the ``word``
    and ``byte`` offsets of its ``start`` and ``end``. ``items`` are sorted as strings.

    The benchmark is broadcast in blocks of ``block_bytes`` plus at most one item. Each shard is
    indexed once; with multiple blocks, the indexes are staged and searched once per block.

    Null text has no words, very long text is searched without splitting, and a null ``item_id``
    becomes an empty string. The result has one row per distinct id and text, including null ids. An
    empty benchmark matches nothing, and empty ``docs`` produce no rows. Other columns are ignored.
    """
    docs = select_id_and_text(docs)
    docs = docs.select("doc_id", *document_key_columns(docs), "text")
    blocks = _split_benchmark(benchmark, block_bytes)
    load_shards = _index_shards
    block_hits = []
    if len(blocks) > 1:
        docs = stage(docs.mapInArrow(tidy(_serialize_shards), "shard binary"))
        load_shards = _deserialize_shards
    for block in blocks:
        broadcast_block = docs.sparkSession.sparkContext.broadcast(block.toArrow())
        search = partial(_search_shards, load_shards, broadcast_block, window)
        block_hits.append(stage(docs.mapInArrow(tidy(search), _HIT_SCHEMA)))
        broadcast_block.unpersist()

    hits_by_doc = aggregate(
        union_all(block_hits),
        ["doc_id", *DOCUMENT_KEY, "n_words"],
        "collect_set(struct(starts, ends, items)) AS passes",
    )
    spans = let(
        F.arrays_zip(
            F.sort_array(F.flatten("passes.starts")).alias("start"),
            F.sort_array(F.flatten("passes.ends")).alias("end"),
        ),
        _merge_sorted_offsets,
    )
    return stage(
        hits_by_doc.withColumn("spans", spans).selectExpr(
            "doc_id",
            "n_words",
            "aggregate(spans, 0L, (hit, span) -> hit + span.end.word - span.start.word) AS n_hit",
            "sort_array(array_distinct(flatten(passes.items))) AS items",
            "spans",
            *DOCUMENT_KEY,
        )
    )


def remove_contaminated_spans(docs: DataFrame, contamination: DataFrame) -> DataFrame:
    """Remove the spans reported by :func:`find_contamination` from the text of ``docs``.

    All rows and columns are preserved; ``n_chars``, if present, is updated to match the text.
    """
    hits = stage(contamination.where("n_hit > 0").select(*DOCUMENT_KEY, "spans"))
    spans = hits["spans"]

    def remove_spans(data: Column) -> Column:
        starts = F.array_prepend(spans["end"]["byte"], 0)
        ends = F.array_append(spans["start"]["byte"], F.length(data))
        clean_segments = F.zip_with(
            starts, ends, lambda start, end: F.substr(data, start + 1, end - start)
        )
        return F.array_join(clean_segments.cast("array<string>"), "")

    text = let(docs["text"].cast("binary"), remove_spans)
    joined = docs.join(hits, document_join_condition(docs, hits), "left")
    return joined.select(*replace_text_columns(docs, spans.isNotNull(), text))


def drop_contaminated(docs: DataFrame, contamination: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` that have any hit in ``contamination``, preserving all columns."""
    hits = stage(contamination.where("n_hit > 0").select(*DOCUMENT_KEY))
    return docs.join(hits, document_join_condition(docs, hits), "left_anti")


def _merge_sorted_offsets(edges: Column) -> Column:
    """Merge overlapping or adjacent spans, given independently sorted starts and ends.

    A new span begins only after all earlier spans have ended.
    """

    def has_gap_before(i: Column) -> Column:
        has_gap = F.get(edges, i)["start"]["word"] > F.get(edges, i - 1)["end"]["word"]
        return F.coalesce(has_gap, F.lit(True))

    return F.arrays_zip(
        F.filter(edges["start"], lambda _, i: has_gap_before(i)).alias("start"),
        F.filter(edges["end"], lambda _, i: has_gap_before(i + 1)).alias("end"),
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    items = benchmark.selectExpr(
        "coalesce(CAST(item_id AS STRING), '') AS item", "coalesce(text, '') AS text"
    ).withColumn("bytes", F.octet_length("item") + F.octet_length("text") + 8)
    with_offsets = stage(
        add_running_totals(items.distinct(), [], ["item", "text"], ["bytes"])
    )
    max_offset = with_offsets.selectExpr("coalesce(max(bytes_before), 0)").first()[0]
    return [
        with_offsets.where(
            F.col("bytes_before").between(start, start + block_bytes - 1)
        )["item", "text"]
        for start in range(0, max_offset + 1, block_bytes)
    ]


class _Shard(NamedTuple):
    rows: pa.RecordBatch
    words: Words
    index: FmIndex


def _index_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[_Shard]:
    """Build an FM-index for each shard.

    Each document ends with a unique sentinel, so no match or comparison crosses its boundary.
    """
    for rows in rebatch_by_text_size(batches):
        words = split_words(rows["text"], NON_ALPHANUMERIC_BYTES)
        symbols = np.insert(
            words.codes + len(rows), words.bounds[1:], np.arange(len(rows))
        )
        yield _Shard(rows, words, FmIndex(symbols))


def _serialize_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, words, index in _index_shards(batches):
        # Copy the rows, since pickling a slice would include its whole batch. Drop the word codes,
        # which the index makes redundant.
        compact_shard = _Shard(
            rows.take(np.arange(len(rows))), words._replace(codes=None), index
        )
        yield pa.record_batch({"shard": [cloudpickle.dumps(compact_shard)]})


def _deserialize_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[_Shard]:
    for batch in batches:
        yield from (
            cloudpickle.loads(serialized.as_buffer()) for serialized in batch["shard"]
        )


class _Phrases:
    """The test phrases of a benchmark block, stored as slices of its items' words."""

    def __init__(self, block: pa.Table, window: int):
        self.items = block["item"].combine_chunks()
        self.words = split_words(block["text"].combine_chunks(), NON_ALPHANUMERIC_BYTES)
        word_counts = np.diff(self.words.bounds)
        phrase_counts = np.where(
            word_counts > 0, np.maximum(word_counts - window, 0) + 1, 0
        )
        self.item = offsets_to_segment_ids(lengths_to_offsets(phrase_counts))
        self.lengths = np.minimum(word_counts, window)[self.item]
        self.ends = concat_ranges(self.words.bounds[:-1], phrase_counts) + self.lengths


def _search_shards(
    shards: Callable, block: Broadcast, window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    phrases = _Phrases(block.value, window)
    for shard, words, index in shards(batches):
        occurrences, phrase_items = _search(words, index, phrases)
        starts, ends = _merge_occurrence_spans(shard["text"], words, occurrences)
        pairs = occurrences[["row", "phrase"]].drop_duplicates().merge(phrase_items)
        pairs = pairs[["row", "item"]].drop_duplicates().sort_values("row")
        offsets = np.searchsorted(pairs["row"], np.arange(len(shard) + 1))
        yield (
            shard.drop_columns("text")
            .append_column("n_words", pa.array(np.diff(words.bounds)))
            .append_column("starts", starts)
            .append_column("ends", ends)
            .append_column(
                "items",
                to_list_array(phrases.items.take(pairs["item"].to_numpy()), offsets),
            )
        )


def _search(
    words: Words, index: FmIndex, phrases: _Phrases
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return all occurrences of each distinct phrase in a shard, and the items containing it."""
    num_docs = len(words.bounds) - 1
    vocab_mapping = (
        pc.index_in(phrases.words.vocabulary, words.vocabulary).fill_null(-1).to_numpy()
    )
    codes = vocab_mapping[phrases.words.codes]
    cumulative_oov = lengths_to_offsets(codes < 0)
    candidates = np.flatnonzero(
        cumulative_oov[phrases.ends] == cumulative_oov[phrases.ends - phrases.lengths]
    )
    start, end = index.search(
        codes + num_docs, phrases.ends[candidates], phrases.lengths[candidates]
    )
    matches = pd.DataFrame(
        {
            "phrase": start << 32 | phrases.lengths[candidates],
            "first": start,
            "count": end - start,
            "length": phrases.lengths[candidates],
            "item": phrases.item[candidates],
        }
    )[start < end]

    distinct = matches.drop_duplicates("phrase")
    counts = distinct["count"].to_numpy()
    positions = index.locate(concat_ranges(distinct["first"].to_numpy(), counts))
    row = (
        np.searchsorted(words.bounds + np.arange(num_docs + 1), positions, "right") - 1
    )
    occurrences = distinct.take(
        offsets_to_segment_ids(lengths_to_offsets(counts))
    ).assign(row=row, word=positions - row)
    return occurrences, matches[["phrase", "item"]].drop_duplicates()


def _merge_occurrence_spans(
    texts: pa.Array, words: Words, occurrences: pd.DataFrame
) -> tuple[pa.Array, pa.Array]:
    """Merge each text's occurrences into spans and return their start and end offsets."""
    ordered = occurrences.sort_values("word")
    row, start = ordered["row"].to_numpy(), ordered["word"].to_numpy()
    max_end = np.maximum.accumulate(start + ordered["length"].to_numpy())
    is_boundary = np.ones(len(start) + 1, bool)
    is_boundary[1:-1] = (start[1:] > max_end[:-1]) | (row[1:] != row[:-1])
    row, start, end = (
        row[is_boundary[:-1]],
        start[is_boundary[:-1]],
        max_end[is_boundary[1:]],
    )
    start_bytes, end_bytes = word_offsets(texts, NON_ALPHANUMERIC_BYTES)
    row_offsets = np.searchsorted(row, np.arange(len(texts) + 1))

    def to_offset_lists(word: np.ndarray, byte: np.ndarray) -> pa.Array:
        positions = pa.StructArray.from_arrays(
            [word - words.bounds[row], byte], ["word", "byte"]
        )
        return to_list_array(positions, row_offsets)

    return to_offset_lists(start, start_bytes[start]), to_offset_lists(
        end, end_bytes[end - 1]
    )

"""Read and write token ids as range-coded blocks in Parquet files, sorted by ascending ``doc_id``.

Each file is one ``shard`` covering a range of document ids. Each row is a segment of complete
documents: their ``doc_ids`` and ``lengths``, the ``offset`` of the segment's first token in the
shard, and its tokens as ``blocks`` of ``block_ids`` ids each, with the last block padded. Parquet
provides atomic commits and support for any Hadoop file system.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.frames import aggregate
from yieldloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    rebatch_by_text_size,
)
from yieldloom.llm.columns import select_id_and_text
from yieldloom.llm.range_coder import decode_blocks, encode_blocks
from yieldloom.llm.tokenizing import ENCODE_CHUNK_BYTES, SharedTokenizer

_SEGMENT_SCHEMA = (
    "offset long, n_ids long, doc_ids array<long>, lengths array<long>, "
    "block_ids long, blocks array<binary>"
)
# Token ids per range coder batch: enough for efficient NumPy vectorization, in under 100 MB.
_IDS_PER_BATCH = 6_000_000


class _Segment(NamedTuple):
    doc_ids: pa.Array
    lengths: np.ndarray
    blocks: np.ndarray


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, block_ids: int = 4096
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids to the new directory ``path``.

    Larger blocks compress better; smaller ones are faster to encode and decode. Every row is a
    document: null ids sort first, and rows with the same id are ordered by text. Null or empty text
    is encoded as just ``end_id``, and very long text spans multiple blocks. Other columns are
    ignored. Empty input produces a directory that reads back as an empty DataFrame.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)
    (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            partial(_encode_shard, tokenizer, end_id, block_ids), _SEGMENT_SCHEMA
        )
        .withColumn("shard", F.spark_partition_id())
        .write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (32-bit little-endian).

    ``start`` is the total token count of all preceding documents. A corrupt block fails the read.
    """
    segments = spark.read.schema(f"{_SEGMENT_SCHEMA}, shard int").parquet(path)
    # Only one row per file, which is smaller than the file listing Spark already holds.
    shard_starts = aggregate(segments, ["shard"], "sum(n_ids) AS n_ids").selectExpr(
        "shard", "sum(n_ids) OVER (ORDER BY shard) - n_ids AS shard_start"
    )
    return (
        segments.join(F.broadcast(shard_starts), "shard")
        .selectExpr(
            "shard_start + offset AS start", "doc_ids", "lengths", "block_ids", "blocks"
        )
        .mapInArrow(
            _decode_segments, "doc_id long, start long, n_tokens long, ids binary"
        )
    )


def _batch_by_id_count[T](
    items: Iterable[T], count_ids: Callable[[T], int]
) -> Iterator[list[T]]:
    """Yield batches of about ``_IDS_PER_BATCH`` token ids.

    A small remainder is merged into the last batch, since alone it takes as long as a full one.
    """
    buffer, sizes = [], []
    for item in items:
        buffer.append(item)
        sizes.append(count_ids(item))
        if sum(sizes) >= 1.5 * _IDS_PER_BATCH:
            split_index = np.searchsorted(np.cumsum(sizes), _IDS_PER_BATCH) + 1
            yield buffer[:split_index]
            del buffer[:split_index], sizes[:split_index]
    if buffer:
        yield buffer


def _encode_shard(
    tokenizer: SharedTokenizer,
    end_id: int,
    block_ids: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def tokenize(chunk: pa.RecordBatch) -> _Segment:
        ids, doc_offsets = tokenizer.get().encode(chunk["text"], end_id)
        padded = np.pad(ids, (0, -len(ids) % block_ids), "edge")
        return _Segment(
            chunk["doc_id"], np.diff(doc_offsets), padded.reshape(-1, block_ids)
        )

    offset = 0
    segments = map(tokenize, rebatch_by_text_size(batches, ENCODE_CHUNK_BYTES))
    for segment_batch in _batch_by_id_count(
        segments, lambda segment: segment.blocks.size
    ):
        encoded_blocks = iter(
            encode_blocks(
                [block for segment in segment_batch for block in segment.blocks]
            )
        )
        for doc_ids, lengths, blocks in segment_batch:
            row = {
                "offset": offset,
                "n_ids": int(lengths.sum()),
                "doc_ids": pa.scalar(doc_ids.to_pylist(), pa.list_(pa.int64())),
                "lengths": lengths,
                "block_ids": block_ids,
                "blocks": list(islice(encoded_blocks, len(blocks))),
            }
            yield pa.RecordBatch.from_pylist([row])
            offset += row["n_ids"]


def _decode_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for row_batch in _batch_by_id_count(
        rows, lambda row: len(row["blocks"]) * row["block_ids"]
    ):
        encoded_blocks = [block for row in row_batch for block in row["blocks"]]
        blocks = decode_blocks(encoded_blocks, row_batch[0]["block_ids"])
        segment_ends = np.cumsum([len(row["blocks"]) for row in row_batch])
        for row, ids in zip(
            row_batch, np.split(blocks, segment_ends[:-1]), strict=True
        ):
            doc_offsets = lengths_to_offsets(row["lengths"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": row["start"] + doc_offsets[:-1],
                    "n_tokens": row["lengths"],
                    "ids": to_binary_array(ids.ravel(), doc_offsets),
                }
            )

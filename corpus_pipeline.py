"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns. Null or empty text passes every filter and
is packed as a single end token. Duplicate rows are removed with the other duplicates, and empty
input produces empty output. Very long texts are filtered as a whole and packed in multiple chunks.

Stages that run Python code lower the session's Arrow batch size, which does not affect results.
:func:`run` restores the setting; a stage called directly cannot, because it is evaluated lazily.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.llm.decontamination import drop_contaminated, find_contamination
from yieldloom.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from yieldloom.llm.line_dedup import dedup_lines
from yieldloom.llm.packing import pack_documents
from yieldloom.llm.queries import (
    END_ID,
    TOKENIZER,
    TOXICITY_THRESHOLD,
    read_table,
    toxicity_model,
)
from yieldloom.llm.tokenizing import tokenizer_file
from yieldloom.llm.toxicity import drop_toxic
from yieldloom.sources.scratch import stage, staged

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches: each is copied several times into off-heap memory that executors retain."""
    spark.conf.set(_BATCH_BYTES_SETTING, "2m")


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    _limit_arrow_batch_size(spark)
    return drop_toxic(docs, toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, and drop documents left blank."""
    return dedup_lines(docs, drop_emptied=True)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, JaccardJoin(docs).components())


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark, as text around a match may leak the answer."""
    _limit_arrow_batch_size(spark)
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the chunks, with their ``ids``, into 4,096-token sequences."""
    _limit_arrow_batch_size(spark)
    return pack_documents(docs, tokenizer_file(TOKENIZER), END_ID).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written to shared storage and deleted once the next output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with ExitStack() as conf_stack, ExitStack() as previous_stack:
        original_batch_bytes = spark.conf.get(_BATCH_BYTES_SETTING)
        conf_stack.callback(spark.conf.set, _BATCH_BYTES_SETTING, original_batch_bytes)
        for _, stage_fn in filter_stages:
            with ExitStack() as current_stack:
                docs = current_stack.enter_context(
                    staged(stage_fn(spark, docs, sf_dir))
                )
                previous_stack.close()
                previous_stack.push(current_stack.pop_all())
        return stage(final_stage(spark, docs, sf_dir))

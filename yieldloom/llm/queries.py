"""Queries that run each operator on a data directory with its production settings.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as
``<table>.parquet``. Large outputs, such as texts and token ids, are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.llm.alignment import align_tokenizers
from yieldloom.llm.decontamination import find_contamination
from yieldloom.llm.hard_negatives import mine_hard_negatives
from yieldloom.llm.jaccard_join import JaccardJoin
from yieldloom.llm.line_dedup import dedup_lines
from yieldloom.llm.lines import split_lines
from yieldloom.llm.packing import split_into_pieces, assign_to_sequences
from yieldloom.llm.permutation_index import PermutationIndex
from yieldloom.llm.quality_rules import apply_quality_rules
from yieldloom.llm.token_counts import count_tokens
from yieldloom.llm.token_files import read_token_files, write_token_files
from yieldloom.llm.tokenizing import tokenizer_file
from yieldloom.llm.toxicity import ToxicityModel, train_toxicity
from yieldloom.llm.url_filter import Rule, filter_urls, label_by_host, train_url_model
from yieldloom.sources.scratch import scratch_path

TOKENIZER = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
END_ID = 2
TOKEN_LIMIT = 2048
TOXICITY_THRESHOLD = 0.3
IS_QUERY = "vec_id % 100 = 0"
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
# Keywords that identify a host as a gambling, adult, pharmacy, advertising or spam site.
SPAM_WORDS = "casino bets poker adult porn xxx pills viagra ads tracker spam".split()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% of documents held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out split."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels_df)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each piece."""
    pieces_df = split_into_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_file(TOKENIZER), END_ID
    )
    return assign_to_sequences(
        pieces_df.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents; return line counts and a digest of the remaining text."""
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        F.size(split_lines(F.col("text"))).cast("long").alias("n_lines"),
    )
    return dedup_lines(docs_df, count_as="n_dropped").selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over ``TOKEN_LIMIT``."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_file(TOKENIZER)
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and a digest of the matched items."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(items) AS BIGINT) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    score = toxicity_model(spark, data_dir).score(F.col("text"))
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int"))
    )


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, read them back and checksum each document's ids."""
    path = output_dir or scratch_path(spark, "tokens")
    docs_df = read_table(spark, data_dir, "documents")
    write_token_files(docs_df, path, tokenizer_file(TOKENIZER), END_ID)
    return (
        read_token_files(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using URL rules or a tree model trained on spam host labels."""
    pages_df = read_table(spark, data_dir, "pages")
    return filter_urls(
        pages_df, URL_RULES, train_url_model(label_by_host(pages_df, SPAM_WORDS))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and ``kept`` flag, using ``source`` as the host."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).drop("text")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates linked by at least 80% Jaccard similarity on five-word shingles."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine five positives for every hundredth vector, with five hard negatives per positive."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return mine_hard_negatives(embeddings_df.filter(IS_QUERY), embeddings_df)


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and report how common its links are."""

    def hash_groups(groups: Column) -> Column:
        return F.when(groups == "", groups).otherwise(F.sha2(groups, 256))

    docs_df = read_table(spark, data_dir, "documents")
    tokenizer_files = map(tokenizer_file, ALIGNED_TOKENIZERS)
    alignment = align_tokenizers(docs_df, *tokenizer_files, keep=hash_groups)
    return alignment.documents.withColumnRenamed("groups", "groups_sha256")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search a permutation index for the ten nearest neighbours of every hundredth vector."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(embeddings_df).search(
        embeddings_df.filter(IS_QUERY), widen=True
    )


QUERIES = {
    query.__name__: query
    for query in (
        packed_pieces,
        deduplicated_lines,
        token_counts,
        benchmark_contamination,
        toxicity_scores,
        token_files,
        url_verdicts,
        quality_verdicts,
        near_duplicate_components,
        hard_negatives,
        token_alignments,
        nearest_neighbours,
    )
}

"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "doc text_hash position positions line salt score rank row start spans host".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "It's 3.14, isn't it?! WE'LL see... a.'s ×. ÷, é. ß,",
    "ÉCOLE école İstanbul ΟΔΟΣ straße J\u030c e\u0301 \u0301x ǅ",
    "no\u00a0break\u2003em\u0085next\x1cfile\u2028line\x00nul a\x00 a",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <s> </s> <|endoftext|>. ▁ ▁▁x",
    "日本語のテキスト 😀😀 \U0001f469\u200d\U0001f4bb",
    "fifteen_bytes_1 sixteen_bytes_12 sixteen_bytes_123 sixteen_bytes_124  "
    + "\x00" * 16,
]


def documents(spark: SparkSession, rows: Iterable[tuple], parts: int = 3) -> DataFrame:
    """Build a DataFrame of (id, text[, source]) rows, plus ``n_chars`` and ``CONFLICTING_COLUMNS``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {"n_chars": F.length("text").cast("long")} | dict.fromkeys(
        CONFLICTING_COLUMNS, F.lit("mine")
    )
    return spark.createDataFrame(table).repartition(parts).withColumns(extra_columns)


def make_embeddings_df(
    spark: SparkSession, rows: Iterable[tuple], parts: int = 3
) -> DataFrame:
    """Build a DataFrame of (id, vector[, label]) rows, plus columns that collide with internal ones."""
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = "block shard length slots lowest score rank permutation anchor_id query_id".split()
    df = spark.createDataFrame(table).repartition(parts)
    return df.withColumns(dict.fromkeys(extra_columns, F.lit("mine")))


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate random, mostly unique words of two to four syllables."""
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed: int, n_words: int) -> str:
    """Generate a reproducible text of ``n_words`` synthetic words."""
    return " ".join(generate_words(random.Random(seed), n_words))


def generate_similar_docs(count: int) -> list[tuple[int, str]]:
    """Generate documents that are similar but not duplicates.

    Each has 40 segments, each consisting of one of two passages followed by four fixed words.
    """
    rng = random.Random(8)
    segments = [
        [
            f"{generate_text(n + offset, 25)} {generate_text(-n, 4)}"
            for offset in (100, 200)
        ]
        for n in range(1, 41)
    ]
    return [(n, " ".join(map(rng.choice, segments))) for n in range(count)]


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with edge-case texts, a very long text, a duplicate row, and duplicate and null IDs."""
    rows = [*enumerate(EDGE_CASE_TEXTS), (-(2**62), generate_text(1, 30_000))]
    return [*rows, rows[5], (4, "the same id again"), (None, "no id"), (None, None)]

"""Fixtures for the corpus tests."""

import duckdb
import pytest
from tokenizers import Tokenizer

from yieldloom.llm.queries import END_ID, TOKENIZER
from yieldloom.llm.tokenizing import tokenizer_file


@pytest.fixture(scope="session")
def corpus(data_dir):
    """Load the sample corpus into DuckDB."""
    conn = duckdb.connect()
    for name in (
        "documents",
        "labels",
        "benchmark",
        "pages",
        "embeddings",
        "conversations",
    ):
        conn.execute(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")
    return conn


@pytest.fixture(scope="session")
def sample_rows(corpus):
    """Return the ID and text of each sample document, ordered by ID."""
    return corpus.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()


@pytest.fixture(scope="session")
def vocabulary():
    """Return the path to the tokenizer file used by the queries."""
    return tokenizer_file(TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(vocabulary):
    """Return a reference encoder backed by the ``tokenizers`` library.

    It encodes the whole text, appends ``END_ID`` and returns the token IDs as bytes.
    """
    tokenizer = Tokenizer.from_file(vocabulary)

    def encode(text):
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            END_ID,
        ]
        return b"".join(token_id.to_bytes(4, "little") for token_id in token_ids)

    return encode

"""Column expressions shared by the text operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
DOCUMENT_KEY = ["doc", "text_hash"]
_MIN_LONG = -(2**63)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "coalesce(text, '') AS text"
    )


def document_key_columns(docs: DataFrame) -> list[Column]:
    """Build the ``DOCUMENT_KEY`` columns, which identify a row even with a null or duplicate id."""
    return [
        F.coalesce(docs["doc_id"].cast("long"), F.lit(_MIN_LONG)).alias("doc"),
        F.xxhash64(F.coalesce(docs["text"], F.lit(""))).alias("text_hash"),
    ]


def document_join_condition(docs: DataFrame, results: DataFrame) -> list[Column]:
    """Build the condition joining ``docs`` to a staged table with the ``DOCUMENT_KEY`` columns."""
    return [
        key == results[name]
        for key, name in zip(document_key_columns(docs), DOCUMENT_KEY, strict=True)
    ]


def replace_text_columns(
    docs: DataFrame, condition: Column, text: Column
) -> list[Column]:
    """Return all columns, updating ``text`` and an integer ``n_chars`` where ``condition`` holds."""
    columns = {name: docs[f"`{name.replace('`', '``')}`"] for name in docs.columns}
    updates = {"text": text}
    if dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
        updates["n_chars"] = F.length(text)
    for name, value in updates.items():
        columns[name] = F.when(condition, value).otherwise(columns[name]).alias(name)
    return list(columns.values())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )

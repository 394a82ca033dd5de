"""Flattening of polled API responses into named values, without a predefined schema."""

from pyspark.sql import DataFrame

from yieldloom.frames import aggregate
from yieldloom.operators.flattening import FLATTENED_SCHEMA, flatten_batches
from yieldloom.sources.schemas import API_POLLS
from yieldloom.sources.scratch import stage

_JSON_TYPE = "IF(kind IN ('integer', 'digits', 'float'), 'number', kind) AS json_type"


def parse_polls(polls: DataFrame) -> DataFrame:
    """Deduplicate polls and add each one's ``outcome`` and flattened ``documents``.

    The outcome is ``http_error``, ``bad_body`` (not a JSON array of objects), ``name_clash`` (two
    paths flatten to the same name) or ``stored``. Only rejected polls keep their ``body``.

    A document maps each underscore-joined path to its ``value`` as a string and its ``kind``:
    string, integer, digits (an integer wider than 64 bits), float, boolean, array (not flattened)
    or null. ``shape`` counts the poll's documents per name and kind.
    """
    return (
        polls.selectExpr(*API_POLLS.columns)
        .dropDuplicates(["poll_id"])
        .mapInArrow(flatten_batches, f"{API_POLLS.ddl}, {FLATTENED_SCHEMA}")
    )


def explode_documents(parsed: DataFrame) -> DataFrame:
    """Return one row per document in the accepted polls, with its ``position`` and ``fields``."""
    return parsed.selectExpr(
        "poll_id", "ingest_timestamp", "posexplode(documents) AS (position, fields)"
    )


def flatten_json_snapshot(parsed: DataFrame) -> DataFrame:
    """Return one row per document and non-null field."""
    return (
        explode_documents(parsed)
        .selectExpr("poll_id", "position", "explode(fields) AS (column_name, field)")
        .selectExpr("*", "field.*")
        .filter("value IS NOT NULL")
        .selectExpr("poll_id", "position", "column_name", _JSON_TYPE, "value")
    )


def summarise_schema_drift(parsed: DataFrame) -> DataFrame:
    """Summarise when and how often each field appeared with each JSON type."""
    poll_schemas = stage(
        parsed.selectExpr("poll_id", "ingest_timestamp", "document_count", "shape")
    )
    field_stats = aggregate(
        poll_schemas.selectExpr("poll_id", "ingest_timestamp", "inline(shape)").filter(
            "kind != 'null'"
        ),
        ["name AS column_name", _JSON_TYPE],
        "sum(documents) AS documents",
        "count(DISTINCT poll_id) AS polls",
        "min(ingest_timestamp) AS first_seen",
        "max(ingest_timestamp) AS last_seen",
    )
    total_documents = poll_schemas.selectExpr("sum(document_count)").scalar()
    return field_stats.withColumn(
        "fill_rate", field_stats["documents"] / total_documents
    )

"""Queries for the vault documents polled from the web API."""

from pyspark.sql import DataFrame, SparkSession

from yieldloom.jobs.polls import ingest_polls, read_stored_documents
from yieldloom.operators import documents, wide_table
from yieldloom.plans.inputs import reader
from yieldloom.quality import reconciliation
from yieldloom.sources.schemas import API_POLLS, FLUID_VAULT_RAW, HOURLY_BLOCKS
from yieldloom.sources.scratch import stage
from yieldloom.sources.store import Store


def flatten_json_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten every accepted document into named, typed field values."""
    return documents.flatten_json_snapshot(
        _load_parsed_polls(spark, data_dir, output_dir)
    )


def api_schema_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report when each field was first and last seen with each type."""
    return documents.summarise_schema_drift(
        _load_parsed_polls(spark, data_dir, output_dir)
    )


def api_poll_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the accepted polls, quarantine the rest, and return the known vault fields."""
    return wide_table.vault_fields_from_wide_table(
        _ingest_and_read_documents(Store.working_copy(spark, data_dir, output_dir))
    )


def api_wide_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the accepted polls and return all columns of their merged schema."""
    return wide_table.flatten_stored_columns(
        _ingest_and_read_documents(Store.working_copy(spark, data_dir, output_dir))
    )


def api_chain_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the vault debt reported by each poll with the vault's latest on-chain snapshot."""
    read = reader(spark, data_dir, output_dir)
    api_documents = documents.explode_documents(
        _load_parsed_polls(spark, data_dir, output_dir)
    )
    return reconciliation.reconcile_api_with_chain(
        stage(wide_table.vault_fields_from_documents(api_documents)),
        read(FLUID_VAULT_RAW),
        read(HOURLY_BLOCKS),
    )


def _load_parsed_polls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    read = reader(spark, data_dir, output_dir)
    return documents.parse_polls(read(API_POLLS))


def _ingest_and_read_documents(store: Store) -> DataFrame:
    ingest_polls(store, store.read(API_POLLS))
    return read_stored_documents(store)

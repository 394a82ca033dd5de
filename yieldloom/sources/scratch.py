"""Intermediate tables in the cluster's shared checkpoint directory."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from yieldloom.sources.folder import Folder


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="yieldloom-"))
    return sc.getCheckpointDir()


def _unique_name(label: str) -> str:
    return f"yieldloom-{label}-{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_root(spark)}/{_unique_name(label)}"


def _write_and_read(
    rows: DataFrame, path: str, reader: SparkSession | None = None
) -> DataFrame:
    rows.write.parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and read them back.

    The result survives executor loss, has no lineage, and has size statistics that Spark uses to
    decide whether to broadcast it. Its files are deleted when the application exits.
    """
    root = Folder(rows.sparkSession, _get_checkpoint_root(rows.sparkSession))
    name = _unique_name("stage")
    staged_df = _write_and_read(rows, root / name)
    root.discard_at_exit(name)
    return staged_df


@contextmanager
def staged(rows: DataFrame, reader: SparkSession | None = None) -> Iterator[DataFrame]:
    """Like :func:`stage`, but delete the files when the ``with`` block exits.

    Pass ``reader`` to read a micro-batch back in another session, since adaptive query execution
    is disabled in the streaming session.
    """
    root = Folder(rows.sparkSession, _get_checkpoint_root(rows.sparkSession))
    name = _unique_name("stage")
    try:
        yield _write_and_read(rows, root / name, reader)
    finally:
        root.discard(name)

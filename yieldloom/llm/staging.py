"""Materialise narrow tables that iterative algorithms read repeatedly."""

from pyspark.sql import DataFrame

from yieldloom.sources.scratch import stage


def stage_narrow(rows: DataFrame) -> DataFrame:
    """Repartition and :func:`stage` ``rows`` as one evenly sized file per core.

    Shuffle partitions are sized for text, so a table of ids would otherwise be written as many
    small files.
    """
    return stage(rows.repartition(rows.sparkSession.sparkContext.defaultParallelism))

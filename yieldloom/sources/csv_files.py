"""Round-trip-safe CSV: RFC 4180 quoting, whitespace preserved, empty strings distinct from null."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write one file per partition to a new directory.

    Nulls are written as empty fields and empty strings as ``""``.
    """
    rows.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read files written by :func:`write_csv`."""
    # With the default nullValue, Spark also reads "" as null. Using a sentinel that never occurs
    # in the files means only unquoted empty fields are parsed as null.
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, nullValue=uuid.uuid4().hex, mode="FAILFAST")

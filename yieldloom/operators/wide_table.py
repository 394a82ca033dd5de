"""Convert flattened documents to a wide table with one column per field.

In the storage format, each field's column is a struct with one member per observed value kind.
Parquet schema merging adds struct members as well as columns, so a field can be added, removed or
change type between polls without a table rewrite, and every value keeps its native type.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from yieldloom.frames import aggregate
from yieldloom.operators.documents import explode_documents

POLL_METADATA_COLUMNS = {
    "poll_id": "bigint",
    "position": "int",
    "ingest_timestamp": "bigint",
}

# Spark's JSON reader limits key and value length, so long field names are hashed before parsing.
_DIGEST_CHARS = 64
_STRICT_JSON_OPTIONS = {"maxStringLen": str(2**31 - 1), "mode": "FAILFAST"}

# Storage type for each value kind. Integers wider than 64 bits are stored as strings.
_KIND_TYPES = {
    "string": StringType(),
    "integer": LongType(),
    "digits": StringType(),
    "float": DoubleType(),
    "boolean": BooleanType(),
    "array": StringType(),
}

# Vault document fields used by downstream analyses, as (output column, source field, kind).
_VAULT_FIELDS = (
    ("vault_id", "id", "integer"),
    ("address", "address", "string"),
    ("debt_symbol", "borrowToken_token0_symbol", "string"),
    ("total_borrow", "totalBorrow", "string"),
    ("borrow_rate", "borrowRate_vault_rate", "integer"),
    ("limits_minimum", "limits_minimum", "integer"),
)


def _sql_type(kind: str) -> str:
    return _KIND_TYPES[kind].simpleString()


def _escape_field_name(field: str) -> str:
    digest = hashlib.sha256(field.encode()).hexdigest()[:8]
    return f"{re.sub(r'[^A-Za-z0-9_]', '_', field)}_{digest}"


def column_names(
    fields: Iterable[str], stored_columns: Sequence[str] = ()
) -> dict[str, str]:
    """Map each field to a column name, given the table's existing columns.

    A field keeps its name unless it needs quoting or collides with another column (ignoring case,
    as Spark does). In that case it is sanitised and gets a deterministic hash suffix.
    """
    reserved_names = {name.lower(): name for name in stored_columns} | dict.fromkeys(
        POLL_METADATA_COLUMNS
    )
    column_by_field = {}
    for field in sorted(fields):
        is_valid = re.fullmatch(r"[A-Za-z0-9_]+", field)
        is_available = (
            is_valid and reserved_names.setdefault(field.lower(), field) == field
        )
        column_by_field[field] = field if is_available else _escape_field_name(field)
    return column_by_field


def collect_kinds_by_name(fields: DataFrame) -> dict[str, list[str]]:
    """Collect the distinct ``kind`` values per ``name``. Only the schema reaches the driver."""
    kinds = aggregate(
        fields, ["name"], "sort_array(collect_set(nullif(kind, 'null'))) AS kinds"
    )
    return {
        name: observed_kinds or ["string"]
        for name, observed_kinds in sorted(kinds.collect())
    }


def column_types(kinds: Mapping[str, Sequence[str]]) -> dict[str, str]:
    """Return the SQL type of each column in the storage format, given its value kinds."""
    return POLL_METADATA_COLUMNS | {
        column: f"struct<{', '.join(f'`{kind}`: {_sql_type(kind)}' for kind in column_kinds)}>"
        for column, column_kinds in kinds.items()
    }


def to_wide_table(
    parsed_polls: DataFrame, stored_columns: Sequence[str] = ()
) -> DataFrame:
    """Convert parsed poll documents to the storage format, collecting only the schema."""
    kinds = collect_kinds_by_name(parsed_polls.selectExpr("inline(shape)"))
    column_by_field = column_names(kinds, stored_columns)
    json_schema = StructType()
    storage_schema = StructType()
    for field, column in column_by_field.items():
        key = (
            field
            if len(field) < _DIGEST_CHARS
            else hashlib.sha256(field.encode()).hexdigest()
        )
        json_schema.add(
            key, StructType([StructField(kind, StringType()) for kind in kinds[field]])
        )
        storage_schema.add(
            column, StructType([StructField(k, _KIND_TYPES[k]) for k in kinds[field]])
        )
    # A JSON round trip maps all fields to columns in one pass. Map lookups would scan every
    # document once per column and generate code too large for the JVM to compile.
    rekeyed_fields = f"transform_keys(fields, (k, v) -> IF(length(k) < {_DIGEST_CHARS}, k, sha2(k, 256)))"
    json_expr = f"to_json(transform_values({rekeyed_fields}, (name, field) -> map(field.kind, field.value)))"
    return (
        explode_documents(parsed_polls)
        .withColumn(
            "fields",
            F.from_json(F.expr(json_expr), json_schema, _STRICT_JSON_OPTIONS).cast(
                storage_schema
            ),
        )
        .selectExpr(*POLL_METADATA_COLUMNS, "fields.*")
    )


def get_stored_kinds(wide_df: DataFrame) -> dict[str, list[str]]:
    """Return the value kinds of each field column of a DataFrame in the storage format."""
    return {
        column.name: column.dataType.fieldNames()
        for column in wide_df.schema
        if isinstance(column.dataType, StructType)
    }


def flatten_stored_columns(wide_df: DataFrame) -> DataFrame:
    """Coalesce structs to scalars, casting mixed numbers to double and other mixes to string."""

    def build_coalesce_expr(column: str, kinds: list[str]) -> str:
        types = set(map(_sql_type, kinds))
        widened_type = "double" if types == {"bigint", "double"} else "string"
        common_type = types.pop() if len(types) == 1 else widened_type
        casts = ", ".join(
            f"CAST(`{column}`.`{kind}` AS {common_type})" for kind in kinds
        )
        return f"coalesce({casts}) AS `{column}`"

    fields = sorted(get_stored_kinds(wide_df).items())
    return wide_df.selectExpr(
        *POLL_METADATA_COLUMNS, *(build_coalesce_expr(*field) for field in fields)
    )


def vault_fields_from_wide_table(wide_df: DataFrame) -> DataFrame:
    """Select the known vault fields, returning null for missing fields or mismatched types."""
    kinds = get_stored_kinds(wide_df)

    def build_field_expr(field: str, kind: str) -> str:
        column = column_names([field], wide_df.columns)[field]
        if kind in kinds.get(column, ()):
            return f"`{column}`.`{kind}`"
        return f"CAST(NULL AS {_sql_type(kind)})"

    return _select_vault_fields(wide_df, build_field_expr)


def vault_fields_from_documents(documents: DataFrame) -> DataFrame:
    """Select the :func:`vault_fields_from_wide_table` columns from ``explode_documents`` output."""

    def build_field_expr(field: str, kind: str) -> str:
        entry = f"fields['{field}']"
        return f"CAST(IF({entry}.kind = '{kind}', {entry}.value, NULL) AS {_sql_type(kind)})"

    return _select_vault_fields(documents, build_field_expr)


def _select_vault_fields(
    rows: DataFrame, build_field_expr: Callable[[str, str], str]
) -> DataFrame:
    exprs = (
        f"{build_field_expr(field, kind)} AS {name}"
        for name, field, kind in _VAULT_FIELDS
    )
    return rows.selectExpr(*POLL_METADATA_COLUMNS, *exprs)

"""Compare stored snapshots with refetched data or with their earlier versions."""

from pyspark.sql import DataFrame

from yieldloom.frames import aggregate
from yieldloom.sources.schemas import SnapshotTable


def row_digest(table: SnapshotTable) -> str:
    """Return SQL for a 64-bit row hash. Spark's hashes skip nulls, so null flags are hashed too."""
    return f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in table.columns)})"


def compute_block_digests(table: SnapshotTable, rows: DataFrame) -> DataFrame:
    """Compute a ``digest`` per ``block_number``.

    Duplicates affect the digest; row order and file layout do not.
    """
    digest_expr = f"sum(CAST({row_digest(table)} AS DECIMAL(28, 0))) AS digest"
    return aggregate(rows, [f"{table.block} AS block_number"], digest_expr).selectExpr(
        f"'{table.name}' AS source", "*"
    )


def compare_snapshots(
    table: SnapshotTable, stored_df: DataFrame, fresh_df: DataFrame
) -> DataFrame:
    """Compare each distinct stored row with the refetched row for the same market and block.

    Only keys with exactly one distinct refetched row are returned. The result holds the table's
    key, the ``stored`` and ``fresh`` rows as structs, the number of stored ``copies``, the names of
    the ``changed`` columns (using null-safe equality), and how many of those went from null to
    non-null (``nulls_filled``).
    """
    key_columns = list(table.key)
    row_struct = f"struct({', '.join(table.columns)})"
    distinct_stored = aggregate(stored_df, table.columns, "count(*) AS copies")
    # Repartition by key so that deduplication, the per-key count and the join share one shuffle.
    distinct_fresh = (
        fresh_df.repartition(*key_columns)
        .distinct()
        .selectExpr(
            *key_columns,
            f"{row_struct} AS fresh",
            f"count(*) OVER (PARTITION BY {', '.join(key_columns)}) AS rivals",
        )
    )
    diff_exprs = (
        f"IF(stored.{name} <=> fresh.{name}, NULL, '{name}')" for name in table.columns
    )
    filled_flags = (
        f"int(stored.{name} IS NULL AND fresh.{name} IS NOT NULL)"
        for name in table.columns
    )
    return (
        distinct_stored.selectExpr(*key_columns, f"{row_struct} AS stored", "copies")
        .join(distinct_fresh.filter("rivals = 1").drop("rivals"), key_columns)
        .selectExpr(
            "*",
            f"array_compact(array({', '.join(diff_exprs)})) AS changed",
            f"{' + '.join(filled_flags)} AS nulls_filled",
        )
    )


def find_changed_fields(
    table: SnapshotTable, snapshot_versions: DataFrame
) -> DataFrame:
    """Return one row per field that differs between a snapshot and its next ``generation``.

    A null ``generation`` sorts last.
    """
    map_entries = ", ".join(f"'{name}', string({name})" for name in table.columns)
    version_window = "OVER (PARTITION BY market, block ORDER BY generation NULLS LAST)"
    key_columns = ("table_name", "market", "block", "generation")
    return (
        snapshot_versions.selectExpr(
            f"'{table.name}' AS table_name",
            f"string({table.market}) AS market",
            f"{table.block} AS block",
            "generation",
            f"map({map_entries}) AS fields",
        )
        .selectExpr("*", f"lead(fields) {version_window} AS later")
        .filter("later IS NOT NULL")
        .selectExpr("*", "explode(fields) AS (field, old_value)")
        .selectExpr(*key_columns, "field", "old_value", "later[field] AS new_value")
        .filter("old_value IS DISTINCT FROM new_value")
    )

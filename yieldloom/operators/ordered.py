"""Running totals over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from yieldloom.frames import aggregate, get_shuffle_partitions, tasks_for
from yieldloom.sources.scratch import stage

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def add_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    amount_cols: Sequence[str],
) -> DataFrame:
    """Add ``<amount>_before`` (the sum over the group's preceding rows) and ``<amount>_total``.

    Rows are range-partitioned evenly, so a skewed group spreads over many tasks. Each range is
    summed independently, and only one subtotal per group and range is combined. ``group_cols`` must
    not be null. ``order_cols`` sort ascending; tied rows stay in one range, in arbitrary order.
    """
    # Every plan resamples the range bounds, so materialise the partitioning before using it twice.
    partitioned = stage(
        rows.repartitionByRange(*group_cols, *order_cols).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    )
    range_keys = [*group_cols, "_range"]
    group_window = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    preceding_ranges_window = f"{group_window} ORDER BY _range {PRECEDING_ROWS_FRAME}"
    preceding_rows_window = f"PARTITION BY {', '.join(range_keys)} ORDER BY {', '.join(order_cols)} {PRECEDING_ROWS_FRAME}"

    offsets = aggregate(
        partitioned, range_keys, *(f"sum({name}) AS {name}" for name in amount_cols)
    ).selectExpr(
        *range_keys,
        *(
            f"coalesce(sum({name}) OVER ({preceding_ranges_window}), 0) AS {name}_offset"
            for name in amount_cols
        ),
        *(f"sum({name}) OVER ({group_window}) AS {name}_total" for name in amount_cols),
    )
    # By default, Spark sizes tasks by compressed bytes, up to the session's shuffle partition count.
    if (num_tasks := tasks_for(partitioned)) > 1:
        partitioned = partitioned.repartition(
            max(num_tasks, get_shuffle_partitions(rows.sparkSession)), *range_keys
        )
    # The window requires the same partitioning, so the join adds no extra shuffle.
    return partitioned.join(offsets.hint("shuffle_hash"), range_keys).selectExpr(
        *rows.columns,
        *(
            f"{name}_offset + coalesce(sum({name}) OVER ({preceding_rows_window}), 0) AS {name}_before"
            for name in amount_cols
        ),
        *(f"{name}_total" for name in amount_cols),
    )

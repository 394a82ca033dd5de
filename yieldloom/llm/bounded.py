"""Bounded sampling and top-k selection that avoid fetching the full limit from every task."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BINS_PER_DOUBLING = 8


def sample_by_hash(rows: DataFrame, limit: int) -> DataFrame:
    """Sample close to ``limit`` rows by hash, never more.

    ``rows`` must be distinct. All rows are returned if there are at most ``limit``.
    """
    hash_bucket = F.pmod(F.xxhash64(*rows.columns), F.lit(max(rows.count(), 1)))
    return (
        rows.filter(hash_bucket < limit)
        .orderBy(hash_bucket, *rows.columns)
        .limit(limit)
    )


def approx_top_k(rows: DataFrame, count_col: str, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the largest ``count_col``, using a log-scale histogram."""
    bin_expr = F.floor(F.log2(count_col) * _BINS_PER_DOUBLING)
    histogram = sorted(rows.groupBy(bin_expr).count().collect(), reverse=True)
    cumulative = accumulate(size for _, size in histogram)
    top_bins = [
        bin_id
        for (bin_id, _), total in zip(histogram, cumulative, strict=True)
        if total <= limit
    ]
    return rows.filter(bin_expr.isin(top_bins))

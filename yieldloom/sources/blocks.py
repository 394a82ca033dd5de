"""Block ranges used to partition, split and prune snapshot tables."""

from pyspark.sql import DataFrame

from yieldloom.frames import aggregate
from yieldloom.sources.scratch import stage

BUCKET_COLUMN = "block_bucket"
BLOCKS_PER_BUCKET = 10_000_000

# A market has one row per block, so this also bounds the size of a (market, range) window partition.
BLOCKS_PER_RANGE = 500_000

MAX_LISTED_BLOCKS = 2048


def block_bucket(block: str, width: int = BLOCKS_PER_BUCKET) -> str:
    """Return SQL for the index of the fixed-width bucket that contains ``block``."""
    return f"(({block} - pmod({block}, {width})) DIV {width})"


class BlockScope:
    """The blocks of a materialised DataFrame, used to filter other tables. Falsy when empty.

    The DataFrame is eagerly reduced to its distinct blocks, regardless of the row count per block.
    Their ``buckets`` and min/max range enable partition pruning and row group skipping. Up to
    ``MAX_LISTED_BLOCKS`` blocks are applied as an ``IN`` filter; larger sets are staged on the
    cluster as a table of known size and applied with a join.
    """

    def __init__(self, rows: DataFrame):
        blocks_df = rows.selectExpr("block").dropna().distinct()
        block_numbers = sorted(
            block for (block,) in blocks_df.take(MAX_LISTED_BLOCKS + 1)
        )
        if len(block_numbers) > MAX_LISTED_BLOCKS:
            self._blocks = stage(blocks_df)
            bounds_df = aggregate(
                self._blocks, [block_bucket("block")], "min(block)", "max(block)"
            )
            block_numbers = [
                block for _, *bounds in bounds_df.collect() for block in bounds
            ]
        else:
            self._blocks = block_numbers
        self.buckets = frozenset(block // BLOCKS_PER_BUCKET for block in block_numbers)
        self._lowest = min(block_numbers, default=0)
        self._highest = max(block_numbers, default=-1)

    def __bool__(self) -> bool:
        return bool(self.buckets)

    def restrict(self, rows: DataFrame, column: str = "block") -> DataFrame:
        """Return the rows whose ``column`` matches a block in this scope."""
        in_range_df = rows.filter(
            f"{column} BETWEEN {self._lowest} AND {self._highest}"
        )
        if isinstance(self._blocks, list):
            return in_range_df.filter(self._is_listed(column))
        return in_range_df.join(self._blocks.toDF(column), column, "left_semi").select(
            rows.columns
        )

    def exclude(self, rows: DataFrame, column: str = "block") -> DataFrame:
        """Return the rows that :meth:`restrict` filters out."""
        if isinstance(self._blocks, list):
            return rows.filter(f"({self._is_listed(column)}) IS NOT TRUE")
        return rows.join(self._blocks.toDF(column), column, "left_anti").select(
            rows.columns
        )

    def _is_listed(self, column: str) -> str:
        block_literals = ", ".join(f"{block}L" for block in self._blocks)
        return f"{column} IN ({block_literals})" if block_literals else "false"

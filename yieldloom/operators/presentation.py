"""Format the rate table for display: fill in defaults and sort newest first."""

from pyspark.sql import DataFrame

from yieldloom.frames import aggregate, get_shuffle_partitions
from yieldloom.functions.clock import EPOCH, epoch_seconds
from yieldloom.operators.ordered import add_running_totals
from yieldloom.operators.rates import RATE_COLUMNS

# The values a column store without nulls returns for an unmatched hour or market name.
_DEFAULTS = {"hour": EPOCH, "market_name": "''"}


def fill_defaults(rates: DataFrame) -> DataFrame:
    """Replace a null hour with 1970-01-01 and a null market name with an empty string."""
    return rates.selectExpr(
        *(
            (
                f"coalesce({name}, {_DEFAULTS[name]}) AS {name}"
                if name in _DEFAULTS
                else name
            )
            for name in rates.columns
        )
    )


def sort_newest_first(rates: DataFrame, tie_breaker: str = "block_number") -> DataFrame:
    """Fill in defaults, sort by hour descending and then market name, and add ``sort_rank``.

    Ranks come from running totals of the tie groups' sizes. The final sort orders tied rows by the
    ``tie_breaker`` column, so that a large tie group is split across several tasks. Rows with no
    timeline match tie on name alone, so their join to the ranks is salted to avoid skew.
    """
    rank_keys = ["age", "market_name", "salt"]
    salt = f"IF(age = 0, pmod(hash(block_number), {get_shuffle_partitions(rates.sparkSession)}), 0)"
    salted_rates = fill_defaults(rates).selectExpr(
        "*", f"-{epoch_seconds('hour')} AS age", f"{salt} AS salt"
    )
    ranks = add_running_totals(
        aggregate(salted_rates, rank_keys, "count(*) AS tied"), [], rank_keys, ["tied"]
    ).selectExpr(
        *rank_keys,
        "min(tied_before) OVER (PARTITION BY age, market_name) + 1 AS sort_rank",
    )
    return (
        salted_rates.join(ranks, rank_keys, "left")
        .selectExpr("sort_rank", *RATE_COLUMNS, f"{tie_breaker} AS tie_breaker")
        .orderBy("sort_rank", "tie_breaker")
        .drop("tie_breaker")
    )

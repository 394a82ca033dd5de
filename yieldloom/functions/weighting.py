"""Volume-weighted rate indexes, built from additive numerators and denominators for rollups."""

from typing import NamedTuple


class Index(NamedTuple):
    """The mean of ``rate`` weighted by ``weight``, over rows with a rate and a positive weight."""

    name: str
    rate: str
    weight: str

    @property
    def terms(self) -> dict[str, str]:
        """Per-row numerator and denominator expressions, keyed by column name."""
        is_eligible = f"{self.weight} > 0 AND {self.rate} IS NOT NULL"
        return {
            f"{self.name}_interest": f"IF({is_eligible}, {self.weight} * {self.rate}, NULL)",
            f"{self.name}_weight": f"IF({is_eligible}, {self.weight}, NULL)",
        }

    @property
    def from_terms(self) -> str:
        """Aggregate expression computing the index from its term columns or their partial sums."""
        return f"try_divide(sum({self.name}_interest), sum({self.name}_weight)) AS {self.name}"

    @property
    def from_rows(self) -> str:
        """Aggregate expression computing the index directly from history rows."""
        interest, weight = self.terms.values()
        return f"try_divide(sum({interest}), sum({weight})) AS {self.name}"


SUPPLY_INDEX = Index("supply_index", "supply_rate_f", "total_supply_f")
BORROW_INDEX = Index("borrow_index", "borrow_rate_f", "total_borrow_f")
NET_SUPPLY_INDEX = Index("net_supply_index", "net_supply_rate_f", "total_supply_f")
NET_BORROW_INDEX = Index("net_borrow_index", "net_borrow_rate_f", "total_borrow_f")

INDEXES = (SUPPLY_INDEX, BORROW_INDEX, NET_SUPPLY_INDEX, NET_BORROW_INDEX)
INDEX_NAMES = tuple(index.name for index in INDEXES)


def wide_sum(amount: str) -> str:
    """Sum 38-digit integers and return the result as a double.

    The sum is exact up to 38 digits, so the result is independent of row order, which frozen market
    detection relies on. On overflow, it falls back to summing doubles.
    """
    return f"coalesce(double(try_sum({amount})), sum(double({amount})))"


def wide_mean(value: str, weight: str) -> str:
    """Return the weighted mean of ``value``, with exact sums where possible (see :func:`wide_sum`)."""
    product = f"try_multiply({weight}, {value})"
    approx_product = f"double({weight}) * double({value})"
    exact_sum = (
        f"IF(count({product}) = count({approx_product}), try_sum({product}), NULL)"
    )
    return f"try_divide(coalesce(double({exact_sum}), sum({approx_product})), {wide_sum(weight)})"

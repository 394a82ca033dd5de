"""Lookups on the manually maintained market and stablecoin registries."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from yieldloom.functions.literals import quote_all
from yieldloom.protocols import Protocol


def get_registered_markets(
    markets: DataFrame, protocols: Sequence[Protocol]
) -> DataFrame:
    """Return the distinct markets of the given protocols."""
    protocol_names = quote_all(protocol.name for protocol in protocols)
    return markets.filter(f"protocol IN ({protocol_names})").distinct()


def collect_coin_addresses(
    assets: DataFrame, symbols: Collection[str]
) -> dict[str, str]:
    """Collect a small symbol-to-address mapping, omitting symbols that are not in ``assets``.

    Collecting to the driver lets token filters be pushed down to the Parquet scan, unlike a join.
    """
    rows = assets.filter(f"symbol IN ({quote_all(symbols)})").take(len(symbols) + 1)
    addresses = {row.symbol: row.addr for row in rows}
    if len(addresses) < len(rows):
        raise ValueError(f"assets lists one of {', '.join(symbols)} more than once")
    return addresses

"""Registry mapping query names to their functions."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from yieldloom.plans import capture, indexes, markets, models, polls, quality, rates

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (capture, polls, rates, indexes, markets, quality, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from orderlens.plans import (
    bad_reviews,
    categories,
    delivery,
    models,
    quality,
    refresh,
    retention,
    sellers,
    storage,
    streams,
)

_QUERY_MODULES = (
    storage,
    models,
    quality,
    delivery,
    bad_reviews,
    retention,
    categories,
    sellers,
    refresh,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in _QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}

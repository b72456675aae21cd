"""Registry of the predefined queries, used by the CLI to look them up by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from outagelens.queries import (
    charts,
    details,
    estimates,
    figures,
    preparation,
    quality,
    refresh,
    reliability,
    runs,
)

_QUERY_MODULES = (
    preparation,
    figures,
    charts,
    details,
    runs,
    quality,
    reliability,
    refresh,
    estimates,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query packages, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

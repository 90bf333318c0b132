"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spokeflow.plans import (
    dashboard,
    drop_folder,
    flow,
    keyed_table,
    models,
    months,
    network,
    notifications,
    object_store,
    streams,
)

_QUERY_MODULES = (
    drop_folder,
    months,
    flow,
    object_store,
    notifications,
    keyed_table,
    dashboard,
    streams,
    network,
    models,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

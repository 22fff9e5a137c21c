"""Registry of predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ticklab.plans import (
    candles,
    correlations,
    indicators,
    matrices,
    matrix_folders,
    models,
    risk,
    stores,
    streams,
    tape,
    trading,
)

Query = Callable[[SparkSession, str], DataFrame]


def ready_made_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    trade_modules = (
        tape,
        candles,
        indicators,
        correlations,
        risk,
        models,
        trading,
        stores,
        streams,
    )
    return {
        name: function
        for module in (*trade_modules, matrix_folders, matrices)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

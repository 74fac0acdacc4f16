"""Discovery of the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.queries import (
    estimates,
    evaluation,
    features,
    loading,
    modelling,
    preparation,
    review,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the query modules' public functions with the signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in (
            loading,
            features,
            preparation,
            modelling,
            evaluation,
            review,
            estimates,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }

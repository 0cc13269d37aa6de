"""Registry of predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelcast.queries import (
    accuracy,
    baselines,
    blends,
    learned_models,
    model_inputs,
    preparation,
    profiles,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            preparation,
            profiles,
            model_inputs,
            baselines,
            learned_models,
            blends,
            accuracy,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

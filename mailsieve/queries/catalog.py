"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from mailsieve.queries import (
    classifiers,
    encrypted,
    evaluation,
    features,
    jobs,
    loading,
    profile,
    recurrent,
    splits,
    streams,
    text,
)

MODULES = (
    loading,
    text,
    splits,
    profile,
    features,
    classifiers,
    recurrent,
    encrypted,
    evaluation,
    streams,
    jobs,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public functions that take ``(spark, data_dir)``, by name, in ``MODULES`` order."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_query(function)
    }


def _is_query(function: Callable) -> bool:
    has_query_signature = list(inspect.signature(function).parameters)[:2] == [
        "spark",
        "data_dir",
    ]
    return has_query_signature and not function.__name__.startswith("_")

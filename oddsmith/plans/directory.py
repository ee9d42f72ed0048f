"""Registry of all ready-to-run queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from oddsmith.plans import (
    evaluation,
    features,
    ingestion,
    modelling,
    quality,
    runs,
    store,
    streams,
    text,
)

QUERY_MODULES = (
    runs,
    ingestion,
    quality,
    store,
    text,
    features,
    evaluation,
    modelling,
    streams,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules by name, in definition order."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

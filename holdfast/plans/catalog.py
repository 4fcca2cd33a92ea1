"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from holdfast.plans import (
    customers,
    deliveries,
    extracts,
    history,
    models,
    quality,
    reports,
    steps,
)

Query = Callable[..., DataFrame]

_MODULES = (extracts, customers, deliveries, quality, reports, history, models, steps)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_query_description(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def writes_output(query: Query) -> bool:
    """Return whether the query writes output, as indicated by an ``output_dir`` parameter."""
    return "output_dir" in inspect.signature(query).parameters

"""Registry of queries by name, built from the public functions of the modules in QUERY_MODULES."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from courseloom.queries import (
    areas,
    exports,
    learning,
    listings,
    matching,
    monitoring,
    pages,
    quality,
    reports,
    runs,
    saving,
    streams,
    texts,
)

QUERY_MODULES = (
    runs,
    pages,
    listings,
    saving,
    exports,
    quality,
    texts,
    areas,
    reports,
    monitoring,
    matching,
    learning,
    streams,
)


def discover_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    functions = {
        name: value for name, value in vars(module).items() if inspect.isfunction(value)
    }
    return {
        name: query
        for name, query in functions.items()
        if query.__module__ == module.__name__ and name[0] != "_"
    }


QUERIES = {
    name: query
    for module in QUERY_MODULES
    for name, query in discover_queries(module).items()
}

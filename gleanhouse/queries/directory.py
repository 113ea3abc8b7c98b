"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gleanhouse.queries import (
    audits,
    forum,
    news,
    pages,
    queues,
    ridership,
    stores,
    streams,
    studies,
    weather,
)

_MODULES = (
    pages,
    news,
    forum,
    queues,
    audits,
    ridership,
    stores,
    weather,
    streams,
    studies,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

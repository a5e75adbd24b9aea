"""Registry of built-in queries by name: every public function defined in a query module."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chainlake.queries import (
    chain,
    graphs,
    jobs,
    models,
    payloads,
    reports,
    schemas,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (jobs, chain, payloads, schemas, reports, graphs, streams, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

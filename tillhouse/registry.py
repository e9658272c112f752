"""Query registry for the CLI. Every public function of a ``queries`` module is registered by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.analytics import queries as analytics
from tillhouse.functions.times import Period
from tillhouse.ingest import queries as ingest
from tillhouse.models import queries as models
from tillhouse.plans import queries as plans
from tillhouse.quality import queries as quality
from tillhouse.streaming import queries as streaming

Query = Callable[..., DataFrame]

# Each query takes a SparkSession and a directory of raw tables.
QUERIES: dict[str, Query] = {
    name: function
    for module in (ingest, plans, streaming, quality, analytics, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

# Queries that write no tables and accept either a raw directory or a lakehouse.
REPORTS = {
    name: query
    for name, query in QUERIES.items()
    if "source" in inspect.signature(query).parameters
}


def get_query(name: str, period: Period | None) -> Query:
    """Look up a query by name, overriding its default period if ``period`` is given."""
    if period is None:
        return QUERIES[name]
    if "period" not in inspect.signature(QUERIES[name]).parameters:
        raise ValueError(f"{name} always covers all dates and takes no period")
    return partial(QUERIES[name], period=period)

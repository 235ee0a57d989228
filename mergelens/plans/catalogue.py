"""Catalogue of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mergelens.plans import (
    changes,
    dashboard,
    estimates,
    ingestion,
    live,
    people,
    velocity,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the query modules by name, in definition order."""
    return {
        name: member
        for module in (
            ingestion,
            warehouse,
            dashboard,
            changes,
            velocity,
            people,
            live,
            estimates,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

"""Predefined jobs that run against a market data directory.

A plan is a function of ``(spark, data_dir)`` that connects the directory's datasets to operators, streams or
models and returns a DataFrame. Plans never modify the directory; all writes go to scratch space.
"""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import (
    activity,
    ingestion,
    live,
    maintenance,
    monitoring,
    prices,
    publishing,
    research,
    serving,
)

Plan = Callable[[SparkSession, str], DataFrame]

AREAS = (
    publishing,
    ingestion,
    serving,
    maintenance,
    monitoring,
    prices,
    activity,
    live,
    research,
)


def all_plans() -> dict[str, Plan]:
    """Return all plans keyed by name, in the module order of ``AREAS``."""
    return {
        name: plan
        for module in AREAS
        for name, plan in getmembers(module, isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }

"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hearthwatt.queries import (
    behaviour,
    classification,
    consumption,
    forecasting,
    generation,
    labels,
    loading,
    monitoring,
    publishing,
    segments,
    shapes,
    streams,
)

TOPICS = (
    consumption,
    labels,
    behaviour,
    monitoring,
    loading,
    segments,
    classification,
    forecasting,
    shapes,
    generation,
    publishing,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in TOPICS
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}

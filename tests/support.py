"""Helpers for running Spark queries and their reference SQL and comparing the results."""

from __future__ import annotations

import datetime as dt
import inspect
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache, cached_property
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hearthwatt.domain import METER_FEATURES
from hearthwatt.queries.behaviour import CUSTOMER_FEATURES_SQL
from hearthwatt.queries.catalog import QUERIES
from hearthwatt.queries.labels import LOAD_LABELS_SQL
from hearthwatt.sources.tables import INPUT_SCHEMAS
from tests.brute_force import standardize

FEATURES = list(METER_FEATURES)
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
RAW_READINGS_SCHEMA = "id bigint, horodate string, valeur double"
DAILY_SCHEMA = "id bigint, date date, daily_kwh double"


def find_queries_without_sql(*module_suffixes: str) -> list[str]:
    """Return the names of queries in the given modules that have no reference SQL and need a different check."""
    return [
        name
        for name in QUERIES
        if QUERIES[name].__module__.endswith(module_suffixes)
        and name not in SQL_STATEMENTS
    ]


def make_daily_rows(meter_id: int, start_date: str, daily_kwh) -> list[tuple]:
    """Build daily rows for one meter on consecutive dates, skipping dates whose value is None."""
    start = dt.date.fromisoformat(start_date)
    return [
        (meter_id, start + dt.timedelta(n), float(kwh))
        for n, kwh in enumerate(daily_kwh)
        if kwh is not None
    ]


def to_sorted_pandas(result: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert a result to pandas with a deterministic row order and timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        f.with_type(pa.timestamp("us")) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    sort_keys = sorted(
        (f for f in fields if not pa.types.is_nested(f.type)),
        key=lambda f: f.type == pa.float64(),
    )
    return (
        table.cast(pa.schema(fields))
        .sort_by([(key.name, "ascending") for key in sort_keys])
        .to_pandas()
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-8) -> None:
    frames = [
        result if isinstance(result, pd.DataFrame) else to_sorted_pandas(result)
        for result in (actual, expected)
    ]
    pd.testing.assert_frame_equal(
        *[frame.reset_index(drop=True) for frame in frames], rtol=1e-9, atol=tolerance
    )


class CachedQueryRunner:
    """Run Spark queries and SQL statements against a directory of input tables, caching each result."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.folder = str(folder)
        connection = duckdb.connect()
        for name in INPUT_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        self._run = cache(
            lambda name: to_sorted_pandas(QUERIES[name](spark, self.folder))
        )
        self._sql = cache(
            lambda statement: to_sorted_pandas(
                connection.sql(statement).to_arrow_table()
            )
        )

    def run(self, name: str) -> pd.DataFrame:
        return self._run(name).copy()

    def run_ahead(self, query_names: Iterable[str]) -> None:
        """Warm the cache concurrently, since small queries mostly wait. Errors resurface in the test that needs the query."""
        with ThreadPoolExecutor(4) as pool:
            for name in query_names:
                pool.submit(self._run, name)

    def sql(self, statement: str) -> pd.DataFrame:
        return self._sql(statement).copy()

    @cached_property
    def labels(self) -> pd.DataFrame:
        return self.sql(LOAD_LABELS_SQL).set_index("id")

    @cached_property
    def meters(self) -> pd.DataFrame:
        """Features and supplied labels from the reference SQL, indexed by meter ID."""
        return self.sql(CUSTOMER_FEATURES_SQL).set_index("id").join(self.labels)

    @cached_property
    def scaled(self) -> pd.DataFrame:
        return standardize(self.meters[FEATURES], self.meters[FEATURES])

    @cached_property
    def learned_labels(self) -> pd.Series:
        return self.run("segment_meters").set_index("id").cluster_label

"""Helpers for building SQL expressions from Python values and applying them to DataFrames."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from numbers import Integral, Real

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def literal(value: Real | str | dt.date | Iterable | None) -> str:
    """Format a finite number, string, date, None or nested sequence as a SQL literal. Doubles keep full precision."""
    if value is None:
        return "NULL"
    if isinstance(value, Integral):
        return f"({value})"
    if isinstance(value, Real):
        return f"({float(value)!r}D)"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    return array_of(map(literal, value))


def array_of(expressions: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(expressions)})"


def struct_of(**fields: str) -> str:
    """Build a struct from the named expressions."""
    return f"struct({', '.join(aliased_exprs(**fields))})"


def aliased_exprs(**expressions: str) -> list[str]:
    """Return aliased SQL expressions for `selectExpr`."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def aliased_columns(**expressions: str) -> list[Column]:
    """Return aliased Columns for `groupBy` and `agg`."""
    return [expr(expression) for expression in aliased_exprs(**expressions)]


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Replace existing columns and append new ones, like `withColumns` but with SQL strings."""
    if not expressions:
        return df
    columns = {name: f"`{name}`" for name in df.columns}
    columns.update(zip(expressions, aliased_exprs(**expressions), strict=True))
    return df.selectExpr(*columns.values())


def evaluate_once(value: str) -> str:
    """Wrap a top-level column expression so that Spark evaluates it only once per row.

    Predicate pushdown inlines a derived column's expression into the filter, duplicating the work.
    A generator blocks the pushdown, even if it emits only one row.
    """
    return f"explode(array({value}))"


def explode_with_index(array: str, index_col: str, item_col: str) -> str:
    """Explode a non-empty array into one row per element with its zero-based index, for use in `selectExpr`.

    Using `posexplode_outer` stops Spark from evaluating the array again just to check that it is non-empty.
    """
    return f"posexplode_outer({array}) AS ({index_col}, {item_col})"

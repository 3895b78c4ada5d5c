"""Reader for the reference label CSV, which has the columns `id`, `label` and `cluster` in any order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_replace, when
from pyspark.sql.types import StringType, StructField, StructType

from hearthwatt.operators.labels import supplied_labels
from hearthwatt.sources import files
from hearthwatt.sources.tables import CSV_OPTIONS

LABEL_COLUMNS = {"id": "bigint", "label": "int", "cluster": "int"}


def _parse_integer_column(col_name: str) -> Column:
    """Cast a column to its declared integer type, or null if invalid. Accepts spreadsheet-style values like 1.0."""
    return regexp_replace(col_name, r"\.0*$", "").try_cast(LABEL_COLUMNS[col_name])


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate a label CSV file or directory, returning it in the `supplied_labels` schema.

    Columns are read as strings and then cast to their declared types so that errors can report the invalid value.
    """
    files.require_exists(spark, path, "label file")
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    if missing_columns := [name for name in LABEL_COLUMNS if name not in header]:
        raise ValueError(
            f"The label file {path} has no column named {', '.join(missing_columns)}."
        )
    schema = StructType([StructField(name, StringType()) for name in header])
    raw_df = (
        spark.read.schema(schema).options(**CSV_OPTIONS, enforceSchema=False).csv(path)
    )

    error_exprs = [when(col("id").isNull(), "an empty id")] + [
        when(
            _parse_integer_column(name).isNull(),
            concat(lit(f"the {name} '"), name, lit("'")),
        )
        for name in LABEL_COLUMNS
    ]
    if (
        first_error := raw_df.select(coalesce(*error_exprs).alias("problem"))
        .dropna()
        .first()
    ):
        raise ValueError(
            f"The label file {path} holds {first_error.problem}, which is not an integer."
        )
    return supplied_labels(
        raw_df.select(
            *[_parse_integer_column(name).alias(name) for name in LABEL_COLUMNS]
        )
    )

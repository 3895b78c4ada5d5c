"""I/O for the input tables and for plain Parquet and CSV tables. Schemas are always explicit, never inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthwatt.session import scale_partitions_to_input, with_scan_defaults
from hearthwatt.sources import files

INPUT_SCHEMAS = {
    "meter_readings": "id bigint, horodate string, valeur double, received_at timestamp",
    "meter_labels": "id bigint, label int, cluster int",
    "reading_files": "file_name string, content string",
    "curve_requests": "curve_id bigint, customer_type int, start_date date, n_days int, random_state bigint",
    "extract_requests": "request_id bigint, id bigint",
}

# Standard CSV that preserves text exactly: a header row, quotes escaped by doubling and no whitespace trimming.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def get_input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which is either a Parquet file or a directory of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its schema from `INPUT_SCHEMAS`."""
    df = (
        with_scan_defaults(spark)
        .read.schema(INPUT_SCHEMAS[name])
        .parquet(get_input_path(data_dir, name))
    )
    if name == "meter_readings":
        paths = files.glob_paths(spark, get_input_path(data_dir, name))
        scale_partitions_to_input(
            spark, sum(files.get_total_bytes(spark, path) for path in paths)
        )
    return df


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path`, then read it back."""
    files.require_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, separator: str = ",", **options) -> None:
    """Write a directory of CSV files with headers, overwriting any existing output."""
    files.require_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").options(**CSV_OPTIONS, sep=separator, **options).csv(
        path
    )


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType | str, **options
) -> DataFrame:
    """Read CSV files, failing on a malformed value or a header that does not match the schema."""
    strict_options = {"enforceSchema": False, "mode": "FAILFAST"}
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, **strict_options, **options)
        .csv(paths)
    )

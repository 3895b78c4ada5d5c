"""Queries for loading reference labels and drawing class-balanced samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthwatt.operators import labels, sampling
from hearthwatt.queries import inputs
from hearthwatt.queries.consumption import DAILY_CONSUMPTION_SQL
from hearthwatt.session import make_unique_path
from hearthwatt.sources.label_file import read_labels
from hearthwatt.sources.tables import read_input, write_csv


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reference labels via CSV, returning one typed row per meter with its residence type name."""
    path = make_unique_path(spark, "labels")
    write_csv(read_input(spark, data_dir, "meter_labels"), path)
    return read_labels(spark, path)


LOAD_LABELS_SQL = """
SELECT DISTINCT id, label AS reference_label, cluster AS reference_cluster,
    CASE label WHEN 0 THEN 'RP' WHEN 1 THEN 'RS' END AS reference_label_name
FROM meter_labels
"""


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count meters and daily rows per residence type, including unlabelled meters and labels without readings."""
    return labels.label_balance(
        inputs.daily(spark, data_dir), inputs.labels(spark, data_dir)
    )


LABEL_BALANCE_SQL = f"""
SELECT coalesce(reference_label_name, 'other') AS type_name,
    count(DISTINCT listed.id) AS n_listed,
    count(DISTINCT days.id) AS n_customers,
    count(*) FILTER (days.id IS NULL) AS n_without_days,
    count(days.id) AS n_daily_rows
FROM ({DAILY_CONSUMPTION_SQL}) days FULL JOIN ({LOAD_LABELS_SQL}) listed ON days.id = listed.id
GROUP BY ALL
"""


def balanced_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of 60 primary and 60 secondary residences, capped at the minority class size."""
    cohort_df = sampling.balanced_cohort(inputs.labels(spark, data_dir))
    return cohort_df.select(
        "reference_label", "position", "id", "reference_cluster", "reference_label_name"
    )


def balanced_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled meters into a class-balanced test set and a training set with class weights."""
    meters_df = inputs.localized(spark, data_dir).select("id").distinct()
    holdout_df = sampling.balanced_holdout(
        labels.with_labels(meters_df, inputs.labels(spark, data_dir))
    )
    return holdout_df.select(
        "id", "reference_label", "n_test_per_class", "class_weight", "is_test"
    )

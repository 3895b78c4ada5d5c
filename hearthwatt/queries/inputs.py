"""Input loaders and factory functions shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthwatt.operators.activity import flag_active_days
from hearthwatt.operators.labels import supplied_labels
from hearthwatt.operators.readings import compute_daily_consumption, localize_readings
from hearthwatt.plans.study import Study
from hearthwatt.session import make_unique_path
from hearthwatt.sources.results import Results
from hearthwatt.sources.store import Store
from hearthwatt.sources.tables import read_input


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "meter_readings")


def localized(spark: SparkSession, data_dir: str) -> DataFrame:
    return localize_readings(readings(spark, data_dir))


def daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_daily_consumption(readings(spark, data_dir))


def load_flagged_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_active_days(daily(spark, data_dir))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return supplied_labels(read_input(spark, data_dir, "meter_labels"))


def create_study(spark: SparkSession, data_dir: str, keep_days: bool = True) -> Study:
    return Study(
        localized(spark, data_dir), labels(spark, data_dir), keep_days=keep_days
    )


def create_shape_study(spark: SparkSession, data_dir: str) -> Study:
    """Create a study for jobs that need both daily consumption and daily load profiles."""
    return Study(
        localized(spark, data_dir),
        labels(spark, data_dir),
        days_folder=make_unique_path(spark, "days"),
    )


def create_unlabelled_study(
    spark: SparkSession, data_dir: str, keep_days: bool = True
) -> Study:
    return Study(localized(spark, data_dir), keep_days=keep_days)


def create_results(spark: SparkSession) -> Results:
    return Results(spark, make_unique_path(spark, "results"))


def create_store(spark: SparkSession) -> Store:
    return Store(spark, make_unique_path(spark, "store"))

"""The output directory of a training run: 13 CSV tables, the saved models and a JSON summary.

The run's input days and labels are also stored as Parquet so that the run can be refreshed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from hearthwatt.domain import DEFAULT_SEED, METER_FEATURES
from hearthwatt.functions.sql import with_columns
from hearthwatt.operators.labels import LABEL_SCHEMA
from hearthwatt.operators.metrics import SCORES
from hearthwatt.operators.slots import DAY_SCHEMA, SLOT_SCHEMA
from hearthwatt.sources import files
from hearthwatt.sources.tables import read_csv, write_csv


def _double_columns_ddl(names: Iterable[str], prefix: str = "") -> str:
    return ", ".join(f"{prefix}{name} double" for name in names)


_LABEL_COLUMNS_DDL = "reference_label int, reference_label_name string, cluster_label int, cluster_label_name string"

TABLE_SCHEMAS = {
    "daily_export": (
        "id bigint, date date, daily_kwh double, th_pdl double, is_active_day boolean, dow int, is_weekend boolean, "
        + _LABEL_COLUMNS_DDL
    ),
    "segment_meters": (
        f"id bigint, n_days bigint, n_active_days bigint, {_double_columns_ddl(METER_FEATURES)}, reference_label int, "
        "reference_cluster int, reference_label_name string, cluster int, cluster_label int, cluster_label_name string"
    ),
    "silhouette_sweep": "k int, n_meters bigint, cluster_sizes array<bigint>, cost double, silhouette_score double",
    "cluster_profiles": f"cluster_label_name string, n_meters bigint, {_double_columns_ddl(METER_FEATURES)}",
    "pca_projection": f"id bigint, {_LABEL_COLUMNS_DDL}, pc1 double, pc2 double",
    "compare_classifiers": (
        f"model string, n_test bigint, {_double_columns_ddl(SCORES, 'target_')}, {_double_columns_ddl(SCORES, 'reference_')}, "
        "tn bigint, fp bigint, fn bigint, tp bigint, position int, is_best boolean"
    ),
    "feature_importance": "model string, feature string, importance double, position int, is_top boolean",
    "forecast_backtest": (
        "id bigint, date date, daily_kwh double, reference_label int, cluster_label int, customer_type_name string, "
        "seasonal_naive double, linear_regression double, random_forest double"
    ),
    "forecast_leaderboard": (
        "model string, n_rows bigint, cutoff_date date, mae double, rmse double, position int, is_best boolean"
    ),
    "forecast_metrics_by_type": "model string, customer_type_name string, n_rows bigint, mae double, rmse double",
    "profile_templates": (
        "customer_type int, is_weekend boolean, slot int, share_sum double, share_sq_sum double, step_sum double, "
        "n_obs bigint, mean_share double, mean_step_kwh double, std_share double, type_name string"
    ),
    "energy_pool": (
        "id bigint, date date, daily_kwh double, customer_type int, is_weekend boolean, customer_type_name string"
    ),
    "generator_metrics": (
        "customer_type int, is_weekend boolean, customer_type_name string, n_samples int, daily_mean_real double, "
        "daily_std_real double, daily_mean_synth double, daily_std_synth double, profile_rmse double"
    ),
}

# In the confusion matrices, rows are reference labels and columns are predictions, with 'RP' first.
SUMMARY_SCHEMA = f"""
    is_complete boolean,
    data struct<n_customers bigint, n_daily_rows bigint, label_balance map<string, bigint>>,
    clustering struct<cluster_to_label map<string, int>, silhouette_k2 double,
                      metrics struct<{_double_columns_ddl(SCORES)}>, confusion_matrix array<array<bigint>>>,
    classification struct<best_model string, confusion_matrix array<array<bigint>>, balanced_test_size bigint>,
    forecasting struct<best_model string, cutoff_date date>,
    generation struct<mean_profile_rmse double>,
    inputs struct<readings array<string>, labels string>
"""


def _get_table_schema(name: str) -> tuple[StructType, dict[str, str]]:
    """Return a table's schema and the types of its array columns, which are serialized as JSON in CSV."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    array_fields = [field for field in schema if isinstance(field.dataType, ArrayType)]
    return schema, {field.name: field.dataType.simpleString() for field in array_fields}


class Results:
    """Reader and writer for a single results directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.summary_path = f"{folder}/summary.json"
        self.segments_folder = f"{folder}/models/segments"
        self.classifier_folder = f"{folder}/models/classifier"
        self.forecaster_folder = f"{folder}/models/forecaster"
        self.days_path = f"{folder}/inputs/days"
        self.labels_path = f"{folder}/inputs/labels"

    def table_path(self, name: str) -> str:
        return f"{self.folder}/tables/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a result table with the declared columns of `df`, then read it back."""
        schema, array_types = _get_table_schema(name)
        serialized_df = with_columns(
            df.selectExpr(*schema.names),
            **{col: f"to_json({col})" for col in array_types},
        )
        write_csv(serialized_df, self.table_path(name))
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read a result table with its declared schema."""
        files.require_exists(self.spark, self.table_path(name), f"result table {name}")
        schema, array_types = _get_table_schema(name)
        json_fields = {col: StructField(col, StringType()) for col in array_types}
        csv_schema = StructType(
            [json_fields.get(field.name, field) for field in schema]
        )
        df = read_csv(self.spark, self.table_path(name), csv_schema)
        return with_columns(
            df,
            **{
                col: f"from_json({col}, '{dtype}')"
                for col, dtype in array_types.items()
            },
        )

    def slot_days(self) -> DataFrame:
        """Read the daily records that the run was trained on, including their slots."""
        files.require_exists(self.spark, self.days_path, "table of the run's days")
        return self.spark.read.schema(f"{DAY_SCHEMA}, {SLOT_SCHEMA}").parquet(
            self.days_path
        )

    def supplied_labels(self) -> DataFrame:
        files.require_exists(
            self.spark, self.labels_path, "table of the run's supplied labels"
        )
        return self.spark.read.schema(LABEL_SCHEMA).parquet(self.labels_path)

    def begin(self) -> None:
        """Mark the run as incomplete so that a mix of old and new tables is never mistaken for a single run."""
        files.write_json(self.spark, self.summary_path, {"is_complete": False})

    def finish(self, summary: dict) -> None:
        """Write the summary, which marks the run as complete."""
        files.write_json(
            self.spark,
            self.summary_path,
            {"is_complete": True, "run_id": uuid.uuid4().hex, **summary},
        )

    def require_complete(self) -> None:
        """Raise an error unless the directory contains a completed run."""
        files.require_exists(
            self.spark, self.summary_path, "summary of the training run"
        )
        if not files.read_json(self.spark, self.summary_path).get("is_complete"):
            raise RuntimeError(
                f"The training run in {self.folder} did not finish; run it again."
            )

    def run_id(self) -> str:
        """Return the unique ID that distinguishes the completed run from earlier runs in this directory."""
        self.require_complete()
        return files.read_json(self.spark, self.summary_path)["run_id"]

    def seed(self) -> int:
        """Return the run's random seed, which can be used to reproduce its holdout split."""
        self.require_complete()
        return files.read_json(self.spark, self.summary_path).get("seed", DEFAULT_SEED)

    def summary(self) -> DataFrame:
        """Read the summary of a completed run as a single nested row."""
        self.require_complete()
        return self.spark.read.schema(SUMMARY_SCHEMA).json(
            self.summary_path, multiLine=True, mode="FAILFAST"
        )

    def read_all(self) -> dict[str, DataFrame]:
        """Read all result tables of a completed run."""
        self.require_complete()
        return {name: self.read(name) for name in TABLE_SCHEMAS}

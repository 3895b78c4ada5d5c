"""Lazily computed tables and models derived from one set of readings."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from hearthwatt.domain import DEFAULT_SEED
from hearthwatt.models import classifiers, forecasters
from hearthwatt.models.predictors import Predictor
from hearthwatt.models.scaling import Scaler, pca_projection
from hearthwatt.models.segmentation import SegmentModel
from hearthwatt.operators import (
    activity,
    features,
    history,
    metrics,
    profiles,
    sampling,
)
from hearthwatt.operators.labels import LABEL_SCHEMA, get_customer_types, with_labels
from hearthwatt.operators.readings import compute_day_totals
from hearthwatt.operators.slots import DAY_TOTAL_COLUMNS, slot_days
from hearthwatt.operators.synthesis import CurveGenerator
from hearthwatt.session import materialize, create_small_dataframe, get_task_count
from hearthwatt.sources.tables import overwrite_table

_LABEL_COLUMNS = (
    "reference_label",
    "reference_label_name",
    "cluster_label",
    "cluster_label_name",
)


class Study:
    """Tables and models derived from `localize_readings` rows and, optionally, `supplied_labels`.

    Each step is computed on first access and cached, so all tables in a study share the same
    segmentation, splits and fitted models. Pass `keep_days=False` to skip materializing the daily
    totals when only one step, such as feature extraction, needs them.
    Pass `days_folder` when daily load profiles are also needed: the daily rows are then written there
    with their half-hour slots, and the readings are scanned only once.
    """

    def __init__(
        self,
        localized: DataFrame,
        labels: DataFrame | None = None,
        seed: int = DEFAULT_SEED,
        keep_days: bool = True,
        days_folder: str | None = None,
    ):
        self.spark = localized.sparkSession
        self.localized = localized
        self.labels = (
            create_small_dataframe(self.spark, [], LABEL_SCHEMA)
            if labels is None
            else labels
        )
        self.seed = seed
        self._keep_days = keep_days
        self._days_folder = days_folder

    def prepare(self, step: str) -> None:
        """Eagerly compute a step and its dependencies so concurrent threads do not each recompute them."""
        getattr(self, step)

    @cached_property
    def slot_days(self) -> DataFrame:
        slot_days_df = slot_days(self.localized)
        return (
            overwrite_table(slot_days_df, self._days_folder)
            if self._days_folder
            else slot_days_df
        )

    @cached_property
    def totals(self) -> DataFrame:
        if self._days_folder:
            return self.slot_days.select(*DAY_TOTAL_COLUMNS)
        totals_df = compute_day_totals(self.localized)
        return materialize(totals_df) if self._keep_days else totals_df

    @cached_property
    def daily(self) -> DataFrame:
        return self.totals.select("id", "date", "daily_kwh")

    @cached_property
    def features(self) -> DataFrame:
        return materialize(features.customer_features(self.daily))

    @cached_property
    def labelled_features(self) -> DataFrame:
        return with_labels(self.features, self.labels)

    @cached_property
    def scaler(self) -> Scaler:
        return Scaler.fit(self.features)

    @cached_property
    def scaled(self) -> DataFrame:
        return self.scaler.transform(self.features)

    @cached_property
    def segment_model(self) -> SegmentModel:
        return SegmentModel.fit(self.features, seed=self.seed)

    @cached_property
    def segments(self) -> DataFrame:
        """Per-meter features with reference and cluster labels."""
        return materialize(self.segment_model.assign(self.labelled_features))

    @cached_property
    def segment_agreement(self) -> DataFrame:
        """A single row of metrics comparing cluster labels with reference labels."""
        metrics_df = metrics.compute_classification_metrics(
            self.segments, "reference_label", {"segments": "cluster_label"}
        )
        return metrics_df.selectExpr(
            "tn + fp AS n_rp",
            "fn + tp AS n_rs",
            *metrics.CONFUSION_CELLS,
            *metrics.SCORES,
        )

    @cached_property
    def projection(self) -> DataFrame:
        """Meters projected onto the first two principal components, with reference and cluster labels."""
        scaled_df = self.segment_model.scaler.transform(self.segments)
        return pca_projection(scaled_df).select("id", *_LABEL_COLUMNS, "pc1", "pc2")

    @cached_property
    def daily_export(self) -> DataFrame:
        """Daily consumption with the activity flag, calendar features, and reference and cluster labels."""
        daily_df = features.add_calendar_features(activity.flag_active_days(self.daily))
        return daily_df.join(self.segments.select("id", *_LABEL_COLUMNS), "id", "left")

    @cached_property
    def holdout(self) -> DataFrame:
        return sampling.balanced_holdout(self.segments, self.seed)

    @cached_property
    def trainer(self) -> classifiers.Trainer:
        """Classifier trainer for the training split, with the cluster label as the target."""
        return classifiers.Trainer(
            self.holdout.filter("NOT is_test"), "cluster_label", self.seed
        )

    @cached_property
    def forecast_rows(self) -> DataFrame:
        """The forecast dataset with `cutoff_date` and `is_test` columns."""
        daily_df = self.daily.repartition(get_task_count(self.daily), "id")
        return history.temporal_split(
            materialize(history.forecast_dataset(daily_df, self.segments))
        )

    @cached_property
    def forecast_training_rows(self) -> DataFrame:
        return self.forecast_rows.filter("NOT is_test")

    @cached_property
    def forecasters(self) -> dict[str, Predictor]:
        return forecasters.fit_forecasters(self.forecast_training_rows, self.seed)

    @cached_property
    def backtest(self) -> DataFrame:
        """The test rows with each forecaster's prediction and the reference label."""
        predictions_df = forecasters.forecast_predictions(
            self.forecasters, self.forecast_rows.filter("is_test")
        )
        base_columns = [
            "id",
            "date",
            "daily_kwh",
            "cutoff_date",
            "cluster_label",
            "customer_type_name",
        ]
        return with_labels(
            materialize(
                predictions_df.select(*base_columns, *forecasters.FORECASTERS.values())
            ),
            self.labels,
        )

    @cached_property
    def templates(self) -> DataFrame:
        return profiles.profile_templates(
            self.slot_days, get_customer_types(self.labels)
        )

    @cached_property
    def pool(self) -> DataFrame:
        return profiles.energy_pool(self.daily, self.labels)

    @cached_property
    def generator(self) -> CurveGenerator:
        return CurveGenerator(self.templates, self.pool)

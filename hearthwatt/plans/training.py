"""End-to-end training pipeline from raw files to published tables, saved models and a summary.

Scores are optimistic by design: segments are fitted on all meters and dates before either train/test
split, and the best models are selected on the test set. Use `plans.selection` to evaluate without that bias.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from hearthwatt.domain import DEFAULT_SEED, LABEL_NAMES
from hearthwatt.models import classifiers, forecasters
from hearthwatt.models.predictors import save_predictor
from hearthwatt.models.segmentation import silhouette_sweep
from hearthwatt.operators import metrics
from hearthwatt.operators.features import compute_feature_means
from hearthwatt.operators.readings import localize_readings
from hearthwatt.operators.sampling import balanced_cohort
from hearthwatt.operators.synthesis import CurveGenerator
from hearthwatt.plans.cohort import CohortExport
from hearthwatt.plans.study import Study
from hearthwatt.session import collect_aggregates, run_concurrently
from hearthwatt.sources import files
from hearthwatt.sources.exports import read_readings
from hearthwatt.sources.label_file import read_labels
from hearthwatt.sources.results import Results
from hearthwatt.sources.tables import overwrite_table


def _confusion_matrix(counts: Row) -> list[list[int]]:
    return [[counts.tn, counts.fp], [counts.fn, counts.tp]]


def compute_dataset_counts(segments: DataFrame) -> dict:
    """Count meters, meter-days and meters per reference label."""
    label_count_exprs = [
        f"count_if(reference_label = {label})" for label in LABEL_NAMES
    ]
    n_meters, n_days, *label_counts = collect_aggregates(
        segments, "count(*)", "sum(n_days)", *label_count_exprs
    )
    label_balance = dict(zip(LABEL_NAMES.values(), label_counts, strict=True))
    return {
        "n_customers": n_meters,
        "n_daily_rows": n_days or 0,
        "label_balance": label_balance,
    }


def publish_segments(study: Study, results: Results) -> DataFrame:
    """Save the segment model, then write and return the features with reference and cluster labels."""
    study.segment_model.save(study.spark, results.segments_folder)
    return results.write("segment_meters", study.segments)


def publish_meters_and_days(study: Study, results: Results) -> dict:
    """Publish the segments and the daily fact table, and return the stage summary."""
    publish_segments(study, results)
    results.write("daily_export", study.daily_export)
    return compute_dataset_counts(study.segments)


def publish_segment_reports(study: Study, results: Results) -> dict:
    """Publish the segment profile and evaluation tables, and return the stage summary."""
    results.write(
        "cluster_profiles", compute_feature_means(study.segments, "cluster_label_name")
    )
    results.write("pca_projection", study.projection)
    silhouette_df = silhouette_sweep(study.scaled, seed=study.seed)
    results.write("silhouette_sweep", silhouette_df)
    (agreement,) = study.segment_agreement.collect()
    return {
        "cluster_to_label": dict(enumerate(study.segment_model.cluster_labels)),
        "silhouette_k2": dict(
            silhouette_df.select("k", "silhouette_score").collect()
        ).get(2),
        "metrics": {name: agreement[name] for name in metrics.SCORES},
        "confusion_matrix": _confusion_matrix(agreement),
    }


def publish_classifiers(study: Study, results: Results) -> dict:
    """Fit and compare the classifiers, save the best model, and return the stage summary."""
    models = study.trainer.fit_all()
    comparison_df = classifiers.compare_classifiers(
        models, study.holdout.filter("is_test")
    )
    ranking_df = results.write("compare_classifiers", comparison_df)
    results.write(
        "feature_importance", classifiers.feature_importance(study.spark, models)
    )
    (best,) = ranking_df.filter("is_best").collect()
    save_predictor(
        study.spark, best.model, models[best.model], results.classifier_folder
    )
    return {
        "best_model": best.model,
        "confusion_matrix": _confusion_matrix(best),
        "balanced_test_size": best.n_test,
    }


def publish_forecasters(study: Study, results: Results) -> dict:
    """Backtest the forecasters, save the best (the baseline if the test set is empty), and return the stage summary."""
    backtest_df = study.backtest
    tables = {
        "forecast_backtest": backtest_df,
        "forecast_leaderboard": forecasters.leaderboard(backtest_df),
        "forecast_metrics_by_type": forecasters.metrics_by_type(backtest_df),
    }
    outputs = run_concurrently(
        study.spark,
        {name: partial(results.write, name, df) for name, df in tables.items()},
    )
    best_name = metrics.get_best_model_name(
        outputs["forecast_leaderboard"], default=forecasters.NAIVE
    )
    save_predictor(
        study.spark, best_name, study.forecasters[best_name], results.forecaster_folder
    )
    cutoff_row = study.forecast_rows.select("cutoff_date").first()
    return {
        "best_model": best_name,
        "cutoff_date": cutoff_row.cutoff_date.isoformat() if cutoff_row else None,
    }


def publish_generator_inputs(study: Study, results: Results) -> CurveGenerator:
    """Publish the templates and the energy pool, and return a generator that reads those tables."""
    return CurveGenerator(
        results.write("profile_templates", study.templates),
        results.write("energy_pool", study.pool),
    )


def publish_generator(study: Study, results: Results) -> dict:
    """Publish the generator's inputs and validation metrics, and return the stage summary."""
    metrics_df = results.write(
        "generator_metrics",
        publish_generator_inputs(study, results).metrics(study.seed),
    )
    return {"mean_profile_rmse": collect_aggregates(metrics_df, "avg(profile_rmse)")[0]}


def publish_study(study: Study, results: Results, inputs: dict | None = None) -> None:
    """Publish all tables and models. The summary is written last and marks the run as complete."""
    results.begin()
    # All stages depend on the segments; once those are computed, the stages can run independently.
    study.prepare("segments")
    stages = {
        "data": publish_meters_and_days,
        "clustering": publish_segment_reports,
        "classification": publish_classifiers,
        "forecasting": publish_forecasters,
        "generation": publish_generator,
    }
    summary = run_concurrently(
        study.spark,
        {name: partial(stage, study, results) for name, stage in stages.items()},
    )
    results.finish({**summary, "inputs": inputs, "seed": study.seed})


def get_cohort_export(results: Results) -> CohortExport:
    """Return the cohort export for a results folder."""
    return CohortExport(results.spark, f"{results.folder}/cohort")


def train_and_publish(
    spark: SparkSession,
    reading_paths: str | Sequence[str],
    label_path: str,
    output_folder: str,
    cohort_per_class: int | None = None,
    seed: int = DEFAULT_SEED,
) -> Results:
    """Run the full pipeline on export files and a label file, overwriting any previous run in `output_folder`.

    If `cohort_per_class` is set, sample that many meters per class instead of using all meters. Malformed
    lines are skipped; use `plans.ingestion` to retain them with their rejection reasons.
    """
    reading_paths = (
        [reading_paths] if isinstance(reading_paths, str) else list(reading_paths)
    )
    labels = read_labels(spark, label_path)
    for path in reading_paths:
        files.require_exists(spark, path, "export of readings")
    inputs = {"readings": reading_paths, "labels": label_path}
    return train_on_tables(
        read_readings(spark, reading_paths),
        labels,
        output_folder,
        cohort_per_class,
        seed,
        inputs,
    )


def train_on_tables(
    readings: DataFrame,
    labels: DataFrame,
    output_folder: str,
    cohort_per_class: int | None = None,
    seed: int = DEFAULT_SEED,
    inputs: dict | None = None,
) -> Results:
    """Run the `train_and_publish` pipeline on DataFrames of raw readings and `supplied_labels`."""
    spark = readings.sparkSession
    results = Results(spark, output_folder)
    if cohort_per_class is not None:
        export = get_cohort_export(results)
        export.write(readings, balanced_cohort(labels, cohort_per_class, seed))
        readings = export.readings()
        labels = export.meters().select(*labels.columns)

    results.begin()
    labels = overwrite_table(labels, results.labels_path)
    publish_study(
        Study(localize_readings(readings), labels, seed, days_folder=results.days_path),
        results,
        inputs,
    )
    return results

"""Queries for segmenting meters and evaluating cluster quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthwatt.domain import METER_FEATURES
from hearthwatt.functions.sql import aliased_columns, with_columns
from hearthwatt.functions.values import is_known_label, label_name
from hearthwatt.models import neighbours, segmentation, silhouette
from hearthwatt.operators.features import compute_feature_means
from hearthwatt.operators.labels import with_labels
from hearthwatt.plans import backfill
from hearthwatt.plans.training import publish_segments
from hearthwatt.queries import inputs
from hearthwatt.queries.behaviour import CUSTOMER_FEATURES_SQL
from hearthwatt.queries.labels import LOAD_LABELS_SQL
from hearthwatt.session import materialize, make_unique_path


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all meter features to z-scores and save the scaler for reuse on other meters."""
    study = inputs.create_unlabelled_study(spark, data_dir, keep_days=False)
    study.scaler.save(spark, make_unique_path(spark, "scaler"))
    return study.scaled.select("id", *METER_FEATURES)


_Z_SCORE = (
    "coalesce(({0} - avg({0}) OVER ()) / nullif(stddev_pop({0}) OVER (), 0), 0) AS {0}"
)
STANDARDIZE_FEATURES_SQL = f"""
SELECT id, {", ".join(map(_Z_SCORE.format, METER_FEATURES))} FROM ({CUSTOMER_FEATURES_SQL})
"""


def segment_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster meters into primary and secondary residences by behaviour alone and attach the reference labels.

    Also writes a feature table with both labels and saves the segmentation model.
    """
    segments_df = publish_segments(
        inputs.create_study(spark, data_dir, keep_days=False),
        inputs.create_results(spark),
    )
    return segments_df.drop("n_days", "n_active_days", *METER_FEATURES)


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature means for each of the two learned segments."""
    return compute_feature_means(
        inputs.create_unlabelled_study(spark, data_dir, keep_days=False).segments,
        "cluster_label_name",
    )


def segment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the learned segments against the reference labels with a confusion matrix and five metrics."""
    return inputs.create_study(spark, data_dir, keep_days=False).segment_agreement


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's first two principal components with its cluster and reference labels, for plotting."""
    return inputs.create_study(spark, data_dir, keep_days=False).projection


def silhouette_sweep(
    spark: SparkSession, data_dir: str, exact: bool = False
) -> DataFrame:
    """Report the best clustering and its silhouette score for each k from 2 to 8, to assess the choice of k=2."""
    return segmentation.silhouette_sweep(
        inputs.create_unlabelled_study(spark, data_dir, keep_days=False).scaled,
        exact=exact,
    )


def _load_labelled_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    study = inputs.create_study(spark, data_dir, keep_days=False)
    return materialize(with_labels(study.scaled, study.labels))


def silhouette_of_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact silhouette scores for the reference labels, per residence type and overall."""
    labelled_df = _load_labelled_scaled_features(spark, data_dir).filter(
        is_known_label("reference_label")
    )
    scores_df = silhouette.exact_silhouettes(labelled_df, "reference_label")
    scoped_df = with_columns(
        scores_df, scope=f"explode(array({label_name('reference_label')}, 'all'))"
    )
    return scoped_df.groupBy("scope").agg(
        *aliased_columns(n_meters="count(*)", silhouette_score="avg(silhouette)")
    )


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the silhouette score of each reference cluster, in time linear in the number of meters."""
    clustered_df = _load_labelled_scaled_features(spark, data_dir).filter(
        "reference_cluster IS NOT NULL"
    )
    return silhouette.estimated_group_scores(clustered_df, "reference_cluster")


def refine_supplied_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit two clusters seeded from the reference labels to classify unlabelled meters and identify suspect labels."""
    return segmentation.refine_labels(_load_labelled_scaled_features(spark, data_dir))


def similar_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each meter's ten nearest neighbours in feature space, for peer comparison of labels and consumption."""
    study = inputs.create_study(spark, data_dir, keep_days=False)
    return neighbours.similar_meters(study.features, study.labels)


def backfill_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill point-in-time features and segments for each meter at every month end, tracking segment changes."""
    return backfill.backfill_segment_history(
        inputs.readings(spark, data_dir), inputs.create_store(spark)
    )


def name_supplied_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unscaled reference cluster centroids and label the one most typical of secondary residences 'RS'."""
    features_df = inputs.create_study(
        spark, data_dir, keep_days=False
    ).labelled_features
    clustered_df = features_df.filter("reference_cluster IS NOT NULL")
    return segmentation.label_clusters(
        compute_feature_means(clustered_df, "reference_cluster"), "reference_cluster"
    )


NAME_SUPPLIED_CLUSTERS_SQL = f"""
SELECT *,
    (row_number() OVER (ORDER BY active_day_rate, max_gap_len DESC, seasonality_amp DESC, reference_cluster) = 1)::INT
        AS cluster_label,
    if(cluster_label = 1, 'RS', 'RP') AS cluster_label_name
FROM (
    SELECT reference_cluster, count(*) AS n_meters, {", ".join(f"avg({name}) AS {name}" for name in METER_FEATURES)}
    FROM ({CUSTOMER_FEATURES_SQL}) JOIN ({LOAD_LABELS_SQL}) USING (id)
    WHERE reference_cluster IS NOT NULL
    GROUP BY reference_cluster
)
"""

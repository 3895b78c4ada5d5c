"""Unsupervised segmentation into primary and secondary residences, and other clusterings of meters and days."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from hearthwatt.domain import (
    DEFAULT_SEED,
    METER_FEATURES,
    PRIMARY,
    SECONDARY,
    SLOTS_PER_DAY,
)
from hearthwatt.functions.sql import (
    aliased_exprs,
    array_of,
    literal,
    aliased_columns,
    with_columns,
)
from hearthwatt.functions.values import is_known_label, label_name
from hearthwatt.functions.vectors import euclidean_distance, nearest_row
from hearthwatt.models import kmeans
from hearthwatt.models.passes import as_matrix, find_nearest_centre, point_expr
from hearthwatt.models.scaling import Scaler
from hearthwatt.models.silhouette import (
    MAX_ERROR,
    estimate_silhouettes,
    exact_split_silhouettes,
)
from hearthwatt.session import materialize, collect_aggregates, create_small_dataframe
from hearthwatt.sources import files

# Cluster counts and numbers of k-means initialisations for segmentation, the sweep over k, and day shapes.
SEGMENT_STARTS = 50
SWEEP_KS = tuple(range(2, 9))
SWEEP_STARTS = 30
N_SHAPES = 8
SHAPE_STARTS = 10

# Features that identify the second-home cluster, in priority order: low occupancy, long absences,
# strong seasonality. The cluster with the smallest signed values is labelled secondary.
_SECOND_HOME_FEATURE_SIGNS = {
    "active_day_rate": 1,
    "max_gap_len": -1,
    "seasonality_amp": -1,
}


@dataclass(frozen=True)
class SegmentModel:
    """A scaler, cluster centres in scaled units, and the residence label of each cluster."""

    scaler: Scaler
    centres: list[list[float]]
    cluster_labels: list[int]

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        n_starts: int = SEGMENT_STARTS,
        seed: int = DEFAULT_SEED,
    ) -> SegmentModel:
        """Cluster all meters from `customer_features` into two segments without using reference labels."""
        scaler = Scaler.fit(features)
        estimator = kmeans.KMeans(
            scaler.transform(features), METER_FEATURES, ["id"], seed
        )
        clustering = estimator.best(2, n_starts)
        if clustering is None:
            return cls(scaler, [[0.0] * len(METER_FEATURES)], [PRIMARY])
        if not clustering.is_settled:
            clustering, _ = kmeans.run_lloyd_iterations(estimator.points, clustering)
        # Scaling preserves the order within each feature, so clusters can be labelled from their scaled means.
        sort_keys = [
            sign * clustering.means[:, METER_FEATURES.index(name)]
            for name, sign in _SECOND_HOME_FEATURE_SIGNS.items()
        ]
        secondary_cluster = np.lexsort(np.round(sort_keys[::-1], 12))[0]
        labels = [
            SECONDARY if cluster == secondary_cluster else PRIMARY
            for cluster in range(len(clustering.centres))
        ]
        return cls(scaler, clustering.centres.tolist(), labels)

    def assign(self, features: DataFrame) -> DataFrame:
        """Add the nearest `cluster`, its `cluster_label` and `cluster_label_name` to unscaled features."""
        clustered = with_columns(
            features,
            cluster=nearest_row(
                array_of(self.scaler.z_scores().values()), self.centres
            ),
        )
        label_expr = f"{literal(self.cluster_labels)}[cluster]"
        return with_columns(
            clustered,
            cluster_label=label_expr,
            cluster_label_name=label_name(label_expr),
        )

    def with_ties_to_primary(self) -> SegmentModel:
        """Return a copy with clusters renumbered so that equidistant meters are assigned to the primary segment."""
        order = np.argsort(self.cluster_labels, kind="stable")
        return SegmentModel(
            self.scaler,
            [self.centres[i] for i in order],
            [self.cluster_labels[i] for i in order],
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.scaler.save(spark, folder)
        clusters = {"centres": self.centres, "cluster_labels": self.cluster_labels}
        files.write_json(spark, f"{folder}/clusters.json", clusters)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SegmentModel:
        return cls(
            Scaler.load(spark, folder),
            **files.read_json(spark, f"{folder}/clusters.json"),
        )


def label_clusters(centres: DataFrame, cluster_col: str) -> DataFrame:
    """Label the `compute_feature_means` row that best matches second homes as 'RS', and all others as 'RP'."""
    centres = materialize(centres)
    sort_keys = ", ".join(
        f"{name} * {sign}" for name, sign in _SECOND_HOME_FEATURE_SIGNS.items()
    )
    (secondary_cluster,) = collect_aggregates(
        centres, f"min_by({cluster_col}, struct({sort_keys}, {cluster_col}))"
    )
    label_expr = (
        f"IF({cluster_col} = {literal(secondary_cluster)}, {SECONDARY}, {PRIMARY})"
    )
    return with_columns(
        centres, cluster_label=label_expr, cluster_label_name=label_name(label_expr)
    )


def silhouette_sweep(
    scaled: DataFrame,
    ks: Sequence[int] = SWEEP_KS,
    n_starts: int = SWEEP_STARTS,
    seed: int = DEFAULT_SEED,
    exact: bool = False,
) -> DataFrame:
    """Return the best clustering's sizes, cost and silhouette score for each k below the number of distinct meters.

    Scores are estimated to within `MAX_ERROR`, in time linear in the number of meters. With `exact`, all pairwise
    distances are computed instead, once for all k.
    """
    clusterings = kmeans.KMeans(scaled, METER_FEATURES, ["id"], seed).best_per_k(
        ks, n_starts
    )
    scores = compute_silhouette_scores(
        scaled, METER_FEATURES, clusterings, 0 if exact else MAX_ERROR, seed
    )
    rows = [
        (
            k,
            int(clustering.sizes.sum()),
            sorted(clustering.sizes.tolist(), reverse=True),
            clustering.cost,
            scores[k],
        )
        for k, clustering in clusterings.items()
    ]
    schema = "k int, n_meters bigint, cluster_sizes array<bigint>, cost double, silhouette_score double"
    return create_small_dataframe(scaled.sparkSession, rows, schema)


def compute_silhouette_scores(
    meters: DataFrame,
    columns: Sequence[str],
    clusterings: Mapping[int, kmeans.Clustering],
    max_error: float = MAX_ERROR,
    seed: int = DEFAULT_SEED,
) -> dict[int, float]:
    """Compute the mean silhouette score of each clustering of `meters` to within `max_error` (0 for exact scores)."""
    if not clusterings:
        return {}
    if not max_error:
        cluster_exprs = [
            nearest_row(point_expr(columns), clustering.centres)
            for clustering in clusterings.values()
        ]
        mean_scores = (
            exact_split_silhouettes(meters, cluster_exprs, columns)
            .groupBy("split")
            .avg("silhouette")
        )
        return {
            list(clusterings)[split]: score for split, score in mean_scores.collect()
        }
    assignments = ", ".join(
        f"{k}, {nearest_row('point', clustering.centres)}"
        for k, clustering in clusterings.items()
    )
    points = meters.selectExpr("id", *aliased_exprs(point=point_expr(columns)))
    members = points.selectExpr(
        "*", f"stack({len(clusterings)}, {assignments}) AS (split, own)"
    )
    group_scores = estimate_silhouettes(members, len(columns), max_error, seed)
    return dict(
        group_scores.groupBy("split")
        .agg(*aliased_columns(score="sum(n_meters * group_score) / sum(n_meters)"))
        .collect()
    )


def refine_labels(
    scaled: DataFrame, max_iterations: int = kmeans.MAX_STEPS
) -> DataFrame:
    """Refine labels by running two-cluster k-means on all meters, initialised from the reference class means.

    Returns each meter's `refined_label`, its `distance` to that cluster's mean, and whether the label differs from
    a known `reference_label`. The result is empty unless both residence classes are present.
    """
    mean_agg = aliased_columns(mean=array_of(f"avg({name})" for name in METER_FEATURES))
    class_means = dict(
        scaled.filter(is_known_label("reference_label"))
        .groupBy("reference_label")
        .agg(*mean_agg)
        .collect()
    )
    if len(class_means) < 2:
        schema = "id bigint, reference_label int, refined_label int, distance double, is_changed boolean, n_rounds int"
        return create_small_dataframe(scaled.sparkSession, [], schema)

    point = point_expr(METER_FEATURES)
    points = scaled.selectExpr(*aliased_exprs(point=point))
    (initial_clustering,) = kmeans.lloyd_step(
        points, [np.array([class_means[PRIMARY], class_means[SECONDARY]])]
    )
    final_clustering, extra_iterations = kmeans.run_lloyd_iterations(
        points, initial_clustering, max_iterations - 1
    )
    output_exprs = aliased_exprs(
        distance=euclidean_distance(
            point, f"{literal(final_clustering.means)}[refined_label]"
        ),
        is_changed=f"{is_known_label('reference_label')} AND reference_label != refined_label",
        n_rounds=literal(1 + extra_iterations),
    )
    refined = with_columns(
        scaled, refined_label=nearest_row(point, final_clustering.centres)
    )
    return refined.selectExpr("id", "reference_label", "refined_label", *output_exprs)


def cluster_day_shapes(
    shapes: DataFrame,
    k: int = N_SHAPES,
    n_starts: int = SHAPE_STARTS,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Group the daily load shapes from `compute_day_shapes` into k clusters.

    Returns the days with their `shape_cluster` and `distance` to the cluster mean, and the cluster means by slot.
    """
    shapes = materialize(shapes)
    slot_exprs = [f"shares[{slot}]" for slot in range(SLOTS_PER_DAY)]
    clustering = kmeans.KMeans(shapes, slot_exprs, ["id", "date"], seed).best(
        k, n_starts
    )
    zeros = np.zeros((1, SLOTS_PER_DAY))
    centres, means, sizes = (
        (clustering.centres, clustering.means, clustering.sizes)
        if clustering
        else (zeros, zeros, [])
    )

    @arrow_udf("shape_cluster int, distance double")
    def assign_cluster(shares: pa.Array) -> pa.Array:
        points = as_matrix(shares)
        nearest = find_nearest_centre(points, centres).astype(np.int32)
        distance = np.linalg.norm(points - means[nearest], axis=1)
        return pa.StructArray.from_arrays(
            [nearest, distance], ["shape_cluster", "distance"]
        )

    rows = [
        (cluster, size, *slot_share)
        for cluster, size in enumerate(sizes)
        for slot_share in enumerate(means[cluster])
    ]
    mean_shapes = create_small_dataframe(
        shapes.sparkSession,
        rows,
        "shape_cluster int, n_days bigint, slot int, share double",
    )
    days = shapes.withColumn("place", assign_cluster("shares")).select(
        "id", "date", "daily_kwh", "peak_slot", "place.*"
    )
    return days, mean_shapes

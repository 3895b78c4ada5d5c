"""Linear text scorers, trained with MLlib logistic regression and applied to Arrow batches with NumPy."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, exp, expr, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hearthwatt.functions.sql import aliased_exprs, literal, aliased_columns
from hearthwatt.llm.arrays import iter_values
from hearthwatt.llm.corpus import CONTENT
from hearthwatt.llm.frames import checkpoint_and_cleanup, with_join_hint
from hearthwatt.session import collect_aggregates

_VECTORS_PER_BATCH = 256
_SPARSE = 0
_MIN_CALIBRATION_ROWS = 5
_SOLVER = {"maxIter": 100, "tol": 1e-6, "standardization": False}


class Featurizer(Protocol):
    """Converts text bytes to a sparse vector: ascending indices below `size`, and their values."""

    @property
    def size(self) -> int: ...

    def vector(self, content: bytes) -> tuple[np.ndarray, np.ndarray]: ...


@dataclass(frozen=True, eq=False)
class LinearScorer:
    """A linear model with one weight per feature. All `features.size` weights are serialized with each task."""

    features: Featurizer
    weights: np.ndarray
    intercept: float

    def margin_of(self, content: bytes) -> float:
        """Return the log-odds of the positive class for a single text."""
        indices, values = self.features.vector(content)
        return float(self.weights[indices] @ values) + self.intercept

    def margin(self, content: str = CONTENT) -> Column:
        """Return the log-odds of the positive class for `content`, a SQL expression that evaluates to bytes."""

        @arrow_udf("double")
        def linear_margin(contents: pa.Array) -> pa.Array:
            return pa.array(map(self.margin_of, iter_values(contents)), pa.float64())

        return linear_margin(expr(content))

    def probability(self) -> Column:
        """Return the probability of the positive class for the `text` column."""
        return sigmoid(self.margin())

    def calibrated(self, examples: DataFrame) -> LinearScorer:
        """Return a copy calibrated with Platt scaling (Platt, 1999) on a bounded, held-out sample.

        The scorer is returned unchanged if either class has fewer than five examples.
        """
        scored = examples.select(
            self.margin("content").alias("margin"), "label"
        ).toArrow()
        margins, labels = (column.to_numpy() for column in scored.columns)
        n_positive = labels.sum()
        n_negative = (1 - labels).sum()
        if min(n_positive, n_negative) < _MIN_CALIBRATION_ROWS:
            return self
        targets = labels * (n_positive + 1) / (n_positive + 2) + (1 - labels) / (
            n_negative + 2
        )
        slope, offset = _fit_sigmoid(margins, targets)
        return replace(
            self,
            weights=slope * self.weights,
            intercept=slope * self.intercept + offset,
        )


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def _fit_sigmoid(margins: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Fit the sigmoid's slope and offset with Newton's method, starting from zero to avoid overshooting."""
    design_matrix = np.column_stack([margins, np.ones_like(margins)])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = 0.5 + 0.5 * np.tanh(design_matrix @ coefficients / 2)
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities)) @ design_matrix
        )
        coefficients -= np.linalg.lstsq(
            hessian, design_matrix.T @ (probabilities - targets)
        )[0]
    return float(coefficients[0]), float(coefficients[1])


def training_examples(
    docs: DataFrame, labels: DataFrame, label_expr: str, max_rows: int
) -> DataFrame:
    """Return (content, label) examples for up to `max_rows` labelled ids, sampled by smallest hash.

    Labels outside [0, 1] and null ids are dropped. Ids that map to multiple distinct texts are also dropped,
    since it is ambiguous which text was labelled. Identical texts are deduplicated and their labels averaged,
    so that a large group of duplicates cannot dominate training.
    """
    valid_labels = (
        labels.selectExpr("doc_id", f"double({label_expr}) AS label")
        .where("label BETWEEN 0 AND 1")
        .dropna()
    )
    sampled_labels = checkpoint_and_cleanup(
        valid_labels.orderBy(xxhash64("doc_id"), "label").limit(max_rows).distinct()
    )
    labelled_texts = docs.selectExpr("doc_id", f"{CONTENT} AS content").join(
        with_join_hint(sampled_labels), "doc_id"
    )
    per_id = labelled_texts.groupBy("doc_id").agg(
        *aliased_columns(
            content="min(content)",
            is_clear="min(xxhash64(content)) = max(xxhash64(content))",
            label="avg(label)",
        )
    )
    return checkpoint_and_cleanup(
        per_id.where("is_clear")
        .groupBy("content")
        .agg(*aliased_columns(label="avg(label)"))
    )


def fit_scorer(examples: DataFrame, featurizer: Featurizer, l2: float) -> LinearScorer:
    """Logistic regression on `examples` (content, label), with equal total weight for both classes.

    A label between 0 and 1 counts for both classes in proportion. Without a whole example's worth of each
    class, every text gets the smoothed share of label 1, which is one half if there are no examples.
    """
    n_positive, n_negative = collect_aggregates(
        examples, "coalesce(sum(label), 0)", "coalesce(sum(1 - label), 0)"
    )
    if min(n_positive, n_negative) < 1 or not featurizer.size:
        return LinearScorer(
            featurizer,
            np.zeros(featurizer.size),
            math.log((n_positive + 1) / (n_negative + 1)),
        )

    n_partitions = examples.sparkSession.sparkContext.defaultParallelism
    per_class_rows = _vectorize_examples(
        examples.coalesce(n_partitions), featurizer
    ).selectExpr("features", "stack(2, 1D, label, 0D, 1 - label) AS (label, share)")
    class_size = f"if(label = 1, {literal(n_positive)}, {literal(n_negative)})"
    weighted = per_class_rows.where("share > 0.001").selectExpr(
        "features", "label", f"share / {class_size} AS weight"
    )
    estimator = LogisticRegression(regParam=l2, weightCol="weight", **_SOLVER)
    model = estimator.fit(
        weighted.union(_variance_padding_rows(examples.sparkSession, featurizer.size))
    )
    return LinearScorer(featurizer, model.coefficients.toArray(), model.intercept)


def _variance_padding_rows(spark: SparkSession, n_features: int) -> DataFrame:
    """Return two opposite outlier rows of negligible weight that bring each feature's standard deviation near 1.

    MLlib scales each feature by its standard deviation even with standardization off, and adjusts its penalty instead.
    Without padding, penalties for rare and common n-grams differ too much to converge in hundreds of iterations.
    """
    outlier_vector = array_to_vector(
        expr(f"array_repeat((2 * id - 1) * 1e12, {n_features})")
    )
    rows = spark.range(2, numPartitions=1).withColumn("features", outlier_vector)
    return rows.selectExpr(
        "features", *aliased_exprs(label="double(id)", weight="1e-24")
    )


def _vectorize_examples(examples: DataFrame, featurizer: Featurizer) -> DataFrame:
    vector_type = to_arrow_type(VectorUDT())

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _VECTORS_PER_BATCH):
                chunk = batch.slice(offset, _VECTORS_PER_BATCH)
                sparse_features = map(featurizer.vector, iter_values(chunk["content"]))
                vectors = [
                    (_SPARSE, featurizer.size, np.int32(indices), values)
                    for indices, values in sparse_features
                ]
                yield pa.record_batch(
                    {
                        "features": pa.array(vectors, vector_type),
                        "label": chunk["label"],
                    }
                )

    return examples.mapInArrow(
        vectorize, StructType().add("features", VectorUDT()).add("label", "double")
    )

"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

Toxicity depends on the presence of toxic content, not the absence of benign content. Only n-grams that are
significantly more frequent in toxic examples become features, so surrounding benign text cannot offset an insult.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hearthwatt.functions.sql import literal, aliased_columns
from hearthwatt.llm.arrays import iter_values, value_counts
from hearthwatt.llm.frames import checkpoint_and_cleanup
from hearthwatt.llm.linear import LinearScorer, fit_scorer, training_examples
from hearthwatt.llm.ngrams import HashedNgrams
from hearthwatt.session import collect_aggregates

_NGRAMS = HashedNgrams(char_sizes=(3, 4, 5), bits=21, fold_case=True)

# Normalise counts to a rate per this many characters, since a long text contains nearly every n-gram.
_RATE_CHARS = 1000
# Cap on feature rates, as higher values add no signal. The log-count ratios use presence only (a cap of 1).
_MAX_RATE = 3
# Critical value of the G-statistic at p = 0.001.
_CHI_SQUARED_THRESHOLD = 10.83


def _rates(counts: np.ndarray, n_ngrams: int, at_most: int) -> np.ndarray:
    return np.minimum(
        at_most, counts / max(1, n_ngrams / len(_NGRAMS.char_sizes) / _RATE_CHARS)
    )


@dataclass(frozen=True, eq=False)
class RatioScaledNgrams:
    """N-gram rate features for `buckets` (sorted ascending), each scaled by its log-count ratio."""

    buckets: np.ndarray
    ratios: np.ndarray

    @property
    def size(self) -> int:
        return len(self.buckets)

    @cached_property
    def _is_feature(self) -> np.ndarray:
        is_feature = np.zeros(_NGRAMS.size, bool)
        is_feature[self.buckets] = True
        return is_feature

    def vector(self, content: bytes) -> tuple[np.ndarray, np.ndarray]:
        ngrams = _NGRAMS.buckets(content)
        unique_buckets, counts = value_counts(ngrams[self._is_feature[ngrams]])
        indices = self.buckets.searchsorted(unique_buckets)
        return indices, _rates(counts, len(ngrams), _MAX_RATE) * self.ratios[indices]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 30_000, l2: float = 1e-3
) -> LinearScorer:
    """Fit a toxicity scorer to `labels` (doc_id, toxic) using at most `max_rows` labelled documents.

    A label is ignored if it is null, or if its id is null or maps to several distinct texts.
    With fewer than two classes, the scorer predicts the smoothed fraction of toxic examples for every text.
    """
    examples = training_examples(docs, labels, "toxic", max_rows)
    return fit_scorer(examples, log_count_ratios(examples), l2)


def score_toxicity(
    docs: DataFrame, scorer: LinearScorer, threshold: float = 0.7
) -> DataFrame:
    """Add `toxicity` (0 to 1, based only on the text) and `is_toxic` (true at or above `threshold`).

    Null and empty texts get the same score as benign texts.
    """
    return docs.withColumn("toxicity", scorer.probability()).withColumn(
        "is_toxic", col("toxicity") >= threshold
    )


def log_count_ratios(examples: DataFrame) -> RatioScaledNgrams:
    """Return the n-grams significantly associated with label 1 in `examples` (content, label), with their ratios.

    The number of rows collected to the driver is bounded by the number of hash buckets.
    """
    counts = checkpoint_and_cleanup(_class_counts(examples))
    total_toxic, total_clean = collect_aggregates(counts, "sum(toxic)", "sum(clean)")
    if not (total_toxic and total_clean):
        return RatioScaledNgrams(np.empty(0, np.int64), np.empty(0))

    # Smooth with one pseudocount, split in proportion to the class totals, so an unseen n-gram has a ratio of zero.
    p_toxic, p_clean = (
        literal(total / (total_toxic + total_clean))
        for total in (total_toxic, total_clean)
    )
    g_test_term = "if({0} > 0, {0} * ln({0} / ({1} * (toxic + clean))), 0)".format
    scored = counts.selectExpr(
        "bucket",
        f"ln(toxic / {p_toxic} + 1) - ln(clean / {p_clean} + 1) AS ratio",
        f"2 * ({g_test_term('toxic', p_toxic)} + {g_test_term('clean', p_clean)}) AS g",
    )
    selected_features = (
        scored.filter(f"ratio > 0 AND g >= {_CHI_SQUARED_THRESHOLD}")
        .drop("g")
        .toArrow()
        .sort_by("bucket")
    )
    return RatioScaledNgrams(
        selected_features["bucket"].to_numpy(), selected_features["ratio"].to_numpy()
    )


def _class_counts(examples: DataFrame) -> DataFrame:
    """Sum n-gram presence by bucket and class, pre-aggregating within each partition."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        toxic, clean = np.zeros((2, _NGRAMS.size))
        for batch in batches:
            for content, label in zip(
                iter_values(batch["content"]), batch["label"].to_pylist()
            ):
                ngrams = _NGRAMS.buckets(content)
                unique_buckets, counts = value_counts(ngrams)
                for totals, weight in ((toxic, label), (clean, 1 - label)):
                    if weight:
                        totals[unique_buckets] += weight * _rates(
                            counts, len(ngrams), at_most=1
                        )
        nonzero_buckets = np.flatnonzero(toxic + clean)
        yield pa.record_batch(
            {
                "bucket": nonzero_buckets,
                "toxic": toxic[nonzero_buckets],
                "clean": clean[nonzero_buckets],
            }
        )

    n_tasks = examples.sparkSession.sparkContext.defaultParallelism
    partial_counts = examples.coalesce(n_tasks).mapInArrow(
        aggregate_partition, "bucket bigint, toxic double, clean double"
    )
    return partial_counts.groupBy("bucket").agg(
        *aliased_columns(toxic="sum(toxic)", clean="sum(clean)")
    )

"""Text quality filter: two hard rules, followed by a calibrated n-gram logistic regression with a fixed threshold."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, struct
from pyspark.sql.pandas.types import from_arrow_type

from hearthwatt.llm.arrays import TokenizedText, iter_values
from hearthwatt.llm.corpus import CONTENT
from hearthwatt.llm.frames import unique_column_name
from hearthwatt.llm.linear import LinearScorer, fit_scorer, sigmoid, training_examples
from hearthwatt.llm.ngrams import HashedNgrams
from hearthwatt.llm.signals import Signals, measure

QUALITY_NGRAMS = HashedNgrams(char_sizes=(3,), word_sizes=(1, 2), bits=15)
REPORTED_SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_IS_FOR_CALIBRATION = "pmod(xxhash64(content), 5) = 0"


@dataclass(frozen=True)
class QualityRules:
    """Filters documents by minimum word count, maximum repetition and predicted quality."""

    scorer: LinearScorer
    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 10_000,
        l2: float = 1e-4,
    ) -> QualityRules:
        """Train on up to `max_rows` texts with `labels` (doc_id, quality), holding out about 20% for calibration.

        Null labels, null ids and ids that map to multiple distinct texts are ignored.
        With no labels, only the hard rules reject documents.
        """
        examples = training_examples(docs, labels, "quality", max_rows)
        train_set = examples.where(f"NOT {_IS_FOR_CALIBRATION}")
        calibration_set = examples.where(_IS_FOR_CALIBRATION)
        return cls(
            fit_scorer(train_set, QUALITY_NGRAMS, l2).calibrated(calibration_set)
        )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add the `REPORTED_SIGNALS` columns, `base_failed` (a hard rule failed), `quality_probability` and `kept`.

        Null and empty texts fail the word count rule. The probability threshold is inclusive.
        """
        signals_col = unique_column_name(docs, "signals")
        signals = col(signals_col)
        with_signals = docs.withColumn(signals_col, self._measures()).withColumns(
            {s: signals[s] for s in REPORTED_SIGNALS}
        )
        fails_hard_rules = f"n_words < {self.min_words} OR 100 * n_repeat_words > {self.max_repeat_percent} * n_words"
        return (
            with_signals.withColumns(
                {
                    "base_failed": expr(fails_hard_rules),
                    "quality_probability": sigmoid(signals.margin),
                }
            )
            .drop(signals_col)
            .withColumn(
                "kept",
                ~col("base_failed")
                & (col("quality_probability") >= self.min_probability),
            )
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs` that pass the quality filter, with their columns unchanged."""
        return (
            self.judge(docs.select("text", struct("*").alias("row")))
            .where("kept")
            .select("row.*")
        )

    def _measures(self) -> Column:
        """Compute the `Signals` of `text` and the scorer's `margin` in one struct, so the text is tokenized once."""
        scorer = self.scorer
        result_type = pa.struct(
            {**dict.fromkeys(Signals._fields, pa.int64()), "margin": pa.float64()}
        )

        @arrow_udf(from_arrow_type(result_type))
        def signals_and_margin(contents: pa.Array) -> pa.Array:
            texts = map(TokenizedText, iter_values(contents))
            return pa.array(
                ((*measure(text), scorer.margin_of(text)) for text in texts),
                result_type,
            )

        return signals_and_margin(expr(CONTENT))

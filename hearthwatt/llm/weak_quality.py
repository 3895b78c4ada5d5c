"""Weakly supervised text quality classifier (Ratner et al., 2016).

Overlapping labelling functions vote on every document. Expectation-maximisation (Dawid and Skene, 1979) estimates
their accuracies from their agreement, and the posterior labels train a hashed linear scorer that also generalises
to texts on which every labelling function abstains.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from hearthwatt.functions.sql import array_of, literal
from hearthwatt.llm.corpus import CONTENT, WORD_PATTERN
from hearthwatt.llm.frames import checkpoint_and_cleanup, with_join_hint
from hearthwatt.llm.linear import LinearScorer, fit_scorer
from hearthwatt.llm.quality_rules import QUALITY_NGRAMS
from hearthwatt.llm.signals import text_signals

BAD, GOOD, ABSTAIN = 0, 1, 2

# The histogram of vote combinations is collected to the driver; this limit caps it at 3 ** 11 rows.
_MAX_LABELLING_FUNCTIONS = 11
# Word and character ratios are unreliable for texts shorter than this, so all labelling functions abstain.
_MIN_WORDS = 20

# Votes depend only on the text, so its hash is the join key.
_TEXT_HASH = f"xxhash64({CONTENT}) AS text_hash"


@dataclass(frozen=True)
class LabellingFunction:
    """Heuristic that votes by testing `measure`, a SQL expression over the text's `Signals`, against `bad` and `good`."""

    name: str
    measure: str
    bad: str
    good: str

    @property
    def vote(self) -> str:
        cases = f"WHEN {self.measure} {self.bad} THEN {BAD} WHEN {self.measure} {self.good} THEN {GOOD}"
        return f"CASE WHEN n_words < {_MIN_WORDS} THEN {ABSTAIN} {cases} ELSE {ABSTAIN} END"


LABELLING_FUNCTIONS = (
    LabellingFunction("symbols", "n_symbols / n_words", bad="> 0.25", good="< 0.1"),
    LabellingFunction(
        "letters", "try_divide(n_letters, word_chars)", bad="< 0.75", good="> 0.8"
    ),
    LabellingFunction(
        "shouting", "try_divide(n_capitals, n_letters)", bad="> 0.5", good="< 0.25"
    ),
    LabellingFunction(
        "exclamations", "n_exclamations / n_words", bad="> 0.25", good="< 0.1"
    ),
    LabellingFunction(
        "vocabulary", "ln(n_distinct_words) / ln(n_words)", bad="< 0.7", good="> 0.75"
    ),
    LabellingFunction(
        "function words", "n_stop_words / n_words", bad="< 0.03", good="> 0.06"
    ),
    LabellingFunction(
        "sentences",
        "n_sentence_ends / n_words",
        bad="NOT BETWEEN 0.01 AND 0.4",
        good="BETWEEN 0.02 AND 0.3",
    ),
    LabellingFunction(
        "repeated phrases", "n_repeat_words / n_words", bad="> 0.7", good="< 0.3"
    ),
)


@dataclass(frozen=True, eq=False)
class LabelModel:
    """Dawid-Skene model: class priors `prior[class]` and conditional vote probabilities `vote_rates[labeller, class, vote]`."""

    prior: np.ndarray
    vote_rates: np.ndarray

    @classmethod
    def estimate(
        cls, votes: np.ndarray, counts: np.ndarray, max_steps: int = 200
    ) -> LabelModel:
        """Fit by EM on distinct rows of `votes` and their `counts`, initially labelling rows with any BAD vote as bad."""
        one_hot_votes = np.eye(3)[votes]
        prob_good = np.all(votes != BAD, axis=1).astype(float)
        for _ in range(max_steps):
            class_counts = np.column_stack([1 - prob_good, prob_good]) * counts[:, None]
            prior = (class_counts.sum(axis=0) + 1) / (counts.sum() + 2)
            # Smooth in proportion to the class prior so that an unobserved vote does not favour the minority class.
            vote_counts = (
                np.einsum("pc,plv->lcv", class_counts, one_hot_votes) + prior[:, None]
            )
            model = cls(prior, vote_counts / vote_counts.sum(axis=2, keepdims=True))
            prev_prob_good = prob_good
            prob_good = model.posterior(votes)
            if np.allclose(prev_prob_good, prob_good, rtol=0, atol=1e-9):
                break
        return model

    @property
    def accuracies(self) -> np.ndarray:
        """Accuracy of each labelling function, excluding abstentions."""
        joint_probs = self.vote_rates[:, :, :ABSTAIN] * self.prior[:, None]
        return np.trace(joint_probs, axis1=1, axis2=2) / joint_probs.sum(axis=(1, 2))

    def _log_odds(self) -> tuple[float, np.ndarray]:
        """Return the prior log-odds of a good text and each vote's log-likelihood ratio (zero for abstentions)."""
        log_ratios = np.log(self.vote_rates[:, GOOD] / self.vote_rates[:, BAD])
        log_ratios[:, ABSTAIN] = 0
        return np.log(self.prior[GOOD] / self.prior[BAD]), log_ratios

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of a good text for each row of votes."""
        prior_log_odds, log_ratios = self._log_odds()
        return 0.5 + 0.5 * np.tanh(
            (prior_log_odds + log_ratios[np.arange(len(log_ratios)), votes].sum(axis=1))
            / 2
        )

    def posterior_sql(self, votes_col: str) -> str:
        """Build a SQL expression that computes `posterior` for an array column of votes."""
        prior_log_odds, log_ratios = self._log_odds()
        terms = [
            literal(prior_log_odds),
            *(f"{literal(row)}[{votes_col}[{i}]]" for i, row in enumerate(log_ratios)),
        ]
        return f"0.5 + 0.5 * tanh(({' + '.join(terms)}) / 2)"


@dataclass(frozen=True)
class WeakQualityClassifier:
    label_model: LabelModel
    scorer: LinearScorer

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
        max_rows: int = 10_000,
        l2: float = 1e-4,
    ) -> WeakQualityClassifier:
        """Fit the label model on the votes for all `docs`, then train the scorer on up to `max_rows` posterior labels.

        The training sample is the distinct texts with the smallest hashes. IDs are unused, so they may be null or duplicated.
        """
        if not 0 < len(labellers) <= _MAX_LABELLING_FUNCTIONS:
            raise ValueError(
                f"Give between 1 and {_MAX_LABELLING_FUNCTIONS} labellers."
            )
        signals = docs.select(expr(_TEXT_HASH), text_signals().alias("signals")).select(
            "text_hash", "signals.*"
        )
        votes_df = checkpoint_and_cleanup(
            signals.selectExpr(
                "text_hash",
                f"{array_of(labeller.vote for labeller in labellers)} AS votes",
            )
        )
        histogram = sorted(votes_df.groupBy("votes").count().collect())
        vote_patterns = np.array([votes for votes, _ in histogram], int).reshape(
            -1, len(labellers)
        )
        model = LabelModel.estimate(
            vote_patterns, np.array([count for _, count in histogram])
        )
        sample_df = votes_df.distinct().orderBy("text_hash").limit(max_rows)
        labels_df = with_join_hint(
            checkpoint_and_cleanup(
                sample_df.selectExpr(
                    "text_hash", f"{model.posterior_sql('votes')} AS label"
                )
            )
        )
        texts = docs.selectExpr(_TEXT_HASH, f"{CONTENT} AS content").join(
            labels_df, "text_hash"
        )
        examples = checkpoint_and_cleanup(texts.select("content", "label").distinct())
        return cls(model, fit_scorer(examples, QUALITY_NGRAMS, l2))

    def classify(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `quality_score` (0 to 1) and `kept`, which is true when the score is at least `threshold`.

        Null texts and texts without words score 0.
        """
        score = when(
            col("text").rlike(WORD_PATTERN), self.scorer.probability()
        ).otherwise(0.0)
        return docs.withColumn("quality_score", score).withColumn(
            "kept", col("quality_score") >= threshold
        )

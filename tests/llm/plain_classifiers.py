"""Single-node reference implementations of the three text classifiers, using dense matrices and Newton's method.

Only n-gram hashing and the surface counts are shared with the library.
"""

from __future__ import annotations

import math

import numpy as np
import xxhash

from hearthwatt.llm.ngrams import HashedNgrams
from hearthwatt.llm.signals import measure


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _compute_logistic_margins(
    x_train: np.ndarray,
    pos_weights: np.ndarray,
    neg_weights: np.ndarray,
    l2: float,
    x_test: np.ndarray,
):
    """Fit logistic regression on `x_train` with per-row weights for both classes and return margins for `x_test`."""
    basis = np.linalg.qr(x_train.T)[0]
    design, test_design = (
        np.column_stack([np.ones(len(x)), x @ basis]) for x in (x_train, x_test)
    )
    penalty = np.diag([0] + [l2] * basis.shape[1])
    coefs = np.zeros(design.shape[1])
    for _ in range(40):
        probs = _sigmoid(design @ coefs)
        hessian = (
            design.T * ((pos_weights + neg_weights) * probs * (1 - probs)) @ design
            + penalty
        )
        coefs -= np.linalg.solve(
            hessian,
            design.T @ ((pos_weights + neg_weights) * probs - pos_weights)
            + penalty @ coefs,
        )
    return test_design @ coefs


def _compute_balanced_margins(
    x_train: np.ndarray, labels: np.ndarray, l2: float, x_test: np.ndarray
) -> np.ndarray:
    return _compute_logistic_margins(
        x_train,
        labels / labels.sum() / 2,
        (1 - labels) / (1 - labels).sum() / 2,
        l2,
        x_test,
    )


def toxicity(examples: dict[str, int], texts: list[str]) -> np.ndarray:
    ngrams = HashedNgrams((3, 4, 5), bits=21, fold_case=True)
    labels = np.array(list(examples.values()))
    buckets = [ngrams.buckets(text.encode()) for text in [*examples, *texts]]
    vocab = np.unique(np.concatenate(buckets))
    counts = np.array(
        [
            np.bincount(vocab.searchsorted(doc_buckets), minlength=len(vocab))
            for doc_buckets in buckets
        ]
    )
    rates = counts / np.maximum(1, counts.sum(axis=1, keepdims=True) / 3000)
    observed = np.array([labels, 1 - labels]) @ rates[: len(labels)].clip(max=1)
    class_shares = observed.sum(axis=1, keepdims=True) / observed.sum()
    log_ratios = np.subtract(*np.log(observed / class_shares + 1))
    lift = np.divide(
        observed,
        class_shares * observed.sum(axis=0),
        out=np.ones_like(observed),
        where=observed > 0,
    )
    features = (rates.clip(max=3) * log_ratios)[
        :, (log_ratios > 0) & (2 * (observed * np.log(lift)).sum(axis=0) >= 10.83)
    ]
    return _sigmoid(
        _compute_balanced_margins(
            features[: len(labels)], labels, 1e-3, features[len(labels) :]
        )
    )


def _extract_quality_features(texts) -> np.ndarray:
    ngrams = HashedNgrams((3,), (1, 2), bits=15)
    rows = []
    for text in texts:
        counts = np.bincount(ngrams.buckets(text.encode()), minlength=ngrams.size)
        rows.append(np.minimum(1, 20 * counts / counts.sum()))
        rows[-1][:-1] *= max(0, 1 - counts[-1] / len(text.split()))
    return np.array(rows)


def predict_calibrated_quality(
    examples: dict[str, int], texts: list[str]
) -> np.ndarray:
    hashes = np.array(
        [xxhash.xxh64_intdigest(text.encode(), 42) for text in examples], np.uint64
    ).view(np.int64)
    features = _extract_quality_features(examples)
    labels = np.array(list(examples.values()))
    is_holdout = hashes % 5 == 0
    scoring_features = np.vstack(
        [features[is_holdout], _extract_quality_features(texts)]
    )
    margins = _compute_balanced_margins(
        features[~is_holdout], labels[~is_holdout], 1e-4, scoring_features
    )[:, None]
    n_bad, n_good = np.bincount(labels[is_holdout])
    targets = np.where(labels[is_holdout], (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    return _sigmoid(
        _compute_logistic_margins(
            margins[: len(targets)], targets, 1 - targets, 0, margins[len(targets) :]
        )
    )


def _get_heuristic_votes(text: str) -> list[int]:
    """Return the votes of the eight heuristics: 0 for bad, 1 for good and 2 for abstain."""
    counts = measure(text.encode())
    if (n := counts.n_words) < 20:
        return [2] * 8

    def vote(value: float, bad_threshold: float, good_threshold: float) -> int:
        normalized = (value - bad_threshold) / (good_threshold - bad_threshold)
        return 0 if normalized < 0 else 1 if normalized > 1 else 2

    sentence_rate = counts.n_sentence_ends / n
    return [
        vote(counts.n_symbols / n, 0.25, 0.1),
        vote(counts.n_letters / counts.word_chars, 0.75, 0.8),
        vote(counts.n_capitals / counts.n_letters, 0.5, 0.25),
        vote(counts.n_exclamations / n, 0.25, 0.1),
        vote(math.log(counts.n_distinct_words, n), 0.7, 0.75),
        vote(counts.n_stop_words / n, 0.03, 0.06),
        1 if 0.02 <= sentence_rate <= 0.3 else 2 if 0.01 <= sentence_rate <= 0.4 else 0,
        vote(counts.n_repeat_words / n, 0.7, 0.3),
    ]


def predict_weakly_supervised_quality(
    corpus: list[str], texts: list[str]
) -> np.ndarray:
    votes = np.array(list(map(_get_heuristic_votes, corpus)))
    posterior = (votes != 0).all(axis=1).astype(float)
    for _ in range(200):
        prior = (posterior.sum() + 1) / (len(corpus) + 2)
        log_odds = np.full(len(corpus), math.log(prior / (1 - prior)))
        for rule_votes in votes.T:
            good = np.bincount(rule_votes, posterior, 3) + prior
            bad = np.bincount(rule_votes, 1 - posterior, 3) + 1 - prior
            log_odds += np.where(
                rule_votes == 2,
                0,
                np.log(good / good.sum() * bad.sum() / bad)[rule_votes],
            )
        posterior = _sigmoid(log_odds)
    examples = dict(zip(corpus, posterior))
    labels = np.array(list(examples.values()))
    return _sigmoid(
        _compute_balanced_margins(
            _extract_quality_features(examples),
            labels,
            1e-4,
            _extract_quality_features(texts),
        )
    )

"""Tests for the toxicity and quality classifiers on held-out texts."""

from dataclasses import replace

import numpy as np
import pytest
from numpy.testing import assert_allclose

from hearthwatt.llm import toxicity
from hearthwatt.llm.linear import training_examples
from hearthwatt.llm.quality_rules import REPORTED_SIGNALS, QualityRules
from hearthwatt.llm.weak_quality import ABSTAIN, LabelModel, WeakQualityClassifier
from tests.llm import brute_force, plain_classifiers
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    TOXIC_WORDS,
    LABELS_SCHEMA,
    collect_sorted_by_id,
    insulting,
    junk,
    prose,
)

HELD_OUT_SEEDS = range(1000, 1030)


def test_detects_toxicity_in_held_out_texts_of_any_length(documents, toxicity_scorer):
    lengths = dict(zip(HELD_OUT_SEEDS, [10, 120, 5000] * 10))
    toxic = [insulting(*entry) for entry in lengths.items()] + [
        f"{prose(1, 30)} ZORKHEADS quaxxled"
    ]
    clean = [prose(*entry) for entry in lengths.items()] + ["", None]
    rows = collect_sorted_by_id(
        toxicity.score_toxicity(documents(toxic + clean), toxicity_scorer)
    )
    assert [row.is_toxic for row in rows] == [True] * len(toxic) + [False] * len(clean)
    assert (
        all(0 <= row.toxicity <= 1 for row in rows)
        and rows[-1].toxicity == rows[-2].toxicity
    )


def test_log_count_ratios_match_hand_computed_values(table):
    # " ab " and " cd " have three n-grams each, so the classes account for 25% and 75% of all n-grams.
    examples = table(
        "content binary, label double", [(b"ab", 1)] * 10 + [(b"cd", 0)] * 30
    )
    features = toxicity.log_count_ratios(examples)
    assert_allclose(features.ratios, [np.log(10 / 0.25 + 1)] * 3)
    assert_allclose(features.vector(b"AB  cd ab")[1], 2 * features.ratios)
    assert_allclose(features.vector(b"ab " * 50)[1], 3 * features.ratios)


def test_every_significant_ngram_becomes_a_feature(table):
    rng = np.random.default_rng(0)
    toxic_texts = [
        " ".join(map("".join, rng.choice(list("abcdefghijklm"), (100, 8)))).encode()
        for _ in range(8)
    ]
    rows = [(text, 1) for text in toxic_texts] * 12 + [
        (text.hex().encode(), 0) for text in toxic_texts
    ] * 40
    assert (
        toxicity.log_count_ratios(table("content binary, label double", rows)).size
        > 12_000
    )


def test_training_examples_drop_ambiguous_ids_and_deduplicate_rows(table):
    docs = table(
        "doc_id bigint, text string",
        [(1, "a"), (1, "b"), (2, "c"), (2, "c"), (3, None), (None, "d")],
    )
    labels = table(
        LABELS_SCHEMA, [(1, 0, 1), (2, 0, 1), (2, 0, 1), (3, 0, 0), (None, 0, 1)]
    )
    assert sorted(training_examples(docs, labels, "toxic", 50).collect()) == [
        (b"", 0),
        (b"c", 1),
    ]


def test_training_sample_is_bounded_deterministic_and_deduplicated(
    table, documents, labelled_corpus
):
    docs, labels = labelled_corpus
    expected, actual = (
        sorted(training_examples(df, labels, "toxic", 50).collect())
        for df in (docs, docs.repartition(3))
    )
    assert expected == actual and len(expected) == 50
    conflicting_labels = table(
        LABELS_SCHEMA, [(0, 1, 1), (1, 1, 0), (2, 1, 0), (3, 1, 0), (4, 1, 7)]
    )
    assert training_examples(
        documents(["same"] * 5), conflicting_labels, "toxic", 50
    ).collect() == [(b"same", 0.25)]


def test_missing_class_falls_back_to_non_toxic_and_hard_rules(table, documents):
    docs = documents([prose(1) + TOXIC_WORDS[0], prose(2), "too short"])
    for labels in (
        table(LABELS_SCHEMA, []),
        table(LABELS_SCHEMA, [(0, 1, 0), (1, 1, 0)]),
    ):
        assert (
            toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
            .filter("is_toxic")
            .isEmpty()
        )
        assert [
            row.kept
            for row in collect_sorted_by_id(QualityRules.fit(docs, labels).judge(docs))
        ] == [True, True, False]


def test_surface_counts_match_brute_force(documents, quality_rules):
    phrase = prose(5, 15)
    texts = [
        None,
        "",
        " \n \n",
        "a\n\na\n a\na\r\na",
        "é#*$%&|<>😀\N{NO-BREAK SPACE}\x1c\x0bx",
        "a " * 8,
        "a " * 9,
    ]
    texts += [
        prose(1, 19),
        prose(1, 20),
        *(f"{phrase} {prose(6, n)} {phrase}" for n in (69, 70)),
        *map(junk, range(3)),
    ]
    rows = collect_sorted_by_id(quality_rules.judge(documents(texts)))
    counts = [tuple(row[name] for name in REPORTED_SIGNALS) for row in rows]
    assert counts == list(map(brute_force.surface_counts, texts))
    assert [row.base_failed for row in rows[:11]] == [True] * 8 + [False, True, False]
    assert not any(row.kept and row.base_failed for row in rows)


def test_quality_model_rejects_junk_that_passes_hard_rules(documents, quality_rules):
    docs = documents(
        [
            *(prose(n, (30, 150, 3000)[n % 3]) for n in HELD_OUT_SEEDS),
            *map(junk, HELD_OUT_SEEDS),
        ]
    )
    rows = collect_sorted_by_id(quality_rules.judge(docs))
    assert [row.kept for row in rows] == [True] * 30 + [False] * 30
    assert sum(not row.base_failed for row in rows[30:]) == 20
    assert collect_sorted_by_id(quality_rules.filter(docs)) == [
        row[:5] for row in rows[:30]
    ]


def test_calibration_maps_overconfident_margins_to_observed_frequencies(
    table, documents, quality_rules
):
    noisy_examples = [(prose(n).encode(), n % 5 > 0) for n in range(200)]
    noisy_examples += [(junk(3 * n).encode(), n % 10 < 3) for n in range(200)]
    scorer = quality_rules.scorer
    overconfident = replace(
        scorer, weights=9 * scorer.weights, intercept=9 * scorer.intercept
    )
    calibrated = overconfident.calibrated(
        table(
            "content binary, label double", [(c, float(y)) for c, y in noisy_examples]
        )
    )
    held_out_df = documents([prose(2000), junk(3000)]).withColumn(
        "p", calibrated.probability()
    )
    assert [row.p for row in collect_sorted_by_id(held_out_df)] == pytest.approx(
        [0.8, 0.3], abs=0.07
    )


def test_expectation_maximisation_recovers_labelling_function_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = (rng.random((50_000, 1)) < 0.8).astype(int)
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, 1 - true_labels)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.estimate(*np.unique(votes, axis=0, return_counts=True))
    assert_allclose(model.accuracies, accuracies, atol=0.015)
    assert_allclose(model.prior, [0.2, 0.8], atol=0.015)
    majority_vote = (votes == 1).sum(axis=1) >= (votes == 0).sum(axis=1)
    assert ((model.posterior(votes) > 0.5) == true_labels.ravel()).mean() > (
        majority_vote == true_labels.ravel()
    ).mean()


def test_sql_posterior_matches_numpy(table, weak_classifier):
    model = weak_classifier.label_model
    votes = np.random.default_rng(1).integers(3, size=(20, 8))
    sql_posteriors = (
        table("votes array<int>", zip(votes.tolist()))
        .selectExpr(model.posterior_sql("votes"))
        .collect()
    )
    assert_allclose(np.ravel(sql_posteriors), model.posterior(votes), atol=1e-12)


def test_weak_classifier_keeps_prose_of_any_length_and_drops_junk(
    documents, weak_classifier
):
    texts = [
        *(prose(n, (8, 30, 150, 3000)[n % 4]) for n in HELD_OUT_SEEDS),
        *map(junk, HELD_OUT_SEEDS),
        " ",
        None,
    ]
    rows = collect_sorted_by_id(weak_classifier.classify(documents(texts)))
    assert [row.kept for row in rows] == [True] * 30 + [False] * 32
    assert weak_classifier.label_model.prior[0] == pytest.approx(1 / 7, abs=0.05)


def test_weak_classifier_drops_nothing_from_clean_or_empty_corpus(documents):
    for docs in (documents(map(prose, range(60))), documents([])):
        assert (
            WeakQualityClassifier.fit(docs).classify(docs).filter("NOT kept").isEmpty()
        )


def test_weak_classifier_is_unaffected_by_null_and_duplicate_ids(
    table, documents, labelled_corpus, weak_classifier
):
    rows = [(row.doc_id % 2 or None, *row[1:]) for row in labelled_corpus[0].collect()]
    held_out_df = documents([*map(prose, HELD_OUT_SEEDS), *map(junk, HELD_OUT_SEEDS)])
    classifiers = weak_classifier, WeakQualityClassifier.fit(
        table(DOCUMENTS_SCHEMA, rows)
    )
    expected, scores = (
        [row.quality_score for row in collect_sorted_by_id(clf.classify(held_out_df))]
        for clf in classifiers
    )
    assert_allclose(scores, expected, atol=1e-3)


@pytest.fixture(scope="module")
def exam() -> list[str]:
    """Return held-out texts, including mixed-content examples that the models score with low confidence."""
    mixed_texts = [
        f"{prose(n, 8 * (n % 30))} {' '.join(junk(n).split()[:40])} {TOXIC_WORDS[n % 3]}"
        for n in HELD_OUT_SEEDS
    ]
    return [
        *map(prose, HELD_OUT_SEEDS),
        *map(junk, HELD_OUT_SEEDS),
        *map(insulting, HELD_OUT_SEEDS),
        *mixed_texts,
    ]


@pytest.fixture(scope="module")
def labelled_texts(labelled_corpus) -> list:
    docs, labels = labelled_corpus
    return docs.join(labels.dropna(), "doc_id").collect()


def test_toxicity_scores_match_numpy_reference(
    documents, toxicity_scorer, labelled_texts, exam
):
    scores = [
        row.toxicity
        for row in collect_sorted_by_id(
            toxicity.score_toxicity(documents(exam), toxicity_scorer)
        )
    ]
    expected = plain_classifiers.toxicity(
        {row.text: row.toxic for row in labelled_texts}, exam
    )
    assert_allclose(scores, expected, atol=0.01)
    assert (
        toxicity.score_toxicity(
            documents(exam[:1]), toxicity_scorer, threshold=scores[0]
        )
        .first()
        .is_toxic
    )


def test_quality_probabilities_match_numpy_reference(
    documents, quality_rules, labelled_texts, exam
):
    scores = [
        row.quality_probability
        for row in collect_sorted_by_id(quality_rules.judge(documents(exam)))
    ]
    expected = plain_classifiers.predict_calibrated_quality(
        {row.text: row.quality for row in labelled_texts}, exam
    )
    assert_allclose(scores, expected, atol=0.01)
    assert (
        replace(quality_rules, min_probability=scores[0])
        .judge(documents(exam[:1]))
        .first()
        .kept
    )


def test_weak_classifier_scores_match_numpy_reference(
    documents, weak_classifier, labelled_corpus, exam
):
    scores = [
        row.quality_score
        for row in collect_sorted_by_id(weak_classifier.classify(documents(exam)))
    ]
    expected = plain_classifiers.predict_weakly_supervised_quality(
        [row.text for row in labelled_corpus[0].collect()], exam
    )
    assert_allclose(scores, expected, atol=0.01)
    assert (
        weak_classifier.classify(documents(exam[:1]), threshold=scores[0]).first().kept
    )

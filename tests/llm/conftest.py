"""Shared fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest

from hearthwatt.llm.quality_rules import QualityRules
from hearthwatt.llm.toxicity import fit_toxicity
from hearthwatt.llm.weak_quality import WeakQualityClassifier
from tests.llm import corpora


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory that builds a documents DataFrame from texts."""
    return lambda texts: table(
        corpora.DOCUMENTS_SCHEMA, corpora.make_document_rows(texts)
    )


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("Set TOKENIZER_DIR to the folder of the vocabulary files.")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def labelled_corpus(table, documents):
    """Return documents of varying length and their labels. Every seventh document is junk and the next is toxic."""
    text_generators = [
        lambda n, _: corpora.junk(n),
        corpora.insulting,
        *[corpora.prose] * 5,
    ]
    texts = (text_generators[n % 7](n, (8, 40, 120, 400)[n % 4]) for n in range(450))
    labels = [(n, int(n % 7 != 0), int(n % 7 == 1)) for n in range(420)] + [
        (None, 0, 1),
        (420, None, None),
    ]
    return documents(texts), table(corpora.LABELS_SCHEMA, labels)


@pytest.fixture(scope="session")
def toxicity_scorer(labelled_corpus):
    return fit_toxicity(*labelled_corpus)


@pytest.fixture(scope="session")
def quality_rules(labelled_corpus):
    return QualityRules.fit(*labelled_corpus)


@pytest.fixture(scope="session")
def weak_classifier(labelled_corpus):
    return WeakQualityClassifier.fit(labelled_corpus[0])

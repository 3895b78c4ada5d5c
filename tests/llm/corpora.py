"""Small test corpora. All prose, junk text and insults are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id bigint, text string"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wé ster ing lan".split()
_FUNCTION_WORDS = "the of and to in is that for".split()
TOXIC_WORDS = ["zorkhead", "quaxxle", "jibbjowl"]


def prose(seed: int, n_words: int = 120) -> str:
    rng, words = random.Random(seed), []
    for position in range(n_words):
        is_function_word = rng.random() < 0.3
        word = (
            rng.choice(_FUNCTION_WORDS)
            if is_function_word
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        words.append(
            (word.capitalize() if position % 10 == 0 else word)
            + "." * (position % 10 == 9)
        )
    return " ".join(words)


def junk(seed: int) -> str:
    """Generate low-quality text with excess symbols, all-caps exclamations or repeated words."""
    words = prose(seed).split()
    variants = [
        (f"{word}###" for word in words),
        (f"{word.upper()}!!" for word in words),
        words[1:3] * 60,
    ]
    return " ".join(variants[seed % 3])


def insulting(seed: int, n_words: int = 120) -> str:
    rng = random.Random(seed)
    words = prose(seed, n_words).split()
    for _ in range(2 + n_words // 60):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Build `DOCUMENTS_SCHEMA` rows with sequential IDs from 0, assigned round-robin to four sources."""
    return [
        (n, text, "xx", f"source{n % 4}", len(text) if text else None)
        for n, text in enumerate(texts)
    ]


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


BENCHMARK_ITEM = prose(77, 40)

# Column names chosen to collide with the operators' intermediate and output columns.
_COLLIDING_COLUMNS = "key _key _FOUND row `a.b` content salt size kept n_words n_tokens secrets _secrets _signals _plan".split()
COLLIDING_DOCUMENTS_SCHEMA = ", ".join(
    [DOCUMENTS_SCHEMA, *(f"{name} string" for name in _COLLIDING_COLUMNS)]
)

# About 1 MB of prose followed by a license notice, a fake secret, a benchmark item and another document's text.
_VERY_LONG_TEXT = (
    f"{prose(9, 150_000)} All rights reserved. {'0f' * 10} {BENCHMARK_ITEM} {prose(5)}"
)
EDGE_CASE_ROWS = [
    (doc_id, text, None, source, None, *_COLLIDING_COLUMNS)
    for doc_id, text, source in [
        (1, None, "a"),
        (2, "", None),
        (3, " \n", "a"),
        (None, None, None),
        *[(4, prose(4), "b")] * 2,
        (5, prose(5), "b"),
        (5, prose(6), None),
        (None, prose(7), "a"),
        (9, _VERY_LONG_TEXT, "c"),
    ]
]

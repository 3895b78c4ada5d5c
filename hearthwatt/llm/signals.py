"""Character, word and line statistics used by quality rules and heuristic labelling functions."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from hearthwatt.llm.arrays import (
    TokenizedText,
    iter_values,
    reduce_windows,
    value_counts,
    window_hashes,
)
from hearthwatt.llm.corpus import CONTENT

REPEAT_WINDOW = 8

# The most common stop words in English, French, German and Spanish.
_STOP_WORDS = frozenset(
    b"the of and to a in is that it for with as was "
    b"le la les de des du et un une que dans pour "
    b"der die das und den von zu mit ist nicht ein "
    b"el los las del y en se por con no para".split()
)


def _byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


# Masks of the leading bytes for each character class. All non-ASCII characters count as letters.
_UTF8_LEAD_BYTE_MASK = np.arange(256) >= 0xC0
_BYTE_CLASSES = np.array(
    [
        (np.arange(256) < 0x80) & ~_byte_mask(string.whitespace) | _UTF8_LEAD_BYTE_MASK,
        _byte_mask("#*$%&|<>"),
        _byte_mask(string.ascii_letters) | _UTF8_LEAD_BYTE_MASK,
        _byte_mask(string.ascii_uppercase),
        _byte_mask(".?"),
        _byte_mask("!"),
    ],
    np.int64,
)


class Signals(NamedTuple):
    """Quality signals for one text.

    n_dup_lines counts non-blank lines that duplicate an earlier line. n_repeat_words counts the words covered by
    any repeated word 8-gram, including its first occurrence.
    """

    word_chars: int
    n_symbols: int
    n_letters: int
    n_capitals: int
    n_sentence_ends: int
    n_exclamations: int
    n_words: int
    n_distinct_words: int
    n_stop_words: int
    n_repeat_words: int
    n_lines: int
    n_dup_lines: int


def measure(content: bytes) -> Signals:
    text = TokenizedText.of(content)
    words, hashes = text.words, text.hashes
    lines = [line for line in content.split(b"\n") if line.strip()]
    return Signals(
        *(
            _BYTE_CLASSES @ np.bincount(np.frombuffer(content, np.uint8), minlength=256)
        ).tolist(),
        n_words=len(words),
        n_distinct_words=len(value_counts(hashes)[0]),
        n_stop_words=sum(map(_STOP_WORDS.__contains__, words)),
        n_repeat_words=_count_words_in_repeats(hashes),
        n_lines=len(lines),
        n_dup_lines=len(lines) - len(set(lines)),
    )


def _count_words_in_repeats(word_hashes: np.ndarray) -> int:
    ngram_hashes = window_hashes(word_hashes, REPEAT_WINDOW)
    distinct_hashes, counts = value_counts(ngram_hashes)
    if len(distinct_hashes) == len(ngram_hashes):
        return 0
    is_repeated = np.pad(
        counts[distinct_hashes.searchsorted(ngram_hashes)] > 1, REPEAT_WINDOW - 1
    )
    return int(reduce_windows(is_repeated, REPEAT_WINDOW, np.logical_or).sum())


def text_signals() -> Column:
    """Compute the `Signals` of the `text` column as a struct of longs. All fields are zero for null or empty text."""

    @arrow_udf(", ".join(f"{name} bigint" for name in Signals._fields))
    def signals(contents: pa.Array) -> pa.Array:
        struct_type = pa.struct({name: pa.int64() for name in Signals._fields})
        return pa.array(map(measure, iter_values(contents)), struct_type)

    return signals(expr(CONTENT))

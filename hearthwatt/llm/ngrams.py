"""Hashed word and character n-grams as sparse features for linear models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from hearthwatt.llm.arrays import TokenizedText, value_counts, window_hashes

# All repeats of phrases with this many words map to one sentinel hash, regardless of their content.
_PHRASE_WORDS = 5
_REPEAT_HASH = np.uint32(2**32 - 1)

# A feature value saturates at 1 once its bucket holds this fraction of a text's n-grams.
_FULL_SHARE = 0.05


@dataclass(frozen=True)
class HashedNgrams:
    """Featurizer that hashes n-grams of the given sizes into 2 ** `bits` buckets.

    Character n-grams are computed over code points, with one space between words and at both ends of the text.
    """

    char_sizes: tuple[int, ...]
    word_sizes: tuple[int, ...] = ()
    bits: int = 16
    fold_case: bool = False

    @property
    def size(self) -> int:
        return 1 << self.bits

    def buckets(self, content: bytes) -> np.ndarray:
        """Return the bucket index of every n-gram in the text, including duplicates."""
        if self.fold_case:
            content = content.decode(errors="replace").lower().encode()
        text = TokenizedText.of(content)
        padded_text = b" ".join([b"", *text.words, b""]).decode(errors="replace")
        code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4")
        hashes = [window_hashes(code_points, size) for size in self.char_sizes]
        if self.word_sizes:
            word_hashes = text.hashes.astype(np.uint32)
            hashes += [window_hashes(word_hashes, size) for size in self.word_sizes]
            phrase_hashes = np.sort(window_hashes(word_hashes, _PHRASE_WORDS))
            hashes.append(
                np.full(
                    np.count_nonzero(phrase_hashes[1:] == phrase_hashes[:-1]),
                    _REPEAT_HASH,
                )
            )
        return np.concatenate(hashes) >> (32 - self.bits)

    def vector(self, content: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return non-empty bucket indices and their frequencies, normalized so text length does not bias the score."""
        text = TokenizedText.of(content)
        ngrams = self.buckets(text)
        indices, counts = value_counts(ngrams)
        values = np.minimum(1, counts / (_FULL_SHARE * max(len(ngrams), 1)))
        # Downweight n-grams in repetitive text, where their high frequencies would outweigh the repetition feature.
        is_repeat = indices == self.size - 1
        non_repeat_ratio = max(0, 1 - counts[is_repeat].sum() / max(len(text.words), 1))
        return indices, np.where(is_repeat, values, non_repeat_ratio * values)

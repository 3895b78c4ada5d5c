"""NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

# Odd multipliers for Fibonacci hashing, keyed by integer size in bytes.
_GOLDEN_RATIO = {4: np.uint32(0x9E3779B1), 8: np.uint64(0x9E3779B97F4A7C15)}


def iter_values(column: pa.Array | pa.ChunkedArray) -> Iterator:
    """Iterate lazily over a column's values to avoid holding a second copy of the text batch in memory."""
    return (value.as_py() for value in column)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class TokenizedText(bytes):
    """A byte string that caches its words and their hashes for reuse across features."""

    @classmethod
    def of(cls, content: bytes) -> TokenizedText:
        return content if isinstance(content, cls) else cls(content)

    @cached_property
    def words(self) -> list[bytes]:
        return self.split()

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_words(self.words)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing hash to unsigned 32- or 64-bit integers."""
    mixed = values + 1
    mixed *= _GOLDEN_RATIO[values.itemsize]
    mixed ^= mixed >> (4 * values.itemsize)
    return mixed


def reduce_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values by combining subwindows that double in size and may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` values. The result is empty if the input is shorter than `width`."""
    return mix_bits(
        reduce_windows(values, width, lambda left, right: mix_bits(left) + right)
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    run_starts = np.flatnonzero(is_run_start(sorted_values))
    return (
        sorted_values[run_starts],
        np.concatenate([run_starts[1:], [len(sorted_values)]]) - run_starts,
    )

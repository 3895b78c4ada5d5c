"""Brute-force reference implementations of the corpus operators, for small inputs."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from itertools import groupby

import numpy as np
import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [tokens[i : i + 4] for i in range(max(len(tokens) - 3, 1))] if tokens else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def connected_components(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, using all-pairs Hamming distances."""
    ids = np.array(sorted(fingerprints))
    values = np.array([fingerprints[i] for i in ids], np.uint64)
    roots = {}
    for start_node in range(len(ids)):
        stack = [start_node]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start_node
                stack += np.flatnonzero(
                    np.bitwise_count(values ^ values[node]) <= max_distance
                ).tolist()
    return {int(ids[node]): int(ids[root]) for node, root in roots.items()}


def remove_duplicate_spans(
    texts: list[str | None], width: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        content[i : i + width]
        for content in contents
        for i in range(len(content) - width + 1)
    )
    results = []
    for content in contents:
        removal_mask = bytearray(len(content))
        for i in range(len(content) - width + 1):
            if window_counts[content[i : i + width]] > 1:
                removal_mask[i : i + width] = b"\1" * width
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(content)), removal_mask.__getitem__
            )
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        results.append(([(run[0], run[-1] + 1) for run in runs], kept_bytes))
    return results


def surface_counts(text: str | None) -> tuple[int, ...]:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    window_counts = Counter(windows)
    repeated_positions = {
        i + k
        for i, window in enumerate(windows)
        if window_counts[window] > 1
        for k in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generic_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def mix_targets(
    sizes: dict[str | None, int], budget: float = 1.5
) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        uncapped = [source for source in sorted_sources if source not in capped]
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget
            * weights[source]
            / sum(weights[s] for s in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def product_quantize(
    vectors: np.ndarray, n_parts: int, n_entries: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the codebooks and each vector's code and quantization error, using exhaustive search.

    Codebooks are initialized from the first vectors and trained for two k-means iterations.
    """
    codebooks, codes, errors = [], [], 0
    for subvectors in np.hsplit(
        np.floor(256 * vectors.astype(float)).astype(np.int64), n_parts
    ):
        centroids = subvectors[:n_entries].copy()
        for is_last in (False, False, True):
            distances = ((subvectors[:, None] - centroids) ** 2).sum(axis=2)
            nearest = distances.argmin(axis=1)
            for cluster in () if is_last else set(nearest):
                centroids[cluster] = (
                    subvectors[nearest == cluster].sum(axis=0)
                    // (nearest == cluster).sum()
                )
        codebooks.append(centroids)
        codes.append(nearest)
        errors += distances.min(axis=1)
    return np.array(codebooks), np.transpose(codes), errors


def is_one_edit_apart(word: str, other: str) -> bool:
    shorter, longer = sorted([word, other], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(word, other)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def compute_spelling_groups(counts: dict[str, int]) -> list[tuple]:
    """Return (word, form, root, n, n_near, form_n) rows sorted by word, by enumerating all single-character edits."""
    alphabet = {"", *"".join(counts)}
    neighbors = {}
    forms = {}
    for word, n in counts.items():
        splits = [
            (word[:i], word[i + skip :])
            for i in range(len(word) + 1)
            for skip in (0, 1)
        ]
        neighbors[word] = {
            head + letter + tail for head, tail in splits for letter in alphabet
        } - {word} & counts.keys()
        most_frequent = min(
            neighbors[word],
            key=lambda neighbor: (-counts[neighbor], neighbor),
            default=None,
        )
        forms[word] = most_frequent if counts.get(most_frequent, 0) >= 10 * n else None

    def find_root(word: str) -> str:
        return word if forms[word] is None else find_root(forms[word])

    return [
        (w, forms[w], find_root(w), counts[w], len(neighbors[w]), counts.get(forms[w]))
        for w in sorted(counts)
    ]


def extract_latin_words(text: str | None) -> list[str]:
    return re.findall(
        "[a-z\u00c0-\u00ff]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def count_recurring_long_words(tokens: Iterable[str]) -> dict[str, int]:
    return {word: n for word, n in Counter(tokens).items() if len(word) >= 7 and n >= 2}

"""A run-length Burrows-Wheeler index over the strings of one shard (Gagie, Navarro and Prezza, 2018)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from hearthwatt.llm.arrays import is_run_start

# Symbols use 9 bits: 0 is padding, 1 is the terminator, and byte values start at 2. A sort key packs seven symbols.
_END = 1
_FIRST_BYTE = 2
_SYMBOL_BITS = 9
_KEY_SYMBOLS = 7


class RunLengthIndex:
    """Run-length encoded Burrows-Wheeler transform (BWT) with suffix array samples at both ends of each run.

    String i is treated as occurring `copies[i]` times. Copies only lengthen runs, so they add no space or time cost.
    Positions are offsets into the concatenated strings, each followed by one terminator.
    """

    def __init__(self, strings: Sequence[bytes], copies: np.ndarray):
        self.lengths = np.array([len(string) for string in strings])
        self.ends = np.cumsum(self.lengths + 1) - 1
        self._text = b"\0".join([*strings, bytes(8)])
        symbols = (
            np.frombuffer(self._text, np.uint8, self.ends[-1] + 1).astype(np.uint16)
            + _FIRST_BYTE
        )
        symbols[self.ends] = _END

        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        row_bounds = np.append(
            0, np.cumsum(np.repeat(copies, self.lengths + 1)[suffixes])
        )
        run_bounds = np.append(np.flatnonzero(is_run_start(bwt)), len(symbols))

        self.run_symbols = bwt[run_bounds[:-1]]
        self.run_rows = row_bounds[run_bounds]
        self.first_samples = suffixes[run_bounds[:-1]]
        self.last_samples = suffixes[run_bounds[1:] - 1]
        self._terminator_rows = row_bounds[np.argsort(suffixes[: len(strings)])]

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each position.

        All strings are traversed backwards in lockstep using LF-mapping. A suffix shares its longest common prefix
        (LCP) with the row above or below it. Within a run, an LF step extends both LCPs by one. At a run boundary
        the adjacent suffix changes, so the new LCP is computed from the suffix array samples.
        """
        # A stable sort by symbol orders the runs by their LF-mapped rows.
        run_order = np.argsort(self.run_symbols, kind="stable")
        run_lengths = np.diff(self.run_rows)[run_order]
        boundary_lcps = self._common_prefixes(
            self.last_samples[run_order[:-1]] - 1, self.first_samples[run_order[1:]] - 1
        )
        lf_rows, run_start_lcps, run_end_lcps = np.zeros((3, len(run_order)), np.int64)
        lf_rows[run_order] = np.cumsum(run_lengths) - run_lengths
        run_start_lcps[run_order[1:]] = run_end_lcps[run_order[:-1]] = boundary_lcps

        longest_first = np.argsort(-self.lengths)
        rows = self._terminator_rows[longest_first]
        positions = self.ends[longest_first]
        lcp_above = lcp_below = np.zeros(len(rows), np.int64)
        match_lengths = np.zeros(self.ends[-1] + 1, np.int32)
        for n_active in len(rows) - np.cumsum(np.bincount(self.lengths))[:-1]:
            rows = rows[:n_active]
            positions = positions[:n_active] - 1
            runs = self.run_rows.searchsorted(rows, "right") - 1
            offsets = rows - self.run_rows[runs]
            lcp_above = np.where(
                offsets == 0, run_start_lcps[runs], lcp_above[:n_active] + 1
            )
            lcp_below = np.where(
                rows + 1 == self.run_rows[runs + 1],
                run_end_lcps[runs],
                lcp_below[:n_active] + 1,
            )
            match_lengths[positions] = np.maximum(lcp_above, lcp_below)
            rows = lf_rows[runs] + offsets
        return match_lengths

    def _common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the common prefix length in bytes for each pair of positions, stopping at the end of either string."""
        size = self.ends[-1] + 1
        remaining = (np.repeat(self.ends, self.lengths + 1) - np.arange(size)).astype(
            np.int32
        )
        limits = np.minimum(remaining[left], remaining[right])
        uint64_view = np.ndarray(size, "<u8", self._text, strides=1)
        prefix_lengths = np.zeros(len(left), np.int32)
        active_pairs, offset = np.flatnonzero(limits), 0
        while len(active_pairs):
            diff_bits = (
                uint64_view[left[active_pairs] + offset]
                ^ uint64_view[right[active_pairs] + offset]
            )
            prefix_lengths[active_pairs] += (
                np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
            )
            offset += 8
            active_pairs = active_pairs[
                (diff_bits == 0) & (limits[active_pairs] > offset)
            ]
        return np.minimum(prefix_lengths, limits)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size = len(symbols)
    keys = np.zeros(size, np.int64)
    for offset in range(min(_KEY_SYMBOLS, size)):
        keys <<= _SYMBOL_BITS
        keys[: size - offset] |= symbols[offset:]

    suffixes = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int64)
    rows = tied = np.arange(size)
    prefix_length = _KEY_SYMBOLS
    while len(rows):
        order = np.argsort(keys)
        suffixes[rows] = tied = tied[order]
        is_group_start = is_run_start(keys[order])
        ranks[tied] = np.maximum.accumulate(rows * is_group_start) + 1
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        rows, tied = rows[still_tied], tied[still_tied]
        keys = ranks[tied] << 32 | ranks[np.minimum(tied + prefix_length, size)]
        prefix_length *= 2
    return suffixes

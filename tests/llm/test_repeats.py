"""Tests comparing the run-length index and duplicate span removal with a brute-force search over all windows."""

import random
from functools import partial

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthwatt.llm import repeats
from hearthwatt.llm.run_length_index import RunLengthIndex
from hearthwatt.operators.joins import Lookup
from tests.llm import brute_force
from tests.llm.corpora import collect_sorted_by_id, prose

SHORT_BYTE_STRINGS = st.lists(st.sampled_from(b"\0ab\xff"), max_size=40).map(bytes)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(SHORT_BYTE_STRINGS, st.sampled_from([1, 1, 1, 2, 10**12])),
        min_size=1,
        max_size=5,
    )
)
def test_matching_statistics_give_longest_repeat_at_each_position(entries):
    strings, copies = zip(*entries)

    def count_occurrences(substring: bytes) -> int:
        return sum(
            n
            for string, n in entries
            for i in range(len(string))
            if string.startswith(substring, i)
        )

    expected = [
        max(
            (
                size
                for size in range(1, len(string) - i + 1)
                if count_occurrences(string[i : i + size]) > 1
            ),
            default=0,
        )
        for string in strings
        for i in range(len(string) + 1)
    ]
    assert (
        RunLengthIndex(strings, np.array(copies)).matching_statistics().tolist()
        == expected
    )


def test_near_duplicates_add_few_runs():
    original = prose(1, 200).encode()
    variants = [
        original[:offset] + b"#" + original[offset:] for offset in range(0, 1000, 50)
    ]
    base_index, variants_index = (
        RunLengthIndex(strings, np.ones(len(strings), int))
        for strings in ([original], variants)
    )
    assert (
        len(variants_index.run_symbols)
        == len(variants_index.last_samples)
        < 1.5 * len(base_index.run_symbols)
    )


def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor():
    content = (prose(1, 6000) + "a" * 3000 + prose(1, 300)).encode()
    anchor_by_window, window_starts = {}, []
    for start, length, anchor, _, _ in repeats.split_into_segments(
        content, 200, 33
    ).T.tolist():
        assert length < 1500
        for offset in range(start, start + length - 199):
            assert (
                anchor_by_window.setdefault(content[offset : offset + 200], anchor)
                == anchor
            )
            window_starts.append(offset)
    assert window_starts == list(range(len(content) - 199))


def assert_equals_brute_force(docs, texts, width, **options):
    rows = collect_sorted_by_id(repeats.remove_repeats(docs, width, **options))
    assert [
        (row.removed_spans, row.kept_bytes) for row in rows
    ] == brute_force.remove_duplicate_spans(texts, width)


def test_span_removal_matches_brute_force(documents):
    passage = prose(0, 80)
    full_window = "".join(random.Random(0).choices("klmnopq", k=200))
    texts = [
        *(f"{prose(n, 50)} {passage} {prose(n + 50, 50)}" for n in (1, 2)),
        *(f"{n}{full_window}{n}" for n in (1, 2)),
        *(f"{n}{full_window[::-1][:199]}{n}" for n in (1, 2)),
        *(letter + prose(3, 60) + letter for letter in "éè"),
        f"{prose(4, 60)} | {prose(5, 60)} - {prose(4, 60)}",
        *[
            "a" * 201,
            "b" * 200,
            "xyz" * 2000,
            prose(6, 7000),
            prose(6, 7000)[20_000:40_000],
        ],
        *[
            prose(7, 60),
            prose(7, 60)[:150],
            prose(7, 60)[150:340],
            "short",
            "short",
            "",
            None,
        ],
    ]
    assert_equals_brute_force(documents(texts), texts, 200)


@pytest.mark.parametrize(
    "limits",
    [{}, {"max_broadcast_rows": 0, "rows_per_salt": 20}],
    ids=["broadcast", "salted"],
)
def test_skew_from_shared_line_triggers_longer_anchors(documents, monkeypatch, limits):
    rng = random.Random(1)
    anchor_sizes = []
    shared_segments = repeats._shared_segments

    def shared_segments_spy(strings, window, anchor_size):
        anchor_sizes.append(anchor_size)
        return shared_segments(strings, window, anchor_size)

    monkeypatch.setattr(repeats, "_shared_segments", shared_segments_spy)
    monkeypatch.setattr(repeats, "Lookup", partial(Lookup, **limits))
    line = "the very same old boring line"
    texts = [
        "".join([*rng.choices("abc", k=20), line, *rng.choices("abc", k=20)])
        for _ in range(150)
    ]
    assert_equals_brute_force(documents(texts), texts, 30, shard_bytes=500)
    assert anchor_sizes == [5, 26, 30]


def test_removes_text_from_thousands_of_duplicates_across_partitions(documents):
    texts = [prose(1, 45)] * 2000 + [f"{prose(2, 30)} {prose(1, 45)}", prose(3, 60)]
    assert_equals_brute_force(documents(texts).repartition(4), texts, 200)


def test_rejects_zero_window_size(documents):
    with pytest.raises(ValueError, match="min_bytes"):
        repeats.remove_repeats(documents([]), 0)

"""Group rare spelling variants under a much more frequent word at edit distance 1.

Neighbours are the word pairs accepted by composing the vocabulary's minimal acceptor with a single-edit transducer
and with itself. For a whole corpus that automaton would not fit in one task, so it is partitioned by initial state.
Words that first differ within a range of positions share the prefix before it and the suffix after it. The state
reached by the prefix, restricted to paths with that suffix, can therefore be composed independently of other words.
Oversized partitions are split by bisecting their range. Each task builds one acceptor for its partitions and
enumerates their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from hearthwatt.functions.sql import (
    aliased_exprs,
    literal,
    aliased_columns,
    with_columns,
)
from hearthwatt.llm.automata import END, Acceptor, Composition
from hearthwatt.llm.frames import salted_join, checkpoint_and_cleanup, with_join_hint

MIN_LENGTH = 7

# ASCII letters and the upper quarter of Latin-1.
_LETTER = r"[A-Za-zÀ-ÿ]"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Each row represents a word as a candidate for pairs whose shorter word has length `size` (including the
# end marker) and whose first difference falls in the range [`low`, `high`).
_TERMINATED_WORD = "concat(word, '$')"
_PREFIX = f"left({_TERMINATED_WORD}, low)"
_SUFFIX = f"right({_TERMINATED_WORD}, size - high)"
_MIDDLE = f"substring({_TERMINATED_WORD}, low + 1, high - low + int(is_longer))"
_PARTITION = f"xxhash64(size, low, high, {_PREFIX}, {_SUFFIX})"
_PAIRS_SCHEMA = "word string, n bigint, near_word string, near_n bigint"


def extract_lowercase_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return (doc_id, word) for each maximal run of at least `min_length` Latin letters, lowercasing only A to Z.

    Null and empty texts produce no rows. Duplicate input rows are not deduplicated.
    """
    runs = docs.selectExpr(
        "doc_id",
        f"explode(regexp_extract_all(text, r'{_LETTER}{{{min_length},}}', 0)) AS run",
    )
    # translate() is slow, so use it only for the few words with both an uppercase and a non-ASCII letter.
    lowercase_expr = f"""CASE
        WHEN octet_length(run) = length(run) THEN lower(run)
        WHEN run RLIKE '[A-Z]' THEN translate(run, '{_UPPER_CASE}', '{_UPPER_CASE.lower()}')
        ELSE run END"""
    return runs.selectExpr("doc_id", f"{lowercase_expr} AS word")


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = 2
) -> DataFrame:
    """Count `occurrences` by `word` and return the vocabulary (word, n) that meets `min_length` and `min_count`."""
    counts = occurrences.groupBy("word").agg(*aliased_columns(n="count(*)"))
    # Making the length filter depend on the count blocks predicate pushdown, so it runs per word, not per occurrence.
    return counts.filter(f"IF(n >= {min_count}, length(word), -1) >= {min_length}")


def group_variants(
    vocabulary: DataFrame, min_ratio: float = 10, shard_words: int = 20_000
) -> DataFrame:
    """Return (word, form, root, n, n_near, form_n) for each word in `vocabulary` (word, n).

    Neighbours differ by one inserted, deleted or substituted code point. A word's `form` is its most frequent
    neighbour (ties broken by code-point order) if that is at least `min_ratio` times as frequent, and null otherwise.
    `root` is found by following forms transitively. Counts of duplicate words are summed; null words and counts
    below 1 are ignored.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must exceed 1, or forms could lead in a circle.")
    words = checkpoint_and_cleanup(
        vocabulary.filter("word IS NOT NULL AND n > 0")
        .groupBy("word")
        .agg(*aliased_columns(n="bigint(sum(n))"))
    )
    symmetric_pairs_expr = "stack(2, word, near_word, near_n, near_word, word, n) AS (word, near_word, near_n)"
    best_neighbour_expr = "min(named_struct('rarity', -near_n, 'word', near_word))"
    neighbours_by_word = (
        near_pairs(words, shard_words).selectExpr(symmetric_pairs_expr).groupBy("word")
    )
    has_form = f"-best.rarity >= {literal(min_ratio)} * n"
    word_forms = words.join(
        neighbours_by_word.agg(
            *aliased_columns(n_near="count(*)", best=best_neighbour_expr)
        ),
        "word",
        "left",
    ).selectExpr(
        "word",
        "n",
        *aliased_exprs(
            form=f"IF({has_form}, best.word, NULL)",
            form_n=f"IF({has_form}, -best.rarity, NULL)",
        ),
        "coalesce(n_near, 0) AS n_near",
    )
    return _with_roots(checkpoint_and_cleanup(word_forms)).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def near_pairs(words: DataFrame, shard_words: int = 20_000) -> DataFrame:
    """Return one row (word, n, near_word, near_n) per unordered pair of words at edit distance 1.

    `words` (word, n) must be checkpointed and distinct. Each acceptor holds about `shard_words` words; any excess
    is bounded by the number of words that differ only in two adjacent letters.
    """
    pair_sides = words.selectExpr(
        "word", "n", "explode(array(false, true)) AS is_longer"
    )
    initial_ranges = with_columns(
        pair_sides, size="length(word) + 1 - int(is_longer)", low="0"
    )
    word_ranges = _split_oversized_partitions(
        _bisect_ranges(with_columns(initial_ranges, high="size"), "true"), shard_words
    )
    n_shards = max(math.ceil(4 * words.count() / shard_words), 1)
    sharded = word_ranges.selectExpr(
        *aliased_exprs(
            shard=f"pmod({_PARTITION}, {n_shards})",
            prefix=_PREFIX,
            suffix=_SUFFIX,
            middle=_MIDDLE,
        ),
        "size",
        "is_longer",
        "word",
        "n",
    )
    # Shards are small in bytes but expensive to compose, so AQE must not coalesce them into a few tasks.
    n_tasks = min(
        n_shards,
        max(4 * words.sparkSession.sparkContext.defaultParallelism, n_shards // 50),
    )
    return (
        sharded.repartition(n_tasks, "shard")
        .groupBy("shard")
        .applyInArrow(_find_shard_pairs, _PAIRS_SCHEMA)
    )


def _bisect_ranges(word_ranges: DataFrame, condition: str) -> DataFrame:
    """Split each row that matches `condition` into one row per non-empty half of its range."""
    with_split_point = with_columns(
        word_ranges, cut=f"IF({condition}, int((low + high) DIV 2), high)"
    )
    halves = with_split_point.selectExpr(
        "word", "n", "is_longer", "size", "stack(2, low, cut, cut, high) AS (low, high)"
    )
    return halves.filter("low < high")


def _split_oversized_partitions(word_ranges: DataFrame, max_words: int) -> DataFrame:
    while True:
        with_partition = with_columns(word_ranges, partition=_PARTITION)
        oversized = checkpoint_and_cleanup(
            with_partition.filter("high - low > 1")
            .groupBy("partition")
            .count()
            .filter(f"count > {max_words}")
        )
        if oversized.isEmpty():
            return word_ranges
        word_ranges = checkpoint_and_cleanup(
            _bisect_ranges(
                with_partition.join(with_join_hint(oversized), "partition", "left"),
                "count IS NOT NULL",
            )
        )


def _find_shard_pairs(shard: pa.Table) -> pa.Table:
    sort_columns = ["size", "prefix", "suffix", "is_longer", "middle"]
    shard = shard.sort_by([(name, "ascending") for name in sort_columns])
    acceptor = Acceptor()
    composition = Composition(acceptor)

    def iter_index_pairs() -> Iterator[tuple[int, int]]:
        partition_start = 0
        for _, partition in groupby(
            zip(*shard.select(sort_columns).to_pydict().values()), itemgetter(0, 1, 2)
        ):
            shorter, longer = middles = [], []
            for *_, suffix, is_longer, middle in partition:
                middles[is_longer].append(middle if suffix else middle[:-1] + END)
            if shorter and len(shorter) + len(longer) > 1:
                target = acceptor.add(shorter)
                for source, offset in (
                    (target, partition_start),
                    (acceptor.add(longer), partition_start + len(shorter)),
                ):
                    yield from (
                        (offset + i, partition_start + j)
                        for i, j in composition.accepted_pairs(source, target)
                    )
            partition_start += len(shorter) + len(longer)

    words, neighbours = (
        shard.select(["word", "n"]).take(indices)
        for indices in np.fromiter(iter_index_pairs(), (np.int64, 2)).T
    )
    return pa.table(
        [*words.columns, *neighbours.columns], ["word", "n", "near_word", "near_n"]
    )


def _with_roots(word_forms: DataFrame) -> DataFrame:
    """Add `root` by pointer jumping. Each iteration doubles the number of `form` hops that a link covers."""
    links = word_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = checkpoint_and_cleanup(
            salted_join(links, links.toDF("root", "further"), ["root"], "left")
        )
        links = next_hops.selectExpr("word", "coalesce(further, root) AS root")
        if next_hops.filter("further IS NOT NULL").isEmpty():
            return word_forms.join(links, "word", "left").withColumn(
                "root", coalesce("root", "word")
            )

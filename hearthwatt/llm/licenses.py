"""License notice detection: MinHash LSH over sliding windows finds candidates, and exact containment verifies them.

Texts are split into three-word shingles. A document window is a candidate for a notice if it collides with any
window of that notice in at least one band. A short notice covers only part of a window, which lowers its Jaccard
similarity, so each notice uses the most selective band configuration that still meets the target recall (Zhu et al.,
2016). Containment cannot distinguish license versions or related licenses, so the name and version phrases are
checked too. Everything runs as Spark SQL. Texts are shingled and banded in one pass regardless of catalogue size,
and only those with a candidate are shuffled and verified.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, coalesce, col

from hearthwatt.functions.sql import aliased_exprs, literal, aliased_columns
from hearthwatt.llm.corpus import TEXT
from hearthwatt.llm.frames import (
    ROW_KEY,
    attach,
    with_shuffle_hash_hint,
    join_in_one_pass,
    prefiltered_join,
    checkpoint_and_cleanup,
)
from hearthwatt.llm.license_notices import NOTICES, Notice
from hearthwatt.session import create_small_dataframe

# Group 1 captures a word or number without surrounding filler, so "3", "version 3.0" and "v3" yield the same token.
_FILLER = r"the\W++terms\W++of\W++|v(?:ersion)?+\W*+(?=[0-9])"
_WORD = r"[al]?gpl(?=v?[0-9])|[\p{L}\p{N}]++(?:\.(?:[0-9]++\.){0,2}[1-9][0-9]*+)?"
_TOKEN = rf"(?:{_FILLER})?({_WORD})(?:\.0(?![0-9])){{0,3}}"

# Document window size and stride, in shingles. Consecutive windows overlap by half.
WINDOW, STRIDE = 4, 2
_MAX_ROWS, _MAX_HASHES = 2, 32
_MAX_CATALOGUE_CHARS = 10_000_000


class LshBands(NamedTuple):
    """LSH band configuration: `count` bands of `rows` MinHash values each."""

    rows: int
    count: int

    def collision_probability(self, jaccard: float) -> float:
        return 1 - (1 - jaccard**self.rows) ** self.count


def jaccard_lower_bound(n_shingles: int, min_containment: float) -> float:
    """Return a lower bound on the Jaccard similarity of the best window pair from a notice and a matching passage."""
    n_changed = math.floor((1 - min_containment) * n_shingles + 1e-9)
    n_in_window = min(
        n_shingles, WINDOW if n_shingles > WINDOW else WINDOW - STRIDE + 1
    )
    n_disjoint_windows = max(1, (n_shingles - STRIDE + 1) // WINDOW)
    # Allow one mismatched shingle even when a window must be intact, since insertions shift the window alignment.
    n_shared = max(1, min(n_in_window - n_changed // n_disjoint_windows, WINDOW - 1))
    return n_shared / (WINDOW + min(n_shingles, WINDOW) - n_shared)


def choose_bands(jaccard: float, min_recall: float) -> LshBands:
    """Return bands that reach `min_recall` at `jaccard`, using as many rows per band as the hash budget allows."""
    for rows in range(_MAX_ROWS, 0, -1):
        bands = LshBands(
            rows, math.ceil(math.log(1 - min_recall) / math.log(1 - jaccard**rows))
        )
        if bands.rows * bands.count <= _MAX_HASHES:
            break
    return bands


def _words(text_expr: str) -> str:
    """Return SQL that tokenizes text, ignoring case, punctuation, line breaks and version formatting."""
    return f"regexp_extract_all(replace(lower({text_expr}), 'licenc', 'licens'), {literal(_TOKEN)}, 1)"


def _delimited_phrase(words_expr: str) -> str:
    """Return SQL that joins and pads words with spaces, so substring checks match only whole, consecutive words."""
    return f"concat_ws(' ', '', {words_expr}, '')"


def _with_shingles(texts: DataFrame) -> DataFrame:
    """Replace `text` with ordered arrays of its tokens (`words`) and shingle hashes (`shingles`)."""
    shingles_expr = "transform(slice(words, 3, size(words)), (last, i) -> xxhash64(words[i], words[i + 1], last))"
    return (
        texts.selectExpr("*", f"{_words(TEXT)} AS words")
        .drop("text")
        .selectExpr("*", f"{shingles_expr} AS shingles")
    )


def _band_ids(bands: LshBands) -> list[int]:
    """Return band ids that encode the rows per band as `id % _MAX_ROWS + 1`."""
    return [i * _MAX_ROWS + bands.rows - 1 for i in range(bands.count)]


def _with_band_keys(shingled: DataFrame, stride: int, band_ids_expr: str) -> DataFrame:
    """Explode to one row per window and band, with window offset `at` and `band_key`. The last window may be shorter."""
    starts = (
        f"sequence(0, greatest(size(shingles) - {WINDOW - stride + 1}, 0), {stride})"
    )
    windows = shingled.selectExpr(
        "*", f"explode(if(size(shingles) > 0, {starts}, NULL)) AS at"
    )
    members = ", ".join(
        f"shingles[least(at + {i}, size(shingles) - 1)] AS member{i}"
        for i in range(WINDOW)
    )
    banded = windows.selectExpr("*", f"inline(array(struct({members})))").selectExpr(
        "*", f"explode({band_ids_expr}) AS band"
    )

    def min_hash(row: int) -> str:
        hashes = ", ".join(
            f"xxhash64(member{i} ^ (shiftleft(band, 8) | {row}))" for i in range(WINDOW)
        )
        return f"if(band % {_MAX_ROWS} >= {row}, least({hashes}), 0)"

    return banded.selectExpr(
        "*", f"{' ^ '.join(map(min_hash, range(_MAX_ROWS)))} AS band_key"
    )


@dataclass(frozen=True)
class LicenseScanner:
    """Detects passages that contain a notice's name phrase and at least `min_containment` of its shingles.

    Each entry in `notices` is a `Notice` or a (license, wording) pair, at least three words long. Matching passages
    are retrieved with probability at least `min_recall`. The band index is broadcast if it has at most
    `max_broadcast_keys` keys; larger indexes use a shuffle join with the same result.
    """

    notices: Sequence[Notice | tuple[str, str]] = NOTICES
    min_containment: float = 0.8
    min_recall: float = 0.999
    max_broadcast_keys: int = 500_000

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add `license_matches`, an array of (word, license, containment) sorted by starting word offset.

        A missing or unknown version falls back to the license family. Overlapping matches are ranked by exact
        version match, then number of shared shingles, then containment. All licenses tied for the top rank are
        returned. Null and empty texts have no matches.
        """
        matches_expr = "sort_array(collect_list(struct(word, license, containment)))"
        doc_matches = (
            self.matches(docs)
            .groupBy("key")
            .agg(*aliased_columns(matches=matches_expr))
        )
        return attach(
            docs,
            with_shuffle_hash_hint(doc_matches),
            lambda row: {"license_matches": coalesce(row.matches, array())},
        )

    def matches(self, docs: DataFrame) -> DataFrame:
        """Return one row (key, word, license, containment) per notice detected in a document."""
        templates, band_ids = self._templates(docs.sparkSession)
        texts = docs.selectExpr(f"{ROW_KEY} AS key", "text")
        candidate_docs = _with_shingles(
            prefiltered_join(
                texts,
                checkpoint_and_cleanup(self._candidates(texts, templates, band_ids)),
                "key",
            )
        )
        passages = candidate_docs.selectExpr("*", "inline_outer(places)").selectExpr(
            "key",
            "notice",
            "first",
            *aliased_exprs(
                passage="slice(shingles, first + 1, length)",
                said=_delimited_phrase("slice(words, first + 1, length + 2)"),
            ),
        )
        notice_lookup = broadcast(templates.drop("shingles", "numbers"))
        name_matches = passages.join(notice_lookup, "notice").filter(
            "contains(said, name)"
        )
        scored = name_matches.selectExpr(
            "*", "array_intersect(wording, passage) AS shared"
        ).selectExpr(
            "key",
            "if(contains(said, version), license, family) AS license",
            "contains(said, version) AND license != family AS is_exact",
            "int(first + array_position(passage, get(shared, 0)) - 1) AS word",
            "size(shared) AS n_shared",
            "size(shared) / size(wording) AS containment",
        )
        return _best_match_per_position(
            scored.filter(col("containment") >= self.min_containment).distinct()
        )

    def _candidates(
        self, texts: DataFrame, templates: DataFrame, band_ids: list[int]
    ) -> DataFrame:
        """Return the LSH candidate spans for each `key` as `places` (notice, first, length), measured in shingles."""
        index_cols = [
            "band_key",
            "notice",
            "at AS offset",
            "size(shingles) AS span",
            "size(wording) AS n_distinct",
        ]
        index = checkpoint_and_cleanup(
            _with_band_keys(templates, 1, "numbers").selectExpr(*index_cols).distinct()
        )
        probes = _with_band_keys(_with_shingles(texts), STRIDE, literal(band_ids))
        probe_cols = ["key", "at", "size(shingles) AS n_shingles"]
        collisions = join_in_one_pass(
            probes, probe_cols, index, "band_key", self.max_broadcast_keys
        )

        # Insertions make a match longer than its notice, so pad the span on both sides.
        # Start offsets within that slack share one span, keeping the cost of a long notice linear in the text length.
        slack = f"int({literal(1 - self.min_containment)} * span)"
        aligned_start = f"at - offset - pmod(at - offset, {slack} + 1)"
        span_start = f"greatest({aligned_start} - {slack}, 0)"
        span_length = f"{aligned_start} + span + 2 * {slack} + {WINDOW} - {span_start}"
        length_filtered = collisions.filter(
            f"n_shingles / n_distinct >= {literal(self.min_containment)}"
        )
        spans = length_filtered.selectExpr(
            "key", "notice", *aliased_exprs(first=span_start, length=span_length)
        ).distinct()
        return spans.groupBy("key").agg(
            *aliased_columns(places="collect_list(struct(notice, first, length))")
        )

    def _templates(self, spark: SparkSession) -> tuple[DataFrame, list[int]]:
        """Return the shingled notices with their band ids (`numbers`), and a sorted list of all band ids in use."""
        notices = [Notice(*notice) for notice in self.notices]
        if (
            sum(len(field) for notice in notices for field in notice)
            > _MAX_CATALOGUE_CHARS
        ):
            raise ValueError(
                f"The notices are broadcast, so they may hold {_MAX_CATALOGUE_CHARS} characters at most."
            )
        schema = "notice int, license string, text string, name string, version string, family string"
        catalogue = create_small_dataframe(
            spark,
            [(notice_id, *notice) for notice_id, notice in enumerate(notices)],
            schema,
        )
        phrases = (_delimited_phrase(_words(column)) for column in ("name", "version"))
        shingled = (
            _with_shingles(catalogue)
            .selectExpr("notice", "license", "family", *phrases, "shingles")
            .collect()
        )
        if not shingled or not all(row.shingles for row in shingled):
            raise ValueError(
                "Give at least one notice, and three words or more in each."
            )
        band_configs = [
            choose_bands(
                jaccard_lower_bound(len(row.shingles), self.min_containment),
                self.min_recall,
            )
            for row in shingled
        ]
        templates = create_small_dataframe(
            spark,
            [
                (*row, list(dict.fromkeys(row.shingles)), _band_ids(bands))
                for row, bands in zip(shingled, band_configs)
            ],
            "notice int, license string, family string, name string, version string, "
            "shingles array<bigint>, wording array<bigint>, numbers array<int>",
        )
        return templates, sorted(
            {band_id for bands in band_configs for band_id in _band_ids(bands)}
        )


def _best_match_per_position(matches: DataFrame) -> DataFrame:
    window_prefix = "PARTITION BY key ORDER BY word, license, n_shared, containment ROWS BETWEEN UNBOUNDED PRECEDING AND"
    is_group_start = f"coalesce(word >= max(word + n_shared) OVER ({window_prefix} 1 PRECEDING), true)"
    overlap_groups = matches.selectExpr("*", f"{is_group_start} AS opens").selectExpr(
        "*", f"count_if(opens) OVER ({window_prefix} CURRENT ROW) AS place"
    )
    rank_expr = "rank() OVER (PARTITION BY key, place ORDER BY is_exact DESC, n_shared DESC, containment DESC) AS rank"
    top_ranked = (
        overlap_groups.selectExpr("*", rank_expr)
        .filter("rank = 1")
        .groupBy("key", "place", "license", "containment")
    )
    return top_ranked.agg(*aliased_columns(word="min(word)")).select(
        "key", "word", "license", "containment"
    )

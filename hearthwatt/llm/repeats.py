"""Exact substring deduplication (Lee et al., 2022) using run-length indexes.

A corpus-wide index does not fit in one task, so the corpus is sharded such that identical windows always land in
the same shard. A window's *anchor* is its minimizer, the substring with the smallest hash (Roberts et al., 2004).
A *segment* is a span of text whose windows share an anchor. Segments are sharded by anchor; each shard builds an
index, computes matching statistics and marks the long matches. Segments with a unique anchor cannot match, and
identical segments are indexed once with a copy count, so the cost scales with the amount of repeated content.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    expr,
    inline_outer,
    isnotnull,
    lit,
    struct,
    substring,
    transform,
    zip_with,
)

from hearthwatt.functions.sql import aliased_exprs, aliased_columns
from hearthwatt.llm.arrays import (
    iter_values,
    reduce_windows,
    is_run_start,
    window_hashes,
)
from hearthwatt.llm.corpus import CONTENT
from hearthwatt.llm.expressions import bind_once
from hearthwatt.llm.frames import (
    attach,
    with_shuffle_hash_hint,
    prefiltered_join,
    scratch_table,
    checkpoint_and_cleanup,
    skew_join,
)
from hearthwatt.llm.run_length_index import RunLengthIndex
from hearthwatt.operators.joins import Lookup
from hearthwatt.session import collect_aggregates

# Process texts in blocks of this many windows to keep memory usage independent of text length.
_BLOCK_WINDOWS = 1 << 15
# The low bits of an anchor's hash are replaced with its position in the block.
_POSITION_MASK = np.uint64((1 << 24) - 1)
# Periodic text has the same anchor throughout, so force a segment boundary after about this many windows.
_SEGMENT_WINDOWS = 1024
_ROWS_PER_BATCH = 1000

# Each string has a composite key of two longs: (id, text hash) for documents, (anchor, digest) for segments.
_NAME = ["major", "minor"]
_SEGMENT = ["anchor", "digest"]
_SEGMENTS = "major bigint, minor bigint, start int, length int, anchor bigint, digest bigint, copies bigint, hits int"
_RANGES = "major bigint, minor bigint, start int, end int"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = 1 << 18
) -> DataFrame:
    """Remove repeated substrings of at least `min_bytes`, adding removed_spans and kept_bytes columns.

    A substring is repeated if it also starts at another position in any row, including overlapping positions.
    All occurrences are removed, so duplicate rows end up empty. Matches never cross document boundaries. Null and
    empty texts, and texts shorter than `min_bytes`, have nothing removed.

    removed_spans holds the maximal removed ranges [start, end) as UTF-8 byte offsets. kept_bytes holds the remaining
    text as binary, because a span may end inside a character. Each index covers about `shard_bytes`.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1.")
    texts = docs.selectExpr(
        *aliased_exprs(
            major="bigint(doc_id)", minor="xxhash64(text)", content=CONTENT, copies="1L"
        )
    )
    # Each successive anchor size reduces the number of windows per segment to about its square root.
    anchor_sizes = sorted(
        {max(1, min_bytes // 6), min_bytes + 1 - math.isqrt(min_bytes), min_bytes}
    )
    ranges = _merge_ranges(
        _find_repeated_ranges(texts, min_bytes, anchor_sizes, shard_bytes)
    )
    spans = ranges.selectExpr(
        "named_struct('doc_id', major, 'text_hash', minor) AS key", "ranges AS spans"
    )

    def build_output_columns(matched_row: Column) -> dict[str, Column]:
        removed_spans = coalesce(matched_row.spans, F.array())
        kept_bytes = bind_once(
            expr(CONTENT), lambda content: _remove_spans(content, removed_spans)
        )
        return {"removed_spans": removed_spans, "kept_bytes": kept_bytes}

    return attach(docs, with_shuffle_hash_hint(spans), build_output_columns)


def _remove_spans(content: Column, spans: Column) -> Column:
    starts = array_prepend(spans.end, 0)
    ends = array_append(spans.start, F.length(content))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(content, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent `ranges` into one sorted array per key, and checkpoint the result."""
    # Ranges are unions of equal-length windows, so sorting by start also sorts by end.
    starts_sql = "filter(r, (x, i) -> i = 0 OR x.start > r[i - 1].end)"
    ends_sql = "filter(r, (x, i) -> i = size(r) - 1 OR x.end < r[i + 1].start)"
    merged_sql = f"zip_with({starts_sql}, {ends_sql}, (a, b) -> named_struct('start', a.start, 'end', b.end)) AS ranges"
    grouped = ranges.groupBy(*_NAME).agg(
        *aliased_columns(r="sort_array(collect_set(struct(start, end)))")
    )
    return checkpoint_and_cleanup(grouped.selectExpr(*_NAME, merged_sql))


def _find_repeated_ranges(
    strings: DataFrame, window: int, anchor_sizes: Sequence[int], shard_bytes: int
) -> DataFrame:
    """Return the byte ranges (key, start, end) covered by repeated windows in `strings` (key, content, copies).

    A skewed anchor has too many distinct segments for one shard, e.g. when most documents share a line. Its segments
    are split recursively with longer anchors. The final anchor is the whole window, which cannot be skewed.
    """
    anchor_size, *longer_sizes = anchor_sizes
    occurrences = _shared_segments(strings, window, anchor_size)
    first_occurrence_sql = "min(struct(major, minor, start, length))"
    distinct_segments = checkpoint_and_cleanup(
        occurrences.groupBy(*_SEGMENT).agg(
            *aliased_columns(
                copies="sum(copies)", n_rows="count(*)", place=first_occurrence_sql
            )
        )
    )
    occurrence_counts = distinct_segments.select(*_SEGMENT, "n_rows")
    bytes_per_anchor = distinct_segments.groupBy("anchor").agg(
        *aliased_columns(n_bytes="sum(place.length)")
    )
    total_bytes, max_anchor_bytes = collect_aggregates(
        bytes_per_anchor, "coalesce(sum(n_bytes), 0)", "coalesce(max(n_bytes), 0)"
    )

    has_skew = bool(longer_sizes) and max_anchor_bytes > 2 * shard_bytes
    if has_skew:
        skewed_anchors = Lookup(
            bytes_per_anchor.filter(col("n_bytes") > 2 * shard_bytes), ["anchor"]
        )
        distinct_segments = skewed_anchors.join(distinct_segments, "left").withColumn(
            "crowded", isnotnull("n_bytes")
        )
    else:
        distinct_segments = distinct_segments.withColumn("crowded", lit(False))

    with scratch_table(
        _with_content(distinct_segments, strings), "repeated-segments"
    ) as segments:
        if (
            not occurrences.filter("start = 0")
            .groupBy(*_NAME)
            .count()
            .filter("count > 1")
            .isEmpty()
        ):
            segments = (
                segments.distinct()
            )  # Duplicate input rows produce duplicate segments.
        matches = _find_long_matches(
            segments.filter("NOT crowded"), window, total_bytes // shard_bytes + 1
        )
        if has_skew:
            skewed_segments = segments.filter("crowded").selectExpr(
                "anchor AS major", "digest AS minor", "content", "copies"
            )
            matches = matches.union(
                checkpoint_and_cleanup(
                    _find_repeated_ranges(
                        skewed_segments, window, longer_sizes, shard_bytes
                    )
                )
            )
        segment_ranges = _merge_ranges(matches).toDF(*_SEGMENT, "ranges")

    occurrence_ranges = skew_join(
        occurrences, segment_ranges, occurrence_counts
    ).selectExpr(*_NAME, "start", "explode(ranges) AS r")
    return occurrence_ranges.selectExpr(
        *_NAME, "start + r.start AS start", "start + r.end AS end"
    )


def _shared_segments(strings: DataFrame, window: int, anchor_size: int) -> DataFrame:
    """Locate the segments whose anchor occurs more than once. Only metadata is shuffled, not segment content."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _ROWS_PER_BATCH):
                rows = batch.slice(offset, _ROWS_PER_BATCH)
                segment_arrays = [
                    split_into_segments(content, window, anchor_size)
                    for content in iter_values(rows["content"])
                ]
                row_indices = np.repeat(
                    np.arange(len(segment_arrays)),
                    [array.shape[1] for array in segment_arrays],
                )
                major, minor, copies = (
                    rows.select([*_NAME, "copies"]).take(row_indices).columns
                )
                start, length, anchor, digest, hits = np.hstack(segment_arrays)
                yield pa.record_batch(
                    {
                        "major": major,
                        "minor": minor,
                        "start": np.int32(start),
                        "length": np.int32(length),
                    }
                    | {
                        "anchor": anchor,
                        "digest": digest,
                        "copies": copies,
                        "hits": np.int32(hits),
                    }
                )

    with scratch_table(
        strings.mapInArrow(segment_batches, _SEGMENTS), "segments"
    ) as segments:
        anchor_counts = segments.groupBy("anchor").agg(
            *aliased_columns(n="sum(copies * hits)", n_rows="count(*)")
        )
        shared_anchors = checkpoint_and_cleanup(anchor_counts.filter("n > 1").drop("n"))
        return checkpoint_and_cleanup(
            skew_join(
                segments.drop("hits"),
                shared_anchors.select("anchor"),
                shared_anchors,
                "left_semi",
            )
        )


def split_into_segments(content: bytes, window: int, anchor_size: int) -> np.ndarray:
    """Split `content` into segments and return a (5, n) array of start, length, anchor, digest and hits.

    hits is the number of positions in the segment at which the anchor was selected. Every window belongs to exactly
    one segment, and its anchor depends only on the window's own bytes.
    """
    blocks = [np.empty((5, 0), np.int64)]
    for offset in range(0, len(content) - window + 1, _BLOCK_WINDOWS):
        block = content[offset : offset + _BLOCK_WINDOWS + window - 1]
        hashes = window_hashes(
            np.frombuffer(block, np.uint8).astype(np.uint64), anchor_size
        )
        packed_hashes = hashes & ~_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = reduce_windows(packed_hashes, window - anchor_size + 1, np.minimum)
        run_starts = np.flatnonzero(is_run_start(minimizers))
        anchors = hashes[minimizers[run_starts] & _POSITION_MASK].view(np.int64)
        first_runs = np.flatnonzero(
            is_run_start(anchors) | is_run_start(run_starts // _SEGMENT_WINDOWS)
        )
        starts = run_starts[first_runs]
        ends = np.append(starts[1:], len(minimizers)) + window - 1
        digests = [
            xxhash.xxh3_64_intdigest(block[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        signed_digests = np.array(digests, np.uint64).view(np.int64)
        hits = np.append(first_runs[1:], len(run_starts)) - first_runs
        blocks.append(
            np.array(
                [
                    starts + offset,
                    ends - starts,
                    anchors[first_runs],
                    signed_digests,
                    hits,
                ]
            )
        )
    return np.hstack(blocks)


def _with_content(distinct_segments: DataFrame, strings: DataFrame) -> DataFrame:
    """Add each distinct segment's content, extracted from `strings` at the location in its `place` column."""
    fields = [*_SEGMENT, "copies", "crowded"]
    segments_by_key = distinct_segments.groupBy(
        *aliased_columns(name="struct(place.major, place.minor)")
    ).agg(collect_list(struct(*fields, "place.start", "place.length")).alias("wanted"))
    keyed_strings = strings.selectExpr("struct(major, minor) AS name", "content")
    joined = prefiltered_join(
        keyed_strings, checkpoint_and_cleanup(segments_by_key), "name"
    )

    def extract_segments(content: Column) -> Column:
        return transform(
            "wanted",
            lambda s: s.withField("content", substring(content, s.start + 1, s.length)),
        )

    return joined.select(
        inline_outer(bind_once(col("content"), extract_segments))
    ).select(*fields, "content")


def _find_long_matches(segments: DataFrame, window: int, n_shards: int) -> DataFrame:
    """Return the ranges in each segment covered by matches of at least `window` bytes, using one index per shard."""

    def find_shard_matches(shard: pa.Table) -> pa.Table:
        index = RunLengthIndex(shard["content"].to_pylist(), shard["copies"].to_numpy())
        is_long_match = index.matching_statistics() >= window
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_long_match, prepend=False)).reshape(-1, 2).T
        )
        segment_indices = index.ends.searchsorted(run_starts)
        segment_offsets = (index.ends - index.lengths)[segment_indices]
        major, minor = shard.select(_SEGMENT).take(segment_indices).columns
        start = np.int32(run_starts - segment_offsets)
        end = np.int32(run_ends - segment_offsets + window - 1)
        return pa.table({"major": major, "minor": minor, "start": start, "end": end})

    sharded = segments.selectExpr(
        *_SEGMENT, "content", "copies", f"pmod(xxhash64(anchor), {n_shards}) AS shard"
    )
    return sharded.groupBy("shard").applyInArrow(find_shard_matches, _RANGES)

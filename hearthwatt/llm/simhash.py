"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and pivot distance tables.

Hamming distances are computed from each distinct fingerprint to 32 reference fingerprints, the pivots. By the
triangle inequality, two fingerprints whose distances to any pivot differ by more than d are more than d bits apart,
so those pairs are pruned and only the remaining candidates are verified. Pivots do not provide a partition key,
so the tables are built per bucket of fingerprints that match on a subset of bit blocks (Manku et al., 2007).
No step introduces false negatives, and a bucket's candidate pairs are never materialised as rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, expr, lit, pmod

from hearthwatt.functions.sql import array_of, aliased_columns
from hearthwatt.llm.arrays import iter_values, is_run_start
from hearthwatt.llm.components import connected_components
from hearthwatt.llm.corpus import CONTENT
from hearthwatt.llm.frames import (
    ROW_KEY,
    select_one_row_per_key,
    salted_join,
    checkpoint_and_cleanup,
)
from hearthwatt.session import collect_aggregates

_SHINGLE_SEED = 42

# Rows of a Walsh-Hadamard matrix have a pairwise Hamming distance of 32, so distances to them are uncorrelated.
PIVOTS = np.array(
    [sum((row & bit).bit_count() % 2 << bit for bit in range(64)) for row in range(32)],
    np.uint64,
)
_PIVOTS_PER_STEP = 8

_MAX_BUCKETINGS = 128
_SHARD_ROWS = 20_000


def fingerprint(shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of the `text` column as a long.

    ASCII letters are lowercased and each shingle of `shingle_words` words is hashed with XXH64. A bit is set if it
    is set in more than half of the hashes. A shorter text forms a single shingle; a text with no words hashes to zero.
    """

    def compute_fingerprint(content: bytes) -> int:
        words = content.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()

    @arrow_udf("bigint")
    def simhash(contents: pa.Array) -> pa.Array:
        return pa.array(map(compute_fingerprint, iter_values(contents)), pa.int64())

    return simhash(expr(CONTENT))


def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Cluster near duplicates and return (doc_id, fingerprint, component_id) for each row of `docs`.

    Fingerprints within Hamming distance `max_distance` are connected, and component_id is the smallest doc_id in
    the connected component, with null ids sorted last. Null and empty texts share the fingerprint zero.
    """
    clusters = _with_representatives(docs, shingle_words, max_distance)
    return clusters.selectExpr(
        "key.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_classes` cluster, with the smallest id, even if that row is duplicated."""
    rows = checkpoint_and_cleanup(
        _with_representatives(docs, shingle_words, max_distance).selectExpr(
            "key", "key = leader AS leads"
        )
    )
    return select_one_row_per_key(
        docs,
        rows,
        checkpoint_and_cleanup(
            rows.filter("leads").groupBy("key").agg(*aliased_columns(n_rows="count(*)"))
        ),
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, along with the key of its cluster representative."""
    min_key_sql = "min_by({0}, struct({0}.doc_id IS NULL, {0}))".format
    doc_fingerprints = checkpoint_and_cleanup(
        docs.select(
            expr(ROW_KEY).alias("key"), fingerprint(shingle_words).alias("fingerprint")
        )
    )
    distinct_fingerprints = checkpoint_and_cleanup(
        doc_fingerprints.groupBy("fingerprint").agg(
            *aliased_columns(first=min_key_sql("key"))
        )
    )
    roots = connected_components(
        fingerprint_links(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    components = checkpoint_and_cleanup(
        distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    representatives = salted_join(
        components,
        components.groupBy("root").agg(*aliased_columns(leader=min_key_sql("first"))),
        ["root"],
    )
    return salted_join(
        doc_fingerprints,
        representatives.select("fingerprint", "leader"),
        ["fingerprint"],
    )


def fingerprint_links(
    distinct_fingerprints: DataFrame, max_distance: int, slice_rows: int = 2048
) -> DataFrame:
    """Return edges (a, b) with the same connected components as the graph of all near-duplicate pairs.

    `distinct_fingerprints` should be checkpointed and have a `fingerprint` column. Buckets with more than
    `slice_rows` fingerprints are split into slices, and each pair of slices is compared in a separate tile.
    """
    n_fingerprints = distinct_fingerprints.count()
    masks = bucket_masks(n_fingerprints, max_distance)
    buckets_sql = array_of(
        f"xxhash64({i}, fingerprint & {mask}L)" for i, mask in enumerate(masks)
    )
    bucketed = distinct_fingerprints.selectExpr(
        "fingerprint", f"explode({buckets_sql}) AS bucket"
    )
    slice_counts = bucketed.groupBy("bucket").agg(
        *aliased_columns(n=f"int(ceil(count(*) / {slice_rows}))")
    )
    skewed_buckets = checkpoint_and_cleanup(slice_counts.filter("n > 1"))
    (n_tiled_rows,) = collect_aggregates(
        skewed_buckets, f"coalesce(sum({slice_rows}L * n * n), 0)"
    )

    tiles = bucketed.selectExpr("fingerprint", "bucket AS tile")
    if n_tiled_rows:
        sliced = bucketed.join(skewed_buckets, "bucket", "left").fillna({"n": 1})
        tiles = sliced.selectExpr(
            "*",
            "pmod(hash(fingerprint), n) AS own",
            "explode(sequence(0, n - 1)) AS other",
        )
        tiles = tiles.selectExpr(
            "fingerprint",
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
        )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        sorted_shard = shard.sort_by("tile")
        fingerprints, nodes = np.unique(
            sorted_shard["fingerprint"].to_numpy(), return_inverse=True
        )
        roots = np.arange(len(fingerprints))
        for left, right in near_pairs(
            fingerprints.view(np.uint64),
            nodes,
            sorted_shard["tile"].to_numpy(),
            max_distance,
        ):
            roots = _merge(roots, left, right)
        is_non_root = roots != np.arange(len(fingerprints))
        return pa.table(
            {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
        )

    n_partitions = int(
        distinct_fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_shards = max(
        4 * n_partitions, (n_fingerprints * len(masks) + n_tiled_rows) // _SHARD_ROWS
    )
    sharded = tiles.withColumn("shard", pmod("tile", lit(n_shards)))
    return sharded.groupBy("shard").applyInArrow(find_shard_edges, "a bigint, b bigint")


def bucket_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within `max_distance` match under at least one mask.

    Each mask excludes `max_distance` blocks of bits. More blocks produce more masks with more bits each, so this
    uses just enough blocks to keep the number of unrelated fingerprints per bucket small.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63.")
    target_bits = math.log2(max(n_fingerprints, 1) / 4)
    n_blocks = max_distance + 1
    while 64 * (1 - max_distance / n_blocks) < max(target_bits, 20):
        if math.comb(n_blocks + 1, max_distance) > _MAX_BUCKETINGS:
            break
        n_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, n_blocks))
        for first_bit in range(n_blocks)
    ]
    masks = [
        sum(selected_blocks)
        for selected_blocks in combinations(blocks, n_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def near_pairs(
    fingerprints: np.ndarray, nodes: np.ndarray, tiles: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of node pairs that share a tile and are within Hamming distance `max_distance`.

    `nodes` holds indices into `fingerprints` and must be sorted by tile.
    """
    pivot_table = np.bitwise_count(fingerprints[:, None] ^ PIVOTS).astype(np.int8)
    pivot_chunks = [
        np.ascontiguousarray(chunk)
        for chunk in np.hsplit(pivot_table, len(PIVOTS) // _PIVOTS_PER_STEP)
    ]
    continues_tile = np.append(~is_run_start(tiles), False)
    rows, offset = np.arange(len(nodes)), 1
    while len(rows := rows[continues_tile[rows + offset]]):
        left, right = nodes[rows], nodes[rows + offset]
        for distances in pivot_chunks:
            is_candidate = (
                np.abs(distances[left] - distances[right]).max(axis=1) <= max_distance
            )
            left = left[is_candidate]
            right = right[is_candidate]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield left[is_match], right[is_match]
        offset += 1


def _merge(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Apply union-find to the (left, right) pairs and return each node's root, the smallest node in its component."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots = compressed_roots
    return roots

"""Helpers for working with narrow tables derived from documents and joining the results back to the documents.

These tables identify a document by a `key` column, so that shuffling the text is deferred for as long as possible.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from hearthwatt.functions.sql import aliased_columns
from hearthwatt.operators.joins import MAX_BROADCAST_ROWS
from hearthwatt.session import materialize, scratch_folder

# The text hash distinguishes rows with duplicate or null ids. Struct comparison treats null fields as equal.
ROW_KEY = "named_struct('doc_id', bigint(doc_id), 'text_hash', xxhash64(text))"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The Bloom filter has at most 2 ** 20 blocks of four longs (32 MB). Ten million keys give about 0.1% false positives.
_SIEVE_BLOCK_BITS, _SIEVE_WORDS = 20, 4
_KEYS_PER_BLOOM_BLOCK = 20

_ROWS_PER_SALT = 512
_MAX_SALT = 65_535
_MAX_SALTED_KEYS = 100_000


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of queries created in this context as soon as they finish."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous)


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder and delete its upstream shuffle files, which are no longer needed."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        fresh_query = df.select("*")
    return materialize(fresh_query)


@contextmanager
def scratch_table(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize a large `df` as compressed Parquet in the shared folder for the duration of the context."""
    spark = df.sparkSession
    with scratch_folder(spark, purpose) as folder:
        with _shuffle_cleanup_enabled(spark):
            df.write.mode("append").parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing:
        name = f"_{name}"
    return name


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` has few enough rows, and a shuffle hash hint otherwise.

    `df` should be materialized and have fixed-width rows, since its size is estimated by counting them.
    """
    return (
        broadcast(df)
        if df.count() <= MAX_BROADCAST_ROWS
        else with_shuffle_hash_hint(df)
    )


def with_shuffle_hash_hint(df: DataFrame) -> DataFrame:
    """Add a shuffle hash hint to the narrow side of a join, to avoid sorting the texts on the other side."""
    return df.hint("shuffle_hash")


def attach(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join `results` to `docs` by `key` and add the columns returned by `build_columns(row)`.

    `row` is the matching row of `results` as a struct, or null. `results` must have at most one row per key.
    """
    key_col = unique_column_name(docs, "key")
    row_col = unique_column_name(docs, "found")
    packed = results.select(
        col("key").alias(key_col), struct(*results.drop("key").columns).alias(row_col)
    )
    joined = docs.withColumn(key_col, expr(ROW_KEY)).join(packed, key_col, "left")
    return joined.withColumns(dict(build_columns(col(row_col)))).drop(key_col, row_col)


def filter_by_key(docs: DataFrame, keys: DataFrame, keep: bool = True) -> DataFrame:
    """Return the rows of `docs` whose `key` is in `keys`, or those whose key is not if `keep=False`."""
    key_col = unique_column_name(docs, "key")
    filter_keys = keys.select(col("key").alias(key_col))
    return docs.join(
        filter_keys, expr(ROW_KEY) == col(key_col), "left_semi" if keep else "left_anti"
    )


def select_one_row_per_key(
    docs: DataFrame, row_keys: DataFrame, key_counts: DataFrame
) -> DataFrame:
    """Return one row of `docs` for each key in `key_counts` (key, n_rows). `row_keys` holds the key of every row.

    Both key tables must be materialized. Documents are joined to either the included or the excluded keys, whichever
    are fewer, and only rows with duplicate keys go through the deduplicating aggregate.
    """
    unique_keys = key_counts.filter("n_rows = 1")
    if 2 * unique_keys.count() <= row_keys.count():
        unique_docs = filter_by_key(docs, with_join_hint(unique_keys))
    else:
        excluded_keys = checkpoint_and_cleanup(
            row_keys.select("key").distinct().join(unique_keys, "key", "left_anti")
        )
        unique_docs = filter_by_key(docs, with_join_hint(excluded_keys), keep=False)
    duplicate_keys = key_counts.filter("n_rows > 1")
    if duplicate_keys.isEmpty():
        return unique_docs
    key_col = unique_column_name(docs, "key")
    duplicate_docs = filter_by_key(docs, with_join_hint(duplicate_keys)).withColumn(
        key_col, expr(ROW_KEY)
    )
    return unique_docs.union(duplicate_docs.dropDuplicates([key_col]).drop(key_col))


def salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized, possibly heavily skewed `df` to a `lookup` table of any size with few rows per key.

    Each row is salted with its partition id, and each lookup row is replicated once per partition that contains its
    key. A task therefore receives no more rows of a key than one input partition held. This does not help if `df` is
    already partitioned by the join key; use `skew_join` in that case.
    """
    salted = df.withColumn("salt", spark_partition_id())
    replicated = salted.select(*on, "salt").distinct().join(lookup, list(on))
    return salted.join(replicated, [*on, "salt"], how).drop("salt")


def skew_join(
    df: DataFrame, lookup: DataFrame, key_counts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a materialized `df` to a `lookup` table with few rows per key, salting hot keys regardless of partitioning.

    `key_counts` holds the join key columns and `n_rows`. The salt is a hash of the row, modulo the number of tasks its
    key needs. Only the hottest keys are salted so that their list can be broadcast; no other key has a large share.
    """
    on = key_counts.drop("n_rows").columns
    top_counts = (
        key_counts.filter(f"n_rows > {_ROWS_PER_SALT}")
        .orderBy(desc("n_rows"))
        .limit(_MAX_SALTED_KEYS)
    )
    hot_keys = broadcast(
        checkpoint_and_cleanup(
            top_counts.selectExpr(
                *on, f"least(n_rows DIV {_ROWS_PER_SALT}, {_MAX_SALT}) AS last_salt"
            )
        )
    )
    if hot_keys.isEmpty():
        return df.join(with_shuffle_hash_hint(lookup), on, how)
    last_salt = coalesce("last_salt", lit(0))
    # Include the partition id in the hash so that identical rows are spread out too.
    salt = pmod(xxhash64(spark_partition_id(), *df.columns), last_salt + 1)
    salted = df.join(hot_keys, on, "left").withColumn("salt", salt).drop("last_salt")
    replicated = lookup.join(hot_keys, on, "left").withColumn(
        "salt", explode(sequence(lit(0), last_salt))
    )
    return salted.join(
        with_shuffle_hash_hint(replicated.drop("last_salt")), [*on, "salt"], how
    ).drop("salt")


def bloom_prefilter(
    probes: DataFrame,
    index: DataFrame,
    on: str,
    block_bits: int = _SIEVE_BLOCK_BITS,
    **aggregates: str,
) -> DataFrame:
    """Keep the `probes` whose 64-bit hash `on` occurs in `index`, plus a few false positives, without shuffling them.

    The index is reduced to a split-block Bloom filter (Putze et al., 2007) of bounded size.
    Each remaining probe gets the `aggregates`, computed over all index rows in its block, which include its matches.
    """
    block = f"shiftrightunsigned({on}, {64 - block_bits})"
    masks = {
        f"sieve_word{n}": f"shiftleft(1L, int(shiftright({on}, {6 * n}) & 63))"
        for n in range(_SIEVE_WORDS)
    }
    words = aliased_columns(**{word: f"bit_or({mask})" for word, mask in masks.items()})
    bloom_filter = index.groupBy(*aliased_columns(sieve_block=block)).agg(
        *words, *aliased_columns(**aggregates)
    )
    condition = " AND ".join(
        [
            f"sieve_block = {block}",
            *(f"({word} & {mask}) != 0" for word, mask in masks.items()),
        ]
    )
    return probes.join(broadcast(bloom_filter), expr(condition)).drop(
        "sieve_block", *masks
    )


def prefiltered_join(texts: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """Join large `texts` to a materialized `lookup`, using a Bloom filter to avoid shuffling most unmatched rows."""
    block_bits = min(
        max(1, (lookup.count() // _KEYS_PER_BLOOM_BLOCK).bit_length()),
        _SIEVE_BLOCK_BITS,
    )
    probes, index = (
        side.withColumn("wanted_hash", xxhash64(on)) for side in (texts, lookup)
    )
    return (
        bloom_prefilter(probes, index, "wanted_hash", block_bits)
        .drop("wanted_hash")
        .join(with_shuffle_hash_hint(lookup), on)
    )


def join_in_one_pass(
    probes: DataFrame,
    probe_exprs: Sequence[str],
    index: DataFrame,
    on: str,
    max_broadcast_rows: int,
) -> DataFrame:
    """Join `probes` to a materialized `index` on the 64-bit hash `on`, selecting `probe_exprs` and the index columns.

    The index must have fixed-width rows and is broadcast if it has at most `max_broadcast_rows`. Otherwise the probes
    are Bloom-filtered and projected to `probe_exprs` before being shuffled for a salted join.
    """
    if index.count() <= max_broadcast_rows:
        return probes.join(broadcast(index), on).selectExpr(
            on, *probe_exprs, *index.drop(on).columns
        )
    return salted_join(
        checkpoint_and_cleanup(
            bloom_prefilter(probes, index, on).selectExpr(on, *probe_exprs)
        ),
        index,
        [on],
    )

"""Many-to-one joins that handle lookup tables of any size and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from hearthwatt.functions.sql import aliased_columns, with_columns
from hearthwatt.session import materialize

MAX_BROADCAST_ROWS = 1_000_000
ROWS_PER_SALT = 2_000_000

# Only the most frequent keys are salted, which bounds the size of the broadcast hot key list.
# Any other key accounts for less than 1 / _MAX_SALTED_KEYS of the rows and is joined unsalted.
_MAX_SALTED_KEYS = 100_000

# Size in 64-bit words of the Bloom filter applied to facts before a shuffle. It is only used while it stays sparse.
_BLOOM_FILTER_WORDS = 1_000_000
_MAX_BLOOM_FILTER_KEYS = 16 * _BLOOM_FILTER_WORDS


class Lookup:
    """A narrow lookup table with at most one row per join key, materialized and counted once.

    Tables of up to `max_broadcast_rows` rows are broadcast to avoid shuffling the facts. For
    larger tables, facts that may match are shuffled, and each hot key is salted across tasks
    in proportion to its row count. `count_column` names a lookup column with precomputed
    fact counts per key; if omitted, the counts are computed from the facts.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        count_column: str | None = None,
        max_broadcast_rows: int = MAX_BROADCAST_ROWS,
        rows_per_salt: int = ROWS_PER_SALT,
    ):
        self.table = materialize(table)
        self._keys = list(keys)
        self._count_column = count_column
        self._max_broadcast_rows = max_broadcast_rows
        self._rows_per_salt = rows_per_salt
        self._n_rows = self.table.count()
        self._is_small = self._n_rows <= max_broadcast_rows

    def narrowed_to(self, facts_df: DataFrame) -> Lookup:
        """Filter a large lookup to the keys of a small `facts_df` to avoid shuffling it; otherwise return it as is."""
        if self._is_small or facts_df.count() > self._max_broadcast_rows:
            return self
        matched_df = self.table.join(
            broadcast(facts_df.select(*self._keys)), self._keys, "left_semi"
        )
        return Lookup(
            matched_df,
            self._keys,
            self._count_column,
            self._max_broadcast_rows,
            self._rows_per_salt,
        )

    def join(self, facts_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `facts_df` to the lookup table; `how` is 'inner', 'left', 'left_semi' or 'left_anti'."""
        if self._is_small:
            return facts_df.join(broadcast(self.table), self._keys, how)

        if how in ("inner", "left_semi") and self._n_rows <= _MAX_BLOOM_FILTER_KEYS:
            facts_df = self._possible_matches(facts_df)
        salted_df, replicated_df = self._salted(facts_df)
        return salted_df.join(replicated_df, [*self._keys, "_salt"], how).drop("_salt")

    def join_groups(self, facts_df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate `facts_df` by key and join the lookup table in one shuffle. A hot key yields several groups."""
        salted_df, replicated_df = self._salted(facts_df)
        keys = [*self._keys, "_salt"]
        return (
            salted_df.groupBy(*keys)
            .agg(*aggregates)
            .join(replicated_df, keys)
            .drop("_salt")
        )

    def _salted(self, facts_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the facts with a `_salt` column, and the lookup table replicated for each salt of each key."""
        hot_keys_df = broadcast(self._hot_keys(facts_df))
        n_salts = coalesce("_n_salts", lit(1))
        # Hashing the partition ID also spreads exact duplicates, and is stable across task retries.
        salt = pmod(F.hash(spark_partition_id(), *facts_df.columns), n_salts)
        salted_df = (
            facts_df.join(hot_keys_df, self._keys, "left")
            .withColumn("_salt", salt)
            .drop("_n_salts")
        )
        replicated_df = (
            self.table.join(hot_keys_df, self._keys, "left")
            .withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
            .drop("_n_salts")
        )
        return salted_df, replicated_df.hint("merge")

    def _possible_matches(self, facts_df: DataFrame) -> DataFrame:
        """Prefilter the facts with a Bloom filter of the lookup keys, keeping all matches and a few false positives."""
        dtypes = dict(self.table.dtypes)
        key_hash = f"xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in self._keys)})"
        word_index = f"pmod(shiftright({key_hash}, 6), {_BLOOM_FILTER_WORDS})"
        bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
        bloom_filter_df = self.table.groupBy(*aliased_columns(_word=word_index)).agg(
            *aliased_columns(_bits=f"bit_or({bit_mask})")
        )
        candidates_df = (
            with_columns(facts_df, _word=word_index)
            .join(broadcast(bloom_filter_df), "_word")
            .filter(f"_bits & {bit_mask} != 0")
        )
        return candidates_df.drop("_word", "_bits")

    def _hot_keys(self, facts_df: DataFrame) -> DataFrame:
        if self._count_column:
            counts_df = self.table.select(
                *self._keys, col(self._count_column).alias("count")
            )
        else:
            counts_df = facts_df.groupBy(*self._keys).count()
        hot_keys_df = (
            counts_df.filter(col("count") > self._rows_per_salt)
            .orderBy(desc("count"))
            .limit(_MAX_SALTED_KEYS)
        )
        n_salts = ceil(col("count") / self._rows_per_salt).cast("int")
        return materialize(hot_keys_df.select(*self._keys, n_salts.alias("_n_salts")))


def get_distinct_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of `columns`, excluding any that contain a null."""
    return df.select(*columns).dropna().distinct()


def filter_readings_by_meters(
    readings_df: DataFrame, meters_df: DataFrame
) -> DataFrame:
    """Return the readings whose `id` is in `meters_df`, unchanged. Duplicate meter IDs do not duplicate readings."""
    return Lookup(get_distinct_keys(meters_df, ["id"]), ["id"]).join(
        readings_df, "left_semi"
    )

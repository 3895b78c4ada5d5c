"""Mix sources to target weights using hash-threshold sampling, without sorting documents.

A source sampled at 1.3 times its word count contributes every document once, plus a second copy of those whose hash
is below a threshold. A histogram of word counts by source and hash bucket locates the bucket containing the threshold;
only that bucket is subdivided, until the threshold falls between two documents. All budgets use the same hash,
so the mix for a smaller budget is a subset of the mix for any larger one. Everything runs as Spark SQL.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from hearthwatt.functions.sql import literal, aliased_columns
from hearthwatt.llm.corpus import WORD_COUNT
from hearthwatt.llm.frames import (
    checkpoint_and_cleanup,
    with_join_hint,
    unique_column_name,
)
from hearthwatt.operators.ranking import with_global_row_number
from hearthwatt.session import collect_aggregates

_HASH_BITS, _BUCKET_BITS = 60, 10
# Use the source hash as the join key because it is fixed-width and null-safe.
_SOURCE_HASH = "xxhash64(source)"

# A transform that adds a `weight` column to a DataFrame of (source, source_size).
Weights = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: Mapping[str | None, float]) -> Weights:
    """Return a transform that assigns weights by source name, defaulting to 0 for unlisted sources."""
    weight_exprs = [
        f"if(source <=> {literal(name)}, {literal(float(weight))}, NULL)"
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", expr(f"coalesce({', '.join([*weight_exprs, '0D'])})")
    )


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Return a transform that assigns the `cycle` weights round-robin to sources in code point order, nulls last."""
    weight_expr = f"{literal(map(float, cycle))}[int((position - 1) % {len(cycle)})]"
    return lambda sources: with_global_row_number(
        sources, ["source IS NULL", "source"]
    ).withColumn("weight", expr(weight_expr))


def _sampling_hash(seed: int) -> str:
    return f"shiftrightunsigned(xxhash64({seed}L, doc_id, text), {64 - _HASH_BITS})"


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. `thresholds` holds source_size, target, full epochs and hash threshold per budget and source.

    Duplicate rows have the same hash. If the threshold splits such a group, `n_tied` is the number of rows to sample.
    """

    thresholds: DataFrame
    budgets: tuple[float, ...]
    size: str
    seed: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        weights: Weights,
        budgets: Sequence[float],
        max_epochs: int,
        size: str = WORD_COUNT,
        seed: int = 42,
    ) -> MixPlan:
        """Plan a mix of `docs` (doc_id, text, source) for each budget, given as a multiple of the corpus size.

        `size` is a SQL expression for a document's token count. Each budget is allocated by source weight, capped
        at `max_epochs` times the source's size, with any excess redistributed to the other sources. Each source
        ends up within half a document of its target. Null is treated as its own source.
        """
        hashed_docs = checkpoint_and_cleanup(
            docs.selectExpr(
                "source",
                f"{_SOURCE_HASH} AS origin",
                f"{_sampling_hash(seed)} AS draw",
                f"{size} AS size",
            )
        )
        source_sizes = hashed_docs.groupBy("source", "origin").agg(
            *aliased_columns(source_size="coalesce(sum(size), 0)")
        )
        sources = checkpoint_and_cleanup(weights(source_sizes))
        budgets = tuple(sorted(set(map(float, budgets))))
        targets = reduce(
            DataFrame.union,
            (_allocate_targets(sources, budget, max_epochs) for budget in budgets),
        )
        thresholds = targets.join(
            _compute_thresholds(hashed_docs, targets), ["budget", "origin"], "left"
        ).fillna({"threshold": 0})
        return cls(checkpoint_and_cleanup(thresholds), budgets, size, seed)

    def assign(self, docs: DataFrame, budget: float) -> DataFrame:
        """Add `size`, `source_size`, the source's `target`, and `copies`, the number of times the row is sampled.

        Duplicate rows get the same `copies`, unless the source's target is reached partway through the group.
        """
        if budget not in self.budgets:
            raise ValueError(f"The plan has the budgets {self.budgets}, not {budget}.")
        join_key = unique_column_name(docs, "origin")
        plan_col = unique_column_name(docs, "plan")
        plans = self.thresholds.filter(col("budget") == budget).select(
            col("origin").alias(join_key),
            struct("source_size", "target", "epochs", "threshold", "n_tied").alias(
                plan_col
            ),
        )
        plan = col(plan_col)
        sampling_hash = expr(_sampling_hash(self.seed))
        tie_rank_col = unique_column_name(docs, "turn")
        joined = docs.join(
            with_join_hint(plans), expr(_SOURCE_HASH) == col(join_key), "left"
        )
        has_extra_copy = sampling_hash < plan.threshold
        if not plans.filter(plan.n_tied > 0).isEmpty():
            is_tied = sampling_hash.eqNullSafe(plan.threshold)
            tied_rows = _with_row_number(joined.filter(is_tied), join_key, tie_rank_col)
            joined = joined.filter(~is_tied).unionByName(
                tied_rows, allowMissingColumns=True
            )
            has_extra_copy = coalesce(col(tie_rank_col) <= plan.n_tied, has_extra_copy)
        output_cols = {
            "size": expr(self.size),
            "source_size": plan.source_size,
            "target": plan.target,
            "copies": coalesce(plan.epochs + has_extra_copy.cast("int"), lit(0)),
        }
        return joined.withColumns(output_cols).drop(join_key, plan_col, tie_rank_col)

    def mix(self, docs: DataFrame, budget: float) -> DataFrame:
        """Explode the output of `assign` to one row per copy, with a 1-based `epoch` column."""
        return (
            self.assign(docs, budget)
            .filter("copies > 0")
            .withColumn("epoch", expr("explode(sequence(1, copies))"))
        )


def _with_row_number(df: DataFrame, group_col: str, output_col: str) -> DataFrame:
    """Add a 1-based row number per group, windowing by group and input partition to limit skew."""
    partition_col = unique_column_name(df, "partition")
    with_partition_id = checkpoint_and_cleanup(
        df.withColumn(partition_col, spark_partition_id())
    )
    n_preceding = F.sum("count").over(
        Window.partitionBy(group_col).orderBy(partition_col)
    ) - col("count")
    offsets = (
        with_partition_id.groupBy(group_col, partition_col)
        .count()
        .select(group_col, partition_col, n_preceding.alias(output_col))
    )
    local_row_number = row_number().over(
        Window.partitionBy(group_col, partition_col).orderBy(partition_col)
    )
    return (
        with_partition_id.join(offsets, [group_col, partition_col])
        .withColumn(output_col, col(output_col) + local_row_number)
        .drop(partition_col)
    )


def _allocate_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit of weight until uncapped sources fill the budget."""
    capacity = f"{max_epochs} * source_size"
    rate = 0.0
    while True:
        is_capped = f"{literal(rate)} * weight > {capacity}"
        remaining_budget = f"{literal(budget)} * sum(source_size) - sum(if({is_capped}, {capacity}, 0))"
        (next_rate,) = collect_aggregates(
            sources, f"try_divide({remaining_budget}, sum(if({is_capped}, 0, weight)))"
        )
        if next_rate is None or next_rate <= rate:
            break
        rate = next_rate
    target = f"least({literal(rate)} * weight, {capacity})"
    return sources.selectExpr(
        f"{literal(budget)} AS budget",
        "source",
        "origin",
        "source_size",
        f"{target} AS target",
        f"coalesce(int(floor(try_divide({target}, source_size))), 0) AS epochs",
    )


def _compute_thresholds(hashed_docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the hash threshold that samples the remainder of each target not met by full epochs."""
    boundaries = targets.selectExpr(
        "budget", "origin", "0L AS bucket", "target - epochs * source_size AS lacking"
    )
    boundaries = boundaries.filter("lacking > 0")
    for shift in range(_HASH_BITS, 0, -_BUCKET_BITS):
        bucketed = hashed_docs.filter("size > 0").selectExpr(
            "origin", "draw", "size", f"shiftright(draw, {shift}) AS bucket"
        )
        boundary_buckets = with_join_hint(
            boundaries.select("budget", "origin", "bucket", "lacking")
        )
        boundary_docs = bucketed.join(boundary_buckets, ["origin", "bucket"])
        sub_bucket_cols = aliased_columns(
            bucket=f"shiftright(draw, {shift - _BUCKET_BITS})"
        )
        histogram = boundary_docs.groupBy(
            "budget", "origin", "lacking", *sub_bucket_cols
        ).agg(
            *aliased_columns(
                words="sum(size)",
                n_rows="count(*)",
                lowest="min(draw)",
                highest="max(draw)",
            )
        )
        preceding_words = (
            "sum(words) OVER (PARTITION BY budget, origin ORDER BY bucket) - words"
        )
        remainders = histogram.withColumn(
            "lacking", expr(f"lacking - ({preceding_words})")
        )
        boundaries = checkpoint_and_cleanup(
            remainders.filter("lacking >= 0 AND lacking < words")
        )
        if boundaries.filter("lowest < highest").isEmpty():
            break
    sample_counts = boundaries.selectExpr(
        "*", "bigint(rint(n_rows * lacking / words)) AS n"
    )
    return sample_counts.selectExpr(
        "budget", "origin", "lowest + n DIV n_rows AS threshold", "n % n_rows AS n_tied"
    )

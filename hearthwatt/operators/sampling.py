"""Reproducible, class-balanced sampling of primary and secondary residences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthwatt.domain import DEFAULT_SEED, PRIMARY, SECONDARY
from hearthwatt.functions.draws import random_bits
from hearthwatt.functions.sql import literal, with_columns
from hearthwatt.functions.values import is_known_label
from hearthwatt.operators.ranking import with_global_row_number
from hearthwatt.session import materialize

# Default cohort size and minimum test set size, in meters per class.
COHORT_PER_CLASS = 60
MIN_TEST_PER_CLASS = 12


def class_sizes(df: DataFrame, label: str) -> dict[int, int]:
    """Count the rows of each class present in the `label` column, ignoring unknown class codes."""
    return dict(df.filter(is_known_label(label)).groupBy(label).count().collect())


def class_weight(label: str, sizes: dict[int, int]) -> str:
    """Return a SQL expression for balanced class weights: equal total weight per class and a mean row weight of 1."""
    weights = {
        code: sum(sizes.values()) / (len(sizes) * size) for code, size in sizes.items()
    }
    return f"IF({label} = {PRIMARY}, {literal(weights.get(PRIMARY, 1.0))}, {literal(weights.get(SECONDARY, 1.0))})"


def balanced_cohort(
    labels: DataFrame, n_per_class: int = COHORT_PER_CLASS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample `n_per_class` meters per class from `supplied_labels`, capped at the minority class size.

    `position` is the 1-based row number within each class, ordered by `id`.
    """
    labels = materialize(labels)
    sample_size = min([n_per_class, *class_sizes(labels, "reference_label").values()])
    random_key = expr(random_bits("cohort", seed, "id"))
    primary, secondary = (
        labels.filter(f"reference_label = {code}")
        .orderBy(random_key, "id")
        .limit(sample_size)
        for code in (PRIMARY, SECONDARY)
    )
    position = "row_number() OVER (PARTITION BY reference_label ORDER BY id)"
    return with_columns(primary.union(secondary), position=position)


def compute_holdout_size(
    minority_size: int, min_test_size: int = MIN_TEST_PER_CLASS
) -> int:
    """Return the test size per class: a quarter of the minority class, at least `min_test_size`, but never all of it."""
    return min(max(min_test_size, minority_size // 4), minority_size - 1)


def balanced_holdout(
    meters: DataFrame, seed: int = DEFAULT_SEED, min_test_size: int = MIN_TEST_PER_CLASS
) -> DataFrame:
    """Keep meters with a valid `reference_label` and flag an equal number from each class as `is_test`.

    `class_weight` balances the classes in the remaining training set.
    """
    labelled = meters.filter(is_known_label("reference_label"))
    shuffled = with_global_row_number(
        labelled,
        ["reference_label", random_bits("holdout", seed, "id"), "id"],
        "_position",
    )
    sizes = class_sizes(shuffled, "reference_label")
    n_test = compute_holdout_size(min(sizes.values(), default=1), min_test_size)
    return with_columns(
        shuffled,
        n_test_per_class=f"bigint({n_test})",
        class_weight=class_weight(
            "reference_label", {code: size - n_test for code, size in sizes.items()}
        ),
        is_test=f"_position - IF(reference_label = {PRIMARY}, 0, {sizes.get(PRIMARY, 0)}) <= {n_test}",
    ).drop("_position")


def assign_stratified_folds(
    meters: DataFrame, n_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly assign each meter a 0-based `fold`, stratified by `reference_label`."""
    shuffled = with_global_row_number(
        meters, ["reference_label", random_bits("fold", seed, "id"), "id"], "fold"
    )
    return with_columns(shuffled, fold=f"int(pmod(fold - 1, {n_folds}))")

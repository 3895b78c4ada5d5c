"""Tests comparing mix targets with brute-force budget redistribution, and sampling thresholds with a full sort."""

import random

import pytest

from hearthwatt.llm.frames import checkpoint_and_cleanup
from hearthwatt.llm.mixing import MixPlan, fixed_weights, cyclic_weights
from tests.llm import brute_force

SOURCE_DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
BUDGETS = (0.2, 0.9, 1.5, 3.0)


@pytest.fixture(scope="module")
def corpus(table):
    """Return a skewed corpus with one source large enough to put several documents in a first-pass histogram bucket."""
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "Zed", "a", "é", "😀", None], [60, 10, 3, 15, 2, 10], k=9000
    )
    rows = [(n, "w " * rng.randrange(20), source) for n, source in enumerate(sources)]
    return table(SOURCE_DOCUMENTS_SCHEMA, [*rows, (-1, None, "void")])


@pytest.fixture(scope="module")
def plan(corpus):
    return MixPlan.fit(corpus, cyclic_weights([3, 1, 2]), BUDGETS, max_epochs=2)


@pytest.fixture(scope="module")
def mixes(corpus, plan):
    ranked_df = corpus.selectExpr(
        "*", "shiftrightunsigned(xxhash64(42L, doc_id, text), 1) AS rank"
    )
    return {
        budget: plan.assign(ranked_df, budget)
        .toPandas()
        .sort_values("rank", ignore_index=True)
        for budget in BUDGETS
    }


@pytest.mark.parametrize("budget", BUDGETS)
def test_selects_hash_ordered_prefix_closest_to_each_source_target(mixes, budget):
    rows_by_source = {
        rows.source.iloc[0]: rows
        for _, rows in mixes[budget].groupby("source", dropna=False)
    }
    sizes = {source: rows["size"].sum() for source, rows in rows_by_source.items()}
    for source, target in brute_force.mix_targets(sizes, budget).items():
        rows = rows_by_source[source]
        assert set(rows.source_size) == {sizes[source]} and list(set(rows.target)) == [
            pytest.approx(target)
        ]
        prefix_sums = [
            0,
            *rows["size"].cumsum(),
            *(sizes[source] + rows["size"].cumsum()),
        ]
        min_error = min(abs(prefix_sum - target) for prefix_sum in prefix_sums)
        assert abs(rows["size"] @ rows.copies - target) == pytest.approx(
            min_error, abs=1e-6
        )
        assert rows.copies.is_monotonic_decreasing and rows.copies.between(0, 2).all()


def test_smaller_mix_is_subset_of_larger_mix(mixes):
    for smaller, larger in zip(BUDGETS, BUDGETS[1:]):
        assert (mixes[smaller].copies <= mixes[larger].copies).all()


def test_mix_repeats_rows_and_is_independent_of_partitioning(corpus, mixes):
    repartitioned_df = corpus.repartition(5)
    mixed_df = MixPlan.fit(
        repartitioned_df, cyclic_weights([3, 1, 2]), [1.5], max_epochs=2
    ).mix(repartitioned_df, 1.5)
    expected = [
        (row.doc_id, epoch + 1)
        for row in mixes[1.5].itertuples()
        for epoch in range(row.copies)
    ]
    assert sorted(mixed_df.select("doc_id", "epoch").collect()) == sorted(expected)


def test_fixed_weights_exclude_unlisted_sources_with_custom_size_column(table):
    docs = table(
        f"{SOURCE_DOCUMENTS_SCHEMA}, n_tokens bigint",
        [(n, "", ["a", "b", None][n % 3], 10) for n in range(30)],
    )
    plan = MixPlan.fit(
        docs, fixed_weights({"a": 1, None: 4}), [0.5], max_epochs=1, size="n_tokens"
    )
    assert dict(plan.mix(docs, 0.5).groupBy("source").sum("size").collect()) == {
        "a": 50,
        None: 100,
    }
    with pytest.raises(ValueError, match="budgets"):
        plan.assign(docs, 0.7)


def test_samples_only_enough_duplicate_rows_to_meet_target(table):
    rows = [(1, "w " * 10, "a")] * 1000 + [(None, "w " * 10, None)] * 1000
    docs = checkpoint_and_cleanup(table(SOURCE_DOCUMENTS_SCHEMA, rows).repartition(6))
    plan = MixPlan.fit(docs, fixed_weights({"a": 1, None: 4}), [0.3, 1.5], max_epochs=2)
    sampled_sizes = [
        dict(plan.mix(docs, budget).groupBy("source").sum("size").collect())
        for budget in (0.3, 1.5)
    ]
    assert sampled_sizes == [{"a": 1200, None: 4800}, {"a": 10_000, None: 20_000}]

"""Compare automaton-based spelling variant detection with brute-force edit enumeration. All misspellings are synthetic."""

import random
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthwatt.llm import queries, spelling
from hearthwatt.llm.automata import Acceptor, Composition
from tests.llm import brute_force
from tests.llm.corpora import COLLIDING_DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, prose

VOCABULARY_SCHEMA = "word string, n bigint"
WORD_LISTS = st.sets(
    st.text("abé", max_size=5).map(lambda word: f"{word}$"), min_size=1, max_size=30
).map(sorted)


@settings(max_examples=200, deadline=None, database=None)
@given(WORD_LISTS)
def test_acceptor_has_one_state_per_suffix_set(words):
    acceptor = Acceptor()
    assert acceptor.add(words) == acceptor.add(words)
    prefixes = {word[:n] for word in words for n in range(len(word) + 1)}
    suffix_sets = {
        frozenset(word[len(prefix) :] for word in words if word.startswith(prefix))
        for prefix in prefixes
    }
    assert len(acceptor.arcs) == len(suffix_sets)


@settings(max_examples=300, deadline=None, database=None)
@given(WORD_LISTS)
def test_composition_accepts_each_single_edit_pair_once(words):
    acceptor = Acceptor()
    initial_state = acceptor.add(words)
    accepted = sorted(
        tuple(sorted(pair))
        for pair in Composition(acceptor).accepted_pairs(initial_state, initial_state)
    )
    pairs = combinations(range(len(words)), 2)
    assert accepted == [
        (i, j) for i, j in pairs if brute_force.is_one_edit_apart(words[i], words[j])
    ]


@pytest.mark.parametrize("shard_words", [25, 20_000])
def test_variant_groups_match_brute_force_with_skewed_partitions(table, shard_words):
    rng = random.Random(0)
    words = ["".join(rng.choices("ab$é😀", k=rng.randrange(7))) for _ in range(700)]
    words += [
        f"inter{''.join(infix)}nationally"
        for length in (3, 4)
        for infix in product("abn", repeat=length)
    ]
    counts = {word: rng.choice([2, 19, 20, 200, 2000, 20_000]) for word in words}
    grouped_df = spelling.group_variants(
        table(VOCABULARY_SCHEMA, counts.items()), shard_words=shard_words
    )
    assert sorted(grouped_df.collect()) == brute_force.compute_spelling_groups(counts)


def test_long_variant_chain_resolves_to_single_root(table):
    rows = [("a" * length, 10**length) for length in range(1, 12)] + [
        ("a", 0),
        (None, 5),
        ("b", None),
        ("b", 1),
        ("b", 1),
    ]
    rows_by_word = {
        row.word: row
        for row in spelling.group_variants(table(VOCABULARY_SCHEMA, rows)).collect()
    }
    assert rows_by_word.pop("b") == ("b", None, "b", 2, 1, None)
    assert {row.root for row in rows_by_word.values()} == {"a" * 11} and rows_by_word[
        "a"
    ].form == "aa"


def test_very_long_words_are_compared_without_truncation(table):
    word = "ab" * 30_000
    grouped_df = spelling.group_variants(
        table(VOCABULARY_SCHEMA, [(word, 20), (word[:-1], 2), (f"x{word[1:]}", 3)])
    )
    assert sorted(grouped_df.selectExpr("n", "n_near", "length(form)").collect()) == [
        (2, 1, 60_000),
        (3, 1, None),
        (20, 2, None),
    ]


def test_word_counts_match_brute_force_on_edge_cases(table):
    texts = [
        "ÉTRANGÈRE Étrangère étrangère ÉTRANGÈRE, STRANGER stranger's shorts shorts x×x×x×x 9x×x×x×xœ"
    ]
    rows = [*EDGE_CASE_ROWS, *((None, text, *EDGE_CASE_ROWS[0][2:]) for text in texts)]
    counts_df = spelling.count_words(
        spelling.extract_lowercase_words(table(COLLIDING_DOCUMENTS_SCHEMA, rows))
    )
    expected = brute_force.count_recurring_long_words(
        word for row in rows for word in brute_force.extract_latin_words(row[1])
    )
    assert dict(counts_df.collect()) == expected and {
        "ÉtrangÈre",
        "stranger",
        "x×x×x×x",
    } < set(expected)


@pytest.mark.parametrize(
    "texts", [[], [None, "separate " * 20, "Seperate seperate", prose(1, 4000)]]
)
def test_spelling_variants_query_matches_brute_force(spark, documents, tmp_path, texts):
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    counts = brute_force.count_recurring_long_words(
        word for text in texts for word in brute_force.extract_latin_words(text)
    )
    assert sorted(
        queries.spelling_variants(spark, str(tmp_path)).collect()
    ) == brute_force.compute_spelling_groups(counts)


def test_rejects_min_ratio_that_allows_cycles(table):
    with pytest.raises(ValueError, match="min_ratio"):
        spelling.group_variants(table(VOCABULARY_SCHEMA, []), min_ratio=1)

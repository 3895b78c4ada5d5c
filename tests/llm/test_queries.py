"""Tests for the built-in queries and the pipeline on sample tables, and for pipeline stages on edge-case rows."""

import hashlib
import zlib
from collections import Counter
from functools import cache

import pandas as pd
import pytest
import sentencepiece

import corpus_pipeline
from hearthwatt.llm import queries
from tests.llm import brute_force
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    COLLIDING_DOCUMENTS_SCHEMA,
    BENCHMARK_ITEM,
    EDGE_CASE_ROWS,
)


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def docs(folder) -> pd.DataFrame:
    documents = pd.read_parquet(folder / "documents.parquet").set_index("doc_id")
    labels = pd.read_parquet(folder / "labels.parquet").set_index("doc_id")
    items = pd.read_parquet(folder / "benchmark.parquet").text.str.upper()
    has_item = [
        any(item in text for item in items) for text in documents.text.str.upper()
    ]
    return documents.assign(has_item=has_item).join(labels).sort_index()


@pytest.fixture(scope="module")
def run(spark, folder):
    return cache(
        lambda query: query(spark, str(folder))
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )


def compute_simhashes(docs: pd.DataFrame) -> dict[int, int]:
    return {doc_id: brute_force.simhash(text) for doc_id, text in docs.text.items()}


def test_near_duplicates(run, docs):
    result = run(queries.simhash_near_duplicates)
    fingerprints = compute_simhashes(docs)
    assert list(result.fingerprint) == [
        f"{value:016x}" for value in fingerprints.values()
    ]
    assert result.component_id.to_dict() == brute_force.connected_components(
        fingerprints
    )


def test_contamination(run, docs):
    assert (
        list(run(queries.benchmark_contamination).contaminated) == list(docs.has_item)
        and docs.has_item.any()
    )


def test_toxicity_on_held_out_labels(run, docs):
    result = run(queries.toxicity_scores)
    assert list(result.held_out) == [
        zlib.crc32(str(n).encode()) % 3 == 1 for n in docs.index
    ]
    assert (result.predicted == (result.score >= 0.7)).all()
    eval_df = result.join(docs.toxic)[result.held_out].dropna()
    assert (
        2
        * (eval_df.predicted @ eval_df.toxic)
        / (eval_df.predicted.sum() + eval_df.toxic.sum())
        > 0.75
    )


def test_token_counts(run, docs, tokenizer_dir):
    result = run(queries.token_counts)
    assert list(result.n_bytes) == [len(text.encode()) for text in docs.text]
    assert (
        result.over_limit == (result.n_tokens > 4096)
    ).all() and result.over_limit.any()
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_dir / queries.VOCABULARY_FILE)
    )
    assert list(result.n_tokens) == list(
        map(len, reference_tokenizer.encode(list(docs.text)))
    )


def test_shared_token_count_cache_avoids_reencoding(
    spark, data_root, tokenizer_dir, tmp_path, monkeypatch
):
    def collect_token_counts() -> list:
        return sorted(
            queries.token_counts(
                spark, str(data_root / "sf0.001"), cache_folder=str(tmp_path)
            ).collect()
        )

    initial_counts = collect_token_counts()
    monkeypatch.delattr(queries.TokenCountCache, "_encode")
    assert collect_token_counts() == initial_counts


def test_repeated_spans(spark, data_root):
    docs = pd.read_parquet(data_root / "sf0.001" / "documents.parquet").sort_values(
        "doc_id"
    )
    results = brute_force.remove_duplicate_spans(list(docs.text), 200)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(docs.doc_id, docs.text, results)
    ]
    assert (
        sorted(queries.repeated_spans(spark, str(data_root / "sf0.001")).collect())
        == expected
    )


def test_source_mix(run, docs):
    result = run(queries.source_mix)
    assert list(result["size"]) == [len(brute_force.words(text)) for text in docs.text]
    by_source = result.groupby("source")
    assert by_source.target.first().to_dict() == pytest.approx(
        brute_force.mix_targets(by_source["size"].sum().to_dict())
    )
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2
    ).all()


def test_weak_classifier_agrees_with_held_out_labels(run, docs):
    eval_df = run(queries.weak_label_quality).join(docs.quality).dropna()
    retention_rates = eval_df.groupby("quality").kept.mean()
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.1


def test_quality_verdicts(run, docs):
    result = run(queries.quality_verdicts)
    assert list(result.iloc[:, :5].itertuples(index=False)) == list(
        map(brute_force.surface_counts, docs.text)
    )
    eval_df = result[~result.base_failed].join(docs.quality).dropna()
    assert (eval_df.kept == eval_df.quality).mean() > 0.98


def test_secret_spans(run, docs):
    result = run(queries.secret_spans)
    spans = list(map(brute_force.generic_secrets, docs.text))
    serialized_spans = [
        ",".join(f"{kind}:{start}:{end}" for kind, start, end in doc_spans)
        for doc_spans in spans
    ]
    assert list(result.spans) == serialized_spans and any(serialized_spans)
    assert list(result.base_sha256) == [
        hashlib.sha256(text.encode()).hexdigest() for text in serialized_spans
    ]
    for kind in ("assign", "access", "hex"):
        assert list(result[f"n_{kind}"]) == [
            text.count(kind) for text in serialized_spans
        ]


def test_license_notices(run, docs):
    result = run(queries.license_notices)
    phrases = {
        "MIT": "MIT Lic",
        "Apache": "Apache Lic",
        "GPL-3": "GNU Gen",
        "NC-4": "BY-NC",
        "Rights": "All rights",
    }
    for name, phrase in phrases.items():
        assert list(result.licenses.str.contains(name)) == list(
            docs.text.str.contains(phrase)
        )


def test_each_pipeline_stage_consumes_previous_stage_output(run, docs):
    quality_df = docs[run(queries.quality_verdicts).kept]
    canonical_ids = set(
        brute_force.connected_components(compute_simhashes(quality_df)).values()
    )
    clean_df = quality_df[quality_df.index.isin(canonical_ids) & ~quality_df.has_item]
    mixed_df = run(corpus_pipeline.run)
    assert (
        set(mixed_df.index) <= set(clean_df.index) and mixed_df.epoch.isin([1, 2]).all()
    )
    fully_sampled_sources = mixed_df.source[mixed_df.target >= mixed_df.source_size]
    assert set(clean_df.index[clean_df.source.isin(fully_sampled_sources)]) <= set(
        mixed_df.index
    )

    had_secrets = docs.text[mixed_df.index].map(brute_force.generic_secrets).map(bool)
    assert (
        list(mixed_df.text != docs.text[mixed_df.index]) == list(had_secrets)
        and had_secrets.any()
    )
    assert (
        not any(map(brute_force.generic_secrets, mixed_df.text))
        and (mixed_df.n_chars == mixed_df.text.str.len()).all()
    )
    assert mixed_df["size"].sum() == pytest.approx(
        1.5 * clean_df.text.map(brute_force.words).map(len).sum(), rel=0.02
    )


def test_stages_handle_edge_case_rows_and_empty_input(
    spark, table, labelled_corpus, tmp_path
):
    tables = {
        "documents": labelled_corpus[0],
        "labels": labelled_corpus[1],
        "benchmark": table(BENCHMARK_SCHEMA, [(1, BENCHMARK_ITEM)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    edge_case_df = table(COLLIDING_DOCUMENTS_SCHEMA, EDGE_CASE_ROWS)
    *filters, (_, mix) = corpus_pipeline.STAGES
    for (_, stage), expected_count in zip(filters, [6, 6, 9, 10], strict=True):
        filtered_df = stage(spark, edge_case_df, str(tmp_path))
        assert (
            filtered_df.dtypes == edge_case_df.dtypes
            and len(filtered_df.collect()) == expected_count
        )
        assert stage(spark, edge_case_df.limit(0), str(tmp_path)).collect() == []
    assert mix(spark, edge_case_df.limit(0), str(tmp_path)).collect() == []

    # The small sources hit the two-epoch cap. For the very long text, one copy is closer to the target than two.
    mixed_df = mix(spark, edge_case_df, str(tmp_path))
    assert mixed_df.columns == [
        *edge_case_df.columns,
        "source_size",
        "target",
        "copies",
        "epoch",
    ]
    expected = [
        (*(row.asDict() | {"size": len(brute_force.words(row.text))}).values(), epoch)
        for row in edge_case_df.collect()
        for epoch in ([1] if row.doc_id == 9 else [1, 2])
    ]
    assert Counter(
        mixed_df.drop("source_size", "target", "copies").collect()
    ) == Counter(expected)

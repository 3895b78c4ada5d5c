"""Corpus queries that run each operator with its production settings on a directory of tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hearthwatt.functions.sql import literal, aliased_columns
from hearthwatt.llm import repeats, secret_scan, simhash, spelling, toxicity
from hearthwatt.llm.bpe import BpeCodec
from hearthwatt.llm.corpus import (
    CONTENT,
    read_benchmark,
    read_documents,
    read_embeddings,
    read_labels,
)
from hearthwatt.llm.decontamination import Decontaminator
from hearthwatt.llm.frames import checkpoint_and_cleanup
from hearthwatt.llm.licenses import LicenseScanner
from hearthwatt.llm.mixing import MixPlan, cyclic_weights
from hearthwatt.llm.quality_rules import REPORTED_SIGNALS, QualityRules
from hearthwatt.llm.token_counts import TokenCountCache, Tokenizer
from hearthwatt.llm.vector_codes import Codebooks
from hearthwatt.llm.weak_quality import WeakQualityClassifier
from hearthwatt.operators.joins import Lookup
from hearthwatt.session import make_unique_path

VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_VOCABULARY_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 4096
MIX_BUDGET = 1.5

_HELD_OUT = "crc32(string(doc_id)) % 3 <=> 1"
_GENERIC_SECRETS = ("assign", "access", "hex")


def production_mix(docs: DataFrame) -> MixPlan:
    """Fit the production data mix.

    Source weights cycle through 3, 1, 2. The budget is `MIX_BUDGET` times the total word count, and each source
    is capped at two epochs.
    """
    return MixPlan.fit(docs, cyclic_weights([3, 1, 2]), [MIX_BUDGET], max_epochs=2)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest doc_id in its near-duplicate cluster."""
    clusters = simhash.near_duplicate_classes(read_documents(spark, data_dir))
    return clusters.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and highest item overlap ratio.

    `n_short_items` counts the items that are too short to be detected within a longer text.
    """
    decontaminator = Decontaminator(read_benchmark(spark, data_dir))
    return decontaminator.flag(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(leaks)) AS n_items",
        "coalesce(array_max(leaks.share), 0D) AS max_share",
        "exists(leaks, leak -> leak.reparameterised) AS reparameterised",
        "array_join(cast(leaks.item_id AS array<string>), ',') AS items",
        f"{decontaminator.short_items().count()}L AS n_short_items",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding a third of the ids out of training for evaluation."""
    docs = read_documents(spark, data_dir)
    scorer = toxicity.fit_toxicity(
        docs, read_labels(spark, data_dir).filter(f"NOT {_HELD_OUT}")
    )
    scored = toxicity.score_toxicity(docs, scorer)
    return scored.selectExpr(
        "doc_id",
        f"{_HELD_OUT} AS held_out",
        "toxicity AS score",
        "int(is_toxic) AS predicted",
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    cache_folder: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length.

    Runs that share a `cache_folder` tokenize only uncached texts. If it is omitted, a new cache is created.
    """
    tokenizer = Tokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    cache = TokenCountCache(
        cache_folder or make_unique_path(spark, "token-counts"), tokenizer
    )
    counts = cache.count_tokens(read_documents(spark, data_dir))
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on duplicate substrings of at least 200 bytes, and a hash of the remaining text."""
    return repeats.remove_repeats(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        f"bigint(length({CONTENT})) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count the production mix samples from each document, with its source's size and target."""
    docs = read_documents(spark, data_dir)
    assigned = production_mix(docs).assign(docs, MIX_BUDGET)
    return assigned.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def weak_label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained only on heuristic labels."""
    docs = read_documents(spark, data_dir)
    return (
        WeakQualityClassifier.fit(docs)
        .classify(docs)
        .select("doc_id", "quality_score", "kept")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the hard rules and the trained quality model."""
    docs = read_documents(spark, data_dir)
    evaluated = QualityRules.fit(docs, read_labels(spark, data_dir)).judge(docs)
    return evaluated.select(
        "doc_id", *REPORTED_SIGNALS, "base_failed", "kept", "quality_probability"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a span digest for the three generic kinds."""
    format_spans = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    return secret_scan.find_secrets(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in _GENERIC_SECRETS
        ),
        f"sha2({format_spans(f'filter(secrets, s -> s.kind IN {_GENERIC_SECRETS})')}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses and the containment score of its best-matching notice.

    An unversioned license, such as GPL, means that the version is missing or unrecognised.
    """
    scanned = LicenseScanner().scan(read_documents(spark, data_dir))
    return scanned.selectExpr(
        "doc_id",
        "array_join(array_sort(array_distinct(license_matches.license)), ',') AS licenses",
        "bigint(size(license_matches)) AS n_notices",
        "coalesce(array_max(license_matches.containment), 0D) AS containment",
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each valid embedding as a 16-byte product quantization code.

    Each row includes its quantization error, the total error for its label and the codebook digest.
    """
    vectors = read_embeddings(spark, data_dir)
    codebooks = Codebooks.fit(vectors)
    # Wrap the label in a struct to make the join key null-safe.
    encoded = codebooks.encode(vectors).selectExpr(
        "vec_id", "code", "error", "struct(label) AS class"
    )
    valid_codes = checkpoint_and_cleanup(encoded).filter("code IS NOT NULL")
    label_errors = Lookup(
        valid_codes.groupBy("class").agg(
            *aliased_columns(n="count(*)", label_error="try_sum(error)")
        ),
        ["class"],
        "n",
    )
    return label_errors.join(valid_codes).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"{literal(codebooks.digest)} AS codebooks_sha256",
    )


_ASSIGNED_SQL = """
assigned{round} AS (
    SELECT vec_id, part, min((distance, entry))[2] AS entry, min(distance) AS distance
    FROM (
        SELECT vec_id, part, entry, sum((value - centre) * (value - centre)) AS distance
        FROM components JOIN codebooks{round} USING (part, place) GROUP BY ALL)
    GROUP BY ALL
)"""
_MOVED_SQL = """
codebooks{next} AS (
    SELECT part, place, entry, coalesce(mean, centre) AS centre
    FROM codebooks{round} LEFT JOIN (
        SELECT part, place, entry, floor(sum(value) / count(*))::BIGINT AS mean
        FROM assigned{round} JOIN components USING (vec_id, part) GROUP BY ALL) USING (part, place, entry)
)"""
VECTOR_CODES_SQL = f"""
WITH usable AS (
    SELECT *, row_number() OVER (ORDER BY vec_id) - 1 AS number
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = nullif(len(embedding), 0)
),
components AS (
    SELECT vec_id, place, place * 16 // len(embedding) AS part, floor(256 * embedding[place + 1])::BIGINT AS value
    FROM (SELECT *, unnest(range(len(embedding))) AS place FROM usable)
),
codebooks0 AS (
    SELECT part, place, number AS entry, value AS centre FROM components JOIN usable USING (vec_id) WHERE number < 64
),
{",".join(f"{_ASSIGNED_SQL},{_MOVED_SQL}".format(round=i, next=i + 1) for i in range(2))},
{_ASSIGNED_SQL.format(round=2)}
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(centre, ',' ORDER BY part, entry, place)) FROM codebooks2) AS codebooks_sha256
FROM usable JOIN (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
    FROM assigned2 GROUP BY vec_id) USING (vec_id)
"""


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    codec = BpeCodec.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY_FILE)
    )
    return codec.round_trip(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "octet_length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long, recurring word to a much more frequent spelling at edit distance 1, if one exists."""
    return spelling.group_variants(
        spelling.count_words(
            spelling.extract_lowercase_words(read_documents(spark, data_dir))
        )
    )

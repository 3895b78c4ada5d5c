"""Build a training mix from raw documents: quality filtering, deduplication, decontamination, redaction and mixing.

Each stage takes (spark, docs, data_dir) and receives the full output of the previous stage. All stages accept empty
DataFrames, pass through columns they do not reference, and process texts without truncation.
IDs may be null or duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthwatt.llm.corpus import read_benchmark, read_documents, read_labels
from hearthwatt.llm.decontamination import Decontaminator
from hearthwatt.llm.quality_rules import QualityRules
from hearthwatt.llm.queries import MIX_BUDGET, production_mix
from hearthwatt.llm.secret_scan import redact_secrets
from hearthwatt.llm.simhash import drop_near_duplicates
from hearthwatt.session import make_unique_path, released_checkpoints


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit quality rules on the labelled documents and drop rows that fail them, including null and empty texts."""
    return QualityRules.fit(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    ).filter(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate to one row per near-duplicate cluster, keeping the lowest ID. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts are kept."""
    return Decontaminator(read_benchmark(spark, data_dir)).filter(docs)


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update n_chars. Rows without secrets are unchanged."""
    return redact_secrets(docs, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample rows according to the source mix. Null is a separate source, and duplicate rows count individually.

    Adds size (in words), source_size, target, copies and epoch, overwriting any existing columns with those names.
    """
    return production_mix(docs).mix(docs, MIX_BUDGET)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents, writing each stage's output to the shared directory and reading it back."""
    output_dir = make_unique_path(spark, "corpus")
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        with released_checkpoints(spark):
            result = stage(spark, docs, data_dir)
            result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs

"""Readers for the corpus tables, and text expressions shared by all operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthwatt.functions.sql import literal
from hearthwatt.sources import files
from hearthwatt.sources.tables import get_input_path

# A row's text and its UTF-8 bytes. Python workers receive bytes so that invalid UTF-8 cannot fail a batch.
TEXT = "coalesce(text, '')"
CONTENT = f"binary({TEXT})"

# Words are delimited by ASCII whitespace, matching `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_COUNT = f"bigint(regexp_count({TEXT}, {literal(WORD_PATTERN)}))"

_ROW_GROUP_BYTES = 128 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents: doc_id, text, lang, source, n_chars."""
    path = get_input_path(data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    docs = spark.read.parquet(path)
    # A single small file may have only one row group, which would be processed by a single task.
    is_single_small_file = (
        len(docs.inputFiles()) == 1
        and files.get_total_bytes(spark, path) <= _ROW_GROUP_BYTES
    )
    return docs.repartition(n_cores, "doc_id") if is_single_small_file else docs


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of the documents: doc_id, quality (1 is good), toxic (1 is toxic)."""
    return spark.read.parquet(get_input_path(data_dir, "labels"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from training data: item_id, text."""
    return spark.read.parquet(get_input_path(data_dir, "benchmark"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embedding vectors and their class labels: vec_id, embedding, label."""
    return spark.read.parquet(get_input_path(data_dir, "embeddings"))

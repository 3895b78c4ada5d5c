"""Token counts cached by content digest, so each distinct text is tokenized once per tokenizer version."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from importlib.metadata import version
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hearthwatt.functions.sql import aliased_exprs, aliased_columns
from hearthwatt.llm.arrays import iter_values
from hearthwatt.llm.corpus import CONTENT, TEXT
from hearthwatt.llm.frames import (
    ROW_KEY,
    attach,
    with_shuffle_hash_hint,
    select_one_row_per_key,
    salted_join,
    checkpoint_and_cleanup,
)
from hearthwatt.session import create_small_dataframe
from hearthwatt.sources import files

# Before tokenizing and hashing, treat null as empty and replace invalid UTF-8. Further cleanup would change counts.
_NORMALISED = f"binary(make_valid_utf8({TEXT}))"
_CONTENT_DIGEST = f"unhex(sha2({_NORMALISED}, 256))"

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_CACHE_SCHEMA = "content_digest binary, n_tokens bigint"


@dataclass(frozen=True)
class Tokenizer:
    """A vocabulary and the library that loads it. It is serialised with each task, so executors need no local file."""

    library: str
    vocabulary: bytes = field(repr=False)

    @classmethod
    def from_file(cls, path: str | Path) -> Tokenizer:
        """Load a sentencepiece `.model` file or a tokenizers `.json` file."""
        path = Path(path)
        if path.suffix not in _LIBRARIES:
            raise ValueError(f"{path} must end in one of {', '.join(_LIBRARIES)}.")
        return cls(_LIBRARIES[path.suffix], path.read_bytes())

    @property
    def digest(self) -> str:
        """A hash of everything that can affect token counts: the vocabulary, the library and its version."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)} ".encode() + self.vocabulary
        ).hexdigest()

    def counter(self) -> Callable[[bytes], int]:
        """Return a function that counts a text's tokens, without BOS/EOS tokens, truncation or padding."""
        if self.library == "sentencepiece":
            import sentencepiece

            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self.vocabulary
            )
            return lambda content: len(processor.encode(content))
        import tokenizers

        encoder = tokenizers.Tokenizer.from_buffer(self.vocabulary)
        encoder.no_truncation()
        encoder.no_padding()
        return lambda content: len(
            encoder.encode(content.decode(), add_special_tokens=False)
        )


@dataclass(frozen=True)
class TokenCountCache:
    """Token counts keyed by content digest, stored as Parquet under `folder` and partitioned by tokenizer version.

    The cache is append-only. Duplicate entries written by concurrent runs are harmless.
    """

    folder: str
    tokenizer: Tokenizer

    @property
    def path(self) -> str:
        return f"{self.folder}/tokenizer={self.tokenizer.digest}"

    def entries(self, spark: SparkSession) -> DataFrame:
        """Read the cached rows (content_digest, n_tokens) for this tokenizer."""
        if not files.exists(spark, self.path):
            return create_small_dataframe(spark, [], _CACHE_SCHEMA)
        return spark.read.schema(_CACHE_SCHEMA).parquet(self.path)

    def count_tokens(self, docs: DataFrame) -> DataFrame:
        """Add `n_bytes` and `n_tokens`, first tokenizing any cache misses and appending their counts to the cache.

        Null and empty texts have zero tokens. Duplicate texts and rows are tokenized only once.
        """
        spark = docs.sparkSession
        metadata_exprs = aliased_exprs(
            key=ROW_KEY,
            content_digest=_CONTENT_DIGEST,
            n_bytes=f"bigint(length({CONTENT}))",
        )
        digests = checkpoint_and_cleanup(docs.selectExpr(*metadata_exprs))
        row_counts = digests.groupBy("content_digest", "key").agg(
            *aliased_columns(n_rows="count(*)")
        )
        representatives = row_counts.groupBy("content_digest").agg(
            *aliased_columns(first="min(struct(n_rows, key))")
        )
        cache_misses = checkpoint_and_cleanup(
            representatives.join(
                self.entries(spark), "content_digest", "left_anti"
            ).select("first.*")
        )
        if not cache_misses.isEmpty():
            uncached_docs = select_one_row_per_key(
                docs.select("doc_id", "text"), digests, cache_misses
            )
            self._encode(uncached_docs).write.mode("append").parquet(self.path)

        cached_counts = (
            self.entries(spark)
            .groupBy("content_digest")
            .agg(*aliased_columns(n_tokens="min(n_tokens)"))
        )
        counts = (
            salted_join(digests, cached_counts, ["content_digest"])
            .drop("content_digest")
            .distinct()
        )
        return attach(
            docs,
            with_shuffle_hash_hint(counts),
            lambda row: {"n_bytes": row.n_bytes, "n_tokens": row.n_tokens},
        )

    def _encode(self, docs: DataFrame) -> DataFrame:
        tokenizer = self.tokenizer

        def count_batch_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            count_text_tokens = tokenizer.counter()
            for batch in batches:
                counts = pa.array(
                    map(count_text_tokens, iter_values(batch["content"])), pa.int64()
                )
                yield pa.record_batch(
                    {"content_digest": batch["content_digest"], "n_tokens": counts}
                )

        texts = docs.selectExpr(
            f"{_CONTENT_DIGEST} AS content_digest", f"{_NORMALISED} AS content"
        )
        return texts.mapInArrow(count_batch_tokens, _CACHE_SCHEMA)

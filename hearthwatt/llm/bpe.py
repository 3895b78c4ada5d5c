"""Byte-pair encoding and decoding implemented as joins: words to token ids, and token ids to pieces.

Merges never cross word boundaries, so Spark splits the texts, each distinct word is encoded once, and its ids are
joined back by position. Rare words use a shuffle join. Frequent words and pieces are broadcast and joined to whole
Arrow batches, so the vast majority of occurrences never have to be exploded into rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    col,
    explode,
    expr,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    replace,
    split,
    struct,
)
from pyspark.sql.types import BinaryType

from hearthwatt.functions.sql import aliased_columns
from hearthwatt.llm.arrays import iter_values, is_run_start
from hearthwatt.llm.corpus import TEXT
from hearthwatt.llm.frames import (
    ROW_KEY,
    attach,
    with_shuffle_hash_hint,
    scratch_table,
    checkpoint_and_cleanup,
    unique_column_name,
)

# For vocabularies that encode whitespace, it is attached to the start of the next word.
_SPACED_WORD = r"(?U)\s*+\S++|\s++"
# This byte never occurs in valid UTF-8, so it is a safe delimiter for words that contain whitespace.
_INVALID_UTF8_BYTE = b"\xff"

# A word's size in the broadcast, and its count rounded down to three significant bits.
_ENTRY_BYTES = "8 + octet_length(word) + 4 * size(ids)"
_FREQUENCY_BUCKET = "n & shiftleft(-1L, greatest(length(bin(n)) - 3, 0))"

# Intermediate arrays are several times larger than a batch of words or ids, so batches are kept small.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_ITEMS_PER_CHUNK = 1 << 17

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to consecutive code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_PLACEHOLDER_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE)), start=0x100)
)


def _load_tokenizer(definition: bytes):
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _set_default_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise stay at their peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


@dataclass(frozen=True)
class _PieceDecoder:
    """Lookup table from token id to piece.

    `by_id[n + 1]` is the piece for id n, prefixed with `separator`. The first and last entries, and those for unused
    ids, are empty.
    """

    by_id: pa.BinaryArray
    separator: bytes

    @classmethod
    def from_table(cls, table: pa.Table, separator: bytes) -> _PieceDecoder:
        pieces = dict(
            zip(table["id"].to_pylist(), table["piece"].to_pylist(), strict=True)
        )
        by_id = [
            separator + pieces[n] if n in pieces else b""
            for n in range(-1, max(pieces) + 2)
        ]
        return cls(pa.array(by_id), separator)

    def joined_to(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        indices = (
            np.clip(
                id_lists.flatten().fill_null(-1).to_numpy(), -1, len(self.by_id) - 2
            )
            + 1
        )
        decoded = _concat_by_offsets(
            self.by_id.take(indices), _lengths_to_offsets(_list_lengths(id_lists))
        )
        return pc.binary_replace_slice(decoded, 0, len(self.separator), b"")


@dataclass(frozen=True)
class BpeCodec:
    """Distributed encoder and decoder for a BPE tokenizer whose merges do not cross word boundaries.

    `definition` is the tokenizer as serialised by the tokenizers library. Results match running that library on whole
    texts, without added special tokens, truncation or padding.
    The most frequent words are broadcast, up to `max_broadcast_bytes`; this limit does not affect results.
    Encoding and decoding set the session's Arrow batch size limit to 4 MB unless it is already set.
    """

    definition: bytes = field(repr=False)
    max_broadcast_bytes: int = 24 << 20

    @classmethod
    def from_file(cls, path: str | Path, **options) -> BpeCodec:
        return cls(Path(path).read_bytes(), **options)

    @cached_property
    def _tokenizer(self):
        return _load_tokenizer(self.definition)

    @cached_property
    def _keeps_spaces(self) -> bool:
        """True for a lossless byte-level tokenizer, false for one that drops whitespace and has no decoder."""
        decoder = json.loads(self.definition)["decoder"]
        ids = self._tokenizer.encode("\n ", add_special_tokens=False).ids
        if decoder is None and not ids:
            return False
        if (
            decoder
            and decoder["type"] == "ByteLevel"
            and self._tokenizer.decode(ids) == "\n "
        ):
            return True
        raise ValueError(
            "The tokenizer must drop white space and have no decoder, or keep all bytes as they are."
        )

    def word_table(self, docs: DataFrame) -> DataFrame:
        """Return each distinct `word` in the texts with its occurrence count `n` and its token `ids`."""
        definition = self.definition

        @arrow_udf("array<int>")
        def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = _load_tokenizer(definition)
            for words in batches:
                ids = (
                    tokenizer.encode(word, add_special_tokens=False).ids
                    for word in iter_values(words)
                )
                yield pa.array(ids, pa.list_(pa.int32()))
            del tokenizer
            _release_memory()

        counts = (
            docs.select(explode(self._words()).alias("word"))
            .groupBy("word")
            .agg(*aliased_columns(n="count(*)"))
        )
        return counts.withColumn("ids", encode_words("word"))

    def piece_table(self) -> pa.Table:
        """Return each vocabulary `id` with the bytes of its `piece` as they appear in decoded text."""
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        vocab = self._tokenizer.get_vocab()

        def token_to_bytes(token: str) -> bytes:
            is_literal = vocab[token] in added_tokens or not self._keeps_spaces
            return (
                token.encode()
                if is_literal
                else token.translate(_PLACEHOLDER_TO_BYTE).encode("latin-1")
            )

        return pa.table(
            {
                "id": pa.array(vocab.values(), pa.int32()),
                "piece": list(map(token_to_bytes, vocab)),
            }
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add `token_ids` and `packed_ids`, the same ids as little-endian 32-bit integers for training data loaders.

        Null and empty texts have no tokens, and invalid UTF-8 is treated as replacement characters.
        The text is shuffled, and the ids are unpacked to an array, only if the caller selects the respective column;
        words are shuffled as their frequency ranks.
        """
        return self._encode(docs)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Equivalent to `decode(encode(docs))`, but uses one Python worker per task instead of two."""
        return self._encode(docs, self._piece_join())

    def decode(self, encoded: DataFrame, ids_col: str = "token_ids") -> DataFrame:
        """Add `decoded`, the text for the token ids in `ids_col`, including special tokens.

        The ids may be an array or packed binary; packed ids are faster. Null ids, unknown ids and trailing bytes after
        the last complete id are skipped. A row without ids decodes to an empty string.
        """
        _set_default_batch_size(encoded.sparkSession)
        decoder = self._piece_join()
        is_packed = isinstance(encoded.schema[ids_col].dataType, BinaryType)

        @arrow_udf("binary")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                id_lists = _unpack_ids(batch) if is_packed else batch
                yield from map(
                    decoder.joined_to, _iter_chunks(id_lists, _list_lengths(id_lists))
                )
                _release_memory()

        return encoded.withColumn("decoded", _as_text(decode_ids(encoded[ids_col])))

    def _piece_join(self) -> _PieceDecoder:
        return _PieceDecoder.from_table(
            self.piece_table(), b"" if self._keeps_spaces else b" "
        )

    def _encode(
        self, docs: DataFrame, decoder: _PieceDecoder | None = None
    ) -> DataFrame:
        _set_default_batch_size(docs.sparkSession)
        with scratch_table(self.word_table(docs), "words") as word_table:
            is_frequent = col("n") >= self._least_broadcast_count(word_table)
            by_rank = (
                word_table.filter(is_frequent)
                .toArrow()
                .sort_by([("n", "descending")])
                .select(["word", "ids"])
            )
            frequent_words = docs.sparkSession.sparkContext.broadcast(by_rank)
            matched = _match_frequent_words(*self._delimited_words(), frequent_words)
            rare_ids = _lookup_rare_word_ids(
                docs, matched.rare_words, word_table.filter(~is_frequent)
            )

        temp_name = unique_column_name(docs, "words")
        temp_col = col(temp_name)

        def build_id_columns(rare: Column) -> dict[str, Column]:
            return {
                temp_name: _assemble_token_ids(
                    struct(temp_col, rare.sizes, rare.ids), frequent_words, decoder
                )
            }

        joined = attach(
            docs.withColumn(temp_name, matched.ranks),
            with_shuffle_hash_hint(rare_ids),
            build_id_columns,
        )
        decoded_cols = {"decoded": _as_text(temp_col.decoded)} if decoder else {}
        output_cols = {
            "token_ids": _unpack_ids_column(temp_col.packed),
            "packed_ids": temp_col.packed,
            **decoded_cols,
        }
        return joined.withColumns(output_cols).drop(temp_name)

    def _words(self) -> Column:
        if self._keeps_spaces:
            return regexp_extract_all(_valid_text(), lit(_SPACED_WORD), 0)
        return split(_replace_line_breaks(), " ")

    def _delimited_words(self) -> tuple[Column, bytes]:
        """Return `_words` as one delimited value, and the delimiter. This converts to Arrow far faster than an array."""
        if self._keeps_spaces:
            delimiter = lit(_INVALID_UTF8_BYTE).cast("string")
            return (
                call_function("array_join", self._words(), delimiter).cast("binary"),
                _INVALID_UTF8_BYTE,
            )
        return _replace_line_breaks().cast("binary"), b" "

    def _least_broadcast_count(self, word_table: DataFrame) -> int:
        """Return a count threshold such that all words occurring at least that often fit in the broadcast.

        This keeps hot keys out of the shuffle: for any shuffled word, a full broadcast's worth of other words is
        nearly as frequent or more so.
        """
        buckets = word_table.groupBy(*aliased_columns(level=_FREQUENCY_BUCKET)).agg(
            *aliased_columns(n_bytes=f"sum({_ENTRY_BYTES})")
        )
        bucket_bytes = dict(sorted(buckets.collect(), reverse=True))
        running_totals = zip(
            bucket_bytes, accumulate(bucket_bytes.values()), strict=True
        )
        return min(
            (
                bucket
                for bucket, total in running_totals
                if total <= self.max_broadcast_bytes
            ),
            default=2**63 - 1,
        )


def _valid_text() -> Column:
    return make_valid_utf8(expr(TEXT))


def _as_text(content: Column) -> Column:
    return make_valid_utf8(content.cast("string"))


def _replace_line_breaks() -> Column:
    """Replace newlines with spaces so that splitting needs no regex. The tokenizer handles any other whitespace."""
    return replace(_valid_text(), lit("\n"), lit(" "))


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(lengths, dtype=np.int32, include_initial=True)


def _iter_chunks(batch: pa.Array, item_counts: np.ndarray) -> Iterator[pa.Array]:
    """Split a batch into chunks of about `_ITEMS_PER_CHUNK` items to keep intermediate arrays small.

    A single text is never split, so a long one can exceed the chunk size.
    """
    starts = np.flatnonzero(is_run_start(item_counts.cumsum() // _ITEMS_PER_CHUNK))
    return (batch[start:stop] for start, stop in pairwise([*starts, len(batch)]))


def _concat_by_offsets(values: pa.BinaryArray, offsets: np.ndarray) -> pa.BinaryArray:
    """Concatenate the `values` between each pair of consecutive `offsets`, without copying the data."""
    _, value_offsets, data = values.buffers()
    byte_offsets = np.frombuffer(value_offsets, np.int32)[values.offset + offsets]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(byte_offsets), data]
    )


def _unpack_ids(packed: pa.BinaryArray) -> pa.ListArray:
    ids = [
        np.frombuffer(value, "<i4", len(value) // 4)
        for value in iter_values(packed.fill_null(b""))
    ]
    return pa.ListArray.from_arrays(
        _lengths_to_offsets(np.array([len(row) for row in ids])), np.concatenate(ids)
    )


def _unpack_ids_column(packed: Column) -> Column:
    @arrow_udf("array<int>")
    def unpack_batch(batch: pa.Array) -> pa.Array:
        return _unpack_ids(batch)

    return unpack_batch(packed)


def _lookup_ranks(words: pa.Array, words_by_rank: pa.ChunkedArray) -> np.ndarray:
    """Return each word's 1-based rank in `words_by_rank`, or 0 if it is missing.

    This is a hash join that uses the batch's distinct words as the build side, since they are the smaller input.
    """
    dict_encoded = words.dictionary_encode()
    dict_indices = (
        pc.index_in(words_by_rank, dict_encoded.dictionary).fill_null(-1).to_numpy()
    )
    ranks = np.zeros(len(dict_encoded.dictionary), "<i4")
    matched = np.flatnonzero(dict_indices >= 0)
    ranks[dict_indices[matched]] = matched + 1
    return ranks[dict_encoded.indices.to_numpy()]


def _match_frequent_words(
    delimited: Column, delimiter: bytes, frequent_words: Broadcast
) -> Column:
    """Return a struct of the 1-based frequency `ranks` of a text's words, and its `rare_words`, which have rank 0.

    Ranks are stored as byte planes, low bytes first, so that shuffle compression shrinks them to half the text's size.
    """

    @arrow_udf("ranks binary, rare_words array<string>")
    def match_words(texts: pa.Array) -> pa.Array:
        word_lists = pc.split_pattern(texts, delimiter)
        words = word_lists.flatten().view(pa.string())
        offsets = _lengths_to_offsets(_list_lengths(word_lists))
        ranks = _lookup_ranks(words, frequent_words.value["word"])
        is_word = pc.binary_length(words).to_numpy() > 0
        planes = ranks[is_word].view(np.uint8).reshape(-1, 4).T
        is_rare = is_word & (ranks == 0)
        bounds = pairwise(_lengths_to_offsets(is_word)[offsets])
        packed_ranks = pa.array(
            (planes[:, start:stop].tobytes() for start, stop in bounds), pa.binary()
        )
        rare_words = pa.ListArray.from_arrays(
            _lengths_to_offsets(is_rare)[offsets], words.filter(is_rare)
        )
        _release_memory()
        return pa.StructArray.from_arrays(
            [packed_ranks, rare_words], ["ranks", "rare_words"]
        )

    return match_words(delimited)


def _lookup_rare_word_ids(
    docs: DataFrame, rare_words: Column, word_table: DataFrame
) -> DataFrame:
    """Return, per document `key`, its rare words' flattened `ids` in text order and their token counts (`sizes`)."""
    doc_words = docs.select(expr(ROW_KEY).alias("key"), rare_words.alias("words"))
    occurrences = doc_words.selectExpr(
        "key", "posexplode_outer(words) AS (position, word)"
    )
    joined = occurrences.join(with_shuffle_hash_hint(word_table), "word").select(
        "key", "position", "ids"
    )
    with scratch_table(joined, "rare-words") as word_ids:
        agg_cols = aliased_columns(
            ids="sort_array(collect_set(struct(position, ids))).ids"
        )
        ordered_ids = word_ids.repartition("key").groupBy("key").agg(*agg_cols)
        return checkpoint_and_cleanup(
            ordered_ids.selectExpr(
                "key",
                "transform(ids, own -> size(own)) AS sizes",
                "flatten(ids) AS ids",
            )
        )


def _assemble_token_ids(
    words: Column, frequent_words: Broadcast, decoder: _PieceDecoder | None
) -> Column:
    """Build a text's `packed` token ids from a struct of its word ranks and its rare words' sizes and ids.

    If `decoder` is given, the `decoded` field is populated too.
    """

    @arrow_udf("packed binary, decoded binary")
    def assemble_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        frequent = frequent_words.value["ids"].combine_chunks()
        for batch in batches:
            packed_ranks, sizes, rare_ids = batch.flatten()
            rare = pa.ListArray.from_arrays(
                _lengths_to_offsets(sizes.flatten().to_numpy()),
                rare_ids.flatten(),
                frequent.type,
            )
            lookup = pa.concat_arrays([frequent, rare])
            next_rare = len(frequent)
            for chunk in _iter_chunks(
                packed_ranks, pc.binary_length(packed_ranks).to_numpy() // 4
            ):
                planes = [
                    np.frombuffer(value, np.uint8).reshape(4, -1)
                    for value in iter_values(chunk)
                ]
                indices = np.hstack(planes).T.copy().view("<i4").ravel() - 1
                rare_pos = np.flatnonzero(indices < 0)
                indices[rare_pos], next_rare = next_rare + np.arange(
                    len(rare_pos)
                ), next_rare + len(rare_pos)
                word_ids = lookup.take(indices)
                offsets = word_ids.offsets.to_numpy()[
                    _lengths_to_offsets(np.array([p.shape[1] for p in planes]))
                ]
                buffers = [
                    None,
                    pa.py_buffer(4 * offsets),
                    pa.py_buffer(word_ids.values.to_numpy().astype("<u4")),
                ]
                packed = pa.Array.from_buffers(pa.binary(), len(chunk), buffers)
                id_lists = pa.ListArray.from_arrays(offsets, word_ids.values)
                decoded = (
                    decoder.joined_to(id_lists)
                    if decoder
                    else pa.nulls(len(chunk), pa.binary())
                )
                yield pa.StructArray.from_arrays(
                    [packed, decoded], ["packed", "decoded"]
                )
            del lookup
            _release_memory()

    return assemble_ids(words)

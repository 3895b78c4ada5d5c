"""Compress embeddings to one byte per subvector using product quantisation (Jégou et al., 2011).

Components are converted to integers, so codes and codebooks are exact and independent of partitioning.
Nearest-entry search is memoised by grid cell. Each subvector's coarse cell is hashed into a cache of the codebook
entries that could be nearest to any point in that cell, and distances are computed only for those candidates.
Fitting scans all vectors once per iteration, and each task returns only one partial sum per entry.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col, desc, expr, when

from hearthwatt.functions.sql import literal, aliased_columns
from hearthwatt.llm.arrays import mix_bits, is_run_start
from hearthwatt.llm.frames import unique_column_name
from hearthwatt.models.passes import as_matrix
from hearthwatt.sources import files

_MAX_ENTRIES = 256
_CACHE_BYTES = 32 << 20
_CELLS_PER_BATCH = 512
_RESULTS = ["code", "error"]


class CellCache:
    """Nearest-neighbour search over codebook `entries` that caches the candidate entries for each grid cell.

    An entry is dominated in a cell if its minimum distance to the cell exceeds another entry's maximum distance.
    The cache is direct-mapped: a new cell evicts the previous one in its slot, keeping the size within `n_bytes`.
    """

    def __init__(self, entries: np.ndarray, n_bytes: int):
        self.entries = entries
        # A cell width of half the median spacing between entries gives few candidates and a high cache hit rate.
        distances = np.linalg.norm(entries[:, None] - entries, axis=2)
        self.cell_width = max(
            1,
            int(
                np.median(
                    np.where(distances > 0, distances, distances.max()).min(axis=1)
                )
                / 2
            ),
        )
        n_slots = max(1, n_bytes // (len(entries) + entries[0].nbytes))
        self._cells = np.full((n_slots, entries.shape[1]), np.iinfo(np.int64).max)
        self._candidates = np.zeros((n_slots, len(entries)), bool)

    def nearest(self, subvectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and squared distance of each subvector's nearest entry. Ties go to the lowest index."""
        rows, entry_indices = np.nonzero(self.candidates(subvectors))
        residuals = subvectors[rows] - self.entries[entry_indices]
        distances = np.einsum("ij,ij->i", residuals, residuals)
        row_starts = np.flatnonzero(is_run_start(rows))
        min_distances = np.minimum.reduceat(distances, row_starts)
        return (
            np.minimum.reduceat(
                np.where(distances == min_distances[rows], entry_indices, _MAX_ENTRIES),
                row_starts,
            ),
            min_distances,
        )

    def candidates(self, subvectors: np.ndarray) -> np.ndarray:
        """Return a (subvector, entry) mask of the entries that are not dominated in each subvector's cell."""
        cells = subvectors // self.cell_width
        hashes = np.zeros(len(cells), np.uint64)
        for coordinates in cells.T:
            hashes = mix_bits(hashes + coordinates.astype(np.uint64))
        slots = hashes % len(self._cells)
        candidates = self._candidates[slots]
        cache_misses = np.flatnonzero((self._cells[slots] != cells).any(axis=1))
        for start in range(0, len(cache_misses), _CELLS_PER_BATCH):
            rows = cache_misses[start : start + _CELLS_PER_BATCH]
            candidates[rows] = self._undominated(cells[rows])
        rows_to_cache = cache_misses[
            np.unique(slots[cache_misses], return_index=True)[1]
        ]
        self._cells[slots[rows_to_cache]], self._candidates[slots[rows_to_cache]] = (
            cells[rows_to_cache],
            candidates[rows_to_cache],
        )
        return candidates

    def _undominated(self, cells: np.ndarray) -> np.ndarray:
        min_distances, max_distances = np.zeros(
            (2, len(cells), len(self.entries)), np.int64
        )
        for lower_bounds, coordinates in zip(
            self.cell_width * cells.T, self.entries.T, strict=True
        ):
            below = lower_bounds[:, None] - coordinates
            above = coordinates - (lower_bounds[:, None] + self.cell_width - 1)
            min_distances += np.maximum(np.maximum(below, above), 0) ** 2
            max_distances += np.minimum(below, above) ** 2
        return min_distances <= max_distances.min(axis=1, keepdims=True)


def _is_usable(n_components: int, scale: int) -> str:
    """Return SQL checking that `embedding` has `n_components` finite values, small enough for `error` to fit a long."""
    limit = (math.isqrt(2**63 // max(n_components, 1)) // 4) / scale
    in_range = f"forall(embedding, x -> abs(double(x)) < {literal(limit)})"
    return f"coalesce(size(embedding) = {n_components} AND {n_components > 0} AND {in_range}, false)"


def _quantize_subvectors(
    embeddings: pa.Array | pa.ChunkedArray, n_parts: int, scale: int
) -> np.ndarray:
    """Convert valid embeddings to an integer array of shape (n_parts, n_rows, subvector_dim)."""
    quantized = np.floor(scale * as_matrix(embeddings).astype(np.float64)).astype(
        np.int64
    )
    return np.ascontiguousarray(
        quantized.reshape(len(quantized), n_parts, -1).swapaxes(0, 1)
    )


@dataclass(frozen=True, eq=False)
class Codebooks:
    """One codebook per subvector. `entries[part, index]` is a centroid, storing component x as floor(`scale` * x)."""

    entries: np.ndarray
    scale: int

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        n_parts: int = 16,
        n_entries: int = 64,
        n_rounds: int = 2,
        scale: int = 256,
    ) -> Codebooks:
        """Fit a k-means codebook for each of `n_parts` equal, contiguous subvectors of `vectors` (vec_id, embedding).

        Entries are initialised from up to `n_entries` valid vectors with the smallest ids (nulls last, ties broken
        by embedding). Each iteration updates an entry to the floored mean of its assigned subvectors; duplicate
        rows are all counted, and entries with no assignments are unchanged. If embedding lengths differ, the most
        frequent length divisible by `n_parts` is used, with ties going to the shortest. If there are no valid
        vectors, the codebooks are empty and cannot encode anything.
        """
        if not (0 < n_entries <= _MAX_ENTRIES and n_parts > 0):
            raise ValueError(
                f"Give at least one part, and between 1 and {_MAX_ENTRIES} entries."
            )
        finite_vectors = vectors.filter(
            "forall(embedding, x -> abs(double(x)) < double('inf'))"
        )
        length_counts = finite_vectors.groupBy(
            *aliased_columns(length="size(embedding)")
        ).count()
        most_common = (
            length_counts.filter(f"length > 0 AND length % {n_parts} = 0")
            .orderBy(desc("count"), "length")
            .first()
        )
        valid_vectors = vectors.filter(
            _is_usable(most_common.length if most_common else 0, scale)
        ).select("vec_id", "embedding")
        seed_vectors = (
            valid_vectors.orderBy(asc_nulls_last("vec_id"), "embedding")
            .limit(n_entries)
            .toArrow()
        )
        if not len(seed_vectors):
            return cls(np.empty((n_parts, 0, 0), np.int64), scale)
        codebooks = cls(
            _quantize_subvectors(seed_vectors["embedding"], n_parts, scale), scale
        )
        for _ in range(n_rounds):
            codebooks = codebooks._moved_to_means(valid_vectors.select("embedding"))
        return codebooks

    @property
    def digest(self) -> str:
        """The SHA-256 of all components in decimal, used to check that stored codes match these codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Add `code` (each subvector's nearest entry index, as one byte) and `error` (the sum of squared distances).

        Ties go to the lowest index. Both columns are null if the embedding is null, has the wrong length, or has a
        component that is null, non-finite or large enough to overflow the error (about 370,000 by default).
        """
        n_parts, _, subvector_dim = self.entries.shape

        @arrow_udf("code binary, error bigint")
        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            caches = self._caches()
            for embeddings in batches:
                is_valid = embeddings.is_valid().to_numpy(zero_copy_only=False)
                codes = np.zeros((len(embeddings), n_parts), np.uint8)
                errors = np.zeros(len(embeddings), np.int64)
                if is_valid.any():
                    subvectors = _quantize_subvectors(
                        embeddings.drop_null(), n_parts, self.scale
                    )
                    indices, distances = np.stack(
                        list(map(CellCache.nearest, caches, subvectors)), axis=2
                    )
                    codes[is_valid], errors[is_valid] = indices, distances.sum(axis=1)
                fields = [pa.array(list(map(bytes, codes)), pa.binary()), errors]
                yield pa.StructArray.from_arrays(
                    fields, _RESULTS, mask=pa.array(~is_valid)
                )

        encoded = encode_batches(
            when(
                expr(_is_usable(n_parts * subvector_dim, self.scale)), col("embedding")
            )
        )
        temp_column = unique_column_name(vectors, "found")
        return (
            vectors.withColumn(temp_column, encoded)
            .withColumns({field: col(temp_column)[field] for field in _RESULTS})
            .drop(temp_column)
        )

    def decode(self, encoded_vectors: DataFrame) -> DataFrame:
        """Add `approximation`, the vector reconstructed from `code` in the original units (null if `code` is null)."""
        n_parts, _, subvector_dim = self.entries.shape
        centroids = ((self.entries + 0.5) / self.scale).astype(np.float32)

        @arrow_udf("array<float>")
        def reconstruct(codes: pa.Array) -> pa.Array:
            indices = np.frombuffer(
                b"".join(codes.drop_null().to_pylist()), np.uint8
            ).reshape(-1, n_parts)
            lengths = (
                n_parts
                * subvector_dim
                * codes.is_valid().to_numpy(zero_copy_only=False)
            )
            offsets = np.append(0, lengths.cumsum()).astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets,
                centroids[np.arange(n_parts), indices].ravel(),
                mask=codes.is_null(),
            )

        return encoded_vectors.withColumn("approximation", reconstruct("code"))

    def save(self, spark: SparkSession, path: str) -> None:
        content = {
            "scale": self.scale,
            "shape": self.entries.shape,
            "entries": self.entries.ravel().tolist(),
        }
        files.write_json(spark, path, content)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Codebooks:
        content = files.read_json(spark, path)
        return cls(
            np.array(content["entries"], np.int64).reshape(content["shape"]),
            content["scale"],
        )

    def _caches(self) -> list[CellCache]:
        return [
            CellCache(codebook, _CACHE_BYTES // len(self.entries))
            for codebook in self.entries
            if len(codebook)
        ]

    def _moved_to_means(self, valid_vectors: DataFrame) -> Codebooks:
        n_parts, n_entries, subvector_dim = self.entries.shape

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            """Accumulate the count, followed by the component sums, of the subvectors assigned to each entry."""
            caches = self._caches()
            totals = np.zeros((n_parts, n_entries, 1 + subvector_dim), np.int64)
            for batch in batches:
                for cache, subvectors, codebook_totals in zip(
                    caches,
                    _quantize_subvectors(batch["embedding"], n_parts, self.scale),
                    totals,
                ):
                    np.add.at(
                        codebook_totals,
                        cache.nearest(subvectors)[0],
                        np.insert(subvectors, 0, 1, axis=1),
                    )
            nonzero_indices = np.flatnonzero(totals)
            yield pa.record_batch(
                {"place": nonzero_indices, "total": totals.ravel()[nonzero_indices]}
            )

        partial_sums = valid_vectors.mapInArrow(
            aggregate_partition, "place bigint, total bigint"
        )
        flat_indices, sums = (
            partial_sums.groupBy("place").sum("total").toArrow().columns
        )
        totals = np.zeros((n_parts, n_entries, 1 + subvector_dim), np.int64)
        totals.put(flat_indices.to_numpy(), sums.to_numpy())
        counts = totals[:, :, :1]
        return replace(
            self,
            entries=np.where(
                counts > 0, totals[:, :, 1:] // np.maximum(counts, 1), self.entries
            ),
        )

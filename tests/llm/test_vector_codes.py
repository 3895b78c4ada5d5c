"""Compare product quantization using cached grid cells with exhaustive codebook search."""

import hashlib
import math

import duckdb
import numpy as np
import pytest

from hearthwatt.llm import queries
from hearthwatt.llm.vector_codes import CellCache, Codebooks
from tests.llm import brute_force

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    """Return vectors, a third of them identical, so some codebook entries start as duplicates and stay unused."""
    points = np.random.default_rng(0).normal(0, 0.15, (900, 32)).astype(np.float32)
    points[::3] = points[0]
    return points


@pytest.fixture(scope="module")
def vectors(table, points):
    return table(
        VECTORS_SCHEMA,
        [(n - 5, point.tolist(), n % 4 or None) for n, point in enumerate(points)],
    ).repartition(5)


@pytest.mark.parametrize(
    "spread, n_bytes", [(2, 1), (3, 10**6), (40, 2000), (40, 10**6), (10**7, 10**6)]
)
def test_finds_first_nearest_entry_for_any_cache_size(spread, n_bytes):
    rng = np.random.default_rng(spread)
    cache = CellCache(rng.integers(-spread, spread, (64, 4)), n_bytes)
    for subvectors in rng.integers(-2 * spread, 2 * spread, (3, 1500, 4)):
        distances = ((subvectors[:, None] - cache.entries) ** 2).sum(axis=2)
        assert np.array_equal(
            cache.nearest(subvectors), [distances.argmin(axis=1), distances.min(axis=1)]
        )


def test_cached_cells_are_not_recomputed_and_prune_most_candidates(monkeypatch):
    subvectors = np.random.default_rng(1).normal(0, 32, (200, 4)).astype(np.int64)
    cache = CellCache(subvectors[:64], 50 << 20)
    candidates = cache.candidates(subvectors)
    monkeypatch.delattr(CellCache, "_undominated")
    assert (
        np.array_equal(cache.candidates(subvectors), candidates)
        and candidates.mean() < 0.15
    )


def test_codebooks_codes_and_errors_match_brute_force(spark, vectors, points, tmp_path):
    entries, codes, errors = brute_force.product_quantize(
        points, n_parts=8, n_entries=200
    )
    Codebooks.fit(vectors, n_parts=8, n_entries=200).save(
        spark, str(tmp_path / "codebooks.json")
    )
    codebooks = Codebooks.load(spark, str(tmp_path / "codebooks.json"))
    assert (
        codebooks.digest
        == hashlib.sha256(",".join(map(str, entries.flat)).encode()).hexdigest()
    )
    rows = sorted(codebooks.decode(codebooks.encode(vectors)).collect())
    assert [(list(row.code), row.error) for row in rows] == list(
        zip(codes.tolist(), errors)
    )
    reconstructed = np.floor(256 * np.array([row.approximation for row in rows]))
    assert np.array_equal(
        ((reconstructed - np.floor(256 * points)) ** 2).sum(axis=1), errors
    )


def test_invalid_vectors_get_null_codes_and_other_columns_are_preserved(table):
    invalid_vectors = [
        None,
        [],
        [0.0],
        [0.0] * 4,
        [None, 0.0],
        [math.nan, 0.0],
        [0.0, -math.inf],
        [1e30, 0.0],
    ]
    rows = [(0, vector) for vector in invalid_vectors] + [
        (None, [1.0, 1.0]),
        (7, [0.5, -0.001]),
        *[(7, [0.0, 0.0])] * 2,
    ]
    vectors_df = table(
        "vec_id int, embedding array<double>, CODE string, `a.b` int",
        [(*row, "x", 1) for row in rows],
    )
    codebooks = Codebooks.fit(vectors_df, n_parts=2)
    assert codebooks.entries.tolist() == [
        [[0], [0], [128], [256]],
        [[0], [0], [-1], [256]],
    ]
    decoded_df = codebooks.decode(codebooks.encode(vectors_df))
    assert decoded_df.columns == [
        "vec_id",
        "embedding",
        "code",
        "a.b",
        "error",
        "approximation",
    ]
    expected = [(None, None, True)] * len(invalid_vectors) + [
        (bytes([n, n]), 0, False) for n in (3, 2, 0, 0)
    ]
    assert [
        (row.code, row.error, row.approximation is None) for row in decoded_df.collect()
    ] == expected


@pytest.mark.parametrize("rows", [[], [(1, None, 1), (2, [], 1)]])
def test_returns_no_codes_without_valid_vectors(spark, table, tmp_path, rows):
    table(VECTORS_SCHEMA, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.vector_codes(spark, str(tmp_path)).collect() == []


def test_vector_codes_query_matches_reference_sql(spark, table, vectors, tmp_path):
    invalid_df = table(
        VECTORS_SCHEMA,
        [
            (-9, None, 1),
            (-8, [None] * 32, 1),
            (-7, [math.nan] * 32, None),
            (-6, [math.inf] * 32, 2),
        ],
    )
    vectors.union(invalid_df).write.parquet(str(tmp_path / "embeddings.parquet"))
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW embeddings AS SELECT * FROM '{tmp_path}/embeddings.parquet/*.parquet'"
    )
    expected = sorted(connection.sql(queries.VECTOR_CODES_SQL).fetchall())
    assert (
        sorted(queries.vector_codes(spark, str(tmp_path)).collect()) == expected
        and len(expected) == 900
    )

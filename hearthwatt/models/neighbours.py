"""Approximate nearest-neighbour search over meters using an inverted file (IVF) index.

About sqrt(n) meters are sampled as centres, and each meter is assigned to the cell of its nearest centre. Each query
meter is then compared only with the members of its nearest cells. The number of cells to probe depends on the data,
so it is calibrated: a brute-force search on a sample of meters determines how many cells are needed to reach the
target recall. Comparisons run in blocks of bounded size, and only the nearest neighbours are emitted as rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, collect_list, expr
from pyspark.sql.pandas.types import from_arrow_schema

from hearthwatt.domain import DEFAULT_SEED, METER_FEATURES
from hearthwatt.functions.draws import random_bits
from hearthwatt.functions.sql import aliased_exprs, aliased_columns, with_columns
from hearthwatt.models.passes import as_matrix, point_expr, squared_distances
from hearthwatt.models.scaling import Scaler
from hearthwatt.operators.joins import Lookup
from hearthwatt.operators.labels import with_labels
from hearthwatt.session import materialize, get_task_count

N_NEIGHBOURS = 10

# Capped because the centres are serialised with every task and the cell sizes are broadcast.
_MAX_CELLS = 1 << 16
# Number of pairwise distances computed at a time.
_DISTANCES_PER_CHUNK = 1 << 18
# Round coordinates and distances so that values differing only by summation order compare equal.
_POINT_DECIMALS, _DISTANCE_DECIMALS = 11, 8

_PAIRS_SCHEMA = pa.schema(
    {"id": "int64", "neighbour_id": "int64", "cell": "int32", "distance": "double"}
)


def _iter_chunk_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    chunk_size = max(1, _DISTANCES_PER_CHUNK // n_columns)
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


def _rank_cells_by_distance(
    points: np.ndarray, centres: np.ndarray, n_cells: int
) -> np.ndarray:
    """Return the indices of each point's `n_cells` nearest centres, ordered by distance."""
    parts = []
    for chunk in _iter_chunk_slices(len(points), len(centres)):
        sq_distances = squared_distances(points[chunk], centres)
        nearest = np.argpartition(sq_distances, n_cells - 1, axis=1)[:, :n_cells]
        order = np.lexsort((nearest, np.take_along_axis(sq_distances, nearest, axis=1)))
        parts.append(np.take_along_axis(nearest, order, axis=1))
    return np.vstack(parts).astype(np.int32)


def _nearest_cells_column(centres: np.ndarray, n_cells: int) -> Column:
    @arrow_udf("array<int>")
    def find_nearest_cells(points: pa.Array) -> pa.Array:
        cells = _rank_cells_by_distance(as_matrix(points), centres, n_cells)
        return pa.ListArray.from_arrays(
            np.arange(0, cells.size + 1, n_cells, np.int32), cells.ravel()
        )

    return find_nearest_cells("point")


def _find_nearest_neighbours(queries: pa.Table, members: pa.Table, k: int) -> pa.Table:
    """Find the k nearest `members` (id, point, cell) for each row of `queries` (id, point), excluding self-matches."""
    parts = [_PAIRS_SCHEMA.empty_table()]
    if not (len(queries) and len(members)):
        return parts[0]
    query_points = as_matrix(queries["point"])
    member_points = as_matrix(members["point"])
    query_ids = queries["id"].to_numpy()
    member_ids = members["id"].to_numpy()
    cells = members["cell"].to_numpy()
    # Keep k + 1 candidates, because the query meter may itself be a member.
    kth = min(k, len(members) - 1)
    for chunk in _iter_chunk_slices(len(queries), len(members)):
        points = query_points[chunk]
        ids = query_ids[chunk]
        sq_distances = squared_distances(points, member_points)
        # The matrix product is fast but loses precision, so use it only to select candidates.
        threshold = np.partition(sq_distances, kth, axis=1)[:, kth] + 1e-9 * (
            1 + (points**2).sum(axis=1)
        )
        rows, columns = np.nonzero(
            (sq_distances <= threshold[:, None]) & (ids[:, None] != member_ids)
        )
        distances = np.linalg.norm(points[rows] - member_points[columns], axis=1).round(
            _DISTANCE_DECIMALS
        )
        top_k = np.lexsort((member_ids[columns], distances, rows))[
            np.arange(len(rows)) - rows.searchsorted(rows) < k
        ]
        pair_arrays = [
            ids[rows[top_k]],
            member_ids[columns[top_k]],
            cells[columns[top_k]],
            distances[top_k],
        ]
        parts.append(pa.table(pair_arrays, schema=_PAIRS_SCHEMA))
    return pa.concat_tables(parts)


@dataclass(frozen=True)
class NeighbourSearch:
    """Finds `k` neighbours per meter, calibrated to reach the target `recall` on a sample of `sample_size` meters.

    With a `recall` of 1, all cells are probed: the result is exact, and the cost is quadratic in the number of
    meters. Each task holds at most about `max_block_rows` queries and the same number of members.
    """

    k: int = N_NEIGHBOURS
    recall: float = 0.99
    sample_size: int = 500
    max_block_rows: int = 20_000
    seed: int = DEFAULT_SEED

    def neighbours(
        self, meters: DataFrame, columns: Sequence[str] = METER_FEATURES
    ) -> DataFrame:
        """Return `id`, 1-based `position`, `neighbour_id` and Euclidean `distance`. Ids in `meters` must be unique.

        Every meter gets k rows, or one per other meter if there are fewer than k. Ties go to the smaller id.
        """
        point = point_expr([f"round({name}, {_POINT_DECIMALS})" for name in columns])
        queries = materialize(meters.selectExpr("id", *aliased_exprs(point=point)))
        # Among meters with duplicate points, only the k + 1 smallest ids can be selected as neighbours.
        ranked = with_columns(
            queries, copy_no="row_number() OVER (PARTITION BY point ORDER BY id)"
        )
        eligible = materialize(ranked.where(f"copy_no <= {self.k + 1}"))
        centre_sample = self._drawn(
            eligible.where("copy_no = 1"),
            "centre",
            min(math.isqrt(eligible.count()), _MAX_CELLS),
        )
        if not len(centre_sample):
            return self._best(
                meters.sparkSession.createDataFrame(_PAIRS_SCHEMA.empty_table())
            ).drop("cell")

        centres = as_matrix(centre_sample["point"])
        members = materialize(
            eligible.select(
                "id", "point", _nearest_cells_column(centres, 1)[0].alias("cell")
            )
        )
        n_probes = max(
            self._cells_for_enough_members(members, centres),
            self._cells_for_recall(members, centres),
        )
        routed_queries = materialize(
            queries.withColumn("cells", _nearest_cells_column(centres, n_probes))
        )
        return self._best(self._compare_in_blocks(routed_queries, members)).drop("cell")

    def _drawn(self, meters: DataFrame, purpose: str, n: int) -> pa.Table:
        random_key = expr(random_bits(purpose, self.seed, "id"))
        return (
            meters.select("id", "point")
            .orderBy(random_key, "id")
            .limit(n)
            .toArrow()
            .sort_by("id")
        )

    def _best(self, pairs: DataFrame) -> DataFrame:
        position_expr = "row_number() OVER (PARTITION BY id ORDER BY distance, neighbour_id) AS position"
        return pairs.selectExpr(
            "id", position_expr, "neighbour_id", "distance", "cell"
        ).where(f"position <= {self.k}")

    def _cells_for_enough_members(self, members: DataFrame, centres: np.ndarray) -> int:
        """Return the worst-case number of cells to probe to find k members other than the query meter."""
        sizes = dict(members.groupBy("cell").count().collect())
        sorted_sizes = sorted(sizes.get(cell, 0) for cell in range(len(centres)))
        return min(
            int(np.cumsum(sorted_sizes).searchsorted(self.k + 1)) + 1, len(centres)
        )

    def _cells_for_recall(self, members: DataFrame, centres: np.ndarray) -> int:
        """Return the number of nearest cells to probe to reach the target recall on a sample."""
        if self.recall >= 1:
            return len(centres)
        sample = self._drawn(members, "calibration", self.sample_size)
        k = self.k

        def compare_with_sample(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_nearest_neighbours(
                    sample, pa.table(batch), k
                ).to_batches()

        ground_truth = self._best(
            members.mapInArrow(compare_with_sample, from_arrow_schema(_PAIRS_SCHEMA))
        )
        true_cells = dict(
            ground_truth.groupBy("id").agg(collect_list("cell")).collect()
        )
        required_probes = [1]
        for meter_id, point in zip(
            sample["id"].to_pylist(), as_matrix(sample["point"]), strict=True
        ):
            (ranked_cells,) = _rank_cells_by_distance(
                point[None], centres, len(centres)
            )
            required_probes.extend(
                np.argsort(ranked_cells)[true_cells.get(meter_id, [])] + 1
            )
        return int(np.quantile(required_probes, self.recall, method="higher"))

    def _compare_in_blocks(
        self, routed_queries: DataFrame, members: DataFrame
    ) -> DataFrame:
        """For each cell, compare every block of queries that probe it with every block of its members."""
        probes = routed_queries.selectExpr("id", "point", "explode(cells) AS cell")
        k = self.k
        n_blocks = f"int(ceil(count(*) / {self.max_block_rows}))"
        query_block_counts = probes.groupBy("cell").agg(
            *aliased_columns(n_seeker_blocks=n_blocks)
        )
        block_counts = materialize(
            query_block_counts.join(
                members.groupBy("cell").agg(*aliased_columns(n_member_blocks=n_blocks)),
                "cell",
            )
        )
        n_partitions = max(
            get_task_count(routed_queries),
            int(routed_queries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        cogroup_keys = ["cell", "seeker_block", "member_block"]

        def group_by_block(df: DataFrame, **block_exprs: str):
            assigned = with_columns(
                df.join(broadcast(block_counts), "cell"), **block_exprs
            ).select("id", "point", *cogroup_keys)
            # Both sides share the same lineage, so re-alias the columns to avoid ambiguous references.
            return (
                assigned.toDF(*assigned.columns)
                .repartition(n_partitions, *cogroup_keys)
                .groupBy(*cogroup_keys)
            )

        hash_block = "pmod(xxhash64(id), {})".format
        all_blocks = "explode(sequence(0L, {} - 1))".format
        query_blocks = group_by_block(
            probes,
            seeker_block=hash_block("n_seeker_blocks"),
            member_block=all_blocks("n_member_blocks"),
        )
        member_blocks = group_by_block(
            members,
            seeker_block=all_blocks("n_seeker_blocks"),
            member_block=hash_block("n_member_blocks"),
        )
        return query_blocks.cogroup(member_blocks).applyInArrow(
            lambda query_table, member_table: _find_nearest_neighbours(
                query_table, member_table, k
            ),
            from_arrow_schema(_PAIRS_SCHEMA),
        )


def similar_meters(
    features: DataFrame, labels: DataFrame, search: NeighbourSearch = NeighbourSearch()
) -> DataFrame:
    """Find similar meters by running `NeighbourSearch.neighbours` on standardised `customer_features` output.

    `neighbour_label` is the neighbour's reference label, which is not used in the search. `kwh_difference` is the
    meter's mean daily energy minus the neighbour's.
    """
    pairs = search.neighbours(Scaler.fit(features).transform(features))
    consumption = features.select("id", "mean_daily_kwh")
    neighbour_attrs = with_labels(consumption, labels).selectExpr(
        "id AS neighbour_id",
        "reference_label AS neighbour_label",
        "mean_daily_kwh AS neighbour_kwh",
    )
    enriched_pairs = Lookup(neighbour_attrs, ["neighbour_id"]).join(
        materialize(pairs.join(consumption, "id"))
    )
    return enriched_pairs.selectExpr(
        *pairs.columns,
        "neighbour_label",
        "mean_daily_kwh - neighbour_kwh AS kwh_difference",
    )

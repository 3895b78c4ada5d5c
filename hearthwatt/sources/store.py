"""Incrementally updated Parquet tables with atomic batch commits.

A batch writes only its new and changed rows to new directories (parts), then commits a small manifest
that lists the active parts. Readers use the latest manifest, so a job that fails midway leaves no
visible changes and can safely be retried. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from hearthwatt.functions.sql import literal, aliased_columns, with_columns
from hearthwatt.session import released_checkpoints, create_small_dataframe
from hearthwatt.sources import files

# Once a table exceeds this many parts, its newer parts are compacted to keep reads cheap.
MAX_PARTS = 12

# A predicate with many more ranges than this is too large to compile, so fall back to an IN list.
_MAX_DAY_RANGES = 32


@dataclass(frozen=True)
class PartitionLayout:
    """Partitions a table by `shelf`, a low-cardinality expression over the key `column`.

    Key lookups then scan only the partitions that can contain those keys.
    """

    column: str
    shelf: str


BY_WEEK = PartitionLayout("date", "unix_date(date) DIV 7")
BY_METER = PartitionLayout("id", "pmod(hash(id), 32)")


@dataclass(frozen=True)
class Table:
    """The definition of a stored table."""

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    """Key columns for upserts. Without keys, the table is append-only."""
    precedence: tuple[str, ...] = ()
    """If set, key conflicts are resolved by the greatest values in these columns instead of by the latest write."""
    day_number: str = ""
    """An expression that derives the day from the keys. Days written by only one batch are read without a shuffle."""
    layout: PartitionLayout | None = None
    indexed_by_day: bool = False
    """Whether to store `day_number` with each row, which enables data skipping if rows are written in day order."""


def _plan_partition_pruning(
    table: Table, matching: DataFrame | None
) -> tuple[set[str] | None, str]:
    """Return the partitions to scan for `matching` (None for all) and a predicate to filter rows within them."""
    if (
        matching is None
        or table.layout is None
        or table.layout.column not in matching.columns
    ):
        return None, "true"
    # Safe to collect: the size is bounded by the date range, regardless of the number of meters.
    date_expr = "date" if "date" in matching.columns else "NULL"
    partition_dates = (
        matching.selectExpr(table.layout.shelf, date_expr).distinct().collect()
    )
    dates = ", ".join(sorted({literal(date) for _, date in partition_dates if date}))
    return {f"shelf={partition}" for partition, _ in partition_dates}, (
        f"date IN ({dates})" if dates else "true"
    )


def _resolve_current_versions(
    table: Table, versions: DataFrame, columns: list[str]
) -> DataFrame:
    """Deduplicate by key, keeping the highest-precedence row, or the latest version if no precedence is set."""
    value_cols = [
        name for name in columns if name not in (*table.keys, *table.precedence)
    ]
    grouped = versions.groupBy(*table.keys)
    if not table.precedence:
        return grouped.agg(
            *aliased_columns(
                **{name: f"max_by({name}, _version)" for name in value_cols}
            )
        ).select(*columns)
    max_per_key = grouped.agg(
        F.max(struct(*table.precedence, *value_cols)).alias("winner")
    )
    return max_per_key.select(*table.keys, "winner.*").select(*columns)


def _build_day_filter(days: set[int]) -> str:
    """Build a `_day` predicate. Parquet page skipping works on ranges, even negated, but poorly on long IN lists."""
    range_starts = sorted(day for day in days if day - 1 not in days)
    range_ends = sorted(day for day in days if day + 1 not in days)
    if len(range_starts) > _MAX_DAY_RANGES:
        return f"_day IN ({', '.join(map(str, sorted(days)))})"
    ranges = [
        f"_day >= {start} AND _day <= {end}"
        for start, end in zip(range_starts, range_ends, strict=True)
    ]
    return " OR ".join(ranges) or "false"


class Snapshot:
    """A view of a store's tables as of a given batch."""

    def __init__(self, spark: SparkSession, folder: str, parts: dict[str, list[str]]):
        self.spark = spark
        self._folder = folder
        self._parts = parts

    def has(self, table: Table) -> bool:
        """Return whether any batch has written to the table."""
        return table.name in self._parts

    def read(self, table: Table, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined with `matching` on its (key) columns.

        If `matching` includes the column of the table's layout, unrelated partitions are pruned.
        """
        return self._merge(table, self._parts.get(table.name, []), matching)

    def _scan(
        self, table: Table, parts: list[str], partitions: set[str] | None = None
    ) -> DataFrame:
        paths = [f"{self._folder}/{part}" for part in parts]
        if partitions is not None:
            listings = {path: files.list_names(self.spark, path) for path in paths}
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in listings[path]
                if name in partitions
            ]
        if not paths:
            return create_small_dataframe(self.spark, [], table.schema)
        return (
            self.spark.read.schema(table.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _merge(
        self, table: Table, parts: list[str], matching: DataFrame | None = None
    ) -> DataFrame:
        if not parts:
            return self._scan(table, parts)
        partitions, predicate = _plan_partition_pruning(table, matching)

        def filter_matching(df: DataFrame) -> DataFrame:
            if matching is None:
                return df
            return (
                df.filter(predicate)
                .join(matching, matching.columns, "left_semi")
                .select(*df.columns)
            )

        if not table.keys or len(parts) == 1:
            return filter_matching(self._scan(table, parts, partitions))
        stored_table = (
            replace(table, schema=f"{table.schema}, _day int")
            if table.indexed_by_day
            else table
        )
        scans = [self._scan(stored_table, [part], partitions) for part in parts]
        versions = reduce(
            DataFrame.union,
            [scan.selectExpr("*", f"{n} AS _version") for n, scan in enumerate(scans)],
        )
        versions = filter_matching(versions)
        columns = scans[0].drop("_day").columns
        if matching is not None or not table.day_number:
            return _resolve_current_versions(table, versions, columns)

        # Safe to collect: the size is bounded by the date range, regardless of the number of meters.
        days = versions.groupBy(*aliased_columns(day=table.day_number)).agg(
            *aliased_columns(is_revised="min(_version) < max(_version)")
        )
        revised_days = [str(row.day) for row in days.filter("is_revised").collect()]
        is_revised = (
            f"{table.day_number} IN ({', '.join(revised_days)})"
            if revised_days
            else "false"
        )
        is_unrevised = f"NOT ({is_revised})"
        if table.indexed_by_day:
            # These predicates are only for data skipping. Parts written before the table was indexed have no `_day`.
            day_filter = _build_day_filter(set(map(int, revised_days)))
            is_revised += f" AND (_day IS NULL OR {day_filter})"
            is_unrevised += f" AND (_day IS NULL OR NOT ({day_filter}))"
        unrevised_df = versions.filter(is_unrevised).select(*columns)
        return _resolve_current_versions(
            table, versions.filter(is_revised), columns
        ).union(unrevised_df)


class Batch(Snapshot):
    """An in-progress batch. It reads its own writes, which are invisible to other readers until it is committed."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        parts: dict[str, list[str]],
        batch_id: int,
        max_parts: int,
    ):
        super().__init__(spark, folder, parts)
        self._number = batch_id
        self._max_parts = max_parts

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        """Append or upsert `df`, which must have at most one row per key, then read the written rows back."""
        new_part = self._write_part(table, df)
        parts = self._parts.setdefault(table.name, [])
        parts.append(new_part)
        if len(parts) > self._max_parts:
            self._compact(table, parts)
        return self._scan(table, [new_part])

    def _write_part(self, table: Table, df: DataFrame) -> str:
        part = f"{table.name}/{self._number:08d}-{uuid.uuid4().hex[:8]}"
        df = df.to(StructType.fromDDL(table.schema))
        partition_cols = []
        if table.indexed_by_day:
            df = with_columns(df, _day=f"int({table.day_number})")
        if table.layout:
            # Sort by key so that later batches can also use Parquet statistics to skip rows within a partition.
            rebalanced_df = with_columns(df, shelf=table.layout.shelf).hint(
                "rebalance", "shelf"
            )
            df = rebalanced_df.sortWithinPartitions("shelf", table.layout.column)
            partition_cols = ["shelf"]
        df.write.partitionBy(*partition_cols).parquet(f"{self._folder}/{part}")
        return part

    def _compact(self, table: Table, parts: list[str]) -> None:
        """Compact the newer parts. An older part is only rewritten once the later parts add up to at least its size."""
        sizes = [
            files.get_total_bytes(self.spark, f"{self._folder}/{part}")
            for part in parts
        ]
        start = next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            len(parts) - 2,
        )
        parts[start:] = [self._write_part(table, self._merge(table, parts[start:]))]


class Store:
    """A directory of tables that are updated together in atomic batches."""

    def __init__(self, spark: SparkSession, folder: str, max_parts: int = MAX_PARTS):
        self.spark = spark
        self.folder = folder
        self._max_parts = max_parts

    def n_batches(self) -> int:
        """Return the number of committed batches, which is also the next batch ID."""
        # Manifests are numbered consecutively, so an exponential search finds the latest in a few probes.
        n, step = 0, 1
        while step:
            if files.exists(self.spark, self._manifest(n + step - 1)):
                n, step = n + step, step * 2
            else:
                step //= 2
        return n

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables as of the latest committed batch."""
        return Snapshot(self.spark, self.folder, self._parts_after(self.n_batches()))

    def read(self, table: Table) -> DataFrame:
        """Read the committed rows of a table."""
        return self.snapshot().read(table)

    @contextmanager
    def batch(self) -> Iterator[Batch]:
        """Open the next batch and commit it if the block exits without an error.

        Checkpoints created in the block are removed on exit, so a long-running stream does not fill shared storage.
        """
        batch_id = self.n_batches()
        parts = self._parts_after(batch_id)
        with released_checkpoints(self.spark):
            yield Batch(self.spark, self.folder, parts, batch_id, self._max_parts)
        files.create_atomically(self.spark, self._manifest(batch_id), json.dumps(parts))

    def unused_folders(self) -> list[str]:
        """List directories orphaned by compaction or uncommitted batches. Delete them only while the store is idle."""
        parts = self._parts_after(self.n_batches())
        listings = {
            table: files.list_names(self.spark, f"{self.folder}/{table}")
            for table in parts
        }
        existing_parts = {
            f"{table}/{name}" for table, names in listings.items() for name in names
        }
        return [
            f"{self.folder}/{part}"
            for part in sorted(existing_parts.difference(*parts.values()))
        ]

    def _manifest(self, batch_id: int) -> str:
        return f"{self.folder}/_manifests/{batch_id:08d}.json"

    def _parts_after(self, n_batches: int) -> dict[str, list[str]]:
        return (
            files.read_json(self.spark, self._manifest(n_batches - 1))
            if n_batches
            else {}
        )

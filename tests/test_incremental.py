"""Tests for stored tables: upserts, idempotency and interrupted batches. All file contents are synthetic."""

import datetime as dt
import gzip
import shutil
from dataclasses import replace

import pytest

from hearthwatt.operators.features import customer_features
from hearthwatt.operators.readings import compute_daily_consumption
from hearthwatt.plans import ingestion, maintenance
from hearthwatt.queries.loading import ingest_reading_files
from hearthwatt.queries.streams import stream_ingest_files
from hearthwatt.sources.store import Store, Table
from hearthwatt.sources.tables import INPUT_SCHEMAS
from tests.neighbourhood import UTC, write_table
from tests.support import RAW_READINGS_SCHEMA, to_sorted_pandas, assert_same_rows

FILES_SCHEMA = INPUT_SCHEMAS["reading_files"]
STOCK_TABLE = Table("stock", "item int, amount int", keys=("item",))
LOG_TABLE = Table("log", "entry int")


def test_upsert_keeps_latest_rows_across_compactions(spark, table, tmp_path):
    store = Store(spark, str(tmp_path), max_parts=2)
    expected = {}
    for batch_id in range(6):
        updates = {
            batch_id: batch_id,
            batch_id // 2: None if batch_id == 5 else -batch_id,
        }
        with store.batch() as batch:
            batch.write(STOCK_TABLE, table(STOCK_TABLE.schema, updates.items()))
        expected |= updates
        assert store.n_batches() == batch_id + 1
    assert dict(store.read(STOCK_TABLE).collect()) == expected
    active_dirs = {
        path.rpartition("/")[0].removeprefix("file://")
        for path in store.read(STOCK_TABLE).inputFiles()
    }
    assert (
        len(active_dirs) <= 2
        and store.unused_folders()
        and active_dirs.isdisjoint(store.unused_folders())
    )


def test_interrupted_batch_is_not_committed(spark, table, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(InterruptedError), store.batch() as batch:
        batch.write(LOG_TABLE, table(LOG_TABLE.schema, [(1,)]))
        raise InterruptedError
    assert store.read(LOG_TABLE).isEmpty()
    with store.batch() as batch:
        batch.write(LOG_TABLE, table(LOG_TABLE.schema, [(2,)]))
    assert store.read(LOG_TABLE).collect() == [(2,)]


def test_second_concurrent_commit_fails(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(FileExistsError), store.batch(), store.batch():
        pass
    assert store.n_batches() == 1


def test_reingesting_folder_loads_only_new_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    store = Store(spark, str(tmp_path / "store"))
    landing_dir.mkdir()
    for file_name in ("a.csv", "a.csv", "b.csv"):
        (landing_dir / file_name).write_text(
            "id;horodate;valeur\n1;t;5\n1;t;5\nx;t;5\n"
        )
        ingestion.ingest_folder(store, str(landing_dir))
    assert list(to_sorted_pandas(store.read(ingestion.READINGS)).file_name) == [
        "a.csv",
        "a.csv",
        "b.csv",
        "b.csv",
    ]
    quarantined = sorted(store.read(ingestion.QUARANTINE).collect())
    assert quarantined == [("a.csv", "x;t;5", "bad_id"), ("b.csv", "x;t;5", "bad_id")]


def test_same_named_files_in_different_subfolders_are_distinct(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    store = Store(spark, str(tmp_path / "store"))
    for meter_id, day in enumerate(["day1", "day2"]):
        (landing_dir / day).mkdir(parents=True)
        (landing_dir / day / "export.csv").write_text(
            f"id;horodate;valeur\n{meter_id};t;5\n"
        )
        ingestion.ingest_folder(store, str(landing_dir))
    loaded_df = store.read(ingestion.READINGS).select("file_name", "id")
    assert sorted(loaded_df.collect()) == [
        ("day1/export.csv", 0),
        ("day2/export.csv", 1),
    ]


def write_daily_exports(landing_dir, n_days: int) -> None:
    """Create one folder per day, each containing an export file with the same name and size."""
    for day in range(1, n_days + 1):
        (landing_dir / f"day{day}").mkdir(parents=True)
        (landing_dir / f"day{day}" / "export.csv").write_text(
            f"id;horodate;valeur\n{day};t;5\n"
        )


@pytest.mark.parametrize(
    "offers", [["day1", "day2", "."], [".", "day2", "day3/export.csv"]]
)
def test_overlapping_folders_load_each_file_once(spark, tmp_path, offers):
    write_daily_exports(tmp_path / "land 100%", 3)
    store = Store(spark, str(tmp_path / "store"))
    for relative_path in offers:
        ingestion.ingest_folder(store, str(tmp_path / "land 100%" / relative_path))
    loaded = to_sorted_pandas(store.read(ingestion.READINGS))
    assert sorted(loaded.id) == [1, 2, 3] and loaded.file_name.is_unique


def test_ingesting_copied_landing_folder_loads_only_new_files(spark, tmp_path):
    write_daily_exports(tmp_path / "land", 2)
    store = Store(spark, str(tmp_path / "store"))
    ingestion.ingest_folder(store, str(tmp_path / "land"))
    archive_dir = shutil.copytree(tmp_path / "land", tmp_path / "archive" / "2025")
    shutil.copy(
        archive_dir / "day1" / "export.csv", archive_dir / "day1" / "resent.csv"
    )
    ingestion.ingest_folder(store, str(tmp_path / "archive"))
    assert sorted(to_sorted_pandas(store.read(ingestion.READINGS)).id) == [1, 1, 2]


def test_rejects_suspected_duplicate_file_that_cannot_be_compared(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    for day in (1, 2):
        (tmp_path / "land" / str(day)).mkdir(parents=True)
        content = gzip.compress(f"id;horodate;valeur\n{day};t;5\n".encode())
        (tmp_path / "land" / str(day) / "export.csv.gz").write_bytes(content)
    ingestion.ingest_folder(store, str(tmp_path / "land" / "1"))
    with pytest.raises(
        ValueError, match="2/export.csv.gz has the name and size of .*1/export.csv.gz"
    ):
        ingestion.ingest_folder(store, str(tmp_path / "land" / "2"))
    ingestion.ingest_folder(store, str(tmp_path / "land"))
    assert (
        sorted(to_sorted_pandas(store.read(ingestion.READINGS)).id) == [1, 2]
        and store.n_batches() == 2
    )


@pytest.mark.parametrize("query", [ingest_reading_files, stream_ingest_files])
def test_preserves_file_names_of_any_length(spark, tmp_path, query):
    names = [
        "é" * 45 + ".csv",
        "é" * 45 + ".txt",
        "ü/" * 3000,
        "é" * 38 + ".csv",
        "_names",
        "a/b.csv",
        "",
    ]
    rows = [
        (name, f"id;horodate;valeur\n{meter_id};2025-01-01T12:00:00Z;5\n")
        for meter_id, name in enumerate(names)
    ]
    write_table(tmp_path / "reading_files.parquet", "reading_files", rows)
    assert sorted(
        query(spark, str(tmp_path)).select("id", "file_name").collect()
    ) == list(enumerate(names))


def test_upsert_does_not_overwrite_newer_readings_with_stale_ones(
    spark, table, tmp_path
):
    early, late = (dt.datetime(2025, 1, day, tzinfo=UTC) for day in (2, 3))
    utc_ts = "2025-01-01T11:00:00Z"
    paris_ts = "2025-01-01T12:00:00+01:00"
    newer_rows = [
        (1, utc_ts, None, late),
        (2, utc_ts, -5.0, late),
        (3, utc_ts, 1.0, late),
    ]
    older_rows = [
        (1, paris_ts, 9.0, early),
        (2, paris_ts, None, late),
        (3, paris_ts, 2.0, late),
    ]
    store = Store(spark, str(tmp_path))
    for rows in (newer_rows, older_rows, older_rows):
        ingestion.upsert_latest_readings(
            store, table(INPUT_SCHEMAS["meter_readings"], rows)
        )
    latest_df = store.read(ingestion.LATEST_READINGS).select("id", "valeur")
    assert sorted(latest_df.collect()) == [(1, None), (2, -5), (3, 2)]


@pytest.mark.parametrize("n_unindexed", [0, 1, 5])
def test_upsert_edge_cases_give_same_result_with_and_without_day_index(
    spark, table, tmp_path, monkeypatch, n_unindexed
):
    early, late = (dt.datetime(2025, 1, day, tzinfo=UTC) for day in (8, 9))
    dates = [
        "1969-12-30",
        "1969-12-31",
        "2025-01-01",
        "2025-01-02",
        "2025-01-03",
        "2025-01-04",
    ]
    timestamps = [f"{date}T12:00:00Z" for date in dates]
    initial_rows = [
        (meter_id, ts, 1.0, early) for meter_id in (1, None) for ts in timestamps
    ]
    revised_rows = [
        (meter_id, ts, None, late)
        for meter_id, ts, *_ in initial_rows
        if ts != timestamps[4]
    ]
    invalid_rows = [(1, None, 2.0, late), (1, "", 2.0, late)]
    store = Store(spark, str(tmp_path), max_parts=3)
    table_def = ingestion.LATEST_READINGS
    for batch_id, rows in enumerate(
        [
            initial_rows * 2,
            [],
            revised_rows,
            invalid_rows,
            [(1, timestamps[2], 9.0, None)],
        ]
    ):
        monkeypatch.setattr(
            ingestion,
            "LATEST_READINGS",
            replace(table_def, indexed_by_day=batch_id >= n_unindexed),
        )
        ingestion.upsert_latest_readings(
            store, table(INPUT_SCHEMAS["meter_readings"], rows)
        )
    latest_rows = revised_rows + [
        row for row in initial_rows if row[1] == timestamps[4]
    ]
    expected = [
        (meter_id, dt.datetime.fromisoformat(ts), *rest)
        for meter_id, ts, *rest in latest_rows
    ]
    assert_same_rows(store.read(table_def), table(table_def.schema, expected))


def test_upsert_handles_thousands_of_non_contiguous_days(spark, tmp_path):
    days_table = Table(
        "days",
        "day bigint, value int",
        keys=("day",),
        day_number="day",
        indexed_by_day=True,
    )
    store = Store(spark, str(tmp_path))
    for step in (1, 2):
        with store.batch() as batch:
            batch.write(
                days_table,
                spark.range(0, 6000, step, 1).selectExpr(
                    "id AS day", f"{step} AS value"
                ),
            )
    assert sorted(store.read(days_table).collect()) == [
        (day, 2 - day % 2) for day in range(6000)
    ]


def test_refresh_rewrites_only_affected_meters_unless_new_season_appears(
    spark, table, tmp_path
):
    rows = [
        (meter_id, f"2025-01-{day:02}T12:00:00Z", 1000.0 * day * meter_id)
        for meter_id in (1, 2)
        for day in range(1, 8)
    ]
    store = Store(spark, str(tmp_path))
    maintenance.initialize(store, table(RAW_READINGS_SCHEMA, rows), keep_features=True)

    def apply_file(file_name: str, reading: tuple) -> set[int]:
        """Submit a file twice in one batch and return the IDs of the meters whose features were rewritten."""
        content = "id;horodate;valeur\n" + ";".join(map(str, reading))
        maintenance.apply_files(store, table(FILES_SCHEMA, [(file_name, content)] * 2))
        return {
            row.id
            for row in spark.read.parquet(
                str(max((tmp_path / "features").iterdir()))
            ).collect()
        }

    winter_reading = (1, "2025-01-01T13:00:00Z", 9000.0)
    summer_reading = (3, "2025-07-01T12:00:00Z", 500.0)
    assert apply_file("winter", winter_reading) == {1}
    assert apply_file("winter", winter_reading) == set()
    assert apply_file("summer", summer_reading) == {1, 2, 3}
    maintenance.initialize(store, table(RAW_READINGS_SCHEMA, rows), keep_features=True)

    stored_features = to_sorted_pandas(maintenance.read_feature_table(store))
    assert list(stored_features.pop("is_refreshed")) == [True, False, True]
    assert_same_rows(
        stored_features,
        customer_features(
            compute_daily_consumption(
                table(RAW_READINGS_SCHEMA, [*rows, winter_reading, summer_reading])
            )
        ),
    )

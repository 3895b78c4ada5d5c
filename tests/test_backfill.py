"""Compare the backfilled monthly history with independently computed snapshots."""

import datetime as dt

import pandas as pd

from hearthwatt.cli import main
from hearthwatt.models.scaling import Scaler
from hearthwatt.models.segmentation import SegmentModel
from hearthwatt.plans import backfill
from hearthwatt.queries.behaviour import CUSTOMER_FEATURES_SQL
from hearthwatt.queries.consumption import VALID_READINGS_SQL
from hearthwatt.sources.store import Store
from hearthwatt.sources.tables import INPUT_SCHEMAS
from tests import brute_force
from tests.neighbourhood import UTC, write_table
from tests.support import FEATURES, to_sorted_pandas, assert_same_rows

READINGS_SCHEMA = INPUT_SCHEMAS["meter_readings"]
MONTH_SQL = "date_trunc('month', timezone('Europe/Paris', received_at))::DATE"


def make_reading(meter_id: int, day: str, watts: float, received_at: str) -> tuple:
    return (
        meter_id,
        f"2025-{day}T12:00:00Z",
        watts,
        dt.datetime.fromisoformat(f"2025-{received_at}").replace(tzinfo=UTC),
    )


# The second reading arrives in February, Paris time. The third revises a January day. May has no valid readings.
ROWS = [
    make_reading(1, "01-10", 2000.0, "01-31T22:59"),
    make_reading(2, "01-10", 8000.0, "01-31T23:00"),
    make_reading(1, "01-10", 30_000.0, "04-02T08:00"),
    make_reading(1, "02-30", 1.0, "05-02T08:00"),
    make_reading(2, "07-01", 40_000.0, "07-02T08:00"),
]


def test_monthly_features_match_point_in_time_snapshots(tables):
    result = tables.run("backfill_segment_history")
    months = tables.sql(
        f"SELECT DISTINCT {MONTH_SQL} AS month FROM ({VALID_READINGS_SQL})"
    ).month
    assert list(result.month.unique()) == list(months)
    for month, rows in result.groupby("month"):
        snapshot_sql = (
            f"SELECT * FROM main.meter_readings WHERE {MONTH_SQL} <= '{month}'"
        )
        expected = tables.sql(
            f"WITH meter_readings AS ({snapshot_sql}) SELECT * FROM ({CUSTOMER_FEATURES_SQL})"
        )
        assert_same_rows(rows[expected.columns], expected)


def test_all_months_are_labelled_with_latest_segment_model(tables):
    result = tables.run("backfill_segment_history")
    assert (
        result[result.month == result.month.max()]
        .set_index("id")
        .cluster_label.equals(tables.learned_labels)
    )
    scaled = brute_force.standardize(result[FEATURES], tables.meters[FEATURES])
    centroids = tables.scaled.groupby(tables.learned_labels).mean()
    distances = pd.DataFrame(
        {
            label: ((scaled - centroid) ** 2).sum(axis=1)
            for label, centroid in centroids.iterrows()
        }
    )
    assert list(result.cluster_label) == list(distances.idxmin(axis=1))
    assert list(result.is_changed) == list(
        result.groupby("id").cluster_label.diff().abs() == 1
    )


def test_late_readings_affect_only_later_months_and_rerun_adds_no_duplicates(
    spark, table, tmp_path
):
    model = SegmentModel(
        Scaler({"mean_daily_kwh": 0.0}, {"mean_daily_kwh": 1.0}), [[0.0], [8.0]], [1, 0]
    )
    model.save(spark, str(tmp_path / "model"))
    store = Store(spark, str(tmp_path / "store"))
    for readings in (ROWS[:2], ROWS):
        history_df = backfill.backfill_segment_history(
            table(READINGS_SCHEMA, readings), store, str(tmp_path / "model")
        )
    actual_df = history_df.selectExpr(
        "id", "month(month)", "mean_daily_kwh", "cluster_label", "is_changed"
    )
    assert sorted(actual_df.collect()) == [
        *[
            (1, 1, 1, 1, False),
            (1, 2, 1, 1, False),
            (1, 4, 16, 0, True),
            (1, 7, 16, 0, False),
        ],
        *[(2, 2, 4, 0, False), (2, 4, 4, 0, False), (2, 7, 12, 0, False)],
    ]


def test_history_is_empty_without_valid_readings(spark, tmp_path):
    write_table(tmp_path / "meter_readings.parquet", "meter_readings", [ROWS[3]])
    main(["backfill", "--data", str(tmp_path), "--store", str(tmp_path / "store")])
    assert to_sorted_pandas(
        Store(spark, str(tmp_path / "store")).read(backfill.SEGMENT_HISTORY)
    ).empty

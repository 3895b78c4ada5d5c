"""End-to-end query tests on small synthetic inputs with hand-computed expected results."""

import datetime as dt
from math import sqrt

import pytest

from hearthwatt.queries.catalog import QUERIES
from tests.neighbourhood import SCHEMAS, UTC, write_table

MON = dt.date(2025, 1, 6)
TUE = dt.date(2025, 1, 7)
ON_TIME = dt.datetime(2025, 1, 7, 6, tzinfo=UTC)
LATE = dt.datetime(2025, 2, 1, tzinfo=UTC)
MIDNIGHT, HALF_PAST, NEXT_MIDNIGHT = (
    dt.datetime(2025, 1, d, 23, m, tzinfo=UTC) for d, m in [(5, 0), (5, 30), (6, 0)]
)

# Meter 1 has a revised reading, a null reading and a negative daily total. Meter 3 has no label; meter 4 has no readings.
READINGS = [
    (1, "2025-01-06T00:00:00+01:00", 1000.0, ON_TIME),
    (1, "2025-01-05T23:00:00Z", 3000.0, LATE),
    (1, "2025-01-06T00:30:00+01:00", 4000.0, ON_TIME),
    (1, "2025-01-06T01:00:00+01:00", None, ON_TIME),
    (1, "2025-01-07T00:00:00+01:00", -2000.0, ON_TIME),
    (1, "yesterday", 9000.0, ON_TIME),
    (2, "2025-01-06T00:10:00+01:00", 1000.0, ON_TIME),
    (2, "2025-01-06T00:30:00+01:00", 1000.0, ON_TIME),
    (3, "2025-01-06T00:00:00+01:00", 1500.0, ON_TIME),
    (5, None, 1.0, ON_TIME),
]
LABELS = [(1, 0, 5), (2, 1, 6), (2, 1, 6), (4, 0, 5)]
FILES = [
    ("empty", ""),
    ("headless", "id;horodate\n1;t\n"),
    (
        "mixed",
        "id;horodate;valeur\n1;2025-01-06T00:00:00Z;5\n1;;\n2;t;NaN\n\n1;t\nid;horodate;valeur\n1;t;1,5\n",
    ),
]

EXPECTED = {
    "meter_data_quality": [
        (1, 6, 1, 1, 1, 0, 1, 1, 1, MON, TUE),
        (2, 2, 0, 0, 0, 1, 0, 0, 0, MON, MON),
        (3, 1, 0, 0, 0, 0, 0, 0, 0, MON, MON),
        (5, 1, 1, 0, 0, 0, 0, 0, 0, None, None),
    ],
    "corrected_daily_consumption": [
        (1, MON, 4, 3.5, 2 / 48, None),
        (1, TUE, -1, -1, 1 / 48, None),
        (2, MON, 1, 1, 2 / 48, None),
        (3, MON, 0.75, 0.75, 1 / 48, None),
    ],
    "occupancy_by_day": [
        (MON, "RP", 1, 1, 1, 4, 4),
        (MON, "RS", 1, 1, 1, 1, 1),
        (MON, "other", 1, 1, 1, 0.75, 0.75),
        (TUE, "RP", 1, 0, 0, -1, -1),
    ],
    "fleet_load_curve": [
        ("RP", MIDNIGHT, MON, 1, 2, 2, True),
        ("RP", HALF_PAST, MON, 1, 2, 2, False),
        ("RP", NEXT_MIDNIGHT, TUE, 1, -1, -1, True),
        ("RS", MIDNIGHT, MON, 1, 0.5, 0.5, True),
        ("RS", HALF_PAST, MON, 1, 0.5, 0.5, False),
        ("other", MIDNIGHT, MON, 1, 0.75, 0.75, True),
    ],
    # Monday peaks at 00:30 with 5000 W. The midnight load is 4500 W, but would be 6500 W without deduplication.
    "coincident_peak_load": [
        (1, 2, 1000, 4000 / 3, 0.75),
        (2, 1, 1000, 1000, 1),
        (3, 0, None, 1500, None),
    ],
    "reading_shares": [
        (1, MON, 0, 0, 0.5, 4, 1 / 8, 1 / 64),
        (1, MON, 0, 0, 1.5, 4, 3 / 8, 9 / 64),
        (1, MON, 1, 0, 2, 4, 0.5, 0.25),
        (1, MON, 2, 0, None, 4, None, None),
        (2, MON, 0, 1, 0.5, 1, 0.5, 0.25),
        (2, MON, 1, 1, 0.5, 1, 0.5, 0.25),
        (3, MON, 0, None, 0.75, 0.75, 1, 1),
    ],
    "profile_templates": [
        (0, False, 0, 0.5, 10 / 64, 2, 2, 0.25, 1, 1 / 8, "RP"),
        (0, False, 1, 0.5, 0.25, 2, 1, 0.5, 2, 0, "RP"),
        (0, False, 2, 0, 0, 0, 1, 0, 0, 0, "RP"),
        (1, False, 0, 0.5, 0.25, 0.5, 1, 0.5, 0.5, 0, "RS"),
        (1, False, 1, 0.5, 0.25, 0.5, 1, 0.5, 0.5, 0, "RS"),
    ],
    "meter_shape_match": [
        (1, 3, 0, sqrt(1 / 32), "RP"),
        (2, 2, sqrt(1 / 32), 0, "RS"),
        (3, 1, 0.75, 0.5, "RS"),
    ],
    "label_balance": [("RP", 2, 1, 1, 2), ("RS", 1, 1, 0, 1), ("other", 0, 1, 0, 1)],
    "second_home_candidates": [
        (1, 1, 2, 0.5, 1, 0),
        (2, 2, 1, 1, 0, 1),
        (3, 3, 1, 1, 0, None),
    ],
    "stream_current_streak": [
        (1, 4, TUE, False, TUE, 1),
        (2, 1, MON, True, MON, 1),
        (3, 0.75, MON, True, MON, 1),
    ],
    "rule_classifier_metrics": [
        ("long_gap", 1, 0, 1, 0, 0.5, 0.5, 0, 0, 0, False),
        ("low_activity", 0, 1, 1, 0, 0, 0, 0, 0, 0, True),
    ],
    "reading_file_audit": [
        ("empty", False, 0, 0, 0, 0, 0, 0, 0),
        ("headless", False, 1, 1, 0, 0, 0, 0, 0),
        ("mixed", True, 6, 1, 1, 1, 3, 2, 2),
    ],
    "baseline_forecast_metrics": [],
    "forecast_error_by_meter": [],
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables and returns sorted rows. Omitted tables are empty."""

    def run_query(
        name: str, *columns: str, **rows_by_table: list[tuple]
    ) -> list[tuple]:
        for table in SCHEMAS:
            write_table(
                tmp_path / f"{table}.parquet", table, rows_by_table.get(table, [])
            )
        result = QUERIES[name](spark, str(tmp_path)).select(*columns or "*").toArrow()
        sorted_result = result.sort_by(
            [(column, "ascending") for column in result.column_names]
        )
        return [tuple(row.values()) for row in sorted_result.to_pylist()]

    return run_query


def approx_rows(rows: list[tuple]) -> list[tuple]:
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


def make_daily_readings(meter_id: int, daily_kwh) -> list[tuple]:
    return [
        (meter_id, f"2025-01-{day:02}T12:00:00Z", 2000.0 * kwh, LATE)
        for day, kwh in enumerate(daily_kwh, 1)
    ]


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(run, name):
    assert run(
        name, meter_readings=READINGS, meter_labels=LABELS, reading_files=FILES
    ) == approx_rows(EXPECTED[name])


@pytest.mark.parametrize(
    "name",
    [*EXPECTED, "name_supplied_clusters", "half_hourly_forecast", "forecast_intervals"],
)
def test_query_handles_empty_tables(run, name):
    zero_rule_metrics = [
        ("long_gap", *[0] * 9, False),
        ("low_activity", *[0] * 9, True),
    ]
    assert run(name) == (zero_rule_metrics if name == "rule_classifier_metrics" else [])


def test_small_gap_is_imputed_proportionally(run):
    readings = [
        (1, f"2025-01-06T{slot // 2:02}:{slot % 2 * 30:02}:00+01:00", 2000.0, ON_TIME)
        for slot in range(47)
    ]
    result = run("corrected_daily_consumption", meter_readings=readings + readings[:3])
    assert result == approx_rows([(1, MON, 50, 47, 47 / 48, 48.0)])


def test_baseline_forecast_errors_on_linear_trend_and_zero_consumption(run):
    # Only day 20 is in the test set. Meter 1 uses 20 kWh that day, with lag_7 = 13, lag_1 = 19 and rolling_mean_7 = 16.
    tables = {
        "meter_readings": make_daily_readings(1, range(1, 21))
        + make_daily_readings(2, [0] * 20),
        "meter_labels": LABELS,
    }
    assert run("baseline_forecast_metrics", **tables) == approx_rows(
        [
            ("lag_1", "RP", 1, 1, 1, 1),
            ("lag_1", "RS", 1, 0, 0, 2),
            ("lag_1", "all", 2, 0.5, sqrt(1 / 2), 1),
            ("lag_7", "RP", 1, 7, 7, 3),
            ("lag_7", "RS", 1, 0, 0, 1),
            ("lag_7", "all", 2, 3.5, sqrt(49 / 2), 3),
            ("rolling_mean_7", "RP", 1, 4, 4, 2),
            ("rolling_mean_7", "RS", 1, 0, 0, 3),
            ("rolling_mean_7", "all", 2, 2, sqrt(16 / 2), 2),
        ]
    )
    assert run("forecast_error_by_meter", **tables) == approx_rows(
        [(1, 1, -7, 7, 7, 0.35, 1), (2, 1, 0, 0, 0, None, 0)]
    )


def test_cluster_labelling_breaks_activity_ties_by_gap_length_then_cluster_id(run):
    readings = (
        make_daily_readings(1, [1, 0, 1, 0])
        + make_daily_readings(2, [1, 0, 0, 1])
        + make_daily_readings(3, [1, 0, 0, 1])
    )
    readings += make_daily_readings(4, [1, 1, 1, 1]) + make_daily_readings(
        5, [0, 0, 0, 1]
    )
    labels = [(1, 0, 1), (2, 0, 3), (3, 1, 2), (4, None, 0), (5, 1, 0)]
    columns = [
        "reference_cluster",
        "n_meters",
        "active_day_rate",
        "max_gap_len",
        "cluster_label_name",
    ]
    assert run(
        "name_supplied_clusters", *columns, meter_readings=readings, meter_labels=labels
    ) == [
        (0, 2, 0.625, 1.5, "RP"),
        (1, 1, 0.5, 1, "RP"),
        (2, 1, 0.5, 2, "RS"),
        (3, 1, 0.5, 2, "RP"),
    ]

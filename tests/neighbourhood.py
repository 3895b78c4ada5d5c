"""Generate all five input tables for a small test neighbourhood. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path
from zoneinfo import ZoneInfo

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

PARIS = ZoneInfo("Europe/Paris")
UTC = dt.timezone.utc
HOUSEHOLD_METER_IDS = [5_000_000_000 + 7919 * index for index in range(45)]
SECOND_HOME_METER_IDS = HOUSEHOLD_METER_IDS[::5] + HOUSEHOLD_METER_IDS[1::5]
FLOODING, CONSTANT, IDLE, SOLAR, ONE_DAY, TIMELESS, NEWCOMER, SILENT = range(
    9_000_000_001, 9_000_000_009
)

# Start dates of weeks that cover every season and both daylight saving time transitions.
CAMPAIGN_DATES = [
    dt.date(2025, *day)
    for day in ((1, 13), (2, 10), (3, 27), (5, 12), (7, 7), (8, 4), (10, 23), (12, 1))
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "2025-02-30T10:00:00Z",
    "2025-03-01T24:00:00Z",
    " 2025-03-01T10:00:00",
    'a;"b"\nc',
]

SCHEMAS = {
    "meter_readings": {
        "id": "int64",
        "horodate": "string",
        "valeur": "double",
        "received_at": pa.timestamp("us", "UTC"),
    },
    "meter_labels": {"id": "int64", "label": "int32", "cluster": "int32"},
    "reading_files": {"file_name": "string", "content": "string"},
    "curve_requests": {
        "curve_id": "int64",
        "customer_type": "int32",
        "start_date": "date32",
        "n_days": "int32",
        "random_state": "int64",
    },
    "extract_requests": {"request_id": "int64", "id": "int64"},
}


def get_half_hour_timestamps(day: dt.date) -> list[dt.datetime]:
    """Return the half-hourly UTC timestamps of a local day: 48, or 46 or 50 on a DST transition."""
    start, end = (
        dt.datetime.combine(day + dt.timedelta(n), dt.time(), PARIS).astimezone(UTC)
        for n in (0, 1)
    )
    step = dt.timedelta(minutes=30)
    return [start + step * slot for slot in range((end - start) // step)]


def _make_reading(
    rng: np.random.Generator, meter_id: int, ts: dt.datetime, watts: float | None
) -> tuple:
    formats = [
        "%Y-%m-%dT%H:%M:%SZ",
        "%Y-%m-%dT%H:%M:%S",
        "%Y-%m-%d %H:%M:%S",
        "%Y-%m-%dT%H:%M:%S.000+00:00",
    ]
    format_index = rng.integers(60)
    formatted_ts = (
        ts.strftime(formats[format_index])
        if format_index < 4
        else ts.astimezone(PARIS).isoformat()
    )
    return (
        meter_id,
        formatted_ts,
        watts,
        ts
        + dt.timedelta(hours=int(rng.integers(40, 900)) if rng.random() < 0.05 else 20),
    )


def _generate_household_readings(
    rng: np.random.Generator, meter_id: int
) -> list[tuple]:
    base_watts = rng.uniform(300, 900)
    is_second_home = meter_id in SECOND_HOME_METER_IDS
    rows = []
    for week_start in (week for week in CAMPAIGN_DATES if rng.random() < 0.85):
        for day in (
            week_start + dt.timedelta(n) for n in range(7) if rng.random() < 0.95
        ):
            is_vacant = (
                is_second_home and day.month not in (7, 8) and rng.random() < 0.9
            )
            daily_level = (
                0
                if is_vacant
                else base_watts
                * (1.6 if day.month in (12, 1, 2) else 1)
                * rng.uniform(0.8, 1.2)
            )
            for slot, ts in enumerate(get_half_hour_timestamps(day)):
                peak_weight = math.exp(
                    -(((slot - (26 if is_second_home else 39)) / 5) ** 2)
                )
                rows.append(
                    _make_reading(
                        rng,
                        meter_id,
                        ts,
                        round(
                            daily_level * (0.4 + peak_weight) * rng.uniform(0.5, 1.5)
                        ),
                    )
                )
    return rows


def _generate_readings(rng: np.random.Generator) -> list[tuple]:
    rows = [
        row
        for meter_id in HOUSEHOLD_METER_IDS
        for row in _generate_household_readings(rng, meter_id)
    ]
    for day in (dt.date(2025, 6, 2) + dt.timedelta(n) for n in range(20)):
        for ts in get_half_hour_timestamps(day):
            rows += [
                _make_reading(rng, CONSTANT, ts, 250),
                _make_reading(rng, IDLE, ts, 0 if day.day > 2 else None),
            ]
            rows.append(_make_reading(rng, SOLAR, ts, int(rng.integers(-900, 1000))))
            minute_offsets = rng.integers(30, size=8).tolist()
            rows += [
                _make_reading(rng, FLOODING, ts + dt.timedelta(minutes=m), 40 + m)
                for m in minute_offsets
            ]
    rows += [
        _make_reading(rng, ONE_DAY, ts, 100 + n)
        for n, ts in enumerate(get_half_hour_timestamps(dt.date(2025, 4, 2)))
    ]

    received_at = dt.datetime(2025, 12, 31, tzinfo=UTC)
    rows += [
        (meter_id, text, 500, received_at)
        for meter_id in (TIMELESS, *HOUSEHOLD_METER_IDS)
        for text in INVALID_TIMESTAMPS
    ]
    duplicates = [rows[index] for index in rng.integers(len(rows), size=300)]
    rows += duplicates[:100]
    edge_values = [None, math.nan, math.inf, -math.inf, 65535, 12.5, -40, 0]
    rows += [
        (*row[:2], edge_values[n % 8], received_at if n % 3 else row[3])
        for n, row in enumerate(duplicates[100:])
    ]
    return sorted(rows, key=lambda row: row[3])


def _generate_labels() -> list[tuple]:
    rows = [
        (meter_id, int(meter_id in SECOND_HOME_METER_IDS), index % 5)
        for index, meter_id in enumerate(HOUSEHOLD_METER_IDS[:-3])
    ]
    rows[2] = (HOUSEHOLD_METER_IDS[2], 1, None)
    edge_cases = [
        (FLOODING, 0, 9),
        (CONSTANT, 2, 3),
        (IDLE, 3, 0),
        (SOLAR, None, 2),
        (ONE_DAY, 9, 4),
        (SILENT, 1, 1),
    ]
    return rows + rows[:3] + edge_cases + [(TIMELESS, 0, 2)]


def _generate_reading_files() -> list[tuple]:
    def format_lines(meter_id: int, day: dt.date, template: str) -> list[str]:
        timestamps = [
            ts.astimezone(PARIS).isoformat() for ts in get_half_hour_timestamps(day)
        ]
        return [
            template.format(id=meter_id, time=ts, watts=300 + 7 * n)
            for n, ts in enumerate(timestamps)
        ]

    new_date = dt.date(2026, 1, 2)
    timestamp = "2026-01-02T00:00:00+01:00"
    edge_cases = [
        f"{NEWCOMER};{timestamp};{value}"
        for value in ("", "NaN", "-12.5", "1,5", "error", "1e3", "5;6")
    ]
    edge_cases += [
        f"{meter_id};{timestamp};5"
        for meter_id in (f'"{NEWCOMER}"', "", "X1", "9" * 20, "-4")
    ]
    edge_cases += [
        "",
        " ",
        f"{NEWCOMER};2026-0",
        "id;horodate;valeur",
        f"{NEWCOMER};;5",
        f"{SILENT};never;5",
    ]
    plain_csv = "\n".join(
        [
            "id;horodate;valeur",
            *format_lines(NEWCOMER, new_date, "{id};{time};{watts}"),
            *edge_cases,
        ]
    )
    reordered_lines = [
        "\N{BYTE ORDER MARK}valeur;horodate;id",
        *format_lines(HOUSEHOLD_METER_IDS[3], CAMPAIGN_DATES[4], "{watts};{time};{id}"),
        "",
    ]
    lines_with_notes = [
        "id;horodate;note;valeur",
        *format_lines(
            HOUSEHOLD_METER_IDS[5],
            new_date,
            '{id};{time};"boîtier ""B""; changé";{watts}',
        ),
    ]
    contents = {
        "plain.csv": plain_csv,
        "_copy of plain+1 [50%].csv.gz": plain_csv,
        "reordered.csv": "\r\n".join(reordered_lines),
        "remarks.csv": "\n".join(lines_with_notes),
        "empty.csv": "",
        "header_only.csv": "id;horodate;valeur\n",
        "no_power.csv": f"id;horodate;puissance\n{NEWCOMER};{timestamp};5\n",
    }
    return list(contents.items())


def _generate_curve_requests(rng: np.random.Generator) -> list[tuple]:
    start = dt.date(2026, 3, 23)
    requests = [
        (
            n % 2,
            start + dt.timedelta(int(rng.integers(200))),
            int(rng.integers(7, 61)),
            n,
        )
        for n in range(60)
    ]
    requests += [
        (0, start, 14, 42),
        (0, start, 14, 42),
        (0, start, 14, None),
        (1, start, 600, 1),
        (0, start, 1, 5),
    ]
    requests += [(customer_type, start, 8, 42) for customer_type in (2, 3, 7, 9, None)]
    requests += [
        (0, None, 7, 42),
        (0, start, 0, 42),
        (0, start, -3, 42),
        (0, start, None, 42),
    ]
    return [(7_000_000_000 + index, *request) for index, request in enumerate(requests)]


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    schema = pa.schema(SCHEMAS[table_name])
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(output_dir: Path) -> Path:
    rng = np.random.default_rng(11)
    rows_by_table = {
        "meter_readings": _generate_readings(rng),
        "meter_labels": _generate_labels(),
        "reading_files": _generate_reading_files(),
        "curve_requests": _generate_curve_requests(rng),
        "extract_requests": list(
            enumerate(
                [
                    *HOUSEHOLD_METER_IDS[:6],
                    *HOUSEHOLD_METER_IDS[:2],
                    FLOODING,
                    TIMELESS,
                    SILENT,
                    None,
                ]
            )
        ),
    }
    for table_name, rows in rows_by_table.items():
        write_table(output_dir / f"{table_name}.parquet", table_name, rows)
    return output_dir

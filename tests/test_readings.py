"""Tests for timestamp parsing, local dates and daily consumption, using hand-computed cases."""

import datetime as dt
import math
import re
from itertools import combinations, product

from hearthwatt.operators.quality import compute_day_completeness
from hearthwatt.operators.readings import (
    compute_daily_consumption,
    localize_readings,
    parse_readings,
)
from tests.neighbourhood import UTC, get_half_hour_timestamps
from tests.support import RAW_READINGS_SCHEMA, to_sorted_pandas

SPRING_CHANGE = dt.date(2024, 3, 31)
AUTUMN_CHANGE = dt.date(2023, 10, 29)


def parse_timestamp_strictly(text: str) -> int | None:
    """Parse a timestamp to epoch microseconds using the standard library. Return None if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?"
    if not re.fullmatch(pattern, text, re.ASCII):
        return None
    try:
        timestamp = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    since_epoch = timestamp.replace(tzinfo=timestamp.tzinfo or UTC) - dt.datetime(
        1970, 1, 1, tzinfo=UTC
    )
    return since_epoch // dt.timedelta(microseconds=1)


def test_timestamp_parsing_matches_strict_parser_on_single_character_edits(table):
    # Mutate synthetic timestamps by replacing, inserting or deleting one character at each position.
    originals = [
        "2025-07-14T19:30:00+02:00",
        "2024-02-29T23:59:00Z",
        "2025-02-20T10:00:00",
    ]
    originals.append("1999-12-31 04:05:06.1234567-03:30")
    characters = ["", *"0123469 T:+-.Zx\n", "\N{ARABIC-INDIC DIGIT THREE}"]
    mutations = {
        text[:i] + character + text[i + n_removed :]
        for text in originals
        for i in range(len(text) + 1)
        for character in characters
        for n_removed in (0, 1)
    }
    parsed = parse_readings(
        table(RAW_READINGS_SCHEMA, [(1, text, 0.0) for text in mutations])
    ).selectExpr("horodate", "unix_micros(ts)")
    assert dict(parsed.collect()) == {
        text: parse_timestamp_strictly(text) for text in mutations
    }


def test_common_timestamp_formats_parse_strictly_without_per_field_lookups(
    spark, table, capsys
):
    parse_readings(
        spark.range(1).selectExpr("id", "string(id) AS horodate", "0D AS valeur")
    ).explain()
    assert "INSET" not in capsys.readouterr().out

    # Mutate a synthetic timestamp by replacing each pair of characters in its date, hour and minute.
    timestamp = "2024-02-29T23:59:00+01:00"
    mutations = {
        timestamp[:i]
        + first_char
        + timestamp[i + 1 : j]
        + second_char
        + timestamp[j + 1 :]
        for i, j in combinations(range(16), 2)
        for first_char, second_char in product("0346 T:+-.Z", repeat=2)
    }
    readings = table(
        RAW_READINGS_SCHEMA, [(1, text, 0.0) for text in mutations]
    ).repartition(2)
    parsed = parse_readings(readings).selectExpr("horodate", "unix_micros(ts)")
    assert dict(parsed.collect()) == {
        text: parse_timestamp_strictly(text) for text in mutations
    }


def test_timestamp_without_offset_is_utc_regardless_of_session_timezone(table):
    (row,) = localize_readings(
        table(RAW_READINGS_SCHEMA, [(1, "2024-01-05T23:30:00", 1000.0), (1, None, 5.0)])
    ).collect()
    assert (row.local_ts, row.date) == (
        dt.datetime(2024, 1, 6, 0, 30),
        dt.date(2024, 1, 6),
    )
    assert (row.slot, row.is_weekend, row.step_kwh) == (1, True, 0.5)


def test_custom_timezone_shifts_local_date(table):
    (row,) = localize_readings(
        table(RAW_READINGS_SCHEMA, [(1, "2024-01-06T00:30:00+01:00", 1.0)]),
        "America/Martinique",
    ).collect()
    assert (row.date, row.slot) == (dt.date(2024, 1, 5), 39)


def test_dst_transition_days_are_not_normalized(table):
    days = {1: dt.date(2024, 1, 1), 2: SPRING_CHANGE, 3: AUTUMN_CHANGE}
    readings = table(
        RAW_READINGS_SCHEMA,
        [
            (meter_id, ts.isoformat(), 1000.0)
            for meter_id, day in days.items()
            for ts in get_half_hour_timestamps(day)
        ],
    )
    assert list(to_sorted_pandas(compute_daily_consumption(readings)).daily_kwh) == [
        24,
        23,
        25,
    ]
    slot_counts = (
        to_sorted_pandas(localize_readings(readings))
        .query("slot in (4, 5)")
        .id.value_counts()
    )
    assert slot_counts.to_dict() == {1: 2, 3: 4}
    completeness = to_sorted_pandas(compute_day_completeness(readings))
    assert (
        list(completeness.n_covered) == [48, 46, 50] and completeness.is_complete.all()
    )


def test_daily_consumption_sums_duplicates_and_ignores_null_or_non_finite_power(table):
    noon = "2024-01-01T12:00:00Z"
    watts_by_meter = {
        1: [1000.0, 1000.0],
        2: [None, math.nan, math.inf],
        3: [-3000.0, 1000.0, -math.inf],
    }
    readings = table(
        RAW_READINGS_SCHEMA,
        [
            (meter_id, noon, watts)
            for meter_id, values in watts_by_meter.items()
            for watts in values
        ],
    )
    assert list(to_sorted_pandas(compute_daily_consumption(readings)).daily_kwh) == [
        1,
        0,
        -1,
    ]

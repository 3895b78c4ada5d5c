"""Expressions for timestamps, local dates and half-hour slots, all independent of the session time zone."""

from __future__ import annotations

from hearthwatt.domain import LATE_AFTER_HOURS, LOCAL_ZONE
from hearthwatt.functions.sql import literal

SLOT_SECONDS = 1800
DAY_SECONDS = 86_400
MICROS = 1_000_000

# Date, "T" or a space, time of day, optional fractional seconds, optional UTC offset. Year 0 is rejected.
_OFFSET = r"(Z|[+-]\d\d:\d\d)"
_TIMESTAMP_PATTERN = (
    rf"\A(?!0000)\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d++)?{_OFFSET}?\z"
)

# Suffixes that follow the minutes field in nearly all timestamps, mapped to their UTC offset in seconds.
_COMMON_SUFFIX_OFFSETS = {":00+02:00": 7200, ":00+01:00": 3600, ":00Z": 0, ":00": 0}
_SEPARATORS = {5: "-", 8: "-", 11: "T", 14: ":"}


def parse_timestamp(text: str) -> str:
    """Parse an ISO 8601 string into a timestamp truncated to microseconds, or null if it is invalid.

    Strings without an offset are treated as UTC. A plain cast would use the session time zone and
    accept many looser formats.
    """
    with_offset = f"IF({text} RLIKE r'{_OFFSET}\\z', {text}, concat({text}, 'Z'))"
    fallback = f"IF({text} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({with_offset} AS timestamp_ltz), NULL)"
    return f"coalesce({_parse_common_format(text)}, {fallback})"


def _parse_common_format(text: str) -> str:
    """Parse whole-minute timestamps with a common suffix using fixed byte positions; return null otherwise.

    Parsing dominates scan time, and this fast path is several times faster than a regex match and cast.
    """

    def byte_substr(position: int, length: int) -> str:
        return f"string(substr(binary({text}), {position}, {length}))"

    # Once the separators are validated, the cast accepts only digits between them, and only valid dates and times.
    separator_check = " AND ".join(
        f"{byte_substr(position, 1)} = {literal(sep)}"
        for position, sep in _SEPARATORS.items()
    )
    offset_cases = " ".join(
        f"WHEN octet_length({text}) = {16 + len(suffix)} AND endswith({text}, {literal(suffix)}) THEN {offset}"
        for suffix, offset in _COMMON_SUFFIX_OFFSETS.items()
    )
    epoch_seconds = f"to_unix_timestamp(try_cast({byte_substr(1, 19)} AS timestamp_ntz)) - CASE {offset_cases} END"
    return f"IF(startswith({text}, '2') AND {separator_check}, timestamp_seconds({epoch_seconds}), NULL)"


def wall_clock_seconds(timestamp: str, time_zone: str = LOCAL_ZONE) -> str:
    """Convert a timestamp to wall-clock seconds since 1970-01-01 00:00 in `time_zone`."""
    return f"unix_seconds(from_utc_timestamp({timestamp}, {literal(time_zone)}))"


def wall_clock_time(timestamp: str, time_zone: str = LOCAL_ZONE) -> str:
    """Convert a timestamp to wall-clock time in `time_zone`, as a `timestamp_ntz`."""
    micros = f"unix_micros(from_utc_timestamp({timestamp}, {literal(time_zone)}))"
    return f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '1970-01-01')"


def date_of(local_seconds: str) -> str:
    """Return the date of a `wall_clock_seconds` value."""
    return f"date_from_unix_date(int(floor({local_seconds} / {DAY_SECONDS})))"


def slot_of(local_seconds: str) -> str:
    """Return the half-hour slot (0 to 47) of a `wall_clock_seconds` value."""
    return f"int(pmod({local_seconds}, {DAY_SECONDS}) DIV {SLOT_SECONDS})"


def local_date(timestamp: str, time_zone: str = LOCAL_ZONE) -> str:
    """Return the date of a timestamp in `time_zone`."""
    return date_of(wall_clock_seconds(timestamp, time_zone))


def slot_start(date: str, slot: str) -> str:
    """Return the wall-clock start time of a slot on the given date, as a `timestamp_ntz`."""
    return (
        f"timestampadd(SECOND, {slot} * {SLOT_SECONDS}, CAST({date} AS timestamp_ntz))"
    )


def half_hour_index(timestamp: str) -> str:
    """Return the number of whole half hours elapsed since the epoch. Unlike slots, these indexes never repeat."""
    return f"floor(unix_seconds({timestamp}) / {SLOT_SECONDS})"


def half_hour_start(index: str) -> str:
    """Return the start timestamp of a `half_hour_index` value."""
    return f"timestamp_seconds(({index}) * {SLOT_SECONDS})"


def micros_past_half_hour(timestamp: str) -> str:
    """Return the microseconds elapsed since the last half-hour boundary."""
    return f"pmod(unix_micros({timestamp}), {SLOT_SECONDS * MICROS})"


def half_hours_in_day(date: str, time_zone: str = LOCAL_ZONE) -> str:
    """Return the number of half hours in a local day: normally 48, but 46 or 50 on DST transition days."""

    def midnight_epoch_seconds(day_offset: int) -> str:
        local_midnight = (
            f"timestamp_seconds((unix_date({date}) + {day_offset}L) * {DAY_SECONDS})"
        )
        return f"unix_seconds(to_utc_timestamp({local_midnight}, {literal(time_zone)}))"

    return f"int(({midnight_epoch_seconds(1)} - {midnight_epoch_seconds(0)}) DIV {SLOT_SECONDS})"


def is_late(
    received_at: str, event_time: str, threshold_hours: int = LATE_AFTER_HOURS
) -> str:
    """Return true if more than `threshold_hours` elapsed between `event_time` and `received_at`."""
    return f"(unix_micros({received_at}) - unix_micros({event_time}) > {threshold_hours * 3600 * MICROS})"

"""Calendar features: weekend flag, season and cyclical encodings."""

from __future__ import annotations

from hearthwatt.domain import SUMMER_MONTHS, WINTER_MONTHS


def is_weekend(date: str) -> str:
    """Return true if the date is a Saturday or Sunday."""
    return f"(weekday({date}) >= 5)"


def season(date: str) -> str:
    """Map a date to 'winter', 'summer' or 'mid'."""
    month = f"month({date})"
    return f"IF({month} IN {WINTER_MONTHS}, 'winter', IF({month} IN {SUMMER_MONTHS}, 'summer', 'mid'))"


def cyclic_columns(date: str) -> dict[str, str]:
    """Encode day of week and month as sine/cosine pairs, so that Sunday is adjacent to Monday."""
    week_angle = f"2 * pi() * weekday({date}) / 7"
    year_angle = f"2 * pi() * month({date}) / 12"
    return {
        "dow_sin": f"sin({week_angle})",
        "dow_cos": f"cos({week_angle})",
        "month_sin": f"sin({year_angle})",
        "month_cos": f"cos({year_angle})",
    }

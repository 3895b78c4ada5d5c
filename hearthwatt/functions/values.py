"""Expressions for missing values, safe division, unit conversion and label mapping."""

from __future__ import annotations

from hearthwatt.domain import LABEL_NAMES, PRIMARY, SECONDARY, WATTS_PER_KWH
from hearthwatt.functions.sql import literal


def finite_or(value: str, fallback: str = "NULL") -> str:
    """Replace null, NaN and infinite values with `fallback`. Relies on Spark ordering NaN above infinity."""
    return f"IF(abs({value}) < double('Infinity'), {value}, {fallback})"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide `numerator` by `denominator`, returning 0 if the result is undefined."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0)"


def to_kwh(watts: str) -> str:
    """Convert half-hourly mean power to kWh. Sum before converting, since sums of integer watts are exact."""
    return f"(({watts}) / {literal(WATTS_PER_KWH)})"


def label_name(code: str, default: str | None = None) -> str:
    """Map a label code to 'RP' (primary residence) or 'RS' (secondary residence), falling back to `default`."""
    cases = " ".join(
        f"WHEN {known_code} THEN {literal(name)}"
        for known_code, name in LABEL_NAMES.items()
    )
    return f"CASE {code} {cases} ELSE {literal(default)} END"


def is_known_label(code: str) -> str:
    """Return true for the primary and secondary residence codes, and false for anything else, including null."""
    return f"coalesce({code} IN ({PRIMARY}, {SECONDARY}), false)"

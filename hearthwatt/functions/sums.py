"""Per-slot, numerically stable and array summation helpers."""

from __future__ import annotations

from hearthwatt.domain import SLOTS_PER_DAY
from hearthwatt.functions.sql import array_of

_GRID = 2**20


def sum_per_slot(value: str, slot: str = "slot") -> str:
    """Aggregate `value` into an array of 48 sums in slot order, with null for slots that have no values.

    The aggregation buffer has a fixed size, unlike collecting the group's rows into a list.
    """
    return array_of(
        f"sum({value}) FILTER (WHERE {slot} = {slot_index})"
        for slot_index in range(SLOTS_PER_DAY)
    )


def split_for_summing(value: str) -> tuple[str, str]:
    """Split a value into a quantized part and a residual, to be summed separately.

    Quantized parts lie on a binary fixed-point grid, so their sums are exact, and residuals are small
    enough that their rounding error is negligible. Terms can therefore be subtracted from a running
    sum without drift, and the result is almost independent of summation order.
    """
    quantized = f"(rint(({value}) * {_GRID}) / {_GRID})"
    return quantized, f"(({value}) - {quantized})"


def array_sum(values: str) -> str:
    """Sum an array of doubles."""
    return f"aggregate({values}, 0D, (so_far, term) -> so_far + term)"

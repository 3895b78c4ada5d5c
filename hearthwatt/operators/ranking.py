"""Global row numbering without moving all data to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthwatt.functions.sql import literal, aliased_columns, with_columns
from hearthwatt.session import materialize

# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_BITS = 33


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_column: str = "position"
) -> DataFrame:
    """Add a 1-based global row number in ascending order of the `order_by` expressions.

    Each range partition is sorted and numbered independently, then offset by the row count of the
    preceding partitions. End `order_by` with a unique key so that ties cannot cause partition skew.
    """
    sort_keys = [expr(key) for key in order_by]
    partitioned = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    numbered = materialize(
        with_columns(partitioned, _row="monotonically_increasing_id()")
    )
    partition_id = f"int(shiftright(_row, {_ROW_BITS}))"
    sizes = dict(
        numbered.groupBy(*aliased_columns(range_no=partition_id)).count().collect()
    )
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    row_number = f"{literal(offsets)}[{partition_id}] + _row % {1 << _ROW_BITS} + 1"
    return with_columns(numbered, **{output_column: row_number}).drop("_row")

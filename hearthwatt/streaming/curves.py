"""Generate synthetic curves from a stream of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthwatt.functions.sql import aliased_columns, with_columns
from hearthwatt.operators.synthesis import IS_VALID_REQUEST, CurveGenerator
from hearthwatt.sources.store import Batch, Table
from hearthwatt.streaming.runner import Update

CURVES = Table(
    "curves",
    "curve_id bigint, date date, slot int, local_ts timestamp_ntz, customer_type int, is_weekend boolean, "
    "step_kwh double",
)
RECEIPTS = Table(
    "receipts",
    "curve_id bigint, status string, n_rows bigint, first_date date, last_date date, total_kwh double",
)


def make_curves_update(generator: CurveGenerator) -> Update:
    """Return an update function that appends generated curves to `CURVES` and per-request summaries to `RECEIPTS`."""

    def update(batch: Batch, requests: DataFrame) -> None:
        agg_exprs = aliased_columns(
            n_rows="count(*)",
            first_date="min(date)",
            last_date="max(date)",
            total_kwh="sum(step_kwh)",
        )
        curve_stats = (
            batch.write(CURVES, generator.curves(requests))
            .groupBy("curve_id")
            .agg(*agg_exprs)
        )
        requests_with_status = with_columns(
            requests, status=f"IF({IS_VALID_REQUEST}, 'done', 'rejected')"
        )
        batch.write(
            RECEIPTS,
            requests_with_status.join(curve_stats, "curve_id", "left").fillna(
                {"n_rows": 0}
            ),
        )

    return update

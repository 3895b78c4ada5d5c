"""Aggregate a stream of readings into half-hourly load per customer type.

Each half-hour window closes two days after it starts. Lateness is based on each reading's arrival
time rather than on a watermark, so it does not depend on micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthwatt.functions import times
from hearthwatt.functions.sql import aliased_columns, with_columns
from hearthwatt.functions.values import to_kwh
from hearthwatt.operators.joins import Lookup
from hearthwatt.operators.labels import TYPE_NAME
from hearthwatt.operators.readings import localize_readings
from hearthwatt.session import materialize
from hearthwatt.sources.store import Batch, Table
from hearthwatt.streaming.runner import Update

FLEET_LOAD = Table(
    "fleet_load",
    "type_name string, window_start timestamp, n_on_time bigint, n_late bigint, total_kwh double, total_watts double",
    keys=("type_name", "window_start"),
)
LATE_READINGS = Table(
    "late_readings", "id bigint, ts timestamp, watts double, received_at timestamp"
)


def fleet_load_update(labels: DataFrame) -> Update:
    """Return an update function that adds on-time readings to `FLEET_LOAD` and routes late ones to `LATE_READINGS`."""
    label_lookup = Lookup(labels.select("id", "reference_label"), ["id"])
    window_start = times.half_hour_start(times.half_hour_index("ts"))
    is_late = times.is_late("received_at", window_start)
    late_cols = {
        name: f"IF({is_late}, {name}, NULL)"
        for name in ("id", "ts", "watts", "received_at")
    }
    agg_exprs = {
        "n_on_time": "sum(n_on_time)",
        "n_late": "sum(n_late)",
        "total_watts": "sum(total_watts)",
    }

    def update(batch: Batch, readings: DataFrame) -> None:
        enriched_readings = with_columns(
            label_lookup.join(localize_readings(readings).select(*late_cols), "left"),
            type_name=TYPE_NAME,
            window_start=window_start,
            n_on_time=f"int(NOT {is_late})",
            n_late=f"int({is_late})",
            total_watts=f"IF({is_late}, 0, coalesce(watts, 0))",
            **late_cols,
        )
        # One scan feeds both tables: on-time readings are aggregated by window; distinct late ones keep their own rows.
        incoming_totals = materialize(
            enriched_readings.groupBy(*FLEET_LOAD.keys, *late_cols).agg(
                *aliased_columns(**agg_exprs)
            )
        )
        batch.write(LATE_READINGS, _repeat_rows(incoming_totals, "n_late"))

        existing_totals = batch.read(
            FLEET_LOAD, matching=incoming_totals.select(*FLEET_LOAD.keys).distinct()
        )
        merged_totals = (
            existing_totals.unionByName(incoming_totals, allowMissingColumns=True)
            .groupBy(*FLEET_LOAD.keys)
            .agg(*aliased_columns(**agg_exprs))
        )
        batch.write(
            FLEET_LOAD, with_columns(merged_totals, total_kwh=to_kwh("total_watts"))
        )

    return update


def _repeat_rows(df: DataFrame, count_col: str, chunk_size: int = 10_000) -> DataFrame:
    """Repeat each row `count_col` times. Exploding in chunks avoids building one huge array for a large count."""
    chunks = with_columns(
        df.filter(f"{count_col} > 0"),
        _from=f"explode(sequence(1, {count_col}, {chunk_size}))",
    )
    return with_columns(
        chunks,
        _copy=f"explode(sequence(_from, least(_from + {chunk_size - 1}, {count_col})))",
    )

"""Incrementally update the daily load profile templates from a stream of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthwatt.operators.labels import get_customer_types
from hearthwatt.operators.readings import localize_readings
from hearthwatt.operators.slots import slot_days
from hearthwatt.plans.maintenance import update_templates
from hearthwatt.session import materialize
from hearthwatt.streaming.runner import Update


def templates_update(labels: DataFrame) -> Update:
    """Return an update function that merges readings into `maintenance.SLOT_DAYS` and `maintenance.TEMPLATES`."""
    customer_types = materialize(get_customer_types(labels))
    return lambda batch, readings: update_templates(
        batch, slot_days(localize_readings(readings)), customer_types, lean=True
    )

"""Tests for the recurring refresh job, which should match a full recompute over all readings to date."""

import pytest

from hearthwatt.operators.readings import localize_readings
from hearthwatt.plans import refresh
from hearthwatt.queries.loading import (
    MERGE_FILES_INTO_DAILY_SQL,
    REFRESH_CUSTOMER_FEATURES_SQL,
)
from hearthwatt.sources.results import TABLE_SCHEMAS, Results


def test_refresh_raises_when_result_table_or_model_is_missing(spark, tmp_path):
    results = Results(spark, str(tmp_path))
    results.finish({})
    with pytest.raises(FileNotFoundError, match="result table"):
        refresh.refresh_and_publish(spark, str(tmp_path), results.folder)
    for name in TABLE_SCHEMAS:
        (tmp_path / "tables" / name).mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="models/segments"):
        refresh.refresh_and_publish(spark, str(tmp_path), results.folder)

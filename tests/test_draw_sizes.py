"""Test how sampling synthetic days scales with request volume and energy pool size. All rows are synthetic."""

import datetime as dt
from functools import partial

import pytest

from hearthwatt.operators import synthesis
from hearthwatt.sources.store import Store
from hearthwatt.sources.tables import INPUT_SCHEMAS
from hearthwatt.streaming import curves
from tests.support import assert_same_rows
from tests.test_task_sizes import get_max_partition_rows, count_shuffled_rows

POOL_DAYS = 20_000


def test_partition_size_stays_bounded_as_requested_days_grow(spark):
    request_exprs = [
        "0 AS customer_type",
        "DATE '2026-01-01' AS start_date",
        "100 AS n_days",
        "id AS random_state",
    ]
    request_dfs = [
        spark.range(n_requests).selectExpr("id AS curve_id", *request_exprs)
        for n_requests in (5000, 20_000)
    ]
    small_df, large_df = map(synthesis.request_days, request_dfs)
    assert get_max_partition_rows(large_df) <= 1.5 * get_max_partition_rows(small_df)
    assert large_df.count() == 100 * 20_000


@pytest.fixture(scope="module")
def generators(spark):
    """Return two generators over the same data: one broadcasts its pool, the other treats it as too large to broadcast."""
    template_exprs = [
        "0 AS customer_type",
        "false AS is_weekend",
        "int(id) AS slot",
        "1D AS mean_share",
        "0.1D AS std_share",
    ]
    pool_exprs = [
        "DATE '2025-01-01' AS date",
        "double(id) AS daily_kwh",
        "0 AS customer_type",
        "id % 7 > 4 AS is_weekend",
    ]
    templates_df = spark.range(48).selectExpr(*template_exprs)
    pool_df = spark.range(POOL_DAYS).selectExpr("id", *pool_exprs)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            synthesis, "Lookup", partial(synthesis.Lookup, max_broadcast_rows=1000)
        )
        non_broadcast_generator = synthesis.CurveGenerator(templates_df, pool_df)
    return synthesis.CurveGenerator(templates_df, pool_df), non_broadcast_generator


@pytest.mark.parametrize(
    "n_days, most_shuffled", [(30, POOL_DAYS / 100), (1200, 1.5 * POOL_DAYS)]
)
def test_pool_is_shuffled_only_for_large_request_batches(
    spark, table, generators, tmp_path, n_days, most_shuffled
):
    broadcast_generator, non_broadcast_generator = generators
    start = dt.date(2026, 3, 27)
    store = Store(spark, str(tmp_path / "store"))
    rows = [
        (1, 0, start, n_days, 7),
        (2, 0, start, n_days, 7),
        (3, 9, start, 2, None),
        (4, None, start, 2, 7),
    ]
    requests_df = table(INPUT_SCHEMAS["curve_requests"], rows)
    with store.batch() as batch:
        assert (
            0
            < count_shuffled_rows(
                spark,
                lambda: curves.make_curves_update(non_broadcast_generator)(
                    batch, requests_df
                ),
            )
            < most_shuffled
        )
    assert_same_rows(
        store.read(curves.CURVES), broadcast_generator.curves(requests_df), tolerance=0
    )


def test_generator_metrics_do_not_shuffle_pool(spark, generators):
    broadcast_generator, non_broadcast_generator = generators
    assert (
        0
        < count_shuffled_rows(
            spark, lambda: non_broadcast_generator.metrics().collect()
        )
        < POOL_DAYS / 20
    )
    assert_same_rows(non_broadcast_generator.metrics(), broadcast_generator.metrics())

"""Tests for partition sizes and shuffle volume. All readings are synthetic."""

import datetime as dt
from functools import partial

import pytest

from hearthwatt import session
from hearthwatt.operators import profiles, quality
from hearthwatt.operators.labels import supplied_labels
from hearthwatt.operators.readings import compute_day_totals, localize_readings
from hearthwatt.operators.slots import merge_slot_days, slot_days
from hearthwatt.plans import ingestion
from hearthwatt.queries import inputs
from hearthwatt.sources.store import Store
from hearthwatt.streaming.templates import templates_update
from tests.support import assert_same_rows


def make_half_hourly_readings(spark, n_meters: int):
    """Generate four days of half-hourly readings per meter, starting on 1 January 2025."""
    timestamp_expr = (
        "timestampadd(MINUTE, int(id % 192) * 30, TIMESTAMP_NTZ '2025-01-01')"
    )
    return spark.range(192 * n_meters, numPartitions=2).selectExpr(
        "id DIV 192 AS id",
        f"concat(string({timestamp_expr}), '+01:00') AS horodate",
        "double(pmod(hash(id), 5000)) AS valeur",
        "timestamp_seconds(1736000000) AS received_at",
    )


def collect_stage_metrics(spark, action) -> list:
    """Run `action()` and return the metrics of the stages it triggers."""
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().nextJobId()
    tracker = spark.sparkContext.statusTracker()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().nextJobId())
    )
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def count_shuffled_rows(spark, action) -> int:
    """Run `action()` and return the total number of shuffle records written."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Return an isolated session with a target partition size of a few kB of readings."""
    monkeypatch.setattr(session, "_READING_BYTES_PER_TASK", 8000)
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.files.openCostInBytes", 1)
    isolated_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1)
    isolated_spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    return isolated_spark


def write_and_load_readings(spark, folder, n_meters: int):
    make_half_hourly_readings(spark, n_meters).write.option(
        "maxRecordsPerFile", 192
    ).parquet(f"{folder}/meter_readings.parquet")
    return inputs.readings(spark, str(folder))


def get_max_partition_rows(df) -> int:
    return max(
        row["count"]
        for row in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )


def test_scan_partition_size_stays_bounded_as_input_grows(small_tasks, tmp_path):
    small_input_max, large_input_max = (
        get_max_partition_rows(
            write_and_load_readings(small_tasks, tmp_path / str(n), n)
        )
        for n in (24, 72)
    )
    assert large_input_max <= 1.5 * small_input_max


def test_latest_readings_are_grouped_before_shuffle(spark):
    localized = localize_readings(make_half_hourly_readings(spark, 10))
    assert (
        0
        < count_shuffled_rows(spark, quality.get_latest_readings(localized).collect)
        < 1920 / 10
    )
    assert_same_rows(
        quality.get_latest_readings(localized),
        localized.select("id", "ts", "received_at", "watts"),
    )


def test_latest_readings_deduplicate_by_exact_timestamp_in_edge_cases(table):
    early, late = (dt.datetime(2025, 1, day, tzinfo=dt.UTC) for day in (2, 3))
    superseded_rows = [
        (1, "1969-12-31T23:59:59.999999Z", 9.0, early),
        (1, "2025-01-01T01:00:00+01:00", None, late),
    ]
    expected_rows = [
        (1, "1969-12-31T23:59:59.999999Z", None, late),
        (1, "2025-01-01T00:00:00Z", -1.0, late),
        (1, "2025-01-01T00:00:00.000001Z", None, None),
    ]
    schema = "id bigint, horodate string, valeur double, received_at timestamp"
    latest = quality.get_latest_readings(
        localize_readings(table(schema, superseded_rows + expected_rows))
    )
    assert_same_rows(
        latest, localize_readings(table(schema, expected_rows)).select(*latest.columns)
    )


def test_latest_readings_are_scanned_about_once_after_upsert(spark, tmp_path):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("parquet.page.row.count.limit", 100)
    store = Store(isolated_spark, str(tmp_path))
    readings = make_half_hourly_readings(isolated_spark, 100)
    for batch_df in (
        readings,
        readings.filter("id = 3 AND horodate LIKE '2025-01-02 12%'"),
    ):
        ingestion.upsert_latest_readings(store, batch_df)
    stages = collect_stage_metrics(
        isolated_spark, store.read(ingestion.LATEST_READINGS).toArrow
    )
    assert 19_200 <= sum(stage.inputRecords() for stage in stages) < 1.2 * 19_200


def test_corrected_daily_consumption_shuffles_few_rows_per_day(spark):
    days = quality.corrected_daily_consumption(make_half_hourly_readings(spark, 10))
    assert 0 < count_shuffled_rows(spark, days.collect) <= 8 * 40
    assert [
        (day.coverage, day.corrected_kwh - day.daily_kwh) for day in days.collect()
    ] == [(1, 0)] * 40


def test_slot_days_exceeds_configured_shuffle_partitions_for_large_input(
    small_tasks, tmp_path
):
    days = slot_days(
        localize_readings(write_and_load_readings(small_tasks, tmp_path, 60))
    )
    assert days.rdd.getNumPartitions() > 2 * int(
        small_tasks.conf.get("spark.sql.shuffle.partitions")
    )


def test_writing_slot_days_shuffles_fewer_bytes_than_aggregating_them(
    spark, table, tmp_path
):
    def count_shuffled_bytes(action) -> int:
        return sum(
            stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, action)
        )

    readings = make_half_hourly_readings(spark, 500)
    update = templates_update(
        supplied_labels(table("id bigint, label int, cluster int", [(0, 0, 0)]))
    )
    aggregation_bytes = count_shuffled_bytes(
        slot_days(localize_readings(readings)).toArrow
    )
    with Store(spark, str(tmp_path)).batch() as batch:
        assert (
            count_shuffled_bytes(lambda: update(batch, readings)) - aggregation_bytes
            < 0.75 * aggregation_bytes
        )


def test_merge_slot_days_does_not_shuffle_new_dates(spark):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    localized = localize_readings(make_half_hourly_readings(isolated_spark, 50))
    earlier = localized.filter("id = 3 AND date = '2025-01-01' AND slot < 9")
    incoming, stored = (
        session.materialize(slot_days(readings)) for readings in (localized, earlier)
    )
    assert (
        0
        < count_shuffled_rows(
            isolated_spark, lambda: merge_slot_days(incoming, stored).collect()
        )
        < 60
    )
    assert_same_rows(
        merge_slot_days(incoming, stored), slot_days(localized.union(earlier))
    )


def test_reading_shares_shuffles_only_daily_rows_above_broadcast_threshold(
    spark, table, monkeypatch
):
    monkeypatch.setattr(
        profiles, "Lookup", partial(profiles.Lookup, max_broadcast_rows=0)
    )
    localized = localize_readings(make_half_hourly_readings(spark, 10))
    shares = profiles.reading_shares(
        localized,
        compute_day_totals(localized),
        table("id bigint, customer_type int", [(3, 1)]),
    )
    assert 0 < count_shuffled_rows(spark, shares.collect) < 1920 / 10
    columns = ["id", "date", "slot", "step_kwh"]
    assert_same_rows(shares.select(*columns), localized.select(*columns))


def test_shape_match_shuffles_daily_rows_instead_of_slot_rows(spark, table):
    days = session.materialize(
        slot_days(localize_readings(make_half_hourly_readings(spark, 10))).repartition(
            8
        )
    )
    labels = supplied_labels(
        table("id bigint, label int, cluster int", [(0, 0, 0), (1, 1, 0)])
    )
    assert (
        0
        < count_shuffled_rows(
            spark, lambda: profiles.meter_shape_match(days, labels).collect()
        )
        < 1920 / 5
    )


def test_coalesced_partition_size_stays_bounded_for_large_input(
    small_tasks, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "_MERGED_BYTES_PER_TASK", 4000, raising=False)
    small_tasks.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    days = slot_days(
        localize_readings(write_and_load_readings(small_tasks, tmp_path, 90))
    )
    assert days.rdd.getNumPartitions() > 3 * small_tasks.sparkContext.defaultParallelism


def test_advisory_partition_size_is_set_only_for_large_input_and_never_overridden(
    spark,
):
    isolated_spark = spark.newSession()
    config_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session.scale_partitions_to_input(isolated_spark, 1 << 20)
    assert isolated_spark.conf.get(config_key, None) is None
    session.scale_partitions_to_input(isolated_spark, 1 << 30)
    assert isolated_spark.conf.get(config_key, None) == str(16 << 20)
    isolated_spark.conf.set(config_key, "200m")
    session.scale_partitions_to_input(isolated_spark, 1 << 31)
    assert isolated_spark.conf.get(config_key) == "200m"


@pytest.mark.parametrize("switch", ["enabled", "coalescePartitions.enabled"])
def test_shuffle_partitions_scale_with_input_when_aqe_coalescing_is_disabled(
    small_tasks, tmp_path, switch
):
    small_tasks.conf.set(f"spark.sql.adaptive.{switch}", "false")
    configured_partitions = int(small_tasks.conf.get("spark.sql.shuffle.partitions"))
    report = quality.meter_data_quality(
        write_and_load_readings(small_tasks, tmp_path, 60)
    )
    assert report.rdd.getNumPartitions() > 2 * configured_partitions
    assert [meter.n_rows for meter in report.collect()] == [192] * 60


def test_profile_templates_joins_customer_types_without_shuffling_daily_rows(spark):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    days = session.materialize(
        slot_days(
            localize_readings(make_half_hourly_readings(isolated_spark, 200))
        ).coalesce(1)
    )
    customer_types = isolated_spark.range(200).selectExpr(
        "id", "IF(id < 150, 1, NULL) AS customer_type"
    )
    assert (
        0
        < count_shuffled_rows(
            isolated_spark,
            lambda: profiles.profile_templates(days, customer_types).collect(),
        )
        < 800 / 4
    )
    assert [
        row.n_obs
        for row in profiles.profile_templates(days, customer_types)
        .filter("is_weekend")
        .collect()
    ] == [150] * 48

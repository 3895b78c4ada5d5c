"""Tests that use low thresholds to exercise code paths normally triggered only by large or skewed data."""

import re
from functools import partial
from threading import Barrier
from types import SimpleNamespace

import numpy as np
import pytest
from numpy.testing import assert_allclose

from hearthwatt.models.moments import compute_moments
from hearthwatt.operators.features import compute_meter_statistics
from hearthwatt.operators.joins import Lookup
from hearthwatt.operators.ranking import with_global_row_number
from hearthwatt.queries import inputs
from hearthwatt.queries.catalog import QUERIES
from hearthwatt.session import materialize, make_unique_path, run_concurrently
from tests.support import SQL_STATEMENTS, to_sorted_pandas, assert_same_rows


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that small shuffles keep all their partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    facts = spark.range(3000, numPartitions=12).selectExpr(
        "IF(id % 3 = 0, 7, nullif(id % 500, 1)) AS key", "id AS n"
    )
    lookup = spark.range(0, 700, 7).selectExpr("id AS key", "-id AS value")
    salted = Lookup(lookup, ["key"], max_broadcast_rows=0, rows_per_salt=50).join(
        facts, how
    )
    assert_same_rows(salted, facts.join(lookup, "key", how))


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, uncoalesced):
    duplicates = spark.range(4000, numPartitions=40).selectExpr("id DIV 5000 AS key")
    lookup = Lookup(
        spark.range(10).toDF("key"), ["key"], max_broadcast_rows=0, rows_per_salt=50
    )
    rows_per_partition = to_sorted_pandas(
        lookup.join(duplicates).selectExpr("spark_partition_id() AS task")
    ).task.value_counts()
    assert rows_per_partition.sum() == 4000 and rows_per_partition.max() < 1600


@pytest.mark.parametrize(
    "name",
    ["requested_readings", "reading_shares", "synthetic_curves", "stream_fleet_load"],
)
def test_query_results_are_unchanged_when_lookups_exceed_broadcast_threshold(
    spark, tables, monkeypatch, name
):
    def init_with_salting(self, *args, **kwargs):
        original_init(
            self, *args, **kwargs | {"max_broadcast_rows": 0, "rows_per_salt": 100}
        )

    expected = tables.run(name)
    original_init = Lookup.__init__
    monkeypatch.setattr(Lookup, "__init__", init_with_salting)
    assert_same_rows(QUERIES[name](spark, tables.folder), expected)


def test_global_row_numbers_are_consecutive_across_partitions(spark, uncoalesced):
    ranked = with_global_row_number(
        spark.range(1000).selectExpr("id", "id % 3 = 0 AS tie"), ["tie", "-id"]
    )
    assert ranked.rdd.getNumPartitions() == 8
    sorted_result = to_sorted_pandas(ranked).sort_values(
        ["tie", "id"], ascending=[True, False]
    )
    assert list(sorted_result.position) == list(range(1, 1001))


def test_moments_merged_across_many_partitions_match_numpy(table):
    points = np.random.default_rng(0).normal([1e6, 0, 0.1], [1, 5, 0], (500, 3))
    df = materialize(table("a double, b double, c double", points).repartition(35))
    moments = compute_moments(df, ["a", "b", "c"])
    assert_allclose(moments.mean, points.mean(axis=0))
    assert_allclose(moments.scatter / moments.n, np.cov(points.T, ddof=0), atol=1e-9)
    assert moments.scatter[2, 2] == 0


def test_feature_plan_has_one_pruned_scan_two_shuffles_and_no_python_udfs(
    spark, tables, capsys
):
    compute_meter_statistics(inputs.daily(spark, tables.folder)).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        plan.count("ReadSchema")
        == plan.count("ReadSchema: struct<id:bigint,horodate:string,valeur:double>")
        == 1
    )
    assert plan.count("hashpartitioning") == 2 and "partial_sum" in plan
    assert plan.count("(?!0000)") == 1, "times must be parsed only once"
    assert not any(keyword in plan for keyword in ("Python", "Join", "SinglePartition"))


def test_template_plan_has_one_scan_and_joins_after_daily_aggregation(spark, tables):
    plan = (
        inputs.create_study(spark, tables.folder)
        .templates._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("horodate:string") == 1 and plan.count("Join") == 1
    daily_exchange = re.search(r"Exchange hashpartitioning\(id#\d+L, date#", plan)
    assert plan.index("Join") < daily_exchange.start() < plan.index("horodate:string")


def test_concurrent_jobs_have_isolated_local_properties(spark):
    barrier = Barrier(2, timeout=60)

    def set_and_get_property(value: str) -> str:
        spark.sparkContext.setLocalProperty("owner", value)
        barrier.wait()
        return spark.sparkContext.getLocalProperty("owner")

    assert run_concurrently(
        spark, {name: partial(set_and_get_property, name) for name in "ab"}
    ) == {"a": "a", "b": "b"}


def test_working_paths_are_unique_and_under_checkpoint_dir(spark):
    first = make_unique_path(spark, "test")
    second = make_unique_path(spark, "test")
    assert first != second
    assert first.startswith(
        spark.conf.get("spark.checkpoint.dir", spark.sparkContext.getCheckpointDir())
    )


def test_make_unique_path_raises_on_cluster_without_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_unique_path(fake_spark, "test")


@pytest.mark.parametrize(
    "name", ["ingest_reading_files", "stream_ingest_files", "load_labels"]
)
def test_checkpoint_dir_supports_any_hadoop_file_system(spark, tables, tmp_path, name):
    cluster_name = name.replace("_", "-")
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{cluster_name}.link./shared", tmp_path.as_uri()
    )
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", f"viewfs://{cluster_name}/shared")
    assert_same_rows(
        QUERIES[name](session, tables.folder), tables.sql(SQL_STATEMENTS[name])
    )
    (remaining_dir,) = (tmp_path / "hearthwatt").iterdir()
    assert not remaining_dir.name.startswith("landing")

"""End-to-end CLI tests that load files, publish a run and read it back. All file contents are synthetic."""

import datetime as dt
import json
import shutil

import pandas as pd
import pytest

from hearthwatt.cli import main
from hearthwatt.plans import ingestion, maintenance
from hearthwatt.sources.results import Results
from hearthwatt.sources.store import Store
from hearthwatt.streaming.exports import CLEAN_READINGS
from tests.neighbourhood import get_half_hour_timestamps
from tests.support import to_sorted_pandas, assert_same_rows

N_METERS, N_DAYS = 4, 26


def run(*args) -> None:
    main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Write meter exports with an exact weekly cycle and train a run that overwrites an unfinished one."""
    site_dir = tmp_path_factory.mktemp("site")
    (site_dir / "exports").mkdir()
    dates = [dt.date(2025, 5, 1) + dt.timedelta(n) for n in range(N_DAYS)]
    for meter_id in range(N_METERS):
        watts_by_ts = {
            ts: 250 * (day.weekday() % (meter_id + 2))
            for day in dates
            for ts in get_half_hour_timestamps(day)
        }
        lines = [
            f"{meter_id};{ts.isoformat()};{watts}" for ts, watts in watts_by_ts.items()
        ]
        (site_dir / "exports" / f"{meter_id}.csv").write_text(
            "\n".join(["id;horodate;valeur", *lines, "broken"])
        )
    (site_dir / "labels.csv").write_text(
        "id,label,cluster\n0,1,0\n1,1,0\n2,0,0\n3,0,0\n"
    )
    Results(spark, str(site_dir / "run")).begin()
    run(
        "train",
        "--readings",
        site_dir / "exports",
        "--labels",
        site_dir / "labels.csv",
        "--results",
        site_dir / "run",
    )
    return site_dir


@pytest.fixture
def output_of(site, tmp_path):
    def run_and_read_output(*args) -> pd.DataFrame:
        run(*args, "--results", site / "run", "--output", tmp_path / "output")
        return pd.read_parquet(tmp_path / "output")

    return run_and_read_output


def test_train_publishes_nested_summary(site, output_of):
    summary = json.loads((site / "run" / "summary.json").read_text())
    assert summary["data"] == {
        "n_customers": 4,
        "n_daily_rows": 4 * N_DAYS,
        "label_balance": {"RP": 2, "RS": 2},
    }
    assert sorted(summary["clustering"]["cluster_to_label"].values()) == [0, 1]
    assert [sum(row) for row in summary["clustering"]["confusion_matrix"]] == [2, 2]
    assert [sum(row) for row in summary["classification"]["confusion_matrix"]] == [1, 1]
    assert list(output_of("report").cutoff_date) == [dt.date(2025, 5, 24)]


def test_selected_baseline_is_saved_as_metadata_and_used_for_forecasts(site, output_of):
    metadata = json.loads(
        (site / "run" / "models" / "forecaster" / "model.json").read_text()
    )
    assert metadata == {
        "name": "Seasonal naive",
        "kind": "Baseline",
        "parameters": {"column": "lag_7"},
    }
    forecasts = output_of("forecast", "--readings", site / "exports")
    assert len(forecasts) == N_METERS and forecasts.prediction.equals(forecasts.lag_7)


def test_scoring_training_readings_reproduces_published_segments(site, output_of):
    published = (
        output_of("report", "--table", "segment_meters").set_index("id").cluster_label
    )
    scored = (
        output_of("score", "--readings", site / "exports").set_index("id").cluster_label
    )
    assert scored.to_dict() == published.to_dict()


def test_score_rejects_unfinished_run(spark, site, tmp_path):
    run_dir = shutil.copytree(site / "run", tmp_path / "run")
    Results(spark, str(run_dir)).begin()
    with pytest.raises(RuntimeError, match="did not finish"):
        run("score", "--readings", site / "exports", "--results", run_dir)


def test_report_options_and_single_curve_generation(output_of):
    assert list(output_of("report", "--meter", 2).date) == [
        dt.date(2025, 5, 25),
        dt.date(2025, 5, 26),
    ]
    assert list(
        output_of("report", "--top-features", "Random forest").position
    ) == list(range(1, 13))
    assert (
        len(
            output_of(
                "generate",
                "--kind",
                "RS",
                "--start",
                "2026-01-01",
                "--days",
                9,
                "--view",
                "daily",
            )
        )
        == 9
    )


def test_batch_and_streaming_ingestion_load_same_lines(spark, site, tmp_path):
    run("ingest", "--source", site / "exports", "--store", tmp_path / "batch")
    run(
        "stream",
        "exports",
        "--source",
        site / "exports",
        "--store",
        tmp_path / "stream",
    )
    for mode, readings_table in (
        ("batch", ingestion.READINGS),
        ("stream", CLEAN_READINGS),
    ):
        store = Store(spark, str(tmp_path / mode))
        assert store.read(readings_table).count() == N_METERS * N_DAYS * 48
        assert [row.line for row in store.read(ingestion.QUARANTINE).collect()] == [
            "broken"
        ] * N_METERS


def test_refresh_is_idempotent_and_matches_published_features(
    spark, site, output_of, tmp_path
):
    for _ in range(2):
        run("refresh", "--source", site / "exports", "--store", tmp_path / "store")
    stored = to_sorted_pandas(
        maintenance.read_feature_table(Store(spark, str(tmp_path / "store"))).drop(
            "is_refreshed"
        )
    )
    assert_same_rows(
        stored,
        output_of("report", "--table", "segment_meters").sort_values("id")[
            stored.columns
        ],
    )


def test_update_adds_new_meter_and_preserves_existing_meters(spark, site, tmp_path):
    run_dir = shutil.copytree(site / "run", tmp_path / "run")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "new.csv").write_text(
        "id;horodate;valeur\n999;2025-01-01T12:00:00Z;4000\n"
    )
    run(
        "update",
        "--source",
        landing_dir,
        "--results",
        run_dir,
        "--output",
        tmp_path / "overview",
    )
    overview = to_sorted_pandas(
        spark.read.parquet(str(tmp_path / "overview"))
    ).set_index("id")
    assert len(overview) == N_METERS + 1 and overview.total_kwh[999] == 2
    assert list(overview.index[overview.forecast_kwh.isna()]) == [999]


def test_sweep_and_peers_from_export_files(site, output_of, tmp_path):
    run(
        "sweep",
        "--readings",
        site / "exports",
        "--exact",
        "--output",
        tmp_path / "sweep",
    )
    published = output_of("report", "--table", "silhouette_sweep")
    assert_same_rows(
        *(
            df.sort_values("k")
            for df in (pd.read_parquet(tmp_path / "sweep"), published)
        )
    )
    input_args = ["--readings", site / "exports", "--labels", site / "labels.csv"]
    run("peers", *input_args, "--count", 2, "--output", tmp_path / "peers")
    assert len(pd.read_parquet(tmp_path / "peers")) == 2 * N_METERS


def test_retrain_promotes_candidate_with_equal_performance(site, tmp_path, capsys):
    service_args = ["--service", tmp_path / "service"]
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "new.csv").write_text(
        "id;horodate;valeur\n0;2025-05-01T12:00:00Z;\n"
    )
    run("live", *service_args, "--appoint", site / "run")
    input_args = [
        "--readings",
        site / "exports",
        "--labels",
        site / "labels.csv",
        "--source",
        landing_dir,
    ]
    run("retrain", *input_args, *service_args, "--output", tmp_path / "decision")
    run("live", *service_args)
    decision = pd.read_parquet(tmp_path / "decision").set_index("run")
    assert decision.is_live.to_dict() == {"current": False, "candidate": True}
    assert capsys.readouterr().out.splitlines() == [
        str(site / "run"),
        decision.folder["candidate"],
    ]

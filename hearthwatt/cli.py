"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthwatt.domain import DEFAULT_SEED, LABEL_NAMES
from hearthwatt.models.classifiers import top_features
from hearthwatt.models.neighbours import N_NEIGHBOURS, NeighbourSearch, similar_meters
from hearthwatt.models.segmentation import silhouette_sweep
from hearthwatt.operators import synthesis
from hearthwatt.operators.readings import localize_readings
from hearthwatt.operators.sampling import COHORT_PER_CLASS, balanced_cohort
from hearthwatt.plans import (
    backfill,
    ingestion,
    maintenance,
    promotion,
    refresh,
    reports,
    scoring,
    training,
)
from hearthwatt.plans.cohort import CohortExport
from hearthwatt.plans.study import Study
from hearthwatt.queries.catalog import QUERIES
from hearthwatt.session import build_session, create_small_dataframe
from hearthwatt.sources.exports import read_readings
from hearthwatt.sources.label_file import read_labels
from hearthwatt.sources.results import TABLE_SCHEMAS, Results
from hearthwatt.sources.store import Store
from hearthwatt.sources.tables import INPUT_SCHEMAS, read_input, overwrite_table
from hearthwatt.streaming import curves, days, exports, fleet, runner, templates

_SHOWN_ROWS = 50
_CURVE_VIEWS = {
    "curves": lambda df: df,
    "daily": synthesis.daily_energy,
    "mean-profile": synthesis.mean_profile,
}
_READING_STREAMS = {
    "daily": days.update_daily,
    "streaks": days.update_streaks,
    "next-day": days.update_next_day_inputs,
}
_LABELLED_STREAMS = {
    "fleet-load": fleet.fleet_load_update,
    "templates": templates.templates_update,
}

_SHARED_OPTIONS = {
    "readings": {"nargs": "+", "help": "export files of readings, or folders of them"},
    "labels": {"help": "the comma-separated label file"},
    "results": {"help": "the folder of a training run"},
    "service": {"help": "the folder that records which run is in service"},
    "source": {"help": "the folder in which new files arrive"},
    "store": {"help": "the folder of the stored tables"},
    "data": {"help": "the folder of the input tables"},
    "folder": {"help": "the folder to export to"},
}


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        overwrite_table(df, output_path)
    else:
        df.show(_SHOWN_ROWS, truncate=False)


def _load_completed_run(spark: SparkSession, args: argparse.Namespace) -> Results:
    results = Results(spark, args.results)
    results.require_complete()
    return results


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit all models, and publish them with the result tables and a summary."""
    results = training.train_and_publish(
        spark, args.readings, args.labels, args.results, args.per_class, args.seed
    )
    reports.headline_figures(results).show(vertical=True, truncate=False)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the headline figures of a training run, or a part of its tables."""
    results = _load_completed_run(spark, args)
    tables = results.read_all()
    if args.table:
        report = tables[args.table]
    elif args.meter is not None:
        report = reports.customer_forecast(tables["forecast_backtest"], args.meter)
    elif args.top_features:
        report = top_features(tables["feature_importance"], args.top_features)
    else:
        report = reports.headline_figures(results)
    _write_or_show(report, args.output)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Label meters with the saved segment model and classifier."""
    study = Study(
        localize_readings(read_readings(spark, args.readings)), keep_days=False
    )
    scores = scoring.SavedModels(_load_completed_run(spark, args)).score_meters(
        study.features
    )
    _write_or_show(
        scores.select(
            "id", "n_days", "cluster_label", "model", "probability", "prediction"
        ),
        args.output,
    )


def _forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict each meter's next day with the saved forecaster."""
    study = Study(localize_readings(read_readings(spark, args.readings)))
    models = scoring.SavedModels(_load_completed_run(spark, args))
    _write_or_show(models.forecast_next_day(study.daily, study.features), args.output)


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate synthetic load curves for a table of requests, or for one home."""
    schema = INPUT_SCHEMAS["curve_requests"]
    if args.requests:
        requests = spark.read.schema(schema).parquet(args.requests)
    else:
        label_code = next(
            label_code for label_code, name in LABEL_NAMES.items() if name == args.kind
        )
        requests = create_small_dataframe(
            spark, [(0, label_code, args.start, args.days, args.seed)], schema
        )
    synthetic_curves = scoring.load_generator(_load_completed_run(spark, args)).curves(
        requests
    )
    view = _CURVE_VIEWS[args.view](synthetic_curves)
    _write_or_show(view if args.output else view.orderBy(*view.columns), args.output)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the export files that are new into a readings table, and their bad lines into quarantine."""
    ingestion.ingest_folder(Store(spark, args.store), args.source)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold the export files that are new into stored daily and feature tables."""
    store = Store(spark, args.store)
    maintenance.initialize(
        store,
        create_small_dataframe(spark, [], INPUT_SCHEMAS["meter_readings"]),
        keep_features=True,
    )
    maintenance.apply_folder(store, args.source)


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold the export files that are new into a training run's tables, and label and forecast with its models."""
    refresh.refresh_and_publish(spark, args.source, args.results)
    _write_or_show(
        refresh.build_meter_overview(Results(spark, args.results)), args.output
    )


def _retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train again with the new files added, and put that run in service if it is no worse than the live one."""
    readings = read_readings(spark, args.readings)
    labels = read_labels(spark, args.labels)
    service = promotion.Service(spark, args.service)
    _write_or_show(
        promotion.retrain_and_promote(readings, labels, args.source, service),
        args.output,
    )


def _manage_live_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folder of the run in service, after putting another one there if asked to."""
    service = promotion.Service(spark, args.service)
    if args.appoint:
        service.appoint(Results(spark, args.appoint))
    print(service.live().folder)


def _sweep_cluster_counts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cluster the meters for every k from 2 to 8, and score each result by its silhouette."""
    study = Study(
        localize_readings(read_readings(spark, args.readings)), keep_days=False
    )
    _write_or_show(
        silhouette_sweep(study.scaled, seed=args.seed, exact=args.exact), args.output
    )


def _find_peers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find every meter's most similar meters by behaviour."""
    study = Study(
        localize_readings(read_readings(spark, args.readings)), keep_days=False
    )
    search = NeighbourSearch(args.count, args.recall, seed=args.seed)
    _write_or_show(
        similar_meters(study.features, read_labels(spark, args.labels), search),
        args.output,
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store every meter's features and segment as of each month's end, and show when segments changed."""
    readings = read_input(spark, args.data, "meter_readings")
    model_dir = (
        _load_completed_run(spark, args).segments_folder if args.results else None
    )
    history = backfill.backfill_segment_history(
        readings, Store(spark, args.store), model_dir, args.seed
    )
    _write_or_show(
        history.filter("is_changed").select("month", "id", "cluster_label"), args.output
    )


def _export_cohort(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the raw readings of a balanced cohort in groups of meters, or finish such an export."""
    cohort = balanced_cohort(read_labels(spark, args.labels), args.per_class, args.seed)
    CohortExport(spark, args.folder).write(read_readings(spark, args.readings), cohort)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep stored tables current from a folder of export files, or of Parquet readings or requests."""
    if args.job == "exports":
        stream = exports.watch_exports(spark, args.source)
        update_fn = exports.update_clean_readings
    elif args.job == "curves":
        stream = runner.watch_input(spark, args.source, "curve_requests")
        update_fn = curves.make_curves_update(
            scoring.load_generator(_load_completed_run(spark, args))
        )
    elif args.job in _LABELLED_STREAMS:
        stream = runner.watch_input(spark, args.source, "meter_readings")
        update_fn = _LABELLED_STREAMS[args.job](read_labels(spark, args.labels))
    else:
        stream = runner.watch_input(spark, args.source, "meter_readings")
        update_fn = _READING_STREAMS[args.job]
    runner.start_updates(
        stream, Store(spark, args.store), update_fn, args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    _write_or_show(QUERIES[args.name](spark, args.data), args.output)


def _add_required_options(parser: argparse.ArgumentParser, *options: str) -> None:
    for option in options:
        parser.add_argument(f"--{option}", required=True, **_SHARED_OPTIONS[option])


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hearthwatt", description="Analytics for household electricity readings."
    )
    parser.add_argument(
        "--master",
        help="the Spark master; by default, that of spark-submit or the local machine",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        _add_required_options(subparser, *required_options)
        return subparser

    train = add_command("train", _train, "readings", "labels", "results")
    train.add_argument(
        "--per-class",
        type=int,
        help="train on this many meters of each kind instead of on all",
    )

    report = add_command("report", _report, "results")
    report_group = report.add_mutually_exclusive_group()
    report_group.add_argument("--table", choices=TABLE_SCHEMAS, help="a whole table")
    report_group.add_argument("--meter", type=int, help="one meter's backtest")
    report_group.add_argument(
        "--top-features",
        metavar="MODEL",
        help="the most important features of a classifier",
    )

    score = add_command("score", _score, "results", "readings")
    forecast = add_command("forecast", _forecast, "results", "readings")

    generate = add_command("generate", _generate, "results")
    request_group = generate.add_mutually_exclusive_group(required=True)
    request_group.add_argument("--requests", help="a Parquet table of requests")
    request_group.add_argument(
        "--kind", choices=LABEL_NAMES.values(), help="the kind of a single home"
    )
    generate.add_argument(
        "--start",
        type=dt.date.fromisoformat,
        default=dt.date.today(),
        help="its first day",
    )
    generate.add_argument("--days", type=int, default=14, help="its number of days")
    generate.add_argument("--view", choices=_CURVE_VIEWS, default="curves")

    add_command("ingest", _ingest, "source", "store")
    add_command("refresh", _refresh, "source", "store")
    update = add_command("update", _update, "source", "results")
    retrain = add_command(
        "retrain", _retrain, "readings", "labels", "source", "service"
    )
    live = add_command("live", _manage_live_run, "service")
    live.add_argument(
        "--appoint",
        metavar="RESULTS",
        help="a finished run to put in service without a test",
    )

    sweep = add_command("sweep", _sweep_cluster_counts, "readings")
    sweep.add_argument(
        "--exact",
        action="store_true",
        help="compute every distance instead of estimating within 0.01",
    )
    peers = add_command("peers", _find_peers, "readings", "labels")
    peers.add_argument(
        "--count", type=int, default=N_NEIGHBOURS, help="peers per meter"
    )
    peers.add_argument(
        "--recall",
        type=float,
        default=NeighbourSearch.recall,
        help="share of true peers; 1 is exact",
    )
    backfill_parser = add_command("backfill", _backfill, "data", "store")
    backfill_parser.add_argument(
        "--results", help="label with the segments of this run instead of fitting them"
    )

    export = add_command(
        "export-cohort", _export_cohort, "readings", "labels", "folder"
    )
    export.add_argument(
        "--per-class", type=int, default=COHORT_PER_CLASS, help="meters of each kind"
    )

    job_subparsers = add_command("stream", _stream).add_subparsers(
        dest="job", required=True
    )
    extra_options = {
        "curves": ["results"],
        **{name: ["labels"] for name in _LABELLED_STREAMS},
    }
    for name in ("exports", "curves", *_READING_STREAMS, *_LABELLED_STREAMS):
        job = job_subparsers.add_parser(name)
        _add_required_options(job, "source", "store", *extra_options.get(name, []))
        job.add_argument(
            "--every",
            help="keep running at an interval such as '5 minutes' instead of stopping",
        )

    query = add_command("query", _query, "data")
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )

    for seeded_parser in (train, generate, export, sweep, peers, backfill_parser):
        seeded_parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    for output_parser in (
        report,
        score,
        forecast,
        generate,
        update,
        retrain,
        sweep,
        peers,
        backfill_parser,
        query,
    ):
        output_parser.add_argument(
            "--output",
            help="write the result here as Parquet instead of showing its first rows",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.run(build_session(args.master), args)

"""Run one of the library's jobs. A job that refuses its input says why and ends with status 1."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmesh.models import scoring, training
from tripmesh.models.algorithms import ALGORITHMS, DEFAULT_SEED, BoostedTrees
from tripmesh.models.features import TARGETS
from tripmesh.models.split import MIN_SPLIT_ROWS, Fractions
from tripmesh.operators.dashboard import build_dashboard_feed, compute_kpi_totals
from tripmesh.operators.exploration import SAMPLE_FRACTION, SAMPLE_SEED
from tripmesh.plans import maintenance
from tripmesh.plans.bronze import ingest_to_bronze
from tripmesh.plans.exploration import refresh_sample
from tripmesh.plans.files import Quarantine
from tripmesh.plans.lake import TripLake
from tripmesh.plans.retry import RetriesExhausted, RetryPolicy
from tripmesh.schemas import SAVED_MODELS
from tripmesh.session import build_session
from tripmesh.sources.catalog import TripCatalog
from tripmesh.sources.feed import read_feed, write_feed
from tripmesh.sources.literals import create_local_df
from tripmesh.sources.parquet import read_parquet
from tripmesh.sources.raw import limit_listing_parallelism
from tripmesh.sources.silver import Month
from tripmesh.streaming.intake import Watch
from tripmesh.streaming.jobs import start_load

Job = Callable[[SparkSession, Namespace], DataFrame | None]

# The folders that commands take as options. Each may be any address that Spark can reach.
_FOLDER_HELP = {
    "bronze": "the store of raw rows",
    "silver": "the store of clean trips",
    "gold": "the store of totals per cell and hour",
    "quarantine": "where unreadable files are set aside",
    "checkpoint": "where the stream records its progress",
    "trips": "the wide trip table to replace",
    "hotspots": "the hotspot summary to replace",
    "input": "trips as Parquet, such as Silver",
    "model-root": "the folder under which models are saved, by target and run id",
    "model": "the folder of a saved model",
    "output": "the folder to write",
}

_log = logging.getLogger(__name__)


def run(arguments: Sequence[str]) -> int:
    """Run the command that the arguments name, print what it reports, and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripmesh").setLevel(logging.INFO)
    spark = build_session(f"tripmesh {options.command}", dict(options.conf))
    try:
        report = options.job(spark, options)
    except (ValueError, OSError, AnalysisException, RetriesExhausted) as refusal:
        _log.error("%s", refusal)
        return 1
    if report is not None:
        report.show(truncate=False)
    return 0


def intake(spark: SparkSession, options: Namespace) -> DataFrame:
    """Take new files from an incoming folder into Bronze, setting unreadable ones aside."""
    files = ingest_to_bronze(spark, options.folder, options.bronze, options.quarantine)
    return files.groupBy("outcome").agg(
        F.count("*").alias("files"), F.sum("rows_loaded").alias("rows_loaded")
    )


def load(spark: SparkSession, options: Namespace) -> None:
    """Clean the raw files that are not loaded yet into Silver, and merge them into Gold."""
    quarantine = Quarantine(spark, options.quarantine) if options.quarantine else None
    policy = RetryPolicy(options.attempts)
    policy.run(
        _create_lake(spark, options).load_files,
        options.path,
        options.skip_known_trips,
        quarantine,
    )


def watch(spark: SparkSession, options: Namespace) -> None:
    """Load the raw files that appear in a folder, at most 200 at a time, setting faulty files and rows aside."""
    watched = Watch(
        spark,
        options.folder,
        options.checkpoint,
        interval=options.interval,
        quarantine_path=options.quarantine,
    )
    with limit_listing_parallelism(spark):
        start_load(
            watched,
            _create_lake(spark, options),
            RetryPolicy(options.attempts),
            options.bronze,
        ).awaitTermination()


def retract(spark: SparkSession, options: Namespace) -> None:
    """Take faulty batches out of Silver and Gold again. They must have been loaded with --keep-batch."""
    _create_lake(spark, options).retract_batches(
        create_local_df(spark, {"batch_id": "bigint"}, zip(options.batches))
    )


def rebuild_gold(spark: SparkSession, options: Namespace) -> None:
    """Replace Gold by the summary of all Silver."""
    _create_lake(spark, options).rebuild_gold()


def repair_month(spark: SparkSession, options: Namespace) -> None:
    """Drop the replayed rows of one month from Silver and Gold."""
    _create_lake(spark, options).drop_replayed_rows(options.month)


def compact(spark: SparkSession, options: Namespace) -> None:
    """Merge the small files that loads leave in Silver."""
    lake = _create_lake(spark, options)
    maintenance.compact(lake.silver, options.months or None)
    lake.update_catalog()


def publish(spark: SparkSession, options: Namespace) -> None:
    """Declare Silver and Gold as external tables of a database, with all their months."""
    _create_lake(spark, options).update_catalog()


def export_feed(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write Gold with its cell centres as the dashboard's CSV feed."""
    write_feed(
        build_dashboard_feed(_create_lake(spark, options).gold.read()), options.output
    )
    return compute_kpi_totals(read_feed(spark, options.output))


def explore(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild a wide trip table and a hotspot summary from a stable sample of all raw files."""
    report = refresh_sample(
        spark,
        options.folder,
        options.trips,
        options.hotspots,
        options.fraction,
        options.seed,
    )
    return spark.createDataFrame(report.preview, report.hotspots.schema)


def train(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fit a model on the earliest trips, measure it on later ones, and save it with its run record."""
    kind = ALGORITHMS[options.algorithm]
    algorithm = kind(
        **{
            setting.name: getattr(options, f"{kind.name}_{setting.name}")
            for setting in fields(kind)
        }
    )
    planned = training.TrainingRun(
        TARGETS[options.target],
        options.input,
        options.model_root,
        run_id=options.run_id,
        fractions=Fractions(options.train_fraction, options.validation_fraction),
        seed=options.seed,
        min_rows=options.min_rows,
        overwrite=options.overwrite,
    )
    return training.train(spark, planned, algorithm).metrics_table()


def evaluate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Measure a saved model on labelled trips."""
    target = TARGETS[options.target]
    registry = _read_registry(spark, options)
    return scoring.evaluate(
        spark, target, options.model, options.input, registry, options.min_rows
    )


def predict(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write a saved model's predictions for any trips as Parquet."""
    paths = (options.model, options.input, options.output)
    target = TARGETS[options.target]
    registry = _read_registry(spark, options)
    written = scoring.predict(
        spark,
        target,
        *paths,
        registry,
        by_month=options.by_month,
        overwrite=options.overwrite,
    )
    return written.agg(F.count("*").alias("scored_trips"))


def _create_lake(spark: SparkSession, options: Namespace) -> TripLake:
    catalog = TripCatalog(spark, options.database) if options.database else None
    return TripLake(spark, options.silver, options.gold, options.keep_batch, catalog)


def _read_registry(spark: SparkSession, options: Namespace) -> DataFrame | None:
    return (
        read_parquet(spark, SAVED_MODELS, options.registry)
        if options.registry
        else None
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tripmesh", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(job: Job, *folders: str) -> ArgumentParser:
        added = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        added.set_defaults(job=job)
        for folder in folders:
            added.add_argument(
                f"--{folder}", required=True, metavar="PATH", help=_FOLDER_HELP[folder]
            )
        added.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            help="a Spark setting, as KEY=VALUE",
        )
        return added

    _add_store_commands(command)
    _add_model_commands(command)
    return parser


def _add_store_commands(command: Callable[..., ArgumentParser]) -> None:
    def on_lake(job: Job, *folders: str) -> ArgumentParser:
        added = command(job, "silver", "gold", *folders)
        added.add_argument(
            "--database",
            required=job is publish,
            help="keep this database's tables up to date",
        )
        added.add_argument(
            "--keep-batch",
            action="store_true",
            default=job is retract,
            help="Silver has batch ids",
        )
        return added

    command(intake, "bronze", "quarantine").add_argument(
        "folder", help="the incoming folder"
    )

    loading = on_lake(load)
    watching = on_lake(watch, "checkpoint")
    loading.add_argument("path", help="a raw file, or a folder or pattern of them")
    loading.add_argument(
        "--quarantine",
        metavar="PATH",
        help="set faulty files aside here instead of refusing them",
    )
    loading.add_argument(
        "--skip-known-trips", action="store_true", help="store each trip only once"
    )
    watching.add_argument("folder", help="the incoming folder")
    watching.add_argument(
        "--interval",
        help="keep looking this often, like '1 minute'; by default stop when done",
    )
    watching.add_argument(
        "--quarantine",
        metavar="PATH",
        help="for what is faulty; default CHECKPOINT-quarantine",
    )
    watching.add_argument(
        "--bronze", metavar="PATH", help="also keep all readable rows here"
    )
    for added in (loading, watching):
        added.add_argument(
            "--attempts",
            type=int,
            default=RetryPolicy.attempts,
            help="tries on passing faults",
        )

    on_lake(retract).add_argument("batches", type=int, nargs="+", help="batch ids")
    on_lake(rebuild_gold)
    on_lake(repair_month).add_argument("month", type=_month, help="as YYYY-MM")
    on_lake(compact).add_argument(
        "months", type=_month, nargs="*", help="as YYYY-MM; by default all"
    )
    on_lake(publish)
    on_lake(export_feed, "output")

    exploring = command(explore, "trips", "hotspots")
    exploring.add_argument("folder", help="the raw files")
    exploring.add_argument(
        "--fraction", type=float, default=SAMPLE_FRACTION, help="default %(default)s"
    )
    exploring.add_argument(
        "--seed", type=int, default=SAMPLE_SEED, help="default %(default)s"
    )


def _add_model_commands(command: Callable[..., ArgumentParser]) -> None:
    fitting = command(train, "input", "model-root")
    measuring = command(evaluate, "input", "model")
    predicting = command(predict, "input", "model", "output")
    for added in (fitting, measuring, predicting):
        added.add_argument("target", choices=TARGETS, help="what the model predicts")
    for added in (fitting, predicting):
        added.add_argument(
            "--overwrite", action="store_true", help="replace what an earlier run wrote"
        )
    for added in (measuring, predicting):
        added.add_argument(
            "--registry",
            metavar="PATH",
            help="a table of linear models in which to look first",
        )
    predicting.add_argument(
        "--by-month",
        action="store_true",
        help="write one folder per pickup year and month",
    )
    measuring.add_argument(
        "--min-rows",
        type=int,
        default=scoring.MIN_EVALUATION_ROWS,
        help="default %(default)s",
    )

    fitting.add_argument(
        "--algorithm",
        choices=ALGORITHMS,
        default=BoostedTrees.name,
        help="default %(default)s",
    )
    fitting.add_argument(
        "--run-id",
        default=training.new_run_id(),
        help="by default the current UTC time",
    )
    numbers = {
        "train_fraction": Fractions.train,
        "validation_fraction": Fractions.validation,
        "min_rows": MIN_SPLIT_ROWS,
        "seed": DEFAULT_SEED,
        **{
            f"{name}_{setting.name}": setting.default
            for name, kind in ALGORITHMS.items()
            for setting in fields(kind)
        },
    }
    for name, usual in numbers.items():
        fitting.add_argument(
            f"--{name.replace('_', '-')}",
            type=type(usual),
            default=usual,
            help="default %(default)s",
        )


def _month(text: str) -> Month:
    first_day = datetime.strptime(text, "%Y-%m")
    return Month(first_day.year, first_day.month)


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value

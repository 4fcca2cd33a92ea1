"""The command line: every job as ``holdfast COMMAND --input PATH --output FOLDER``."""

import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from holdfast.config import DEFAULT_SETTINGS, Settings
from holdfast.jobs.extract import (
    run_change_feed_extract,
    run_csv_extract,
    run_folder_extract,
)
from holdfast.jobs.landing import land_exports
from holdfast.jobs.refresh import BatchRefresh
from holdfast.jobs.reports import RunLog
from holdfast.jobs.restartable import RestartableExtract
from holdfast.operators.cleaning import UnreadableValueError
from holdfast.operators.statistics import Statistics
from holdfast.plans import catalog
from holdfast.schema import MissingColumnsError
from holdfast.sinks.formats import FILE_FORMATS, write_files
from holdfast.sources.csv_file import BrokenCsvError
from holdfast.sources.tables import ACCOUNT_CHANGES_SCHEMA, SUBSCRIBER_RECORDS_SCHEMA
from holdfast.sources.text_folder import watch_folder_text
from holdfast.streaming.alerts import RiskAlerts
from holdfast.streaming.base import watch_table
from holdfast.streaming.customers import LatestCustomers, LiveExtracts
from holdfast.streaming.ingest import CsvIngest
from holdfast.streaming.scores import ScoredChanges
from holdfast.streaming.totals import ChurnWindows, ContractTotals

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], None]

STREAM_JOBS = {
    "csv-ingest": CsvIngest,
    "latest-customers": LatestCustomers,
    "extracts": LiveExtracts,
    "scores": ScoredChanges,
    "alerts": RiskAlerts,
    "contract-totals": ContractTotals,
    "churn-windows": ChurnWindows,
}


def extract(spark: SparkSession, options: Namespace) -> None:
    """Publish the extracts of a headed customer CSV."""
    run_csv_extract(
        spark,
        options.input,
        options.output,
        _settings(options),
        strict=not options.quarantine,
        multiline=options.multiline,
        log=_get_run_log(spark, options),
    )


def extract_folder(spark: SparkSession, options: Namespace) -> None:
    """Publish the extracts of a folder of delivered CSV files, setting bad input aside."""
    log = _get_run_log(spark, options)
    run_folder_extract(spark, options.input, options.output, _settings(options), log)


def extract_changes(spark: SparkSession, options: Namespace) -> None:
    """Publish the extracts of the accounts in a Parquet table of database changes."""
    changes = spark.read.parquet(options.input)
    log = _get_run_log(spark, options)
    run_change_feed_extract(changes, options.output, _settings(options), log)


def extract_restartable(spark: SparkSession, options: Namespace) -> None:
    """Publish the extracts of a Parquet table of exports in saved stages, or resume doing so."""
    job = RestartableExtract(spark, options.output, options.run_id, _settings(options))
    stages = job.run(spark.read.parquet(options.input))
    logger.info(
        "Ran the stages %s; the release is in %s",
        stages,
        job.releases.current().location,
    )


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Load the new exports of a Parquet table into the kept customers, republishing after each."""
    job = BatchRefresh(
        spark, options.output, _settings(options), _get_run_log(spark, options)
    )
    logger.info("Loaded the exports %s", job.run(spark.read.parquet(options.input)))


def land(spark: SparkSession, options: Namespace) -> None:
    """Land a folder of CSV exports as Parquet, refusing whole files that are cut off or broken."""
    landed, refused = land_exports(spark, options.input, options.output, options.keep)
    logger.info(
        "Landed %s records and refused %s files", landed.count(), refused.count()
    )


def stream(spark: SparkSession, options: Namespace) -> None:
    """Watch a folder and keep one job's tables current, resuming from its saved progress."""
    kind = STREAM_JOBS[options.job]
    limit = options.files_per_trigger
    if kind is CsvIngest:
        arrivals = watch_folder_text(spark, options.input, limit)
    else:
        schema = (
            SUBSCRIBER_RECORDS_SCHEMA
            if kind is LatestCustomers
            else ACCOUNT_CHANGES_SCHEMA
        )
        arrivals = watch_table(spark, options.input, schema, limit)
    if kind is ScoredChanges:
        job = ScoredChanges(
            spark, options.output, Statistics.load(spark, options.statistics)
        )
    else:
        job = kind(spark, options.output)
    job.start(arrivals, options.interval).awaitTermination()


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query on a folder of landed tables and write its result."""
    plan = catalog.QUERIES[options.name]
    keywords = {"output_dir": options.output} if catalog.writes_output(plan) else {}
    path = f"{options.output}/{options.name}.{options.format}"
    write_files(plan(spark, options.input, **keywords), path, options.format)
    logger.info("Wrote %s", path)


def build_parser() -> ArgumentParser:
    """The parser of all commands. Each command's docstring is its help."""
    parser = ArgumentParser(
        prog="holdfast", description="Subscriber retention analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )

    def add(command: Command, publishes: bool = True) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        text = command.__doc__
        sub = commands.add_parser(name, help=text, description=text)
        sub.set_defaults(command=command)
        sub.add_argument(
            "--input", required=True, help="a path on storage that Spark can read"
        )
        sub.add_argument("--output", default="output", help="the folder to write to")
        sub.add_argument(
            "--spark-ui", action="store_true", help="serve Spark's web page"
        )
        if publishes:
            sub.add_argument(
                "--top-n",
                type=int,
                default=DEFAULT_SETTINGS.detail_rows,
                help="length of the detail list",
            )
        return sub

    from_csv = add(extract)
    from_csv.add_argument(
        "--quarantine",
        action="store_true",
        help="set unreadable customers aside, rather than fail",
    )
    from_csv.add_argument(
        "--multiline",
        action=BooleanOptionalAction,
        help="whether quoted fields hold line breaks; found out by an extra scan if not given",
    )
    for logged in (from_csv, add(extract_folder), add(extract_changes), add(refresh)):
        logged.add_argument(
            "--run-log", help="a folder that keeps the report of every run"
        )
    add(extract_restartable).add_argument(
        "--run-id", required=True, help="repeat it to resume"
    )
    add(land, publishes=False).add_argument(
        "--keep", nargs="*", default=(), metavar="COLUMN", help="extra columns to land"
    )

    watching = add(stream, publishes=False)
    watching.add_argument("job", choices=STREAM_JOBS)
    watching.add_argument(
        "--interval", help='such as "1 minute"; without it, stop once caught up'
    )
    watching.add_argument(
        "--files-per-trigger", type=int, help="the most files in a micro-batch"
    )
    watching.add_argument(
        "--statistics", help="the saved statistics that the scores job uses"
    )

    querying = add(query, publishes=False)
    querying.add_argument(
        "name", choices=catalog.QUERIES, metavar="NAME", help="see the list"
    )
    querying.add_argument("--format", choices=FILE_FORMATS, default="parquet")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status: 1 if the input is absent or refused."""
    parser = build_parser()
    options = parser.parse_args(arguments)
    if options.command is None:
        for name, plan in catalog.QUERIES.items():
            print(f"{name}: {catalog.get_query_description(plan)}")
        return 0
    if options.command is stream and options.job == "scores" and not options.statistics:
        parser.error("the scores job needs --statistics")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    builder = SparkSession.builder.appName("holdfast").config(
        "spark.ui.enabled", options.spark_ui
    )
    try:
        options.command(builder.getOrCreate(), options)
    except (BrokenCsvError, MissingColumnsError, UnreadableValueError) as refusal:
        logger.error("Nothing was published. %s", refusal)
        return 1
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        logger.error("%s", error)
        return 1
    return 0


def _settings(options: Namespace) -> Settings:
    return replace(DEFAULT_SETTINGS, detail_rows=options.top_n)


def _get_run_log(spark: SparkSession, options: Namespace) -> RunLog | None:
    return RunLog(spark, options.run_log) if options.run_log else None

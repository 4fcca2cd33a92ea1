"""Extract jobs that clean each supported input type and publish the results to an output folder."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.actions import run_concurrently
from holdfast.config import DEFAULT_SETTINGS, Settings
from holdfast.jobs.reports import RunLog, RunReport, store_report
from holdfast.operators.cleaning import Cleaning, clean_current_records, clean_records
from holdfast.quality.audit import AUDIT_INPUTS
from holdfast.quality.deliveries import validate_files
from holdfast.schema import DELIVERY_ORDER, DETAIL_COLUMNS, FIELDS, require_fields
from holdfast.sinks.extracts import ExtractFolder
from holdfast.sources.changes import select_change_columns, last_changes, drop_deletes
from holdfast.sources.csv_file import CSV_ORDER, read_customer_csv
from holdfast.sources.deliveries import Delivery
from holdfast.sources.text_folder import read_folder
from holdfast.storage.scratch import scratch_scope

logger = logging.getLogger(__name__)

# Columns required to build the extracts and the run report.
EXTRACT_INPUT_COLUMNS = (*DETAIL_COLUMNS, *AUDIT_INPUTS)


def publish(
    cleaning: Cleaning,
    folder: ExtractFolder,
    raw_columns: int = len(FIELDS),
    attachments: Mapping[str, DataFrame] | None = None,
) -> RunReport:
    """Write both extracts, the data dictionary, run report, quarantined customers and attachments."""
    tables = {"quarantine/customers": cleaning.set_aside, **(attachments or {})}
    report, *_ = run_concurrently(
        folder.spark,
        partial(store_report, cleaning, folder, raw_columns),
        partial(folder.write, cleaning.features, cleaning.settings),
        *(partial(folder.attach, name, df) for name, df in tables.items()),
    )
    for step, field, metric, value in report.audit:
        logger.info("%s %s: %s = %s", step, field, metric, value)
    logger.info("Wrote %s: %s", folder.location, report.summary.asDict())
    return report


def run_csv_extract(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    strict: bool = True,
    multiline: bool | None = None,
    log: RunLog | None = None,
) -> RunReport:
    """Publish the extracts for a customer CSV with a header row, and return the run report.

    Missing columns, an over-long record or an unclosed quote fail the run before anything is
    published. So does a customer whose latest record has an unparseable ``senior_citizen``, unless
    ``strict`` is false, in which case those customers are written to ``quarantine/``.
    """
    with scratch_scope(spark):
        source = read_customer_csv(spark, input_path, multiline)
        cleaning = clean_records(
            source.records,
            CSV_ORDER,
            columns=EXTRACT_INPUT_COLUMNS,
            strict=strict,
            settings=settings,
        )
        report = publish(cleaning, ExtractFolder(spark, output_dir), len(source.header))
    return _log_report(report, log, "csv")


def run_folder_extract(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    log: RunLog | None = None,
) -> ExtractFolder:
    """Publish the extracts for a folder of delivered files, parsing each with its own header.

    A file with a higher id is treated as newer. Invalid files, lines and customers, and files
    without a unique id, go to ``quarantine/`` with a rejection reason instead of failing the run.
    """
    with scratch_scope(spark):
        source = read_folder(spark, input_dir)
        delivery = Delivery.of(source.lines)
        quarantine_tables = {
            "quarantine/files": validate_files(source).filter("reason IS NOT NULL"),
            "quarantine/lines": delivery.rejected_lines,
        }
        cleaning = clean_records(delivery.records, DELIVERY_ORDER, settings=settings)
        report = publish(
            cleaning, ExtractFolder(spark, output_dir), attachments=quarantine_tables
        )
    return _log_report(report, log, "folder").published


def run_accounts_extract(
    accounts_df: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    log: RunLog | None = None,
) -> ExtractFolder:
    """Publish the extracts for a database table with one typed row per account.

    Accepts any DataFrame, such as one from ``spark.read.jdbc``. The id is the table's primary key,
    so it is used as is. Unparseable accounts are written to ``quarantine/``.
    """
    require_fields(accounts_df.columns)
    folder = ExtractFolder(accounts_df.sparkSession, output_dir)
    with scratch_scope(folder.spark):
        cleaning = clean_current_records(accounts_df.select(*FIELDS), settings)
        report = publish(cleaning, folder, len(accounts_df.columns))
    return _log_report(report, log, "database").published


def run_change_feed_extract(
    changes_df: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    log: RunLog | None = None,
) -> ExtractFolder:
    """Publish the extracts for the accounts that remain after applying a change feed."""
    accounts_df = drop_deletes(last_changes(select_change_columns(changes_df)))
    return run_accounts_extract(accounts_df, output_dir, settings, log)


def _log_report(report: RunReport, log: RunLog | None, job_name: str) -> RunReport:
    if log:
        log.add(job_name, report.metrics())
    return report

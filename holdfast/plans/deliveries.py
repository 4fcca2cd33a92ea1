"""Queries that read, validate and merge files that are delivered but not yet landed."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs.upserts import CustomerTable
from holdfast.operators.union import append_deliveries
from holdfast.plans.inputs import load_delivery, resolve_output_path
from holdfast.quality import deliveries
from holdfast.sinks.formats import replace_table
from holdfast.sources.tables import csv_lines, read_table, subscriber_records


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of all files into raw customer records with source file and line."""
    return load_delivery(spark, data_dir).records


def validate_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and duplicate columns in each file's header."""
    files_df = read_table(spark, data_dir, "csv_files")
    return deliveries.build_header_report(csv_lines(spark, data_dir), files_df)


def csv_quarantine(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the lines that cannot be loaded to a quarantine table, and return it."""
    rejected_df = load_delivery(spark, data_dir).rejected_lines
    return replace_table(
        rejected_df, resolve_output_path(spark, output_dir, "rejected-lines")
    )


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's actual and declared row counts, and flag duplicate files."""
    files_df = read_table(spark, data_dir, "csv_files")
    return deliveries.reconcile_deliveries(files_df, csv_lines(spark, data_dir))


def cast_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with an invalid ``senior_citizen``, flagging those that fail a strict run."""
    return deliveries.find_invalid_senior_citizen_records(
        load_delivery(spark, data_dir).records
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed exports followed by the delivered records, numbered sequentially."""
    exported_df = subscriber_records(spark, data_dir)
    return append_deliveries(exported_df, load_delivery(spark, data_dir).records)


def merge_delivered_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the exports into a customer table, upsert the delivery, and return the table."""
    table = CustomerTable(spark, resolve_output_path(spark, output_dir, "customers"))
    table.merge_exports(subscriber_records(spark, data_dir))
    table.merge_delivery(load_delivery(spark, data_dir))
    return table.read()

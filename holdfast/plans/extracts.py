"""Queries for the segment and high-risk detail extracts, and the jobs that publish them."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs.extract import run_change_feed_extract
from holdfast.jobs.purge import RetainedExportStore, get_deleted_account_ids
from holdfast.jobs.refresh import BatchRefresh
from holdfast.operators import extracts
from holdfast.plans.inputs import resolve_output_path, load_scored_customers
from holdfast.schema import DETAIL_COLUMNS, SEGMENT_KEYS
from holdfast.sinks import dictionary
from holdfast.sinks.extracts import ExtractFolder
from holdfast.sinks.formats import write_files
from holdfast.sources.tables import account_changes, subscriber_records
from holdfast.storage.scratch import materialize


def _get_extract_folder(spark: SparkSession, output_dir: str | None) -> ExtractFolder:
    return ExtractFolder(spark, resolve_output_path(spark, output_dir, "extracts"))


def segment_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate churn, revenue and risk measures by customer segment."""
    return extracts.segment_extract(
        load_scored_customers(spark, data_dir, DETAIL_COLUMNS)
    )


def high_risk_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10,000 customers by risk score, among those scoring at least 50."""
    return extracts.high_risk_detail(
        load_scored_customers(spark, data_dir, DETAIL_COLUMNS)
    )


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column descriptions and row counts of both extracts."""
    return dictionary.build_data_dictionary(
        load_scored_customers(spark, data_dir, (*SEGMENT_KEYS, "churn_risk_score"))
    )


def export_extracts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish both extracts as CSV and Parquet with a data dictionary, and return the manifest."""
    folder = _get_extract_folder(spark, output_dir)
    folder.write(load_scored_customers(spark, data_dir, DETAIL_COLUMNS))
    return folder.manifest().drop("churned_customers")


def segments_csv_sink(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write only the segment extract as CSV and read it back."""
    folder = _get_extract_folder(spark, output_dir)
    write_files(segment_extract(spark, data_dir), folder.path("segments", "csv"), "csv")
    return folder.read("segments", "csv")


def detail_csv_sink(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write only the detail extract as CSV and read it back."""
    folder = _get_extract_folder(spark, output_dir)
    write_files(high_risk_detail(spark, data_dir), folder.path("detail", "csv"), "csv")
    return folder.read("detail", "csv")


def parquet_sink(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write both extracts as Parquet only, and return the manifest."""
    folder = _get_extract_folder(spark, output_dir)
    customers = load_scored_customers(spark, data_dir, DETAIL_COLUMNS)
    write_files(
        extracts.segment_extract(customers),
        folder.path("segments", "parquet"),
        "parquet",
    )
    write_files(
        extracts.high_risk_detail(customers),
        folder.path("detail", "parquet"),
        "parquet",
    )
    return folder.manifest(["parquet"]).drop("churned_customers")


def database_extract_job(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish the extracts from the billing change feed, and return the detail extract."""
    changes = account_changes(spark, data_dir)
    path = resolve_output_path(spark, output_dir, "extracts")
    return run_change_feed_extract(changes, path).read("detail")


def batch_refresh_job(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the exports incrementally, republishing after each batch, and return the load log."""
    refresh = BatchRefresh(spark, resolve_output_path(spark, output_dir, "refresh"))
    refresh.run(subscriber_records(spark, data_dir))
    return refresh.load_log()


def purge_deleted_accounts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Purge deleted accounts from a retained copy of the exports and return before/after counts."""
    export_store = RetainedExportStore(
        spark, resolve_output_path(spark, output_dir, "exports")
    )
    export_store.replace(subscriber_records(spark, data_dir))
    deleted_ids = materialize(
        get_deleted_account_ids(account_changes(spark, data_dir)), "deleted"
    )
    counts_before = materialize(
        export_store.census(deleted_ids).selectExpr("'before' AS moment", "*"), "census"
    )
    export_store.purge(deleted_ids)
    return counts_before.union(
        export_store.census(deleted_ids).selectExpr("'after' AS moment", "*")
    )

"""Readers for the landed tables, stored as ``<name>.parquet`` under one folder."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.actions import collect_bounded
from holdfast.schema import FIELDS
from holdfast.session import set_default_conf

MAX_EXPORTS = 10_000

# Records made of short strings are about ten times larger in a task's sort buffer than in Parquet.
SPLIT_BYTES = 24 * 2**20
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"

# Column types in the billing database. All other fields are strings.
_DATABASE_TYPES = {
    "churn_flag": "INT",
    "tenure_months": "INT",
    "monthly_charges": "DOUBLE",
    "total_charges": "DOUBLE",
    "senior_citizen": "INT",
    "num_products": "INT",
    "last_activity_days": "INT",
}

SUBSCRIBER_RECORDS_SCHEMA = (
    "record_id BIGINT, batch_id BIGINT, updated_at TIMESTAMP_NTZ, "
    + ", ".join(f"{field} STRING" for field in (*FIELDS, "agent_note"))
)
ACCOUNT_CHANGES_SCHEMA = (
    "change_id BIGINT, change_type STRING, changed_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, "
    + ", ".join(f"{field} {_DATABASE_TYPES.get(field, 'STRING')}" for field in FIELDS)
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table with its stored schema, so that missing columns can be detected."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def subscriber_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the monthly customer exports, with customer fields as strings.

    If the session has no input split size configured, set one that a task can sort in memory.
    """
    set_default_conf(spark, SPLIT_SETTING, SPLIT_BYTES)
    return read_table(spark, data_dir, "subscriber_records")


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the numbered lines of files that have been delivered but not yet ingested."""
    return read_table(spark, data_dir, "csv_lines")


def account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the billing database's CDC feed."""
    return read_table(spark, data_dir, "account_changes")


def get_batch_sizes(records: DataFrame) -> dict[int, int]:
    """Return the row count of each export batch, oldest first.

    Collecting is safe because the number of batches grows with time, not with customer count.
    """
    return dict(
        sorted(
            collect_bounded(records.groupBy("batch_id").count(), MAX_EXPORTS, "exports")
        )
    )


def list_batch_ids(records: DataFrame) -> list[int]:
    """Return the export batch IDs, oldest first."""
    return list(get_batch_sizes(records))

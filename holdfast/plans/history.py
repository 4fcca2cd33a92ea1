"""Queries for customer and account history."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.history import lifetimes, trends
from holdfast.history.spells import SNAPSHOT_COLUMNS, History, write_snapshots
from holdfast.history.versions import build_account_versions
from holdfast.jobs.upserts import AccountTable
from holdfast.plans.inputs import resolve_output_path
from holdfast.sinks.formats import replace_table
from holdfast.sources.tables import account_changes, subscriber_records


def _load_history(spark: SparkSession, data_dir: str, *columns: str) -> History:
    return History.of(subscriber_records(spark, data_dir), columns or SNAPSHOT_COLUMNS)


def customer_snapshots(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write and return a scored snapshot of every customer as of each export."""
    snapshots = _load_history(spark, data_dir).snapshots()
    return write_snapshots(
        snapshots, resolve_output_path(spark, output_dir, "snapshots")
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the month-over-month change in recurring revenue by cause."""
    return trends.revenue_bridge(
        _load_history(spark, data_dir, "churn_flag", "monthly_charges")
    )


def contract_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between contract types, including churn and win-backs."""
    return trends.contract_migration(
        _load_history(spark, data_dir, "churn_flag", "contract_type")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention per export, with cohorts defined by each customer's first export."""
    return trends.cohort_retention(
        _load_history(spark, data_dir, "churn_flag", "monthly_charges")
    )


def risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the risk tiers against observed churn over the next three exports."""
    return trends.risk_backtest(_load_history(spark, data_dir))


def expected_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime values from observed month-to-month movement instead of fixed lifetimes."""
    return lifetimes.expected_lifetime_value(_load_history(spark, data_dir))


def apply_account_changes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Backfill and return a replica of the billing database from its change feed in three loads."""
    accounts = AccountTable(spark, resolve_output_path(spark, output_dir, "accounts"))
    accounts.backfill(account_changes(spark, data_dir), loads=3)
    return accounts.read()


def account_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of every account."""
    versions = build_account_versions(account_changes(spark, data_dir))
    return replace_table(
        versions, resolve_output_path(spark, output_dir, "account-history")
    )

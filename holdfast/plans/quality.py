"""Data quality checks on the landed exports, and audit reports for a cleaning run."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.cleaning import clean_records
from holdfast.plans.inputs import build_cleaning
from holdfast.quality import audit, identities, profiles, sketches
from holdfast.schema import SEGMENT_KEYS
from holdfast.sources.tables import account_changes, read_table, subscriber_records


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, rejected, imputed and clamped counts, with the medians and bounds used."""
    return audit.cleaning_audit(build_cleaning(spark, data_dir, audit.AUDIT_INPUTS))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the input size, cleaned customer count and extract row counts."""
    records = subscriber_records(spark, data_dir)
    cleaning = clean_records(records, columns=(*SEGMENT_KEYS, "churn_risk_score"))
    return audit.run_summary(cleaning, len(records.columns))


def repair_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value imputed or modified during cleaning, per customer."""
    return audit.build_repair_log(subscriber_records(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, padded, distinct and unparseable values per field and export."""
    return profiles.profile_columns(subscriber_records(spark, data_dir))


def label_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contract, payment and internet labels outside their declared domains."""
    return profiles.find_undeclared_labels(subscriber_records(spark, data_dir))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in all five numeric fields using the interquartile range (IQR) rule."""
    return profiles.find_iqr_outliers(subscriber_records(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of six fields between consecutive exports."""
    return profiles.compute_feature_drift(subscriber_records(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers duplicated within an export and list their conflicting fields."""
    return identities.find_duplicate_conflicts(subscriber_records(spark, data_dir))


def customer_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer IDs that differ only in case, padding or leading zeros."""
    return identities.find_id_variants(subscriber_records(spark, data_dir))


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late records, and stale records that keep-last deduplication retains, per export."""
    periods = read_table(spark, data_dir, "load_batches")
    return identities.count_late_records(subscriber_records(spark, data_dir), periods)


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each billing database account with its latest exported record."""
    changes = account_changes(spark, data_dir)
    return identities.reconcile_sources(subscriber_records(spark, data_dir), changes)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer counts, per export and cumulatively."""
    return sketches.estimate_distinct_customers(subscriber_records(spark, data_dir))


def approx_frequent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shared and placeholder IDs that cause deduplication to drop many records."""
    return sketches.find_frequent_ids(subscriber_records(spark, data_dir))

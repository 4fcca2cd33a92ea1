"""Queries that transform raw records into cleaned, scored customers."""

import logging

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import coercion
from holdfast.operators.cleaning import (
    clean_current_records,
    clean_records,
    get_latest_records_with_count,
    score,
)
from holdfast.operators.extracts import select_detail_columns
from holdfast.operators.grouped_cleaning import clean_within_groups
from holdfast.operators.statistics import Statistics, fit_approximate_statistics
from holdfast.plans.inputs import (
    build_cleaning,
    load_delivery,
    resolve_output_path,
    load_scored_customers,
)
from holdfast.schema import FIELDS, MEDIAN_IMPUTED_FIELDS, MODE_IMPUTED_FIELDS
from holdfast.sinks.formats import replace_table
from holdfast.sources.tables import subscriber_records

logger = logging.getLogger(__name__)


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest record, including extra columns, with their record count."""
    return get_latest_records_with_count(subscriber_records(spark, data_dir))


def typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every raw record to typed values, without deduplication or imputation."""
    records_df = subscriber_records(spark, data_dir).select(
        "record_id", "batch_id", *FIELDS
    )
    return coercion.to_typed_records(records_df)


def clean_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False
) -> DataFrame:
    """Return one typed, imputed and winsorized row per customer.

    Customers with an invalid ``senior_citizen`` are quarantined, or fail the run in strict mode.
    """
    cleaning = clean_records(subscriber_records(spark, data_dir), strict=strict)
    replace_table(
        cleaning.set_aside,
        resolve_output_path(spark, output_dir, "set-aside-customers"),
    )
    return cleaning.customers


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned customers with buckets, risk and engagement scores, lost revenue and CLV."""
    return load_scored_customers(spark, data_dir)


def approx_customer_features(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Score customers cleaned with approximate medians and bounds, which are logged and saved."""
    cleaning = clean_records(
        subscriber_records(spark, data_dir), fit=fit_approximate_statistics
    )
    path = resolve_output_path(spark, output_dir, "statistics.json")
    cleaning.statistics.save(spark, path)
    logger.info("Cleaning with %s, saved in %s", cleaning.statistics, path)
    return cleaning.features


def clean_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and winsorize numeric customer fields within each internet service group."""
    numeric_fields = (
        "tenure_months",
        "monthly_charges",
        "total_charges",
        "last_activity_days",
    )
    cleaning = build_cleaning(spark, data_dir, ("internet_service", *numeric_fields))
    customers_df = clean_within_groups(cleaning, "internet_service")
    return customers_df.select("customer_id", "internet_service", *numeric_fields)


def score_with_saved_statistics(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Score the delivered customers using saved statistics fitted on the landed exports."""
    path = resolve_output_path(spark, output_dir, "statistics.json")
    build_cleaning(
        spark, data_dir, (*MEDIAN_IMPUTED_FIELDS, *MODE_IMPUTED_FIELDS)
    ).statistics.save(spark, path)
    delivery_cleaning = clean_current_records(
        load_delivery(spark, data_dir).last_records
    )
    return select_detail_columns(
        score(delivery_cleaning.unfilled, Statistics.load(spark, path))
    )

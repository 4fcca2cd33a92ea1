"""Individual cleaning, scoring and extract steps, each exposed as a query for inspection."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.config import DEFAULT_SETTINGS
from holdfast.functions.sql import aliased_columns
from holdfast.operators import coercion, extracts, measures, repairs
from holdfast.plans.inputs import build_cleaning, load_scored_customers
from holdfast.schema import (
    WINSORIZED_FIELDS,
    DETAIL_COLUMNS,
    MEDIAN_IMPUTED_FIELDS,
    MODE_IMPUTED_FIELDS,
    NUMERIC_FIELDS,
    SEGMENT_KEYS,
    UNKNOWN_IMPUTED_FIELDS,
)
from holdfast.sources.tables import subscriber_records


def _select_customer_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return load_scored_customers(spark, data_dir, columns).select(
        "customer_id", *columns
    )


def normalize_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each record's ``churn_flag`` to 0 or 1."""
    records = subscriber_records(spark, data_dir)
    return coercion.normalize_flag(records.select("record_id", "churn_flag"))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's five numeric fields, returning null for missing or invalid values."""
    records = subscriber_records(spark, data_dir)
    return coercion.coerce_numerics(records.select("record_id", *NUMERIC_FIELDS))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing tenure, monthly charges and inactivity with medians, before winsorizing."""
    cleaning = build_cleaning(spark, data_dir, MEDIAN_IMPUTED_FIELDS)
    imputed = repairs.impute_medians(cleaning.unfilled, cleaning.statistics)
    return imputed.select("customer_id", *MEDIAN_IMPUTED_FIELDS)


def derive_total_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive missing total charges from the imputed tenure and monthly charges."""
    cleaning = build_cleaning(spark, data_dir, ["total_charges"])
    imputed = repairs.impute_medians(cleaning.unfilled, cleaning.statistics)
    return repairs.derive_total_charges(imputed).select("customer_id", "total_charges")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing contract, payment and internet labels with modes and strip whitespace."""
    cleaning = build_cleaning(spark, data_dir, MODE_IMPUTED_FIELDS)
    imputed = repairs.impute_modes(cleaning.unfilled, cleaning.statistics)
    return imputed.select("customer_id", *MODE_IMPUTED_FIELDS)


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the other nine categorical fields with ``Unknown`` and strip whitespace."""
    imputed = repairs.fill_unknown(
        build_cleaning(spark, data_dir, UNKNOWN_IMPUTED_FIELDS).unfilled
    )
    return imputed.select("customer_id", *UNKNOWN_IMPUTED_FIELDS)


def winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp the imputed tenure and monthly charges to their 1st and 99th percentiles."""
    return _select_customer_columns(spark, data_dir, *WINSORIZED_FIELDS)


def tenure_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's tenure and tenure band."""
    return _select_customer_columns(spark, data_dir, "tenure_months", "tenure_group")


def monthly_charges_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's monthly charges and charge band."""
    return _select_customer_columns(
        spark, data_dir, "monthly_charges", "monthly_charges_group"
    )


def normalize_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each customer's contract to one of the three declared types."""
    return _select_customer_columns(spark, data_dir, "contract_type")


def churn_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn risk score, from 0 to 100."""
    return _select_customer_columns(spark, data_dir, "churn_risk_score")


def monthly_revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly revenue lost for each churned customer, or 0 for active customers."""
    return _select_customer_columns(spark, data_dir, "monthly_revenue_at_risk")


def projected_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's projected lifetime value."""
    return _select_customer_columns(spark, data_dir, "projected_clv")


def engagement_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of the five optional services each customer subscribes to."""
    return _select_customer_columns(spark, data_dir, "engagement_score")


def segment_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the eleven measures by segment, without rounding or sorting."""
    customers = load_scored_customers(spark, data_dir, DETAIL_COLUMNS)
    return measures.compute_unrounded_measures(
        customers.groupBy(*SEGMENT_KEYS).agg(*measures.total_aggregates())
    )


def high_risk_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each segment with a risk score of 60 or more."""
    customers = load_scored_customers(
        spark, data_dir, (*SEGMENT_KEYS, "churn_risk_score")
    )
    aggregates = aliased_columns(high_risk_customers=measures.high_risk_count())
    return customers.groupBy(*SEGMENT_KEYS).agg(*aggregates)


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment measures with the means rounded for publication."""
    return measures.round_measures(segment_aggregate(spark, data_dir))


def segment_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty segments in the published sort order."""
    segments = (
        load_scored_customers(spark, data_dir, SEGMENT_KEYS)
        .select(*SEGMENT_KEYS)
        .distinct()
    )
    return extracts.order_segments(segments)


def high_risk_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers with a risk score of 50 or more, without the drill-down row limit."""
    return extracts.filter_high_risk(churn_risk_score(spark, data_dir))


def top_n_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10,000 highest-risk customers in rank order, with no minimum score."""
    return extracts.get_top_risk_customers(
        churn_risk_score(spark, data_dir), DEFAULT_SETTINGS.detail_rows
    )


def detail_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the fifteen drill-down columns for every customer."""
    return extracts.select_detail_columns(
        load_scored_customers(spark, data_dir, DETAIL_COLUMNS)
    )

"""The two published datasets: the segment summary and the high-risk drill-down list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.config import DEFAULT_SETTINGS, Settings
from holdfast.functions.sql import aliased_columns
from holdfast.operators.measures import aggregate_measures
from holdfast.operators.ranking import top_n
from holdfast.schema import DETAIL_COLUMNS, SEGMENT_KEYS

# Highest score first. Ties are broken by id, nulls last, so that the top N is deterministic.
_RISK_ORDER = ("-churn_risk_score", "customer_id IS NULL", "customer_id")


def order_segments(segments_df: DataFrame) -> DataFrame:
    """Sort by the six segment keys. Labels sort as strings, so '7-12 mo' follows '60+ mo'."""
    return segments_df.orderBy(*SEGMENT_KEYS)


def segment_extract(
    features: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate the eleven measures for each non-empty segment, sorted by the segment keys."""
    return order_segments(aggregate_measures(features, SEGMENT_KEYS, settings))


def filter_high_risk(
    features: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the customers who meet the drill-down score threshold, including churned ones."""
    return features.filter(f"churn_risk_score >= {settings.detail_min_score}")


def risk_order() -> list[Column]:
    """Return the sort columns for the drill-down list."""
    return [F.expr(expression) for expression in _RISK_ORDER]


def get_top_risk_customers(features: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` highest-scoring customers, in rank order."""
    return top_n(features, _RISK_ORDER, limit)


def select_detail_columns(features: DataFrame) -> DataFrame:
    """Select the fifteen columns of the drill-down list."""
    return features.select(*DETAIL_COLUMNS)


def high_risk_detail(
    features: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the drill-down list: the highest-risk qualifying customers, in rank order."""
    return get_top_risk_customers(
        select_detail_columns(filter_high_risk(features, settings)),
        settings.detail_rows,
    )


def count_extract_rows(
    features: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row with the customer count and each extract's row count, without building them."""
    is_high_risk = f"churn_risk_score >= {settings.detail_min_score}"
    segment_counts_df = features.groupBy(*SEGMENT_KEYS).agg(
        *aliased_columns(members="count(*)", qualifying=f"count_if({is_high_risk})")
    )
    return segment_counts_df.agg(
        *aliased_columns(
            customers="coalesce(sum(members), 0)",
            segment_rows="count(*)",
            detail_rows=f"least(coalesce(sum(qualifying), 0), {settings.detail_rows})",
        )
    )

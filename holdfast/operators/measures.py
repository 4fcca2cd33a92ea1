"""The eleven churn, revenue and risk measures, for any grouping of scored customers.

They are computed in two steps. *Totals* are additive counts and sums that can be rolled up to a
coarser grain. *Measures* are the published metrics derived from the totals. They include rounded
means, so they cannot be rolled up.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from holdfast.config import DEFAULT_SETTINGS, Settings
from holdfast.functions.numeric import exact_sum, round_half_even
from holdfast.functions.sql import aliased_columns, with_sql

MEASURE_INPUTS = (
    "customer_id",
    "churn_flag",
    "tenure_months",
    "monthly_charges",
    "monthly_revenue_at_risk",
    "projected_clv",
    "churn_risk_score",
    "engagement_score",
)

# The published measures in terms of the totals. A group without totals gets zeros and null means.
_MEASURE_EXPRS = {
    "total_customers": "coalesce(_ids, 0)",
    "churned_customers": "coalesce(_churned, 0)",
    "churn_rate": "try_divide(_churned, _rows)",
    "avg_tenure_months": "try_divide(_tenure, _tenures)",
    "avg_monthly_charges": "try_divide(_revenue, _bills)",
    "total_monthly_revenue": "coalesce(_revenue, 0)",
    "revenue_at_risk": "coalesce(_lost, 0)",
    "avg_clv": "try_divide(_value, _values)",
    "avg_churn_risk_score": "try_divide(_risk, _rows)",
    "avg_engagement_score": "try_divide(_engagement, _rows)",
    "high_risk_customers": "coalesce(_high_risk, 0)",
}
MEASURES = tuple(_MEASURE_EXPRS)

# Number of decimal places for each published mean.
MEAN_DECIMALS = {
    "churn_rate": 4,
    "avg_tenure_months": 1,
    "avg_monthly_charges": 2,
    "avg_clv": 2,
    "avg_churn_risk_score": 1,
    "avg_engagement_score": 2,
}

_COUNT_EXPRS = {
    "_rows": "count(*)",
    "_ids": "count(customer_id)",
    "_churned": "sum(churn_flag)",
    "_tenures": "count(tenure_months)",
    "_bills": "count(monthly_charges)",
    "_values": "count(projected_clv)",
    "_risk": "sum(churn_risk_score)",
    "_engagement": "sum(engagement_score)",
}
_AMOUNT_COLUMNS = {
    "_tenure": "tenure_months",
    "_revenue": "monthly_charges",
    "_lost": "monthly_revenue_at_risk",
    "_value": "projected_clv",
}


def high_risk_count(settings: Settings = DEFAULT_SETTINGS) -> str:
    """Return a SQL aggregate that counts customers at or above the high-risk threshold."""
    return f"count_if(churn_risk_score >= {settings.high_risk_score})"


def total_aggregates(settings: Settings = DEFAULT_SETTINGS) -> list[Column]:
    """Return the aggregate columns that compute the totals from scored customers."""
    amount_exprs = {name: exact_sum(column) for name, column in _AMOUNT_COLUMNS.items()}
    return aliased_columns(
        **_COUNT_EXPRS, **amount_exprs, _high_risk=high_risk_count(settings)
    )


def rollup_aggregates() -> list[Column]:
    """Return the aggregate columns that roll totals up to a coarser grain."""
    count_exprs = {name: f"sum({name})" for name in (*_COUNT_EXPRS, "_high_risk")}
    return aliased_columns(
        **count_exprs, **{name: exact_sum(name) for name in _AMOUNT_COLUMNS}
    )


def compute_unrounded_measures(totals_df: DataFrame) -> DataFrame:
    """Replace the totals with the eleven measures, keeping means at full precision."""
    return totals_df.select("*", *aliased_columns(**_MEASURE_EXPRS)).drop(
        *_COUNT_EXPRS, *_AMOUNT_COLUMNS, "_high_risk"
    )


def round_mean_sql(measure: str, mean_expr: str) -> str:
    """Return SQL that rounds a mean to the published precision of ``measure``."""
    return round_half_even(mean_expr, MEAN_DECIMALS[measure])


def round_measures(measures_df: DataFrame) -> DataFrame:
    """Round the six means for publication, leaving counts and sums unchanged."""
    return with_sql(
        measures_df, **{name: round_mean_sql(name, name) for name in MEAN_DECIMALS}
    )


def finalize_measures(totals_df: DataFrame) -> DataFrame:
    """Replace the totals with the eleven measures, rounded for publication."""
    return round_measures(compute_unrounded_measures(totals_df))


def aggregate_measures(
    features_df: DataFrame, keys: Sequence[str], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the published measures grouped by ``keys``, or a single row if there are no keys."""
    return finalize_measures(
        features_df.groupBy(*keys).agg(*total_aggregates(settings))
    )

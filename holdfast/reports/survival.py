"""Survival analysis of customer tenure, treating active customers as right-censored."""

from pyspark.sql import DataFrame

from holdfast.functions.sql import aliased_columns, with_sql
from holdfast.operators.ordering import PartitionedOrdering, group_total, running_sum
from holdfast.storage.scratch import materialize


def compute_survival_curves(
    features: DataFrame, group_col: str = "contract_type"
) -> DataFrame:
    """Compute each group's Kaplan-Meier curve, with tenure rounded up to whole months."""
    monthly_counts = (
        features.filter("tenure_months >= 0")
        .groupBy(group_col, *aliased_columns(tenure_month="ceil(tenure_months)"))
        .agg(*aliased_columns(members="count(*)", churned="sum(churn_flag)"))
    )
    monthly_counts = materialize(monthly_counts, "months")
    ordering = PartitionedOrdering(monthly_counts, [group_col], ["tenure_month"])
    cumulative_counts = ordering.scan(
        monthly_counts, through=running_sum("members"), everyone=group_total("members")
    )
    risk_sets = with_sql(cumulative_counts, at_risk="everyone - through + members")

    # Compute the cumulative product as a sum of logs. log(0) is undefined, but a zero factor
    # can only occur in a group's last month.
    factors = with_sql(
        risk_sets, log_factor="IF(churned < at_risk, log1p(-churned / at_risk), 0D)"
    )
    return ordering.scan(factors, log_survival=running_sum("log_factor")).selectExpr(
        group_col,
        "tenure_month",
        "at_risk",
        "churned",
        "members - churned AS censored",
        "IF(churned < at_risk, exp(log_survival), 0D) AS survival",
    )

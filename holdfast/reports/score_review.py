"""Risk score evaluation and rescoring with alternative rules."""

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import NumericType, StringType, StructType

from holdfast.actions import collect_bounded
from holdfast.config import COMPARISON_OPERATORS, MAX_SCORE, RiskRule
from holdfast.functions.numeric import exact_sum
from holdfast.functions.scoring import risk_score
from holdfast.functions.sql import literal, aliased_columns, inline_rows, with_sql

MAX_RULES = 10_000
THRESHOLD_STEP = 5


def rescore(features: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Score every customer under each scheme in ``rule_table``, with the change from the baseline.

    The rules are configuration: they are collected and compiled into one projection, so customer
    rows are never shuffled.
    """
    rules_by_scheme: dict[str, list[RiskRule]] = {}
    for row in collect_bounded(rule_table, MAX_RULES, "risk rules"):
        scheme_rules = rules_by_scheme.setdefault(row.scheme_name, [])
        if rule := _parse_rule(row, features.schema):
            scheme_rules.append(rule)
    score_exprs = [
        {"scheme_name": literal(name), "scheme_score": risk_score(rules)}
        for name, rules in sorted(rules_by_scheme.items())
    ]
    placeholder = {"scheme_name": "STRING(NULL)", "scheme_score": "0"}
    scheme_rows_expr = inline_rows(score_exprs or [placeholder])
    rescored = features.selectExpr("customer_id", "churn_risk_score", scheme_rows_expr)
    return rescored.filter("scheme_name IS NOT NULL").selectExpr(
        "scheme_name",
        "customer_id",
        "scheme_score",
        "scheme_score - churn_risk_score AS score_change",
    )


def _parse_rule(row: Row, schema: StructType) -> RiskRule | None:
    """Parse a row into a rule, or return None if its field, comparison or value can never match."""
    if row.field_name not in schema.names or row.comparison not in COMPARISON_OPERATORS:
        return None
    data_type = schema[row.field_name].dataType
    value = None
    if isinstance(data_type, NumericType):
        value = row.number_value
    elif isinstance(data_type, StringType) and row.comparison == "eq":
        value = row.text_value
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    return RiskRule(str(row.rule_id), row.field_name, row.comparison, value, row.points)


def sweep_thresholds(features: DataFrame) -> DataFrame:
    """Compute the confusion matrix for ``score >= threshold`` at 0, 5, ... 100, and the score's AUC.

    Customers are pre-aggregated by score, so the windows cover only the 101 possible scores.
    """
    counts = features.groupBy(*aliased_columns(threshold="churn_risk_score")).agg(
        *aliased_columns(
            churned="count_if(churn_flag = 1)",
            remaining="count_if(churn_flag = 0)",
            lost=exact_sum("monthly_revenue_at_risk"),
        )
    )
    all_scores = features.sparkSession.range(0, MAX_SCORE + 1, numPartitions=1)
    histogram = all_scores.selectExpr("INT(id) AS threshold").join(
        counts, "threshold", "left"
    )
    desc_window = "OVER (ORDER BY threshold DESC)"
    cumulative_counts = with_sql(
        histogram.fillna(0),
        true_positives=f"sum(churned) {desc_window}",
        false_positives=f"sum(remaining) {desc_window}",
        revenue_caught=f"round(sum(lost) {desc_window}, 6)",
        all_churned="sum(churned) OVER ()",
        all_remaining="sum(remaining) OVER ()",
    )
    mann_whitney_u = "sum(remaining * (true_positives - churned / 2)) OVER ()"
    metrics = cumulative_counts.select(
        "threshold",
        "true_positives",
        "false_positives",
        *aliased_columns(
            false_negatives="all_churned - true_positives",
            true_negatives="all_remaining - false_positives",
            precision_rate="try_divide(true_positives, true_positives + false_positives)",
            recall_rate="try_divide(true_positives, all_churned)",
        ),
        "revenue_caught",
        *aliased_columns(
            auc=f"try_divide({mann_whitney_u}, DOUBLE(all_churned) * all_remaining)"
        ),
    )
    return metrics.filter(
        metrics.threshold.isin(*range(0, MAX_SCORE + 1, THRESHOLD_STEP))
    )

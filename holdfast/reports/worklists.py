"""Customer worklists for retention staff."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.actions import run_concurrently
from holdfast.config import DEFAULT_SETTINGS, RiskRule, Settings
from holdfast.functions.numeric import round_six_decimals
from holdfast.functions.scoring import is_known_contract, rule_holds
from holdfast.functions.sql import (
    case_when,
    literal,
    aliased_columns,
    inline_rows,
    with_sql,
)
from holdfast.operators.cleaning import (
    Cleaning,
    clean_current_records,
    last_records,
    parse,
    score,
)
from holdfast.operators.dedup import keep_last
from holdfast.operators.extracts import (
    filter_high_risk,
    risk_order,
    get_top_risk_customers,
)
from holdfast.operators.features import required_source_fields
from holdfast.operators.ranking import add_cumulative_totals, top_n_per_group
from holdfast.schema import EXPORT_ORDER, SEGMENT_KEYS, require_fields
from holdfast.storage.scratch import materialize


def explain_high_risk_scores(cleaning: Cleaning) -> DataFrame:
    """Return one row per high-risk customer and matching risk rule.

    ``is_assumed`` flags points based on an imputed or default value rather than a source value.
    """
    settings = cleaning.settings
    imputed_exprs = ", ".join(_is_imputed_sql(rule) for rule in settings.risk_rules)
    flagged = with_sql(cleaning.unfilled, assumed=f"array({imputed_exprs})")
    reasons_expr = inline_rows(
        {
            "reason": literal(rule.name),
            "points": literal(rule.points),
            "is_assumed": f"assumed[{index}]",
            "holds": rule_holds(rule),
        }
        for index, rule in enumerate(settings.risk_rules)
    )
    high_risk = filter_high_risk(
        score(flagged, cleaning.statistics, settings), settings
    )
    rule_results = high_risk.selectExpr("customer_id", reasons_expr, "churn_risk_score")
    return rule_results.filter("holds").drop("holds")


def _is_imputed_sql(rule: RiskRule) -> str:
    if rule.field == "contract_type":
        return f"NOT {is_known_contract(rule.field)}"
    return f"{rule.field} IS NULL"


def _filter_contactable(features: DataFrame) -> DataFrame:
    """Keep customers a campaign can contact: those who have an ID and have not churned."""
    return features.filter("customer_id IS NOT NULL AND churn_flag = 0")


def top_risk_per_segment(
    features: DataFrame, per_segment: int = 5, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each segment's top high-risk active customers, breaking ties by highest monthly charges."""
    order = [
        F.desc("churn_risk_score"),
        F.desc_nulls_last("monthly_charges"),
        F.asc("customer_id"),
    ]
    candidates = filter_high_risk(_filter_contactable(features), settings)
    ranked = top_n_per_group(
        candidates, SEGMENT_KEYS, order, per_segment, rank="segment_rank"
    )
    return ranked.select(
        *SEGMENT_KEYS,
        "segment_rank",
        "customer_id",
        "churn_risk_score",
        "monthly_charges",
    )


def rank_retention_priority(features: DataFrame) -> DataFrame:
    """Rank all contactable customers by risk-weighted lifetime value, with cumulative totals."""
    weighted_expr = round_six_decimals(
        "coalesce(projected_clv * churn_risk_score / 100, 0D)"
    )
    values = _filter_contactable(features).select(
        "customer_id", *aliased_columns(weighted_value=weighted_expr)
    )
    ranked = add_cumulative_totals(
        materialize(values, "weighted-values"),
        amount="weighted_value",
        members="1L",
        order=["-weighted_value", "customer_id"],
    )
    return ranked.selectExpr(
        "customer_id",
        "weighted_value",
        "cumulative_members AS priority",
        "cumulative_amount AS cumulative_value",
        "cumulative_share",
    )


def diff_high_risk_lists(
    records: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report which customers entered, left or stayed on the high-risk list after the latest batch.

    Each list uses its own cleaning statistics. The current list reuses the previous list's parsed
    customers, so earlier batches are deduplicated and parsed only once.
    """
    require_fields(records.columns)
    projected = records.select(
        *EXPORT_ORDER, *required_source_fields(["churn_risk_score"], settings)
    )
    latest_batch_id = literal(records.selectExpr("max(batch_id)").first()[0])
    previous_cleaning = clean_current_records(
        last_records(projected.filter(f"batch_id < {latest_batch_id}")), settings
    )

    def build_current_list() -> DataFrame:
        latest_batch = parse(
            last_records(projected.filter(f"batch_id = {latest_batch_id}"))
        )
        parsed = keep_last(
            previous_cleaning.parsed.unionByName(latest_batch),
            ["customer_id"],
            EXPORT_ORDER,
        )
        return _rank_high_risk_customers(
            Cleaning(materialize(parsed, "customers"), settings), "current"
        )

    previous, current = run_concurrently(
        records.sparkSession,
        lambda: _rank_high_risk_customers(previous_cleaning, "previous"),
        build_current_list,
    )
    change_expr = case_when(
        [("previous_rank IS NULL", "'entered'"), ("current_rank IS NULL", "'left'")],
        "'stayed'",
    )
    return previous.join(current, F.expr("previous_id <=> current_id"), "full").select(
        *aliased_columns(
            customer_id="coalesce(current_id, previous_id)", list_change=change_expr
        ),
        "previous_rank",
        "current_rank",
        "previous_score",
        "current_score",
    )


def _rank_high_risk_customers(cleaning: Cleaning, prefix: str) -> DataFrame:
    """Return the high-risk list's IDs, ranks and scores. Its row limit bounds the unpartitioned window."""
    settings = cleaning.settings
    top_customers = get_top_risk_customers(
        filter_high_risk(cleaning.features, settings), settings.detail_rows
    )
    return top_customers.select(
        F.col("customer_id").alias(f"{prefix}_id"),
        F.row_number().over(Window.orderBy(*risk_order())).alias(f"{prefix}_rank"),
        F.col("churn_risk_score").alias(f"{prefix}_score"),
    )

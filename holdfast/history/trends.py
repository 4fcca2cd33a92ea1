"""Customer and revenue trends across consecutive exports."""

from pyspark.sql import DataFrame

from holdfast.config import DEFAULT_SETTINGS, Settings
from holdfast.functions.numeric import exact_sum, round_six_decimals
from holdfast.functions.sql import case_when, aliased_columns, with_sql
from holdfast.history.spells import CUSTOMER_SPELL_WINDOW, History

_STEP_RANGE_COLUMNS = ("first_step", "last_step")


def revenue_bridge(history: History) -> DataFrame:
    """Compute opening and closing recurring revenue per export, and the five movements between."""
    # Revenue is null while a customer is churned, so expansion and contraction need two active spells.
    revenue_expr = f"IF(churn_flag = 0, coalesce({round_six_decimals('monthly_charges')}, 0D), NULL)"
    spells_df = with_sql(
        with_sql(history.spells, revenue=revenue_expr),
        earlier=f"lag(revenue) OVER ({CUSTOMER_SPELL_WINDOW})",
        had_churned=f"lag(churn_flag = 1) OVER ({CUSTOMER_SPELL_WINDOW})",
    )
    movements = {
        "new_revenue": "IF(had_churned IS NULL, revenue, NULL)",
        "winback_revenue": "IF(had_churned, revenue, NULL)",
        "expansion": "IF(revenue > earlier, revenue - earlier, NULL)",
        "contraction": "IF(revenue < earlier, earlier - revenue, NULL)",
        "churned_revenue": "IF(revenue IS NULL, earlier, NULL)",
    }
    range_totals_df = (
        with_sql(spells_df, **movements)
        .groupBy(*_STEP_RANGE_COLUMNS)
        .agg(
            *aliased_columns(
                **{name: exact_sum(name) for name in ("earlier", *movements, "revenue")}
            )
        )
    )
    bridge_aggs = aliased_columns(
        opening_revenue=exact_sum("IF(step = first_step, earlier, revenue)"),
        **{
            name: exact_sum(f"IF(step = first_step, {name}, NULL)")
            for name in movements
        },
        closing_revenue=exact_sum("revenue"),
    )
    return history.per_export(range_totals_df).groupBy("batch_id").agg(*bridge_aggs)


def contract_migration(history: History) -> DataFrame:
    """Count customer transitions per export between states (a contract type or Churned)."""
    states_df = with_sql(
        history.spells, to_state="IF(churn_flag = 1, 'Churned', contract_type)"
    )
    lagged_df = with_sql(
        states_df, earlier=f"lag(to_state, 1, 'New') OVER ({CUSTOMER_SPELL_WINDOW})"
    )
    range_totals_df = lagged_df.groupBy(
        *_STEP_RANGE_COLUMNS, "earlier", "to_state"
    ).count()
    from_state = aliased_columns(from_state="IF(step = first_step, earlier, to_state)")
    transitions_df = (
        history.per_export(range_totals_df)
        .groupBy("batch_id", *from_state, "to_state")
        .agg(*aliased_columns(customers="sum(count)"))
    )
    return with_sql(
        transitions_df,
        share="customers / sum(customers) OVER (PARTITION BY batch_id, from_state)",
    )


def cohort_retention(history: History) -> DataFrame:
    """Compute customer and revenue retention per export, with cohorts based on first-seen export."""
    spells_df = with_sql(
        history.spells, cohort=f"min(first_step) OVER ({CUSTOMER_SPELL_WINDOW})"
    )
    range_totals_df = spells_df.groupBy("cohort", *_STEP_RANGE_COLUMNS).agg(
        *aliased_columns(
            members="count(*)",
            active="count_if(churn_flag = 0)",
            revenue="sum(IF(churn_flag = 0, monthly_charges, NULL))",
        )
    )
    cohorts_df = (
        history.per_export(range_totals_df)
        .groupBy(
            *aliased_columns(cohort_batch_id=history.batch_at("cohort")), "batch_id"
        )
        .agg(
            *aliased_columns(
                cohort_size="sum(members)",
                active_customers="sum(active)",
                retention_rate="sum(active) / sum(members)",
                active_revenue="coalesce(sum(revenue), 0D)",
            )
        )
    )
    initial_revenue = (
        "first(active_revenue) OVER (PARTITION BY cohort_batch_id ORDER BY batch_id)"
    )
    return with_sql(
        cohorts_df, revenue_retention=f"try_divide(active_revenue, {initial_revenue})"
    )


def risk_backtest(
    history: History, horizon: int = 3, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the churn rate of each risk tier's active customers over the next ``horizon`` exports."""
    tier_expr = case_when(
        [
            (f"churn_risk_score >= {settings.high_risk_score}", "'high'"),
            (f"churn_risk_score >= {settings.detail_min_score}", "'watch'"),
        ],
        otherwise="'low'",
    )
    next_churn = (
        f"min(IF(churn_flag = 1, first_step, NULL)) OVER ({CUSTOMER_SPELL_WINDOW} DESC)"
    )
    range_totals_df = (
        with_sql(history.spells, risk_tier=tier_expr, next_churn=next_churn)
        .filter("churn_flag = 0")
        .groupBy(*_STEP_RANGE_COLUMNS, "risk_tier", "next_churn")
        .agg(*aliased_columns(members="count(*)", revenue="sum(monthly_charges)"))
    )
    churns_in_horizon = f"next_churn <= step + {horizon}"
    tiers_df = (
        history.per_export(range_totals_df)
        .filter(f"step + {horizon} <= {history.final_step}")
        .groupBy("batch_id", "risk_tier")
        .agg(
            *aliased_columns(
                customers="sum(members)",
                churned_later=f"sum(IF({churns_in_horizon}, members, 0))",
                revenue_lost=f"coalesce(sum(IF({churns_in_horizon}, revenue, NULL)), 0D)",
            )
        )
    )
    batch_window = "OVER (PARTITION BY batch_id)"
    overall_rate = f"sum(churned_later) {batch_window} / sum(customers) {batch_window}"
    return tiers_df.selectExpr(
        "batch_id",
        "risk_tier",
        "customers",
        "churned_later",
        "churned_later / customers AS churn_rate",
        f"try_divide(churned_later / customers, {overall_rate}) AS lift",
        "revenue_lost",
    )

"""DuckDB reference queries for the parts of :mod:`holdfast.plans.history` expressible in SQL."""

from holdfast.plans.inputs_sql import (
    CHANGE_CTES,
    EXPORT_CTES,
    exact_sum_sql,
    build_statistics_ctes,
    latest_per_customer_sql,
    build_scoring_ctes,
    cast_fields_sql,
)

# Score every record, then select each customer's latest record as of each batch.
_SNAPSHOTS = f"""{EXPORT_CTES}, {build_statistics_ctes("latest")},
all_typed AS ({cast_fields_sql("records", stripped=False)}), {build_scoring_ctes("all_typed")},
batches AS (SELECT DISTINCT batch_id FROM records),
snapshots AS MATERIALIZED (
    SELECT batches.batch_id, customer_id, record_id, churn_flag, contract_type, tenure_months,
        monthly_charges, churn_risk_score
    FROM batches JOIN features f ON f.batch_id <= batches.batch_id WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY batches.batch_id, customer_id ORDER BY f.batch_id DESC, record_id DESC) = 1
)"""

_CUSTOMER = "PARTITION BY customer_id ORDER BY batch_id"

CUSTOMER_SNAPSHOTS = f"WITH {_SNAPSHOTS} SELECT * FROM snapshots"

REVENUE_BRIDGE = f"""WITH {_SNAPSHOTS},
moves AS (
    SELECT batch_id, churn_flag = 0 AS active, coalesce(round(monthly_charges, 6), 0) AS revenue,
        lag(active) OVER ({_CUSTOMER}) AS was_active, lag(revenue) OVER ({_CUSTOMER}) AS earlier
    FROM snapshots
)
SELECT batch_id,
    {exact_sum_sql("if(was_active, earlier, 0)")} AS opening_revenue,
    {exact_sum_sql("if(active AND was_active IS NULL, revenue, 0)")} AS new_revenue,
    {exact_sum_sql("if(active AND NOT was_active, revenue, 0)")} AS winback_revenue,
    {exact_sum_sql("if(active AND was_active, greatest(revenue - earlier, 0), 0)")} AS expansion,
    {exact_sum_sql("if(active AND was_active, greatest(earlier - revenue, 0), 0)")} AS contraction,
    {exact_sum_sql("if(was_active AND NOT active, earlier, 0)")} AS churned_revenue,
    {exact_sum_sql("if(active, revenue, 0)")} AS closing_revenue
FROM moves GROUP BY batch_id"""

CONTRACT_MIGRATION = f"""WITH {_SNAPSHOTS},
moves AS (
    SELECT batch_id, if(churn_flag = 1, 'Churned', contract_type) AS to_state,
        coalesce(lag(to_state) OVER ({_CUSTOMER}), 'New') AS from_state
    FROM snapshots
)
SELECT batch_id, from_state, to_state, count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY batch_id, from_state) AS share
FROM moves GROUP BY 1, 2, 3"""

COHORT_RETENTION = f"""WITH {_SNAPSHOTS},
cohorts AS (
    SELECT cohort_batch_id, batch_id, count(*) AS cohort_size,
        count(*) FILTER (churn_flag = 0) AS active_customers,
        active_customers / cohort_size AS retention_rate,
        coalesce(sum(monthly_charges) FILTER (churn_flag = 0), 0) AS active_revenue
    FROM (SELECT *, min(batch_id) OVER ({_CUSTOMER}) AS cohort_batch_id FROM snapshots)
    GROUP BY 1, 2
)
SELECT c.*, c.active_revenue / nullif(own.active_revenue, 0) AS revenue_retention
FROM cohorts c JOIN cohorts own
    ON own.cohort_batch_id = c.cohort_batch_id AND own.batch_id = c.cohort_batch_id"""

RISK_BACKTEST = f"""WITH {_SNAPSHOTS},
outcomes AS (
    SELECT *, max(churn_flag) OVER next_three AS leaves
    FROM snapshots WINDOW next_three AS ({_CUSTOMER} ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING)
    QUALIFY count(*) OVER next_three = 3 AND churn_flag = 0
)
SELECT batch_id,
    CASE WHEN churn_risk_score < 50 THEN 'low' WHEN churn_risk_score < 60 THEN 'watch'
        ELSE 'high' END AS risk_tier,
    count(*) AS customers, sum(leaves)::BIGINT AS churned_later, avg(leaves) AS churn_rate,
    avg(leaves) / nullif(any_value(overall), 0) AS lift,
    coalesce(sum(monthly_charges * leaves), 0) AS revenue_lost
FROM (SELECT *, avg(leaves) OVER (PARTITION BY batch_id) AS overall FROM outcomes) GROUP BY 1, 2"""

APPLY_ACCOUNT_CHANGES = f"""
SELECT * EXCLUDE (change_type, received_at) REPLACE (
    if(isfinite(monthly_charges), monthly_charges, NULL) AS monthly_charges,
    if(isfinite(total_charges), total_charges, NULL) AS total_charges
)
FROM ({latest_per_customer_sql("account_changes", "changed_at", "change_id")})
WHERE change_type != 'delete'"""

_TRACKED = (
    "churn_flag, contract_type, payment_method, internet_service, monthly_charges"
)

ACCOUNT_HISTORY = f"""WITH {CHANGE_CTES},
marked AS (
    SELECT *, change_type != 'delete' AND (
        coalesce(lag(change_type) OVER account, 'delete') = 'delete'
        OR lag(row({_TRACKED})) OVER account IS DISTINCT FROM row({_TRACKED})
    ) AS opens
    FROM ({cast_fields_sql("changes")})
    WINDOW account AS (PARTITION BY customer_id ORDER BY changed_at, change_id)
)
SELECT customer_id, count(*) FILTER (opens) OVER account AS version_no, change_id,
    changed_at AS valid_from, lead(changed_at) OVER account AS valid_to,
    valid_to IS NULL AS is_current, {_TRACKED}
FROM marked WHERE opens OR change_type = 'delete'
WINDOW account AS (PARTITION BY customer_id ORDER BY changed_at, change_id)
QUALIFY opens"""

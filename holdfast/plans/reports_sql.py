"""DuckDB SQL equivalents of the exact (non-approximate) queries in :mod:`holdfast.plans.reports`."""

from itertools import combinations

from holdfast.plans.inputs_sql import (
    DETAIL_SQL,
    EXPORT_CTES,
    FEATURE_CTES,
    KEY_LIST,
    RISK_ORDER,
    RISK_RULES_SQL,
    join_sql,
    exact_sum_sql,
    build_statistics_ctes,
    is_known_contract_sql,
    latest_per_customer_sql,
    mean,
    measures_sql,
    build_scoring_ctes,
    strip,
)
from holdfast.reports.associations import ATTRIBUTES, PATTERN_ATTRIBUTES
from holdfast.reports.correlations import CORRELATION_FIELDS
from holdfast.schema import FLAG_FIELDS, CATEGORICAL_FIELDS, NUMERIC_FIELDS

_UNION = " UNION ALL "

OVERVIEW_KPIS = f"WITH {FEATURE_CTES} SELECT {measures_sql()} FROM features"

CHURN_BY_TENURE = f"""WITH {FEATURE_CTES}
SELECT tenure_group,
    list_position(
        ['0-6 mo', '7-12 mo', '13-24 mo', '25-36 mo', '37-60 mo', '60+ mo', 'nan'], tenure_group
    ) AS group_order,
    total_customers, churned_customers, churn_rate
FROM (SELECT tenure_group, {measures_sql()} FROM features GROUP BY ALL) ORDER BY group_order"""

RISK_HEATMAP = f"""WITH {FEATURE_CTES}
SELECT tenure_group,
    {mean("if(contract_type = 'Month-to-Month', churn_risk_score, NULL)", 1)} AS month_to_month,
    {mean("if(contract_type = 'One Year', churn_risk_score, NULL)", 1)} AS one_year,
    {mean("if(contract_type = 'Two Year', churn_risk_score, NULL)", 1)} AS two_year
FROM features GROUP BY ALL"""

SEGMENT_CUBE = f"""WITH {FEATURE_CTES}
SELECT {KEY_LIST}, grouping({KEY_LIST})::INT AS rolled_up, {measures_sql()}
FROM features GROUP BY CUBE ({KEY_LIST}) HAVING count(*) > 0"""


def _select_by_field_name_sql(columns: tuple[str, ...]) -> str:
    return (
        "CASE field_name "
        + join_sql(columns, lambda c: f"WHEN '{c}' THEN {c}", " ")
        + " END"
    )


CHURN_BY_CUSTOM_BANDS = f"""WITH {FEATURE_CTES}
SELECT band_id, scheme_name, band_label, {measures_sql()}
FROM band_edges LEFT JOIN features
    ON {_select_by_field_name_sql(NUMERIC_FIELDS)} > coalesce(lower_edge, '-inf')
    AND {_select_by_field_name_sql(NUMERIC_FIELDS)} <= coalesce(upper_edge, 'inf')
    AND isnan(upper_edge) IS NOT TRUE
GROUP BY ALL"""


def _risk_reason_sql(name: str) -> str:
    field, condition, points = RISK_RULES_SQL[name]
    is_imputed = f"u.{field} IS NULL"
    if field == "contract_type":
        is_imputed += f" OR NOT {is_known_contract_sql(strip('u.contract_type'))}"
    return f"""SELECT f.customer_id, '{name}' AS reason, {points} AS points,
        {is_imputed} AS is_assumed, churn_risk_score
    FROM (FROM features WHERE churn_risk_score >= 50 AND {condition}) f
    JOIN unfilled u USING (record_id)"""


HIGH_RISK_REASONS = (
    f"WITH {FEATURE_CTES} {join_sql(RISK_RULES_SQL, _risk_reason_sql, _UNION)}"
)

TOP_RISK_PER_SEGMENT = f"""WITH {FEATURE_CTES}
SELECT {KEY_LIST},
    row_number() OVER (PARTITION BY {KEY_LIST}
        ORDER BY churn_risk_score DESC, monthly_charges DESC NULLS LAST, customer_id
    )::INT AS segment_rank,
    customer_id, churn_risk_score, monthly_charges
FROM features WHERE customer_id IS NOT NULL AND churn_flag = 0 AND churn_risk_score >= 50
QUALIFY segment_rank <= 5"""

RETENTION_PRIORITY = f"""WITH {FEATURE_CTES}
SELECT customer_id, weighted_value, row_number() OVER ranking AS priority,
    sum(weighted_value) OVER ranking AS cumulative_value,
    cumulative_value / nullif(sum(weighted_value) OVER (), 0) AS cumulative_share
FROM (
    SELECT customer_id,
        coalesce(round(projected_clv * churn_risk_score / 100, 6), 0) AS weighted_value
    FROM features WHERE customer_id IS NOT NULL AND churn_flag = 0
)
WINDOW ranking AS (ORDER BY weighted_value DESC, customer_id)"""


def _ranked_high_risk_sql(condition: str) -> str:
    latest_sql = latest_per_customer_sql(
        f"(FROM records WHERE {condition})", "batch_id", "record_id"
    )
    return f"""WITH {EXPORT_CTES}, chosen AS ({latest_sql}), {build_statistics_ctes("chosen")}, {build_scoring_ctes("unfilled")}
    SELECT customer_id, churn_risk_score, row_number() OVER (ORDER BY {RISK_ORDER})::INT AS place
    FROM ({DETAIL_SQL})"""


HIGH_RISK_LIST_CHANGES = f"""
SELECT coalesce(p.customer_id, c.customer_id) AS customer_id,
    CASE WHEN p.place IS NULL THEN 'entered' WHEN c.place IS NULL THEN 'left' ELSE 'stayed' END
        AS list_change,
    p.place AS previous_rank, c.place AS current_rank,
    p.churn_risk_score AS previous_score, c.churn_risk_score AS current_score
FROM ({_ranked_high_risk_sql("batch_id < (SELECT max(batch_id) FROM records)")}) p
FULL JOIN ({_ranked_high_risk_sql("true")}) c ON p.customer_id IS NOT DISTINCT FROM c.customer_id"""

_NUMBER_COLUMNS = (
    *NUMERIC_FIELDS,
    *FLAG_FIELDS,
    "churn_risk_score",
    "monthly_revenue_at_risk",
    "projected_clv",
    "engagement_score",
)
_TEXT_COLUMNS = (
    "customer_id",
    *CATEGORICAL_FIELDS,
    "tenure_group",
    "monthly_charges_group",
)

RESCORE_WITH_RULES = f"""WITH {FEATURE_CTES},
tested AS (
    SELECT *, {_select_by_field_name_sql(_NUMBER_COLUMNS)} AS x,
        NOT isnan(number_value) AND CASE comparison
            WHEN 'lt' THEN x < number_value WHEN 'le' THEN x <= number_value
            WHEN 'eq' THEN x = number_value WHEN 'ge' THEN x >= number_value
            WHEN 'gt' THEN x > number_value END
        OR comparison = 'eq' AND {_select_by_field_name_sql(_TEXT_COLUMNS)} = text_value AS holds
    FROM features, risk_rules
)
SELECT scheme_name, customer_id,
    least(100, greatest(0, sum(if(holds, points, 0))))::INT AS scheme_score,
    scheme_score - churn_risk_score AS score_change
FROM tested GROUP BY scheme_name, customer_id, churn_risk_score"""

RISK_THRESHOLD_SWEEP = f"""WITH {FEATURE_CTES},
scores AS (SELECT churn_flag, churn_risk_score AS score, count(*) AS n FROM features GROUP BY ALL),
pairs AS (
    SELECT sum(c.n * r.n * (1 + sign(c.score - r.score)) / 2) / sum(c.n * r.n) AS auc
    FROM scores c, scores r WHERE c.churn_flag = 1 AND r.churn_flag = 0
)
SELECT threshold::INT AS threshold,
    count(*) FILTER (churn_risk_score >= threshold AND churn_flag = 1) AS true_positives,
    count(*) FILTER (churn_risk_score >= threshold AND churn_flag = 0) AS false_positives,
    count(*) FILTER (churn_risk_score < threshold AND churn_flag = 1) AS false_negatives,
    count(*) FILTER (churn_risk_score < threshold AND churn_flag = 0) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate,
    {exact_sum_sql("if(churn_risk_score >= threshold, monthly_revenue_at_risk, 0)")} AS revenue_caught,
    (SELECT auc FROM pairs) AS auc
FROM generate_series(0, 100, 5) t(threshold) LEFT JOIN features ON true GROUP BY t.threshold"""

SEGMENT_LOSS_RANKING = f"""WITH {FEATURE_CTES},
segments AS (
    SELECT {KEY_LIST}, {exact_sum_sql("monthly_revenue_at_risk")} AS revenue_at_risk,
        count(*) AS n, sum(churn_flag) AS k, (SELECT avg(churn_flag) FROM features) AS p
    FROM features GROUP BY {KEY_LIST}
)
SELECT {KEY_LIST}, revenue_at_risk, rank() OVER by_loss AS loss_rank,
    sum(revenue_at_risk) OVER by_loss / nullif(sum(revenue_at_risk) OVER (), 0) AS cumulative_share,
    (k - n * p) / nullif(sqrt(n * p * (1 - p)), 0) AS excess_churn_z,
    coalesce(excess_churn_z > 3, false) AS is_hotspot
FROM segments WINDOW by_loss AS (ORDER BY revenue_at_risk DESC)"""

CLV_DECILES = f"""WITH {FEATURE_CTES}
SELECT decile, min(projected_clv) AS min_clv, max(projected_clv) AS max_clv, {measures_sql()}
FROM (
    SELECT *, ntile(10) OVER (
        ORDER BY round(projected_clv, 6) DESC NULLS LAST, customer_id NULLS LAST
    )::INT AS decile
    FROM features
)
GROUP BY decile"""


def _attribute_counts_sql(name: str) -> str:
    return f"""SELECT '{name}' AS attribute, {name}::VARCHAR AS attribute_value,
        count(*) AS customers, sum(churn_flag)::BIGINT AS churned_customers
    FROM features GROUP BY {name}"""


CHURN_BY_ATTRIBUTE = f"""WITH {FEATURE_CTES},
overall AS (SELECT count(*) AS n, avg(churn_flag) AS p FROM features),
counts AS ({join_sql(ATTRIBUTES, _attribute_counts_sql, _UNION)})
SELECT counts.*, churned_customers / customers AS churn_rate, churn_rate / nullif(p, 0) AS lift,
    sqrt(sum(
        pow(churned_customers - customers * p, 2) / nullif(customers * p, 0)
        + pow(customers - churned_customers - customers * (1 - p), 2)
            / nullif(customers * (1 - p), 0)
    ) OVER (PARTITION BY attribute) / n) AS cramers_v
FROM counts, overall"""

_ITEMS = join_sql(sorted(PATTERN_ATTRIBUTES), lambda name: f"'{name}=' || {name}")

CHURN_PATTERNS = f"""WITH {FEATURE_CTES},
overall AS (SELECT count(*) AS n, sum(churn_flag) AS k FROM features),
profiles AS (
    SELECT [{_ITEMS}] AS items, count(*) AS members, sum(churn_flag) AS churned
    FROM features GROUP BY ALL
),
patterns AS (
    SELECT [items[i + 1] FOR i IN range(10) IF subset & (1 << i) > 0] AS fixed,
        sum(members)::BIGINT AS customers, sum(churned)::BIGINT AS churned_customers
    FROM profiles, range(1, 1024) t(subset) GROUP BY 1
)
SELECT array_to_string(fixed, ' & ') AS pattern, len(fixed)::INT AS pattern_size,
    customers, churned_customers, churned_customers / customers / (k / n) AS lift
FROM patterns, overall
WHERE k > 0 AND 100 * customers >= n AND 2 * churned_customers * n >= 3 * k * customers"""


def _pair_correlations_sql(a: str, b: str) -> str:
    def average_rank_sql(field: str) -> str:
        value = f"round({field}, 6)"
        return f"rank() OVER (ORDER BY {value}) + (count(*) OVER (PARTITION BY {value}) - 1) / 2"

    def correlation_sql(x: str, y: str) -> str:
        return f"if(count(DISTINCT {x}) > 1 AND count(DISTINCT {y}) > 1, corr({x}, {y}), NULL)"

    return f"""SELECT '{a}' AS field_a, '{b}' AS field_b, count(*) AS customers,
        {correlation_sql(a, b)} AS pearson, {correlation_sql("rank_a", "rank_b")} AS spearman
    FROM (
        SELECT {a}, {b}, {average_rank_sql(a)} AS rank_a, {average_rank_sql(b)} AS rank_b
        FROM features WHERE {a} IS NOT NULL AND {b} IS NOT NULL
    )"""


FEATURE_CORRELATIONS = f"WITH {FEATURE_CTES} " + _UNION.join(
    _pair_correlations_sql(a, b) for a, b in combinations(sorted(CORRELATION_FIELDS), 2)
)

TENURE_SURVIVAL = f"""WITH {FEATURE_CTES},
months AS (
    SELECT contract_type, ceil(tenure_months)::BIGINT AS tenure_month,
        sum(count(*)) OVER (PARTITION BY contract_type ORDER BY tenure_month DESC)::BIGINT
            AS at_risk,
        count(*) FILTER (churn_flag = 1) AS churned, count(*) FILTER (churn_flag = 0) AS censored
    FROM features WHERE tenure_months >= 0 GROUP BY 1, 2
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY contract_type ORDER BY tenure_month)
    AS survival
FROM months"""

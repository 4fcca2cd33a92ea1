"""Shared DuckDB SQL fragments for the ``*_sql`` modules: parsing, cleaning and measures.

The SQL favours clear correctness over performance. Each table is exposed as a view of the same name.
"""

from collections.abc import Callable, Iterable

from holdfast.functions.text import MISSING_TOKENS
from holdfast.schema import (
    WINSORIZED_FIELDS,
    DETAIL_COLUMNS,
    FIELDS,
    CATEGORICAL_FIELDS,
    MEDIAN_IMPUTED_FIELDS,
    MODE_IMPUTED_FIELDS,
    NUMERIC_FIELDS,
    SEGMENT_KEYS,
    UNKNOWN_IMPUTED_FIELDS,
)

FIELD_LIST = ", ".join(FIELDS)
KEY_LIST = ", ".join(SEGMENT_KEYS)
DETAIL_LIST = ", ".join(DETAIL_COLUMNS)


def join_sql(
    fields: Iterable[str], render: Callable[[str], str], separator: str = ", "
) -> str:
    """Render a SQL fragment for each field and concatenate them with ``separator``."""
    return separator.join(map(render, fields))


def null_if_missing_sql(expr: str) -> str:
    """Return SQL that replaces missing-value tokens with null."""
    return f"CASE WHEN {expr} NOT IN {MISSING_TOKENS} THEN {expr} END"


def strip(expr: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    whitespace = r"[\pZ\t-\r\x1c-\x1f\x85]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def ascii_upper_sql(expr: str) -> str:
    """Return SQL that uppercases ASCII letters only."""
    return (
        f"translate({expr}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
    )


def parse_double_sql(expr: str) -> str:
    """Return SQL that parses a string as a finite double, or null if invalid."""
    pattern = r"[\t-\r ]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\t-\r ]*"
    parsed = f"try_cast({strip(expr)} AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({parsed}), {parsed}, NULL)"


def parse_flag_sql(expr: str) -> str:
    """Return SQL that parses the churn flag as 0 or 1."""
    return f"coalesce(lower({strip(expr)}) IN ('yes', '1', 'true'), false)::TINYINT"


def parse_tinyint_sql(expr: str) -> str:
    """Return SQL that parses ``senior_citizen`` as a tinyint, or null if invalid."""
    return f"""CASE lower({strip(expr)}) WHEN 'true' THEN 1 WHEN 'false' THEN 0
        ELSE try_cast(trunc({parse_double_sql(expr)}) AS TINYINT) END::TINYINT"""


def normalize_contract_sql(expr: str) -> str:
    """Return SQL that normalizes a trimmed label to one of the three contract types."""
    return f"""CASE lower({expr}) WHEN 'one year' THEN 'One Year' WHEN 'two year' THEN 'Two Year'
        ELSE 'Month-to-Month' END"""


def is_known_contract_sql(expr: str) -> str:
    """Return SQL that checks whether a trimmed label is a known contract type."""
    return f"lower({expr}) IN ('month-to-month', 'one year', 'two year')"


def exact_sum_sql(expr: str) -> str:
    """Return SQL for the exact sum of values, each rounded to six decimal places."""
    return f"coalesce(sum(round(({expr}) * 1e6)::HUGEINT)::DOUBLE / 1e6, 0)"


def mean(expr: str, decimals: int | None) -> str:
    """Return SQL for the exact mean, rounded half to even unless ``decimals`` is None."""
    exact_mean = f"{exact_sum_sql(expr)} / nullif(count({expr}), 0)"
    return (
        exact_mean
        if decimals is None
        else f"round_even({exact_mean} * 1e{decimals}, 0) / 1e{decimals}"
    )


def measures_sql(rounded: bool = True) -> str:
    """Return the SELECT list for the eleven aggregate measures."""

    def mean_sql(expr: str, decimals: int) -> str:
        return mean(expr, decimals if rounded else None)

    return f"""
    count(customer_id) AS total_customers,
    coalesce(sum(churn_flag), 0)::BIGINT AS churned_customers,
    {mean_sql("churn_flag", 4)} AS churn_rate,
    {mean_sql("tenure_months", 1)} AS avg_tenure_months,
    {mean_sql("monthly_charges", 2)} AS avg_monthly_charges,
    {exact_sum_sql("monthly_charges")} AS total_monthly_revenue,
    {exact_sum_sql("monthly_revenue_at_risk")} AS revenue_at_risk,
    {mean_sql("projected_clv", 2)} AS avg_clv,
    {mean_sql("churn_risk_score", 1)} AS avg_churn_risk_score,
    {mean_sql("engagement_score", 2)} AS avg_engagement_score,
    count(*) FILTER (churn_risk_score >= 60) AS high_risk_customers"""


TENURE_GROUP_SQL = """CASE WHEN tenure_months IS NULL OR tenure_months <= 0 THEN 'nan'
    WHEN tenure_months <= 6 THEN '0-6 mo' WHEN tenure_months <= 12 THEN '7-12 mo'
    WHEN tenure_months <= 24 THEN '13-24 mo' WHEN tenure_months <= 36 THEN '25-36 mo'
    WHEN tenure_months <= 60 THEN '37-60 mo' ELSE '60+ mo' END"""

CHARGE_GROUP_SQL = """CASE WHEN monthly_charges IS NULL OR monthly_charges <= 0 THEN 'nan'
    WHEN monthly_charges <= 30 THEN '<$30' WHEN monthly_charges <= 55 THEN '$30-$55'
    WHEN monthly_charges <= 75 THEN '$55-$75' WHEN monthly_charges <= 90 THEN '$75-$90'
    ELSE '$90+' END"""

# Maps each risk rule name to (field, condition, points).
RISK_RULES_SQL = {
    "month_to_month": (
        "contract_type",
        f"{normalize_contract_sql('contract_type')} = 'Month-to-Month'",
        30,
    ),
    "short_tenure": ("tenure_months", "tenure_months < 12", 20),
    "high_charges": ("monthly_charges", "monthly_charges > 75", 15),
    "inactive": ("last_activity_days", "last_activity_days > 30", 20),
    "few_products": ("num_products", "num_products <= 1", 10),
    "no_support": ("tech_support", "tech_support = 'No'", 5),
}
RISK_SCORE_SQL = " + ".join(
    f"if({condition}, {points}, 0)" for _, condition, points in RISK_RULES_SQL.values()
)


def cast_fields_sql(relation: str, stripped: bool = True) -> str:
    """Return a query that casts a relation's string fields to their types, except the ID."""

    def clean_label_sql(field: str) -> str:
        return f"{strip(null_if_missing_sql(field)) if stripped else null_if_missing_sql(field)} AS {field}"

    return f"""SELECT * REPLACE (
        {parse_flag_sql("churn_flag")} AS churn_flag,
        {parse_tinyint_sql("senior_citizen")} AS senior_citizen,
        {join_sql(NUMERIC_FIELDS, lambda field: f"{parse_double_sql(field)} AS {field}")},
        {join_sql(CATEGORICAL_FIELDS, clean_label_sql)}
    ) FROM {relation}"""


def latest_per_customer_sql(relation: str, order_col: str, tiebreak_col: str) -> str:
    """Return a query for each customer's latest row by ``order_col``, then ``tiebreak_col``."""
    return f"""SELECT * FROM {relation}
        WINDOW last_first AS (PARTITION BY customer_id ORDER BY {order_col} DESC, {tiebreak_col} DESC)
        QUALIFY row_number() OVER last_first = 1"""


def build_statistics_ctes(relation: str) -> str:
    """Build the ``unfilled``, ``fillers`` and ``bounds`` CTEs from deduplicated raw records."""

    def mode_sql(field: str) -> str:
        return f"""coalesce((SELECT {field} FROM unfilled WHERE {field} IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 'Unknown') AS {field}_filler"""

    def bounds_sql(field: str) -> str:
        imputed = f"coalesce({field}, {field}_filler)"
        return f"""round(quantile_cont({imputed}, 0.01), 6) AS {field}_lower,
            round(quantile_cont({imputed}, 0.99), 6) AS {field}_upper"""

    medians = join_sql(
        MEDIAN_IMPUTED_FIELDS,
        lambda field: f"round(median({field}), 6) AS {field}_filler",
    )
    return f"""
    unfilled AS MATERIALIZED (
        SELECT * FROM ({cast_fields_sql(relation, stripped=False)}) WHERE senior_citizen IS NOT NULL
    ),
    fillers AS MATERIALIZED (SELECT {medians}, {join_sql(MODE_IMPUTED_FIELDS, mode_sql)} FROM unfilled),
    bounds AS MATERIALIZED (SELECT {join_sql(WINSORIZED_FIELDS, bounds_sql)} FROM unfilled, fillers)"""


def build_scoring_ctes(relation: str) -> str:
    """Build the ``filled``, ``cleaned`` and ``features`` CTEs from typed rows.

    These must follow the CTEs from :func:`build_statistics_ctes`.
    """

    def impute_label_sql(field: str) -> str:
        fill_value = (
            "'Unknown'" if field in UNKNOWN_IMPUTED_FIELDS else f"{field}_filler"
        )
        return f"{strip(f'coalesce({field}, {fill_value})')} AS {field}"

    def winsorize_sql(field: str) -> str:
        return f"""CASE WHEN {field} < {field}_lower THEN {field}_lower
            WHEN {field} > {field}_upper THEN {field}_upper ELSE {field} END AS {field}"""

    return f"""
    filled AS (
        SELECT * REPLACE (coalesce(total_charges, tenure_months * monthly_charges) AS total_charges)
        FROM (
            SELECT r.* REPLACE (
                {join_sql(MEDIAN_IMPUTED_FIELDS, lambda f: f"coalesce({f}, {f}_filler) AS {f}")},
                {join_sql(CATEGORICAL_FIELDS, impute_label_sql)}
            ) FROM {relation} r, fillers
        )
    ),
    cleaned AS (SELECT filled.* REPLACE ({join_sql(WINSORIZED_FIELDS, winsorize_sql)}) FROM filled, bounds),
    features AS MATERIALIZED (
        SELECT *,
            {TENURE_GROUP_SQL} AS tenure_group,
            {CHARGE_GROUP_SQL} AS monthly_charges_group,
            {RISK_SCORE_SQL} AS churn_risk_score,
            if(churn_flag = 1, monthly_charges, 0) AS monthly_revenue_at_risk,
            monthly_charges * CASE contract_type WHEN 'Two Year' THEN 24 WHEN 'One Year' THEN 12
                ELSE 6 END AS projected_clv,
            (streaming_tv = 'Yes')::INT + (streaming_movies = 'Yes')::INT
                + (online_security = 'Yes')::INT + (tech_support = 'Yes')::INT
                + (phone_service = 'Yes')::INT AS engagement_score
        FROM (SELECT * REPLACE ({normalize_contract_sql("contract_type")} AS contract_type) FROM cleaned)
    )"""


# Landed exports: raw records, typed records and the latest raw record per customer.
EXPORT_CTES = f"""
    records AS (SELECT * REPLACE ({null_if_missing_sql("customer_id")} AS customer_id) FROM subscriber_records),
    typed_records AS ({cast_fields_sql("records")}),
    latest AS ({latest_per_customer_sql("records", "batch_id", "record_id")})"""

FEATURE_CTES = f"{EXPORT_CTES}, {build_statistics_ctes('latest')}, {build_scoring_ctes('unfilled')}"

# Change feed: deduplicated changes with fields cast to strings, and the resulting account state.
CHANGE_CTES = f"""
    changes AS (
        SELECT DISTINCT change_id, change_type, changed_at,
            {join_sql(FIELDS, lambda field: f"{field}::VARCHAR AS {field}")}
        FROM account_changes
    ),
    last_changes AS ({latest_per_customer_sql("changes", "changed_at", "change_id")}),
    accounts AS (SELECT * FROM last_changes WHERE change_type != 'delete')"""

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",][^,]*|'

# Delivered files: headers, data lines with their rejection reason (if any) and accepted records.
DELIVERY_CTES = rf"""
    split_lines AS MATERIALIZED (
        SELECT *,
            CASE WHEN regexp_full_match(content || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)*') THEN [
                if(token LIKE '"%', replace(token[2:-2], '""', '"'), token)
                FOR token IN regexp_extract_all(content || ',', '({_CSV_FIELD_PATTERN}),', 1)
            ] END AS fields
        FROM (
            SELECT *, regexp_replace(
                if(line_no = 1, regexp_replace(line_text, '^\x{{FEFF}}', ''), line_text), '\r$', ''
            ) AS content
            FROM csv_lines
        )
        WHERE content != ''
    ),
    headers AS (SELECT file_id, fields AS names FROM split_lines WHERE line_no = 1),
    judged_lines AS (
        SELECT *, CASE
            WHEN list_has_all(names, {list(FIELDS)}) IS NOT TRUE THEN 'bad_header'
            WHEN fields IS NULL THEN 'bad_quote'
            WHEN len(fields) > len(names) THEN 'too_many_fields'
            WHEN fields = names THEN 'repeated_header' END AS reason
        FROM split_lines LEFT JOIN headers USING (file_id) WHERE line_no > 1
    ),
    delivered AS MATERIALIZED (
        SELECT file_id, line_no,
            {join_sql(FIELDS, lambda f: null_if_missing_sql(f"fields[list_position(names, '{f}')]") + f" AS {f}")}
        FROM judged_lines WHERE reason IS NULL
    ),
    last_delivered AS ({latest_per_customer_sql("delivered", "file_id", "line_no")})"""

SEGMENTS_SQL = f"SELECT {KEY_LIST}, {measures_sql()} FROM features GROUP BY ALL ORDER BY {KEY_LIST}"

RISK_ORDER = "churn_risk_score DESC, customer_id NULLS LAST"
DETAIL_SQL = f"""SELECT {DETAIL_LIST} FROM features WHERE churn_risk_score >= 50
    ORDER BY {RISK_ORDER} LIMIT 10000"""

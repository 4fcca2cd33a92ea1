"""DuckDB SQL equivalents of the queries in :mod:`holdfast.plans.steps`."""

from holdfast.plans.inputs_sql import (
    EXPORT_CTES,
    FEATURE_CTES,
    KEY_LIST,
    RISK_ORDER,
    measures_sql,
)
from holdfast.schema import (
    WINSORIZED_FIELDS,
    DETAIL_COLUMNS,
    MEDIAN_IMPUTED_FIELDS,
    MODE_IMPUTED_FIELDS,
    NUMERIC_FIELDS,
    UNKNOWN_IMPUTED_FIELDS,
)


def _select_customer_columns_sql(cte_name: str, *columns: str) -> str:
    return (
        f"WITH {FEATURE_CTES} SELECT customer_id, {', '.join(columns)} FROM {cte_name}"
    )


NORMALIZE_FLAG = f"WITH {EXPORT_CTES} SELECT record_id, churn_flag FROM typed_records"
COERCE_NUMERIC = f"WITH {EXPORT_CTES} SELECT record_id, {', '.join(NUMERIC_FIELDS)} FROM typed_records"

IMPUTE_MEDIAN = _select_customer_columns_sql("filled", *MEDIAN_IMPUTED_FIELDS)
DERIVE_TOTAL_CHARGES = _select_customer_columns_sql("filled", "total_charges")
IMPUTE_MODE = _select_customer_columns_sql("filled", *MODE_IMPUTED_FIELDS)
FILL_UNKNOWN = _select_customer_columns_sql("filled", *UNKNOWN_IMPUTED_FIELDS)
WINSORIZE = _select_customer_columns_sql("cleaned", *WINSORIZED_FIELDS)

TENURE_GROUP = _select_customer_columns_sql("features", "tenure_months", "tenure_group")
MONTHLY_CHARGES_GROUP = _select_customer_columns_sql(
    "features", "monthly_charges", "monthly_charges_group"
)
NORMALIZE_CONTRACT = _select_customer_columns_sql("features", "contract_type")
CHURN_RISK_SCORE = _select_customer_columns_sql("features", "churn_risk_score")
MONTHLY_REVENUE_AT_RISK = _select_customer_columns_sql(
    "features", "monthly_revenue_at_risk"
)
PROJECTED_CLV = _select_customer_columns_sql("features", "projected_clv")
ENGAGEMENT_SCORE = _select_customer_columns_sql("features", "engagement_score")

SEGMENT_AGGREGATE = f"""WITH {FEATURE_CTES}
SELECT {KEY_LIST}, {measures_sql(rounded=False)} FROM features GROUP BY ALL"""

HIGH_RISK_COUNT = f"""WITH {FEATURE_CTES}
SELECT {KEY_LIST}, count(*) FILTER (churn_risk_score >= 60) AS high_risk_customers
FROM features GROUP BY ALL"""

ROUND_MEASURES = f"WITH {FEATURE_CTES} SELECT {KEY_LIST}, {measures_sql()} FROM features GROUP BY ALL"
SEGMENT_ORDER = (
    f"WITH {FEATURE_CTES} SELECT DISTINCT {KEY_LIST} FROM features ORDER BY ALL"
)

HIGH_RISK_FILTER = f"{CHURN_RISK_SCORE} WHERE churn_risk_score >= 50"
TOP_N_BY_RISK = f"{CHURN_RISK_SCORE} ORDER BY {RISK_ORDER} LIMIT 10000"
DETAIL_PROJECTION = _select_customer_columns_sql("features", *DETAIL_COLUMNS[1:])

"""DuckDB SQL reference implementations of the queries in :mod:`holdfast.plans.customers`."""

from holdfast.plans.inputs_sql import (
    DELIVERY_CTES,
    DETAIL_LIST,
    EXPORT_CTES,
    FEATURE_CTES,
    FIELD_LIST,
    join_sql,
    build_statistics_ctes,
    build_scoring_ctes,
    strip,
    cast_fields_sql,
)
from holdfast.schema import WINSORIZED_FIELDS, MEDIAN_IMPUTED_FIELDS

DEDUP_KEEP_LAST = f"""WITH {EXPORT_CTES}
SELECT *, count(*) OVER (PARTITION BY customer_id) AS record_count FROM records
QUALIFY record_id IN (SELECT record_id FROM latest)"""

TYPED_RECORDS = (
    f"WITH {EXPORT_CTES} SELECT record_id, batch_id, {FIELD_LIST} FROM typed_records"
)

CLEAN_CUSTOMERS = f"WITH {FEATURE_CTES} SELECT {FIELD_LIST} FROM cleaned"

CUSTOMER_FEATURES = f"""WITH {FEATURE_CTES}
SELECT {FIELD_LIST}, tenure_group, monthly_charges_group, churn_risk_score,
    monthly_revenue_at_risk, projected_clv, engagement_score
FROM features"""


def _impute_by_service_sql(field: str) -> str:
    return f"coalesce({field}, round(median({field}) OVER service, 6), {field}_filler) AS {field}"


def _winsorize_by_service_sql(field: str) -> str:
    lower, upper = (
        f"round(quantile_cont({field}, {p}) OVER service, 6)" for p in (0.01, 0.99)
    )
    return f"least(greatest({field}, {lower}), {upper}) AS {field}"


CLEAN_BY_SERVICE = f"""WITH {FEATURE_CTES},
grouped AS (
    SELECT * REPLACE (
        {strip("coalesce(internet_service, internet_service_filler)")} AS internet_service
    ) FROM unfilled, fillers
),
filled_by_service AS (
    SELECT * REPLACE ({join_sql(MEDIAN_IMPUTED_FIELDS, _impute_by_service_sql)})
    FROM grouped WINDOW service AS (PARTITION BY internet_service)
)
SELECT customer_id, internet_service, {join_sql(WINSORIZED_FIELDS, _winsorize_by_service_sql)},
    coalesce(f.total_charges, f.tenure_months * f.monthly_charges) AS total_charges,
    last_activity_days
FROM filled_by_service f WINDOW service AS (PARTITION BY internet_service)"""

SCORE_WITH_SAVED_STATISTICS = f"""WITH {EXPORT_CTES}, {build_statistics_ctes("latest")}, {DELIVERY_CTES},
arrivals AS ({cast_fields_sql("last_delivered", stripped=False)}), {build_scoring_ctes("arrivals")}
SELECT {DETAIL_LIST} FROM features WHERE senior_citizen IS NOT NULL"""

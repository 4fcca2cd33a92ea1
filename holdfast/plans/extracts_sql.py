"""DuckDB reference queries for :mod:`holdfast.plans.extracts`."""

from holdfast.operators.measures import MEASURES
from holdfast.plans.inputs_sql import (
    CHANGE_CTES,
    DETAIL_SQL,
    EXPORT_CTES,
    FEATURE_CTES,
    SEGMENTS_SQL,
    exact_sum_sql,
    build_statistics_ctes,
    latest_per_customer_sql,
    build_scoring_ctes,
)
from holdfast.schema import DETAIL_COLUMNS, SEGMENT_KEYS

SEGMENT_EXTRACT = f"WITH {FEATURE_CTES} {SEGMENTS_SQL}"

HIGH_RISK_DETAIL = f"WITH {FEATURE_CTES} {DETAIL_SQL}"

EXPORT_MANIFEST = f"""WITH {FEATURE_CTES},
datasets AS (
    SELECT 'segments' AS dataset, count(*) AS row_count,
        '{",".join((*SEGMENT_KEYS, *MEASURES))}' AS column_names,
        coalesce(sum(total_customers), 0)::BIGINT AS customers,
        {exact_sum_sql("revenue_at_risk")} AS revenue_at_risk
    FROM ({SEGMENTS_SQL})
    UNION ALL
    SELECT 'detail', count(*), '{",".join(DETAIL_COLUMNS)}', count(customer_id),
        {exact_sum_sql("monthly_revenue_at_risk")}
    FROM ({DETAIL_SQL})
)
SELECT dataset, unnest(['csv', 'parquet']) AS file_format, * EXCLUDE (dataset) FROM datasets"""

PARQUET_MANIFEST = f"SELECT * FROM ({EXPORT_MANIFEST}) WHERE file_format = 'parquet'"

DATABASE_DETAIL = f"WITH {CHANGE_CTES}, {build_statistics_ctes('accounts')}, {build_scoring_ctes('unfilled')} {DETAIL_SQL}"

_IS_DELETED = "coalesce(customer_id IN (FROM deleted), false)"


def _purge_counts_sql(stage: str, condition: str) -> str:
    return f"""(WITH {EXPORT_CTES}, {CHANGE_CTES},
    deleted AS (SELECT customer_id FROM last_changes WHERE change_type = 'delete'),
    kept AS (FROM records WHERE {condition}),
    chosen AS ({latest_per_customer_sql("kept", "batch_id", "record_id")}),
    {build_statistics_ctes("chosen")}, {build_scoring_ctes("unfilled")}
    SELECT '{stage}' AS moment, 'records' AS dataset, count(*) AS row_count,
        count(DISTINCT customer_id) AS customers, count(*) FILTER ({_IS_DELETED}) AS deleted_rows,
        NULL::DOUBLE AS revenue_at_risk
    FROM kept
    UNION ALL
    SELECT '{stage}', 'segments', count(*), coalesce(sum(total_customers), 0)::BIGINT, NULL,
        {exact_sum_sql("revenue_at_risk")}
    FROM ({SEGMENTS_SQL})
    UNION ALL
    SELECT '{stage}', 'detail', count(*), count(customer_id), count(*) FILTER ({_IS_DELETED}),
        {exact_sum_sql("monthly_revenue_at_risk")}
    FROM ({DETAIL_SQL}))"""


PURGE_DELETED_ACCOUNTS = f"""
{_purge_counts_sql("before", "true")} UNION ALL {_purge_counts_sql("after", f"NOT {_IS_DELETED}")}"""

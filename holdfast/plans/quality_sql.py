"""DuckDB reference queries for the non-approximate results of :mod:`holdfast.plans.quality`."""

from holdfast.plans.inputs_sql import (
    CHANGE_CTES,
    CHARGE_GROUP_SQL,
    DETAIL_SQL,
    EXPORT_CTES,
    FEATURE_CTES,
    SEGMENTS_SQL,
    TENURE_GROUP_SQL,
    ascii_upper_sql,
    join_sql,
    is_known_contract_sql,
    parse_double_sql,
    null_if_missing_sql,
    strip,
    cast_fields_sql,
)
from holdfast.schema import (
    WINSORIZED_FIELDS,
    DECLARED_LABELS,
    FIELDS,
    MEDIAN_IMPUTED_FIELDS,
    MODE_IMPUTED_FIELDS,
    NUMERIC_FIELDS,
    UNKNOWN_IMPUTED_FIELDS,
)

_UNION = " UNION ALL "


def _imputation_metrics_sql(field: str) -> str:
    return f"""SELECT 'impute', '{field}', 'filled', count(*) FROM unfilled WHERE {field} IS NULL
    UNION ALL SELECT 'impute', '{field}', 'median', {field}_filler FROM fillers"""


def _clamp_metrics_sql(field: str) -> str:
    return f"""SELECT 'clamp', '{field}', 'lower', {field}_lower FROM bounds
    UNION ALL SELECT 'clamp', '{field}', 'upper', {field}_upper FROM bounds
    UNION ALL SELECT 'clamp', '{field}', 'clamped', count(*) FROM filled, bounds
        WHERE {field} < {field}_lower OR {field} > {field}_upper"""


CLEANING_AUDIT = f"""WITH {FEATURE_CTES}
SELECT 'dedup' AS step, 'customer_id' AS field_name, 'removed' AS metric,
    ((SELECT count(*) FROM records) - count(*))::DOUBLE AS metric_value FROM latest
UNION ALL SELECT 'cast', 'senior_citizen', 'set_aside', count(*) - (SELECT count(*) FROM unfilled)
    FROM latest
UNION ALL {join_sql(MEDIAN_IMPUTED_FIELDS, _imputation_metrics_sql, _UNION)}
UNION ALL SELECT 'derive', 'total_charges', 'filled', count(*) FROM unfilled
    WHERE total_charges IS NULL
UNION ALL {join_sql(WINSORIZED_FIELDS, _clamp_metrics_sql, _UNION)}"""

RUN_SUMMARY = f"""WITH {FEATURE_CTES}
SELECT (SELECT count(*) FROM subscriber_records) AS raw_rows,
    (SELECT count(*)::INT FROM (DESCRIBE subscriber_records)) AS raw_columns,
    (SELECT count(*) FROM features) AS customers,
    (SELECT count(*) FROM ({SEGMENTS_SQL})) AS segment_rows,
    (SELECT count(*) FROM ({DETAIL_SQL})) AS detail_rows"""


def _repair_log_sql(
    field: str, repair_type: str, condition: str = "", new_value: str = ""
) -> str:
    new_value = new_value or f"filled.{field}"
    new_number, new_label = (
        (new_value, "NULL") if field in NUMERIC_FIELDS else ("NULL", new_value)
    )
    return f"""SELECT latest.customer_id, '{field}' AS field_name, '{repair_type}' AS repair,
        latest.{field} AS raw_value, {new_number}::DOUBLE AS new_number,
        {new_label}::VARCHAR AS new_label
    FROM stages WHERE {condition or f"unfilled.{field} IS NULL"}"""


_REPAIRS = [
    *(_repair_log_sql(field, "median") for field in MEDIAN_IMPUTED_FIELDS),
    _repair_log_sql("total_charges", "derived"),
    *(_repair_log_sql(field, "mode") for field in MODE_IMPUTED_FIELDS),
    *(_repair_log_sql(field, "unknown") for field in UNKNOWN_IMPUTED_FIELDS),
    *(
        _repair_log_sql(f, "clamped", f"cleaned.{f} != filled.{f}", f"cleaned.{f}")
        for f in WINSORIZED_FIELDS
    ),
    _repair_log_sql(
        "contract_type",
        "contract_default",
        f"NOT {is_known_contract_sql('cleaned.contract_type')}",
        "'Month-to-Month'",
    ),
]

REPAIR_LOG = f"""WITH {FEATURE_CTES},
stages AS MATERIALIZED (
    SELECT latest, unfilled, filled, cleaned FROM latest
    JOIN unfilled USING (record_id) JOIN filled USING (record_id) JOIN cleaned USING (record_id)
)
{_UNION.join(_REPAIRS)}"""


def _raw_values_sql(field: str) -> str:
    return f"""SELECT batch_id, '{field}' AS field_name, {null_if_missing_sql(field)} AS text,
        {field in NUMERIC_FIELDS} AS is_numeric FROM subscriber_records"""


COLUMN_PROFILE = f"""
SELECT batch_id, field_name, count(*) AS records, count(*) - count(text) AS missing_values,
    count(*) FILTER (text != {strip("text")}) AS padded_values,
    count(DISTINCT text) AS distinct_values, max(length(text))::INT AS max_length,
    if(is_numeric, count(text) - count(parsed), NULL) AS junk_values,
    min(parsed) AS min_number, max(parsed) AS max_number
FROM (
    SELECT *, if(is_numeric, {parse_double_sql("text")}, NULL) AS parsed
    FROM ({join_sql(FIELDS, _raw_values_sql, _UNION)})
)
GROUP BY batch_id, field_name, is_numeric"""


def _undeclared_labels_sql(field: str) -> str:
    declared_labels = list(DECLARED_LABELS[field])
    return f"""SELECT '{field}' AS field_name, {field} AS label_value, count(*) AS records,
        count(DISTINCT customer_id) AS customers, min(batch_id) AS first_batch_id,
        any_value([d FOR d IN {declared_labels} IF upper(d) = {ascii_upper_sql(field)}][1]) AS suggested_label
    FROM typed_records WHERE {field} NOT IN {declared_labels} GROUP BY {field}"""


LABEL_DOMAIN_CHECK = (
    f"WITH {EXPORT_CTES} {join_sql(DECLARED_LABELS, _undeclared_labels_sql, _UNION)}"
)


def _quartiles_sql(field: str) -> str:
    return f"""SELECT customer_id, '{field}' AS field_name, {field} AS field_value,
        quantile_cont({field}, 0.25) OVER () AS q1, quantile_cont({field}, 0.75) OVER () AS q3
    FROM numbers"""


IQR_OUTLIERS = f"""WITH {EXPORT_CTES}, numbers AS ({cast_fields_sql("latest")})
SELECT customer_id, field_name, field_value,
    round(q1 - 1.5 * (q3 - q1), 6) AS lower_fence, round(q3 + 1.5 * (q3 - q1), 6) AS upper_fence
FROM ({join_sql(NUMERIC_FIELDS, _quartiles_sql, _UNION)})
WHERE field_value < lower_fence OR field_value > upper_fence"""

_DRIFT_CLASSES = {
    "tenure_months": TENURE_GROUP_SQL,
    "monthly_charges": CHARGE_GROUP_SQL,
    "last_activity_days": "(last_activity_days > 30)::VARCHAR",
} | {field: field for field in MODE_IMPUTED_FIELDS}


def _drift_bins_sql(field: str) -> str:
    return f"""SELECT batch_id, '{field}' AS field_name,
        if({field} IS NULL, 'null', 'value ' || {_DRIFT_CLASSES[field]}) AS class
    FROM typed_records"""


FEATURE_DRIFT = f"""WITH {EXPORT_CTES},
shares AS (
    SELECT batch_id AS source, field_name, class,
        count(*) / sum(count(*)) OVER (PARTITION BY batch_id, field_name) AS share
    FROM ({join_sql(_DRIFT_CLASSES, _drift_bins_sql, _UNION)}) GROUP BY batch_id, field_name, class
),
steps AS (
    SELECT batch_id, lag(batch_id) OVER (ORDER BY batch_id) AS previous_batch_id
    FROM (SELECT DISTINCT batch_id FROM records) QUALIFY previous_batch_id IS NOT NULL
),
pairs AS (
    SELECT batch_id, field_name, previous_batch_id, class,
        greatest(max(share) FILTER (source = batch_id), 1e-4) AS a,
        greatest(max(share) FILTER (source = previous_batch_id), 1e-4) AS b
    FROM steps JOIN shares ON source IN (batch_id, previous_batch_id) GROUP BY 1, 2, 3, 4
)
SELECT batch_id, field_name, previous_batch_id, sum((a - b) * ln(a / b)) AS psi
FROM pairs GROUP BY ALL"""


def _conflicting_field_sql(field: str) -> str:
    return f"if(count(DISTINCT [{field}]) > 1, '{field}', NULL)"


DUPLICATE_CONFLICTS = f"""WITH {EXPORT_CTES}
SELECT batch_id, customer_id, count(*) AS records,
    count(DISTINCT row({", ".join(FIELDS[1:])})) AS versions,
    concat_ws(',', {join_sql(FIELDS[1:], _conflicting_field_sql)}) AS conflicting_fields,
    max(record_id) AS last_record_id
FROM typed_records WHERE customer_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1"""

CUSTOMER_ID_VARIANTS = f"""WITH {EXPORT_CTES},
ids AS (
    SELECT customer_id, count(*) AS records, {ascii_upper_sql(strip("customer_id"))} AS plain
    FROM records GROUP BY customer_id
)
SELECT customer_id,
    if(regexp_full_match(plain, '[0-9]+'), coalesce(nullif(ltrim(plain, '0'), ''), '0'), plain)
        AS canonical_id,
    records, count(*) OVER (PARTITION BY canonical_id) AS spellings,
    row_number() OVER (PARTITION BY canonical_id ORDER BY records DESC, customer_id) = 1 AS is_main
FROM ids WHERE plain != '' QUALIFY spellings > 1"""

LATE_RECORDS = f"""WITH {EXPORT_CTES},
judged AS (
    SELECT *, customer_id IS NOT NULL AND updated_at < max(updated_at)
        OVER (PARTITION BY customer_id ORDER BY batch_id, record_id) AS is_stale,
        record_id IN (SELECT record_id FROM latest) AS is_last
    FROM records
)
SELECT batch_id, count(*) AS records, count(*) - count(updated_at) AS undated,
    if(period_start IS NULL, NULL, count(*) FILTER (updated_at < period_start)) AS late,
    if(period_start IS NULL, NULL, count(*) FILTER (updated_at >= period_end)) AS premature,
    count(*) FILTER (is_stale) AS stale, count(*) FILTER (is_stale AND is_last) AS stale_survivors
FROM judged LEFT JOIN load_batches USING (batch_id) GROUP BY batch_id, period_start"""


def _mismatched_field_sql(field: str) -> str:
    stored_expr, exported_expr = (
        (
            ascii_upper_sql(f"{alias}.{field}")
            if field in MODE_IMPUTED_FIELDS
            else f"round({alias}.{field}, 6)"
        )
        for alias in ("stored", "exported")
    )
    return f"if({stored_expr} IS DISTINCT FROM {exported_expr}, '{field}', NULL)"


SOURCE_RECONCILIATION = f"""WITH {EXPORT_CTES}, {CHANGE_CTES},
compared AS (
    SELECT customer_id, change_id, record_id, change_type,
        concat_ws(',', {join_sql(("churn_flag", "monthly_charges", *MODE_IMPUTED_FIELDS), _mismatched_field_sql)})
            AS differences
    FROM ({cast_fields_sql("last_changes")}) AS stored
    LEFT JOIN ({cast_fields_sql("latest")}) AS exported USING (customer_id)
)
SELECT customer_id, change_id, record_id,
    CASE WHEN change_type = 'delete' THEN 'deleted' WHEN record_id IS NULL THEN 'not_exported'
        WHEN differences = '' THEN 'agrees' ELSE 'differs' END AS match_status,
    if(match_status = 'differs', differences, NULL) AS differing_fields
FROM compared"""

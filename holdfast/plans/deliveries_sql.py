"""DuckDB SQL reference implementations of the queries in :mod:`holdfast.plans.deliveries`."""

from holdfast.plans.inputs_sql import (
    DELIVERY_CTES,
    EXPORT_CTES,
    FIELD_LIST,
    join_sql,
    parse_double_sql,
    null_if_missing_sql,
    parse_tinyint_sql,
)
from holdfast.schema import FIELDS

_PRESENT_FIELDS = join_sql(
    FIELDS, lambda field: f"{null_if_missing_sql(field)} AS {field}"
)

CSV_SCAN = f"WITH {DELIVERY_CTES} SELECT * FROM delivered"

VALIDATE_SCHEMA = f"""WITH {DELIVERY_CTES},
listed AS (
    SELECT file_id, coalesce(names, []) AS names, {list(FIELDS)} AS required
    FROM (SELECT file_id FROM csv_files UNION SELECT file_id FROM csv_lines)
    LEFT JOIN headers USING (file_id)
),
files AS (
    SELECT *, [names[i] FOR i IN generate_series(1, len(names))
        IF list_position(names, names[i]) = i] AS firsts
    FROM listed
)
SELECT file_id, len(names)::INT AS column_count, list_has_all(names, required) AS is_valid,
    coalesce(array_to_string([n FOR n IN required IF n NOT IN names], ','), '') AS missing_columns,
    coalesce(array_to_string([n FOR n IN firsts IF n NOT IN required], ','), '') AS extra_columns,
    coalesce(array_to_string([n FOR n IN firsts IF len([m FOR m IN names IF m = n]) > 1], ','), '')
        AS repeated_columns
FROM files"""

CSV_QUARANTINE = f"""WITH {DELIVERY_CTES}
SELECT file_id, line_no, reason, line_text FROM judged_lines WHERE reason IS NOT NULL"""

DELIVERY_RECONCILIATION = """WITH contents AS (
    SELECT file_id, source_system, declared_rows,
        count(*) FILTER (line_no > 1 AND line_text NOT IN ('', chr(13))) AS data_lines,
        list(line_text ORDER BY line_no) AS all_lines
    FROM csv_files LEFT JOIN csv_lines USING (file_id) GROUP BY ALL
)
SELECT * EXCLUDE (all_lines),
    CASE WHEN declared_rows IS NULL THEN 'undeclared' WHEN data_lines < declared_rows THEN 'short'
        WHEN data_lines > declared_rows THEN 'excess' ELSE 'complete' END AS count_status,
    (SELECT min(file_id) FROM contents other WHERE other.file_id < this.file_id
        AND other.all_lines = this.all_lines AND this.data_lines > 0) AS duplicate_of
FROM contents this"""

CAST_STRICT = f"""WITH {DELIVERY_CTES}
SELECT file_id, line_no, customer_id, senior_citizen AS raw_value,
    CASE WHEN senior_citizen IS NULL THEN 'missing'
        WHEN {parse_double_sql("senior_citizen")} IS NULL THEN 'junk' ELSE 'out_of_range' END AS reason,
    EXISTS (FROM last_delivered l WHERE l.file_id = d.file_id AND l.line_no = d.line_no) AS is_fatal
FROM delivered d WHERE {parse_tinyint_sql("senior_citizen")} IS NULL"""

UNION_BATCHES = f"""WITH {DELIVERY_CTES}
SELECT row_number() OVER (ORDER BY origin = 'file', origin_id, origin_row) - 1 AS row_position, *
FROM (
    SELECT 'batch' AS origin, batch_id AS origin_id, record_id AS origin_row, {_PRESENT_FIELDS}
    FROM subscriber_records
    UNION ALL SELECT 'file', * FROM delivered
)"""

MERGE_DELIVERED_FILES = f"""WITH {EXPORT_CTES}, {DELIVERY_CTES},
kept AS (SELECT {_PRESENT_FIELDS} FROM latest),
incoming AS (SELECT {FIELD_LIST} FROM last_delivered)
SELECT *, 'kept' AS merge_action
FROM kept ANTI JOIN incoming ON kept.customer_id IS NOT DISTINCT FROM incoming.customer_id
UNION ALL SELECT *, 'unchanged' FROM (FROM incoming INTERSECT FROM kept)
UNION ALL
SELECT *, if(
    EXISTS (FROM kept WHERE kept.customer_id IS NOT DISTINCT FROM different.customer_id),
    'updated', 'inserted')
FROM (FROM incoming EXCEPT FROM kept) different"""

"""Builders for small test inputs. All customers, notes and file contents are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from holdfast.schema import FIELDS
from holdfast.sources.tables import ACCOUNT_CHANGES_SCHEMA, SUBSCRIBER_RECORDS_SCHEMA

BASE_DATETIME = datetime(2024, 1, 1)
HEADER = ",".join(FIELDS)
LINES_SCHEMA = "file_id BIGINT, line_no BIGINT, line_text STRING"

# An account that triggers no risk rules.
LOW_RISK_ACCOUNT = {
    "churn_flag": 0,
    "tenure_months": 24,
    "monthly_charges": 50.0,
    "total_charges": 1200.0,
    "contract_type": "One Year",
    "payment_method": "Credit Card",
    "internet_service": "DSL",
    "phone_service": "Yes",
    "gender": "Female",
    "senior_citizen": 0,
    "partner": "No",
    "dependents": "No",
    "tech_support": "Yes",
    "online_security": "No",
    "streaming_tv": "No",
    "streaming_movies": "No",
    "paperless_billing": "No",
    "num_products": 2,
    "last_activity_days": 5,
}

# Overrides that raise the risk score of LOW_RISK_ACCOUNT to 70.
HIGH_RISK_FIELDS = {
    "contract_type": "Month-to-Month",
    "tenure_months": 3,
    "last_activity_days": 45,
}

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "TINYINT": pa.int8(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def record(customer_id: str | None, batch_id: int = 1, **fields: object) -> dict:
    """Build an exported record from ``LOW_RISK_ACCOUNT`` and overrides, with fields as strings."""
    string_fields = {
        name: _str_or_none(value) for name, value in (LOW_RISK_ACCOUNT | fields).items()
    }
    return {"batch_id": batch_id, "customer_id": customer_id, **string_fields}


def numbered(records: Iterable[dict]) -> list[dict]:
    """Return the records with sequential record IDs."""
    return [row | {"record_id": record_id} for record_id, row in enumerate(records)]


def make_change(
    change_id: int,
    customer_id: str,
    day: float,
    change_type: str = "update",
    **fields: object
) -> dict:
    """Build a change feed row committed and received ``day`` days after ``BASE_DATETIME``."""
    timestamp = BASE_DATETIME + timedelta(days=day)
    keys = {
        "change_id": change_id,
        "customer_id": customer_id,
        "change_type": change_type,
    }
    account = {} if change_type == "delete" else LOW_RISK_ACCOUNT
    return keys | {"changed_at": timestamp, "received_at": timestamp} | account | fields


def make_csv_line(
    customer_id: str, columns: Iterable[str] = FIELDS, **fields: object
) -> str:
    """Format a record as a CSV line, without adding any quoting."""
    row = record(customer_id, **fields)
    return ",".join(row.get(column) or "" for column in columns)


def make_arrow_table(rows: Iterable[Mapping | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from mappings or tuples and a flat Spark DDL schema."""
    columns = [column.split() for column in schema.split(", ")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    row_dicts = [
        dict(zip(arrow_schema.names, r)) if isinstance(r, tuple) else r for r in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: str
) -> DataFrame:
    """Build a DataFrame from mappings or tuples."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_records_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of exported records, assigning record IDs in input order."""
    return make_df(spark, numbered(records), SUBSCRIBER_RECORDS_SCHEMA)


def make_changes_df(spark: SparkSession, changes: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of change feed rows."""
    return make_df(spark, changes, ACCOUNT_CHANGES_SCHEMA)


def make_lines_df(spark: SparkSession, files: Mapping[int, list[str]]) -> DataFrame:
    """Build a DataFrame with one numbered row per line of the delivered files."""
    rows = [
        (file_id, n, text)
        for file_id, lines in files.items()
        for n, text in enumerate(lines, start=1)
    ]
    return make_df(spark, rows, LINES_SCHEMA)


def _str_or_none(value: object) -> str | None:
    return None if value is None else str(value)

"""Type coercion for raw fields. Malformed values never raise an error.

Each step converts whichever of its fields are present and passes other columns through, so a job
can prune columns first. Input fields may be strings or already typed, as from a database.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from holdfast.functions import text
from holdfast.functions.numeric import finite_or_null
from holdfast.functions.sql import existing_columns, with_sql
from holdfast.schema import FIELDS, CATEGORICAL_FIELDS, NUMERIC_FIELDS


def _is_text(df: DataFrame, field: str) -> bool:
    return isinstance(df.schema[field].dataType, StringType)


def nullify_missing_ids(records: DataFrame) -> DataFrame:
    """Replace missing ids with null, so they count as one customer. Other ids are unchanged."""
    return with_sql(records, customer_id=text.present("customer_id"))


def nullify_missing_fields(records: DataFrame) -> DataFrame:
    """Replace missing-value tokens with null in the twenty fields, leaving them as raw strings."""
    return with_sql(
        records,
        **{field: text.present(field) for field in existing_columns(records, FIELDS)},
    )


def normalize_flag(records: DataFrame) -> DataFrame:
    """Normalize ``churn_flag`` to 1 for yes, 1 or true, and to 0 for everything else."""
    if "churn_flag" not in records.columns:
        return records
    if _is_text(records, "churn_flag"):
        return with_sql(records, churn_flag=text.yes_flag("churn_flag"))
    return with_sql(records, churn_flag="TINYINT(DOUBLE(churn_flag) <=> 1)")


def coerce_numerics(records: DataFrame) -> DataFrame:
    """Cast the five numeric fields to finite doubles, with null for missing or invalid values."""
    numeric_exprs = {
        field: text.number(field) if _is_text(records, field) else finite_or_null(field)
        for field in existing_columns(records, NUMERIC_FIELDS)
    }
    return with_sql(records, **numeric_exprs)


def parse_senior_citizen(records: DataFrame) -> str:
    """Return a SQL expression that casts ``senior_citizen`` to tinyint, or null if unparseable."""
    if _is_text(records, "senior_citizen"):
        return text.small_integer("senior_citizen")
    return "try_cast(senior_citizen AS TINYINT)"


def coerce_senior_citizen(records: DataFrame) -> DataFrame:
    """Cast ``senior_citizen`` to tinyint, with null for unparseable values."""
    if "senior_citizen" not in records.columns:
        return records
    return with_sql(records, senior_citizen=parse_senior_citizen(records))


def coerce_fields(records: DataFrame) -> DataFrame:
    """Cast all non-id fields for imputation. Labels stay untrimmed, as padding affects the mode."""
    return _coerce_fields(records, read_label=text.present)


def to_typed_values(records: DataFrame) -> DataFrame:
    """Cast all non-id fields and trim labels. Nothing is imputed or dropped."""
    return _coerce_fields(records, read_label=text.label)


def to_typed_records(records: DataFrame) -> DataFrame:
    """Cast exported records to typed values and replace missing ids with null."""
    return to_typed_values(nullify_missing_ids(records))


def _coerce_fields(records: DataFrame, read_label: Callable[[str], str]) -> DataFrame:
    label_exprs = {
        field: read_label(f"STRING({field})")
        for field in existing_columns(records, CATEGORICAL_FIELDS)
    }
    return (
        records.transform(normalize_flag)
        .transform(coerce_numerics)
        .transform(coerce_senior_citizen)
        .transform(with_sql, **label_exprs)
    )

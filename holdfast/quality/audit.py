"""Audit reports for a cleaning run: summary metrics and a per-value repair log."""

from pyspark.sql import DataFrame

from holdfast.config import DEFAULT_SETTINGS, Settings
from holdfast.functions.scoring import is_known_contract
from holdfast.functions.sql import literal, aliased_columns, inline_rows, with_sql
from holdfast.operators.cleaning import Cleaning, clean_current_records, last_records
from holdfast.operators.extracts import count_extract_rows
from holdfast.operators.repairs import impute_missing, winsorize
from holdfast.schema import (
    WINSORIZED_FIELDS,
    EXPORT_ORDER,
    FIELDS,
    CATEGORICAL_FIELDS,
    MEDIAN_IMPUTED_FIELDS,
    MODE_IMPUTED_FIELDS,
    MONTH_TO_MONTH,
    UNKNOWN_IMPUTED_FIELDS,
)

AUDIT_INPUTS = (*MEDIAN_IMPUTED_FIELDS, "total_charges")

# Maps each imputation strategy to the fields it applies to.
_FIELDS_BY_IMPUTATION = {
    "median": MEDIAN_IMPUTED_FIELDS,
    "derived": ("total_charges",),
    "mode": MODE_IMPUTED_FIELDS,
    "unknown": UNKNOWN_IMPUTED_FIELDS,
}


def cleaning_audit(cleaning: Cleaning) -> DataFrame:
    """Report deduplication, rejection, imputation and winsorization metrics.

    Returns one row per step, field and metric.
    """
    medians = cleaning.statistics.medians
    bounds = cleaning.statistics.bounds

    def count_valid_where(condition: str) -> str:
        return f"count_if(senior_citizen IS NOT NULL AND {condition})"

    metrics = [
        ("dedup", "customer_id", "removed", f"{cleaning.raw_rows} - count(*)"),
        ("cast", "senior_citizen", "set_aside", "count_if(senior_citizen IS NULL)"),
    ]
    for field in MEDIAN_IMPUTED_FIELDS:
        metrics.append(
            ("impute", field, "filled", count_valid_where(f"{field} IS NULL"))
        )
        metrics.append(("impute", field, "median", literal(medians[field])))
    metrics.append(
        (
            "derive",
            "total_charges",
            "filled",
            count_valid_where("total_charges IS NULL"),
        )
    )
    for field in WINSORIZED_FIELDS:
        lower, upper = map(literal, bounds[field])
        is_out_of_bounds = f"coalesce({field}, {literal(medians[field])}) NOT BETWEEN {lower} AND {upper}"
        metrics.append(("clamp", field, "lower", lower))
        metrics.append(("clamp", field, "upper", upper))
        metrics.append(("clamp", field, "clamped", count_valid_where(is_out_of_bounds)))

    rows = (
        {
            "step": literal(step),
            "field_name": literal(field),
            "metric": literal(metric),
            "metric_value": f"DOUBLE({value})",
        }
        for step, field, metric, value in metrics
    )
    return cleaning.parsed.selectExpr(inline_rows(rows))


def run_summary(cleaning: Cleaning, raw_columns: int) -> DataFrame:
    """Return one row with the input size, cleaned customer count and both extract row counts."""
    row_counts = count_extract_rows(cleaning.features, cleaning.settings)
    return row_counts.select(
        *aliased_columns(
            raw_rows=f"{cleaning.raw_rows}L", raw_columns=str(raw_columns)
        ),
        "*",
    )


def build_repair_log(
    records: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per value that cleaning imputes or changes in each customer's last raw record."""
    fields_struct = f"struct({', '.join(field for fields in _FIELDS_BY_IMPUTATION.values() for field in fields)})"
    current_records = last_records(records.select(*EXPORT_ORDER, *FIELDS)).select(
        *FIELDS
    )
    cleaning = clean_current_records(
        with_sql(current_records, raw=fields_struct), settings
    )
    imputed = impute_missing(
        with_sql(cleaning.unfilled, typed=fields_struct), cleaning.statistics
    )
    winsorized = winsorize(with_sql(imputed, filled=fields_struct), cleaning.statistics)

    repair_entries = [
        _repair_entry_sql(field, strategy, f"typed.{field} IS NULL", f"filled.{field}")
        for strategy, fields in _FIELDS_BY_IMPUTATION.items()
        for field in fields
    ]
    repair_entries += [
        _repair_entry_sql(f, "clamped", f"{f} != filled.{f}", f)
        for f in WINSORIZED_FIELDS
    ]
    is_unknown_contract = f"NOT {is_known_contract('contract_type')}"
    repair_entries.append(
        _repair_entry_sql(
            "contract_type",
            "contract_default",
            is_unknown_contract,
            literal(MONTH_TO_MONTH),
        )
    )
    applied_repairs = f"array_compact(array({', '.join(repair_entries)}))"
    return winsorized.selectExpr("customer_id", f"inline({applied_repairs})")


def _repair_entry_sql(
    field: str, repair_type: str, condition: str, new_value: str
) -> str:
    """Build SQL for a repair log struct that is null unless ``condition`` is true."""
    new_number, new_label = (
        ("NULL", new_value) if field in CATEGORICAL_FIELDS else (new_value, "NULL")
    )
    entry = (
        f"'{field}' AS field_name, '{repair_type}' AS repair, raw.{field} AS raw_value, "
        f"DOUBLE({new_number}) AS new_number, STRING({new_label}) AS new_label"
    )
    return f"IF({condition}, struct({entry}), NULL)"

"""Checks on the deduplication assumptions: IDs are consistent and the last record is correct."""

from pyspark.sql import DataFrame

from holdfast.functions import text
from holdfast.functions.numeric import round_six_decimals
from holdfast.functions.sql import (
    case_when,
    literal,
    aliased_columns,
    concat_matching_names,
    with_sql,
)
from holdfast.operators.cleaning import last_records
from holdfast.operators.coercion import nullify_missing_ids, to_typed_values
from holdfast.operators.joins import lookup_join
from holdfast.operators.ordering import PartitionedOrdering, previous_max, next_value
from holdfast.schema import EXPORT_ORDER, FIELDS, MODE_IMPUTED_FIELDS
from holdfast.sources.changes import IS_DELETE, select_change_columns, last_changes
from holdfast.storage.scratch import materialize

_LEADING_ZEROS_PATTERN = r"^0+(?=[0-9]+\z)"


def _drop_missing_ids(records: DataFrame) -> DataFrame:
    return nullify_missing_ids(records).filter("customer_id IS NOT NULL")


def find_duplicate_conflicts(records: DataFrame) -> DataFrame:
    """Find customers with duplicate records within an export and list the conflicting fields."""
    keys = ["batch_id", "customer_id"]
    compared_fields = [field for field in FIELDS if field != "customer_id"]
    records_with_id = _drop_missing_ids(records).select(
        "record_id", *keys, *compared_fields
    )
    duplicate_keys = (
        records_with_id.groupBy(*keys).count().filter("count > 1").select(*keys)
    )
    duplicates = lookup_join(
        records_with_id, duplicate_keys, keys, spread_by=["record_id"]
    )

    versions = (
        to_typed_values(duplicates)
        .groupBy(*keys, *compared_fields)
        .agg(*aliased_columns(copies="count(*)", record_id="max(record_id)"))
    )
    conflict_conditions = {
        field: f"min({field}) != max({field}) OR count({field}) NOT IN (0, count(*))"
        for field in compared_fields
    }
    return versions.groupBy(*keys).agg(
        *aliased_columns(
            records="sum(copies)",
            versions="count(*)",
            conflicting_fields=concat_matching_names(conflict_conditions),
            last_record_id="max(record_id)",
        )
    )


def find_id_variants(records: DataFrame) -> DataFrame:
    """Find raw IDs that differ from another ID only in ASCII case, padding or leading zeros."""
    id_counts = (
        _drop_missing_ids(records)
        .groupBy("customer_id")
        .agg(*aliased_columns(records="count(*)"))
    )
    normalized_id = text.ascii_upper(text.strip("customer_id"))
    canonical_id = (
        f"regexp_replace({normalized_id}, {literal(_LEADING_ZEROS_PATTERN)}, '')"
    )
    ids = materialize(with_sql(id_counts, canonical_id=canonical_id), "ids")
    variant_groups = (
        ids.filter("canonical_id != ''")
        .groupBy("canonical_id")
        .agg(
            *aliased_columns(
                spellings="count(*)",
                main="min(struct(-records, customer_id)).customer_id",
            )
        )
        .filter("spellings > 1")
    )
    return lookup_join(
        ids, variant_groups, ["canonical_id"], spread_by=["customer_id"]
    ).selectExpr(
        "customer_id",
        "canonical_id",
        "records",
        "spellings",
        "customer_id = main AS is_main",
    )


def count_late_records(records: DataFrame, periods: DataFrame) -> DataFrame:
    """Count the records in each export that are stale or dated outside the export period.

    A record is stale if its ``updated_at`` is older than that of a preceding record for the same
    customer. A stale record survives deduplication if it is also the customer's last record.
    """
    timestamps = nullify_missing_ids(records).select(
        "customer_id", *EXPORT_ORDER, "updated_at"
    )
    ordering = PartitionedOrdering(timestamps, ["customer_id"], EXPORT_ORDER)
    windowed = ordering.scan(
        timestamps,
        newest_before=previous_max("updated_at"),
        next_record=next_value("record_id"),
    )
    period_bounds = periods.select("batch_id", "period_start", "period_end")
    with_periods = lookup_join(
        windowed, period_bounds, ["batch_id"], spread_by=["record_id"], how="left"
    )

    def count_outside_period(condition: str) -> str:
        return f"IF(count(period_start) > 0, count_if({condition}), NULL)"

    is_stale = "customer_id IS NOT NULL AND updated_at < newest_before"
    return with_periods.groupBy("batch_id").agg(
        *aliased_columns(
            records="count(*)",
            undated="count_if(updated_at IS NULL)",
            late=count_outside_period("updated_at < period_start"),
            premature=count_outside_period("updated_at >= period_end"),
            stale=f"count_if({is_stale})",
            stale_survivors=f"count_if({is_stale} AND next_record IS NULL)",
        )
    )


def reconcile_sources(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Compare each account's last change in the database with its last exported record."""
    normalized_exprs = {
        "churn_flag": "churn_flag",
        "monthly_charges": round_six_decimals("monthly_charges"),
    } | {field: text.ascii_upper(field) for field in MODE_IMPUTED_FIELDS}
    values_struct = (
        "struct("
        + ", ".join(f"{sql} AS {field}" for field, sql in normalized_exprs.items())
        + ")"
    )
    fields = ["customer_id", *normalized_exprs]

    accounts = to_typed_values(
        last_changes(select_change_columns(changes, fields))
    ).selectExpr(
        "customer_id", "change_id", "change_type", f"{values_struct} AS stored"
    )
    exports = to_typed_values(
        last_records(records.select(*EXPORT_ORDER, *fields))
    ).selectExpr("customer_id", "record_id", f"{values_struct} AS exported")
    differences = concat_matching_names(
        {f: f"NOT stored.{f} <=> exported.{f}" for f in normalized_exprs}
    )
    status = case_when(
        [
            (IS_DELETE, "'deleted'"),
            ("record_id IS NULL", "'not_exported'"),
            ("differences != ''", "'differs'"),
        ],
        otherwise="'agrees'",
    )
    compared = with_sql(
        accounts.join(exports, "customer_id", "left"), differences=differences
    )
    return with_sql(compared, match_status=status).selectExpr(
        "customer_id",
        "change_id",
        "record_id",
        "match_status",
        "IF(match_status = 'differs', differences, NULL) AS differing_fields",
    )

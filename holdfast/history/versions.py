"""Slowly changing dimension (SCD Type 2) history of accounts, built from the change feed."""

from pyspark.sql import DataFrame

from holdfast.functions.sql import with_sql
from holdfast.operators.coercion import to_typed_values
from holdfast.operators.ordering import (
    PartitionedOrdering,
    next_value,
    previous,
    running_sum,
)
from holdfast.schema import CHANGE_ORDER, MODE_IMPUTED_FIELDS
from holdfast.sources.changes import (
    IS_DELETE,
    select_change_columns,
    deduplicate_changes,
)
from holdfast.storage.scratch import materialize

TRACKED_COLUMNS = ("churn_flag", *MODE_IMPUTED_FIELDS, "monthly_charges")


def build_account_versions(changes_df: DataFrame) -> DataFrame:
    """Return one row per period in which an account existed with unchanged tracked values.

    A version starts when an account is created, is recreated or changes a tracked value, and ends
    at the next version or delete. Skewed accounts with many changes are processed in chunks.
    """
    typed_df = to_typed_values(
        deduplicate_changes(
            select_change_columns(changes_df, ["customer_id", *TRACKED_COLUMNS])
        )
    )
    state_expr = (
        f"struct({IS_DELETE} AS deleted, {', '.join(TRACKED_COLUMNS)}) AS state"
    )
    states_df = materialize(
        typed_df.selectExpr("customer_id", *CHANGE_ORDER, state_expr), "account-states"
    )
    ordering = PartitionedOrdering(states_df, ["customer_id"], CHANGE_ORDER)

    transitions_df = ordering.scan(states_df, earlier=previous("state")).filter(
        "NOT state <=> earlier"
    )
    transitions_df = materialize(
        with_sql(transitions_df, opens="BIGINT(NOT state.deleted)").drop("earlier"),
        "turns",
    )
    versions_df = ordering.scan(
        transitions_df,
        version_no=running_sum("opens"),
        valid_to=next_value("changed_at"),
    )
    return versions_df.filter("opens = 1").selectExpr(
        "customer_id",
        "version_no",
        "change_id",
        "changed_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        *(f"state.{field}" for field in TRACKED_COLUMNS),
    )

"""The billing database's CDC feed. Every row except a delete holds the full account record."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from holdfast.functions.sql import case_when, literal_list
from holdfast.operators.dedup import keep_last
from holdfast.schema import CHANGE_ORDER, FIELDS, require_fields

IS_DELETE = "change_type = 'delete'"


def select_change_columns(
    changes: DataFrame, fields: Iterable[str] = FIELDS
) -> DataFrame:
    """Validate the schema and select the ordering columns, change type and given account fields."""
    require_fields(changes.columns)
    return changes.select("change_id", "changed_at", "change_type", *fields)


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Drop duplicate changes. Rows with the same ``change_id`` are exact duplicates."""
    return changes.distinct()


def last_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each account.

    Deletes are kept as tombstones so that they supersede older changes that arrive late.
    """
    return keep_last(changes, ["customer_id"], CHANGE_ORDER)


def drop_deletes(changes: DataFrame) -> DataFrame:
    """Filter out deletes. Applied to the latest changes, this gives the current database state."""
    return changes.filter(f"NOT {IS_DELETE}").drop("change_type")


def split_by_received_at(changes: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the whole feed into consecutive ``received_at`` ranges of roughly equal row count."""
    epoch_seconds = "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', received_at)"
    quantiles = literal_list(i / num_batches for i in range(1, num_batches + 1))
    upper_bounds = changes.selectExpr(
        f"percentile_approx({epoch_seconds}, array({quantiles}), 100)"
    ).first()[0]
    branches = (
        (f"{epoch_seconds} <= {bound}", str(i))
        for i, bound in enumerate(upper_bounds or ())
    )
    batch_index_sql = case_when(branches, otherwise=str(num_batches - 1))
    return [changes.filter(f"{batch_index_sql} = {i}") for i in range(num_batches)]

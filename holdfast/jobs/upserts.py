"""Upsert delivered files and change feed events into current-state tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.numeric import finite_or_null
from holdfast.functions.sql import create_constant_df, existing_columns, with_sql
from holdfast.operators.cleaning import last_records
from holdfast.operators.coercion import nullify_missing_fields
from holdfast.operators.union import upsert_customers
from holdfast.schema import EXPORT_ORDER, FIELDS, require_fields
from holdfast.sources.changes import (
    select_change_columns,
    last_changes,
    split_by_received_at,
    drop_deletes,
)
from holdfast.sources.deliveries import Delivery
from holdfast.storage.kept_table import UpsertTable
from holdfast.storage.versioned_table import VersionedTable


class CustomerTable:
    """Stores each customer's current raw record and its ``merge_action`` from the latest merge.

    Every merge writes a new version and then commits it, so a failed merge changes nothing.
    """

    _SCHEMA = ", ".join(f"{column} STRING" for column in (*FIELDS, "merge_action"))

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._table = VersionedTable(spark, root)

    def read(self) -> DataFrame:
        """Return the latest version, or an empty DataFrame before the first merge."""
        if self._table.exists():
            return self._table.read()
        return create_constant_df(self._spark, [], self._SCHEMA)

    def merge_exports(self, records_df: DataFrame) -> None:
        """Upsert each customer's latest record from the landed exports."""
        require_fields(records_df.columns)
        self._merge(
            nullify_missing_fields(
                last_records(records_df.select(*EXPORT_ORDER, *FIELDS))
            )
        )

    def merge_delivery(self, delivery: Delivery) -> None:
        """Upsert each customer's latest record from a delivery."""
        self._merge(delivery.last_records)

    def _merge(self, incoming_df: DataFrame) -> None:
        self._table.replace(upsert_customers(self.read(), incoming_df))


class AccountTable:
    """A replica of the billing database, maintained from its change feed.

    Deleted accounts are retained as tombstones, which take precedence over older changes that
    arrive late. The result therefore does not depend on how the loads are ordered or split.
    """

    def __init__(
        self, spark: SparkSession, root: str, fields: Sequence[str] = FIELDS
    ) -> None:
        self._fields = fields
        self._table = UpsertTable(spark, root, "customer_id", last_changes)

    def apply(self, changes_df: DataFrame, load_id: int | None = None) -> None:
        """Merge a batch of changes, skipping it unread if ``load_id`` was already applied."""
        if load_id is None:
            last_load_id = self._table.last_load()
            load_id = 0 if last_load_id is None else last_load_id + 1
        self._table.upsert(select_change_columns(changes_df, self._fields), load_id)

    def backfill(self, changes_df: DataFrame, loads: int = 3) -> None:
        """Apply a large change feed in loads of roughly equal size, in arrival order."""
        for load_df in split_by_received_at(changes_df, loads):
            self.apply(load_df)

    def read(self) -> DataFrame:
        """Return each non-deleted account's latest change, with NaN and infinite charges as null."""
        accounts_df = drop_deletes(self._table.read())
        charge_columns = existing_columns(
            accounts_df, ["monthly_charges", "total_charges"]
        )
        return with_sql(
            accounts_df, **{field: finite_or_null(field) for field in charge_columns}
        )

"""Streaming jobs that maintain the latest customer records and the extracts derived from them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.config import DEFAULT_SETTINGS, Settings
from holdfast.jobs.extract import run_accounts_extract
from holdfast.jobs.upserts import AccountTable
from holdfast.operators.coercion import nullify_missing_ids, to_typed_values
from holdfast.operators.dedup import keep_last
from holdfast.schema import EXPORT_ORDER, FIELDS
from holdfast.sinks.extracts import ReleaseStore
from holdfast.storage.kept_table import UpsertTable
from holdfast.streaming.base import MicroBatchJob

_keep_latest_with_count = partial(
    keep_last, keys=["customer_id"], order=EXPORT_ORDER, summed=["record_count"]
)


class LatestCustomers(MicroBatchJob):
    """Maintains the latest exported record for each customer, regardless of arrival order."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._table = UpsertTable(
            spark, f"{root}/customers", "customer_id", _keep_latest_with_count
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch of records."""
        records_df = batch_df.selectExpr(
            "record_id", "batch_id", *FIELDS, "1L AS record_count"
        )
        self._table.upsert(nullify_missing_ids(records_df), batch_id)

    def read(self) -> DataFrame:
        """Return one typed row per customer, without imputation, with its running record count."""
        return to_typed_values(self._table.read())


class LiveExtracts(MicroBatchJob):
    """Applies the change feed to a database replica and republishes extracts per micro-batch.

    Statistics are refitted each time because one change can shift a median and so affect other
    customers. This scans all accounts, so choose a trigger interval that suits the table size.
    """

    def __init__(
        self, spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(spark, root)
        self.accounts = AccountTable(spark, f"{root}/accounts")
        self.releases = ReleaseStore(spark, f"{root}/published")
        self._settings = settings

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of changes and publish the updated extracts."""
        self.accounts.apply(batch_df, batch_id)
        release_metadata = {"micro_batch": batch_id}
        if self.releases.latest_notes() != release_metadata:
            draft = self.releases.new_draft()
            location = self.releases.folder(draft).location
            run_accounts_extract(self.accounts.read(), location, self._settings)
            self.releases.release(draft, release_metadata)

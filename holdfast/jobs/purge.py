"""Purge accounts deleted in the billing database from the retained exports and the extracts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from holdfast.config import DEFAULT_SETTINGS, Settings
from holdfast.functions.numeric import exact_sum
from holdfast.functions.sql import literal, aliased_columns, with_sql
from holdfast.functions.text import present
from holdfast.jobs.extract import publish
from holdfast.operators.cleaning import clean_records
from holdfast.operators.joins import lookup_join
from holdfast.schema import EXPORT_ORDER, require_fields
from holdfast.sinks.extracts import ExtractFolder
from holdfast.sources.changes import IS_DELETE, select_change_columns, last_changes
from holdfast.storage.scratch import scratch_scope
from holdfast.storage.versioned_table import VersionedTable


def get_deleted_account_ids(changes_df: DataFrame) -> DataFrame:
    """Return the ids whose latest change is a delete, excluding ids parsed as missing in exports."""
    latest_df = last_changes(select_change_columns(changes_df, ["customer_id"]))
    return latest_df.filter(
        f"{IS_DELETE} AND {present('customer_id')} IS NOT NULL"
    ).select("customer_id")


class RetainedExportStore:
    """Stores landed records under ``root/records`` and their extracts under ``root/published``.

    A purge commits a new version of the records, so a failed purge changes nothing. Superseded
    versions remain in storage until they are expired there, which permanent erasure also requires.
    """

    def __init__(
        self, spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.records = VersionedTable(spark, f"{root}/records")
        self.published = ExtractFolder(spark, f"{root}/published")
        self._spark = spark
        self._settings = settings

    def replace(self, records_df: DataFrame) -> None:
        """Overwrite the stored records, refit the cleaning step and publish both extracts."""
        require_fields(records_df.columns)
        self.records.replace(records_df)
        with scratch_scope(self._spark):
            cleaning = clean_records(self.records.read(), settings=self._settings)
            publish(cleaning, self.published, len(records_df.columns))

    def purge(self, deleted_ids_df: DataFrame) -> None:
        """Delete all records with the given distinct ``customer_id`` values, then republish."""
        with scratch_scope(self._spark):
            records_df = self.records.read()
            self.replace(
                lookup_join(
                    records_df, deleted_ids_df, ["customer_id"], EXPORT_ORDER, "anti"
                )
            )

    def census(self, deleted_ids_df: DataFrame) -> DataFrame:
        """Return row, customer and deleted-account row counts and revenue at risk per dataset."""
        deletion_flags_df = with_sql(deleted_ids_df, is_deleted="true")

        def flag_deleted(df: DataFrame, *salt_columns: str) -> DataFrame:
            return lookup_join(
                df, deletion_flags_df, ["customer_id"], salt_columns, "left"
            )

        count_exprs = (f"count(DISTINCT {present('customer_id')})", "count(is_deleted)")
        datasets = {
            "records": (
                flag_deleted(self.records.read(), *EXPORT_ORDER),
                *count_exprs,
                "DOUBLE(NULL)",
            ),
            "segments": (
                self.published.read("segments"),
                "coalesce(sum(total_customers), 0)",
                "BIGINT(NULL)",
                exact_sum("revenue_at_risk"),
            ),
            "detail": (
                flag_deleted(self.published.read("detail"), "customer_id"),
                *count_exprs,
                exact_sum("monthly_revenue_at_risk"),
            ),
        }
        stats_dfs = (
            df.agg(
                *aliased_columns(
                    dataset=literal(name),
                    row_count="count(*)",
                    customers=customers_expr,
                ),
                *aliased_columns(
                    deleted_rows=deleted_expr, revenue_at_risk=revenue_expr
                ),
            )
            for name, (
                df,
                customers_expr,
                deleted_expr,
                revenue_expr,
            ) in datasets.items()
        )
        return reduce(DataFrame.union, stats_dfs)

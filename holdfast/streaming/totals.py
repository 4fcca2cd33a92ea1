"""Streaming aggregations over the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from holdfast.functions.numeric import finite_or_null
from holdfast.functions.sql import aliased_columns, with_sql
from holdfast.operators.features import normalize_contract
from holdfast.operators.joins import broadcast_if_small
from holdfast.sources.changes import (
    IS_DELETE,
    select_change_columns,
    last_changes,
    drop_deletes,
)
from holdfast.storage.kept_table import UpsertTable
from holdfast.storage.scratch import materialize
from holdfast.storage.versioned_table import VersionedTable
from holdfast.streaming.base import MicroBatchJob
from holdfast.streaming.copies import deduplicate_change_stream

WINDOW_DAYS = 7


class ContractTotals(MicroBatchJob):
    """Incrementally maintains customer counts and revenue per contract type.

    Handles updates, contract switches and deletes: each micro-batch subtracts its accounts' old
    contributions from the running sums and adds their new ones. Charges are summed as integers,
    grouped by binary exponent, so replacing even an extreme value leaves no rounding error.
    """

    _FIELDS = ("customer_id", "churn_flag", "monthly_charges", "contract_type")

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._accounts = UpsertTable(
            spark, f"{root}/accounts", "customer_id", last_changes
        )
        self._sums = VersionedTable(spark, f"{root}/totals")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of changes and publish the totals."""
        incoming_df = materialize(
            last_changes(select_change_columns(batch_df, self._FIELDS)), "arrivals"
        )
        # Commit the sums first: recomputing them on a retry requires the previous account state.
        if self._sums.load() != batch_id:
            self._sums.replace(self._sums_after(incoming_df), batch_id)
        self._accounts.upsert(incoming_df, batch_id)

    def read(self) -> DataFrame:
        """Return the totals for each contract type with at least one account."""
        amount_expr = "DOUBLE(units) * pow(2, exponent)"
        aggregations = aliased_columns(
            total_customers="sum(accounts)",
            churned_customers="sum(IF(churned, accounts, 0))",
            total_monthly_revenue=f"sum({amount_expr})",
            revenue_at_risk=f"sum(IF(churned, {amount_expr}, 0D))",
        )
        return self._sums.read().groupBy("contract_type").agg(*aggregations)

    def _sums_after(self, incoming_df: DataFrame) -> DataFrame:
        if self._sums.exists():
            changed_keys_df = broadcast_if_small(incoming_df.select("customer_id"))
            before_df = self._accounts.read_some(
                lambda df: df.join(changed_keys_df, "customer_id", "semi")
            )
            before_df = materialize(before_df, "replaced")
            after_df = last_changes(before_df.unionByName(incoming_df))
            contributions_df = (
                self._sums.read()
                .union(_compute_contributions(before_df, -1))
                .union(_compute_contributions(after_df, 1))
            )
        else:
            contributions_df = _compute_contributions(incoming_df, 1)
        aggregations = aliased_columns(accounts="sum(accounts)", units="sum(units)")
        sums_df = contributions_df.groupBy("contract_type", "churned", "exponent").agg(
            *aggregations
        )
        return sums_df.filter("accounts > 0")


def _compute_contributions(changes_df: DataFrame, sign: int) -> DataFrame:
    """Return signed contributions per account, with charges exactly ``units * 2 ** exponent``."""
    accounts_df = with_sql(
        normalize_contract(drop_deletes(changes_df)),
        bill=f"coalesce({finite_or_null('monthly_charges')}, 0D)",
    )
    return with_sql(
        accounts_df, exponent="greatest(floor(log2(abs(bill))) - 54, -1074)"
    ).selectExpr(
        "contract_type",
        "churn_flag <=> 1 AS churned",
        "exponent",
        f"{sign}L AS accounts",
        f"CAST({sign} * BIGINT(bill / pow(2, exponent)) AS DECIMAL(38, 0)) AS units",
    )


class ChurnWindows(MicroBatchJob):
    """Counts changes and reported churn in seven-day sliding windows that start every midnight.

    Spark's state store deduplicates changes and keeps one running total per commit date. Windows
    are rolled up from these daily totals, so each change is aggregated once, not seven times.
    """

    _REPORTS_CHURN = f"NOT {IS_DELETE} AND churn_flag = 1"
    _DAILY = {
        "changes": "count(*)",
        "inserts": "count_if(change_type = 'insert')",
        "deletes": f"count_if({IS_DELETE})",
        "churn_reports": f"count_if({_REPORTS_CHURN})",
        "reported_revenue": (
            f"coalesce(sum(IF({_REPORTS_CHURN}, {finite_or_null('monthly_charges')}, NULL)), 0D)"
        ),
    }

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._windows = VersionedTable(spark, f"{root}/windows")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Roll up the current daily totals into sliding windows and publish them."""
        window_start_expr = f"explode(sequence(date_sub(day, {WINDOW_DAYS - 1}), day))"
        aggregations = aliased_columns(**{name: f"sum({name})" for name in self._DAILY})
        self._windows.replace(
            with_sql(batch_df, window_start=window_start_expr)
            .groupBy("window_start")
            .agg(*aggregations)
        )

    def read(self) -> DataFrame:
        """Return one row per non-empty window, including windows that are still open."""
        return self._windows.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        columns = (
            "change_id",
            "changed_at",
            "change_type",
            "churn_flag",
            "monthly_charges",
        )
        daily_totals_df = (
            deduplicate_change_stream(stream_df.select(*columns))
            .groupBy(*aliased_columns(day="DATE(changed_at)"))
            .agg(*aliased_columns(**self._DAILY))
        )
        return super()._writer(daily_totals_df).outputMode("complete")

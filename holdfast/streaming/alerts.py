"""Alerts for account changes that make a non-churned customer high-risk."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.config import DEFAULT_SETTINGS, Settings
from holdfast.functions.sql import literal, aliased_columns, with_sql
from holdfast.operators.coercion import to_typed_values
from holdfast.operators.dedup import keep_last
from holdfast.operators.features import add_features, required_source_fields
from holdfast.operators.joins import lookup_join
from holdfast.operators.ordering import PartitionedOrdering, previous
from holdfast.schema import CHANGE_ORDER
from holdfast.sources.changes import (
    IS_DELETE,
    select_change_columns,
    deduplicate_changes,
    last_changes,
)
from holdfast.storage.kept_table import UpsertTable
from holdfast.storage.scratch import materialize
from holdfast.streaming.base import MicroBatchJob

_STATE_COLUMNS = (*CHANGE_ORDER, "churn_risk_score", "at_risk")

_keep_latest_revision = partial(keep_last, keys=["change_id"], order=["revision"])


def _sort_history_by_time(entries: DataFrame) -> DataFrame:
    """Keep the latest revisions, sorted by time so Parquet can skip data before a late change."""
    return _keep_latest_revision(entries).sortWithinPartitions("changed_at")


class RiskAlerts(MicroBatchJob):
    """Maintains one alert for each change that makes a non-churned customer high-risk.

    An in-order change is compared with the latest stored change for its account. A late change is
    inserted into the account's history, so it can add, update or retract the alert for the next
    change. To support this, a history table stores every change with its predecessor. That table
    is read only for accounts with a late change, and only as far back as that change.
    """

    def __init__(
        self, spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(spark, root)
        self._settings = settings
        self._verdicts = UpsertTable(
            spark, f"{root}/alerts", "change_id", _keep_latest_revision
        )
        self._trail = UpsertTable(
            spark, f"{root}/trail", "change_id", _sort_history_by_time
        )
        self._last = UpsertTable(spark, f"{root}/accounts", "customer_id", last_changes)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Record one micro-batch of changes and update the affected alerts."""
        incoming_df = materialize(
            deduplicate_changes(self._scored(batch_df)), "arrivals"
        )
        # Commit each table before its upstream tables, so a retry sees unchanged inputs.
        if not self._trail.holds(batch_id):
            history_df = with_sql(
                self._with_predecessors(incoming_df), revision=f"{batch_id}L"
            )
            history_df = materialize(history_df, "linked")
            alert_updates_df = history_df.filter("at_risk").selectExpr(
                "change_id",
                "customer_id",
                "changed_at",
                "churn_risk_score",
                "earlier.churn_risk_score AS previous_score",
                "earlier.at_risk IS NOT TRUE AS is_alert",
                "revision",
            )
            self._verdicts.upsert(alert_updates_df, batch_id)
            self._trail.upsert(history_df, batch_id)
        self._last.upsert(incoming_df, batch_id)

    def read(self) -> DataFrame:
        """Return the current alerts, excluding retracted ones."""
        return self._verdicts.read().filter("is_alert").drop("is_alert", "revision")

    def _with_predecessors(self, incoming_df: DataFrame) -> DataFrame:
        """Return new changes and their direct successors, with the prior state in ``earlier``."""
        changes_df = with_sql(incoming_df, was_known="false")
        if self._last.last_load() is not None:
            changes_df = changes_df.unionByName(
                with_sql(self._neighbours(incoming_df), was_known="true")
            )
            changes_df = materialize(
                keep_last(changes_df, ["change_id"], ["was_known"]), "changes"
            )
        lagged_df = PartitionedOrdering(changes_df, ["customer_id"], CHANGE_ORDER).scan(
            changes_df,
            earlier=previous(f"struct({', '.join(_STATE_COLUMNS)})"),
            follows_known=previous("was_known"),
        )
        affected_df = lagged_df.filter("NOT was_known OR NOT follows_known")
        return affected_df.select("customer_id", *_STATE_COLUMNS, "earlier")

    def _neighbours(self, incoming_df: DataFrame) -> DataFrame:
        """Return each account's stored changes since its earliest incoming one, plus one before."""
        affected_accounts_df = incoming_df.groupBy("customer_id").agg(
            *aliased_columns(since="min(changed_at)")
        )
        join_on_customer = partial(
            lookup_join, keys=["customer_id"], spread_by=["change_id"]
        )
        latest_df = materialize(
            self._last.read_some(
                partial(join_on_customer, lookup=affected_accounts_df)
            ),
            "last",
        )
        late_accounts_df = latest_df.filter("changed_at >= since").select(
            "customer_id", "since"
        )
        (min_changed_at,) = late_accounts_df.selectExpr("STRING(min(since))").first()
        if min_changed_at is None:
            return latest_df.drop("since")

        def filter_recent_history(df: DataFrame) -> DataFrame:
            df = df.filter(
                f"changed_at >= CAST({literal(min_changed_at)} AS TIMESTAMP_NTZ)"
            )
            return join_on_customer(df, late_accounts_df).filter("changed_at >= since")

        explode_states_expr = f"inline(array_compact(array(struct({', '.join(_STATE_COLUMNS)}), earlier)))"
        history_df = self._trail.read_some(filter_recent_history).selectExpr(
            "customer_id", explode_states_expr
        )
        return latest_df.drop("since").unionByName(history_df)

    def _scored(self, changes_df: DataFrame) -> DataFrame:
        """Score each change without imputing or clamping its values. Deletes get a null score."""
        fields = required_source_fields(
            ["churn_flag", "churn_risk_score"], self._settings
        )
        scored_df = add_features(
            to_typed_values(select_change_columns(changes_df, fields)), self._settings
        )
        scored_df = with_sql(
            scored_df, churn_risk_score=f"IF({IS_DELETE}, NULL, churn_risk_score)"
        )
        at_risk_expr = (
            f"churn_flag = 0 AND churn_risk_score >= {self._settings.high_risk_score}"
        )
        return with_sql(scored_df, at_risk=f"({at_risk_expr}) IS TRUE").select(
            "customer_id", *_STATE_COLUMNS
        )

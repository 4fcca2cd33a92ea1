"""Monthly incremental refresh: upsert each export into the customer table, refit and republish."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.actions import run_concurrently
from holdfast.config import DEFAULT_SETTINGS, Settings
from holdfast.functions.sql import (
    create_constant_df,
    literal_list,
    aliased_columns,
    with_sql,
)
from holdfast.jobs.extract import EXTRACT_INPUT_COLUMNS, publish
from holdfast.jobs.reports import RunLog
from holdfast.operators.cleaning import Cleaning, parse
from holdfast.operators.coercion import nullify_missing_ids
from holdfast.operators.dedup import keep_last
from holdfast.operators.features import required_source_fields
from holdfast.operators.measures import MEASURES
from holdfast.reports.dashboard import build_overview
from holdfast.schema import EXPORT_ORDER, FIELDS, require_fields
from holdfast.sinks.dictionary import get_columns_schema
from holdfast.sinks.extracts import ReleaseStore
from holdfast.sources.tables import get_batch_sizes
from holdfast.storage.commits import CommitEntry
from holdfast.storage.kept_table import UpsertTable
from holdfast.storage.scratch import materialize, new_scratch_path, scratch_scope

# Maximum number of releases prepared concurrently when several exports are pending.
EXPORTS_AT_ONCE = 4
# Maximum number of loads whose customer snapshots are computed in a single shuffle.
LOADS_PER_MERGE = 16

_LOAD_COUNTS = ("batch_id", "inserted", "updated")

_get_latest_records = partial(
    keep_last, keys=["customer_id"], order=EXPORT_ORDER, least=["first_batch"]
)


class BatchRefresh:
    """Maintains a table of each customer's latest raw record and publishes one release per load.

    A load's log entry is committed together with its release, so an interrupted run can safely be
    retried: it skips the logged loads and completes the rest.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: Settings = DEFAULT_SETTINGS,
        log: RunLog | None = None,
    ) -> None:
        self.customers = UpsertTable(
            spark, f"{root}/customers", "customer_id", _get_latest_records
        )
        self.releases = ReleaseStore(spark, f"{root}/published")
        self._spark = spark
        self._settings = settings
        self._log = log

    def run(self, records: DataFrame) -> list[int]:
        """Load and release new data from complete exports, oldest first, and return the batch ids.

        A changed row count means an export has late-arriving data. That export is upserted again
        with the next new export. If there is no new export, the latest one is released again.
        """
        require_fields(records.columns)
        self._report(self.releases.latest_notes())
        self._load(records)
        last_released_load = self.releases.latest_notes().get("load", -1)
        pending_loads = [
            entry
            for entry in self.customers.all_notes()
            if entry["load"] > last_released_load
        ]
        for start in range(0, len(pending_loads), LOADS_PER_MERGE):
            self._release(pending_loads[start : start + LOADS_PER_MERGE])
        return [entry["batch_id"] for entry in pending_loads]

    def load_log(self) -> DataFrame:
        """Return the insert and update counts and the resulting measures for each loaded export."""
        columns = (*_LOAD_COUNTS, *MEASURES)
        latest_by_batch = {
            entry["batch_id"]: entry for entry in self.releases.all_notes()
        }
        rows = [
            [entry[column] for column in columns] for entry in latest_by_batch.values()
        ]
        counts_schema = ", ".join(f"{column} BIGINT" for column in _LOAD_COUNTS)
        return create_constant_df(
            self._spark, rows, f"{counts_schema}, {get_columns_schema(MEASURES)}"
        )

    def _load(self, records: DataFrame) -> None:
        """Upsert new and changed exports, scanning the input twice regardless of their number."""
        history = self.customers.all_notes()
        loaded_sizes = {
            batch: row_count for entry in history for batch, row_count in entry["sizes"]
        }
        sizes = get_batch_sizes(records)
        new_ids = [batch for batch in sizes if batch not in loaded_sizes]
        changed_ids = [
            batch
            for batch in sizes
            if loaded_sizes.get(batch, sizes[batch]) != sizes[batch]
        ]
        if new_ids and loaded_sizes and new_ids[0] < max(loaded_sizes):
            raise ValueError(
                f"Export {new_ids[0]} is older than one that is already loaded"
            )
        if not new_ids and not changed_ids:
            return
        with scratch_scope(self._spark):
            exports_df = self._split_exports(records, changed_ids + new_ids)
            for load, batch_ids in enumerate(
                [changed_ids + new_ids[:1], *zip(new_ids[1:])], start=len(history)
            ):
                loaded_sizes |= {batch: sizes[batch] for batch in batch_ids}
                entry = {
                    "load": load,
                    "batch_id": max(loaded_sizes),
                    "sizes": [(batch, sizes[batch]) for batch in batch_ids],
                    "raw_rows": sum(loaded_sizes.values()),
                    "raw_columns": len(records.columns),
                }
                load_df = exports_df.filter(f"batch_id IN ({literal_list(batch_ids)})")
                self.customers.upsert(
                    load_df.selectExpr("*", "batch_id AS first_batch"), load, entry
                )

    def _split_exports(self, records: DataFrame, batch_ids: list[int]) -> DataFrame:
        """Stage the given exports, partitioned by ``batch_id`` so each can be read separately."""
        selected_df = records.filter(f"batch_id IN ({literal_list(batch_ids)})").select(
            *EXPORT_ORDER, *FIELDS
        )
        path = new_scratch_path(self._spark, "exports")
        nullify_missing_ids(selected_df).write.partitionBy("batch_id").parquet(path)
        return (
            self._spark.read.schema(selected_df.schema)
            .parquet(path)
            .select(*selected_df.columns)
        )

    def _release(self, loads: list[CommitEntry]) -> None:
        """Publish and log one release for each of the given consecutive loads."""
        with scratch_scope(self._spark):
            history_df = self._states([entry["load"] for entry in loads])
            draft_tasks = [partial(self._draft, history_df, entry) for entry in loads]
            for start in range(0, len(loads), EXPORTS_AT_ONCE):
                task_group = draft_tasks[start : start + EXPORTS_AT_ONCE]
                for draft, entry in run_concurrently(self._spark, *task_group):
                    self.releases.release(draft, entry)
                    self._report(entry)

    def _states(self, loads: list[int]) -> DataFrame:
        """Return the parsed customer history, with each row valid in ``[load, next_load)``.

        A customer has at most one row per load, so window partitions stay small.
        """
        fields = required_source_fields(EXTRACT_INPUT_COLUMNS, self._settings)
        value_columns = ", ".join(
            ["batch_id", *(field for field in fields if field != "customer_id")]
        )
        window_spec = "PARTITION BY _hash, customer_id ORDER BY load"
        running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
        loads_df = with_sql(
            self.customers.read_loads(loads), _hash="xxhash64(customer_id)"
        )
        if len(loads) == 1:
            history_df = with_sql(loads_df, next_load="load + 1")
        else:
            history_df = with_sql(
                loads_df,
                kept=f"max_by(struct({value_columns}), struct({', '.join(EXPORT_ORDER)})) {running_window}",
                first_batch=f"min(first_batch) {running_window}",
                next_load=f"lead(load, 1, {loads[-1] + 1}) OVER ({window_spec})",
            ).select("customer_id", "kept.*", "first_batch", "load", "next_load")
        history_df = history_df.select(
            "load", "next_load", "batch_id", "first_batch", *fields
        )
        return materialize(parse(history_df), "states")

    def _draft(
        self, history_df: DataFrame, load: CommitEntry
    ) -> tuple[str, CommitEntry]:
        """Clean the customer snapshot as of a load, and return its draft release and metadata."""
        draft = self.releases.new_draft()
        batch_id = load["batch_id"]
        snapshot_df = history_df.filter(
            f"load <= {load['load']} AND next_load > {load['load']}"
        )
        with scratch_scope(self._spark):
            customers_df = materialize(
                snapshot_df.drop("load", "next_load"), "customers"
            )
            cleaning = Cleaning(
                customers_df, self._settings, records_read=load["raw_rows"]
            )
            # The newest export contains the latest record for every customer that appears in it.
            count_columns = aliased_columns(
                inserted=f"count_if(first_batch = {batch_id})",
                updated=f"count_if(first_batch < {batch_id} AND batch_id = {batch_id})",
            )
            upsert_counts, measures, report = run_concurrently(
                self._spark,
                cleaning.parsed.agg(*count_columns).first,
                build_overview(cleaning.features, self._settings).first,
                partial(
                    publish, cleaning, self.releases.folder(draft), load["raw_columns"]
                ),
            )
        return draft, load | upsert_counts.asDict() | measures.asDict() | {
            "report": report.metrics()
        }

    def _report(self, release: CommitEntry) -> None:
        """Log a release. Idempotent, so a retry can recover from a crash right after releasing."""
        if self._log and release:
            self._log.add("refresh", release["report"], release["batch_id"])

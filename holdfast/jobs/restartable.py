"""Extract job with checkpointed stages, for runs that are too long to restart from scratch."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.actions import run_concurrently
from holdfast.config import DEFAULT_SETTINGS, Settings
from holdfast.jobs.reports import store_report
from holdfast.operators.cleaning import clean_records
from holdfast.operators.extracts import select_detail_columns
from holdfast.schema import EXPORT_ORDER
from holdfast.sinks.dictionary import get_dataset_schema
from holdfast.sinks.extracts import ReleaseStore
from holdfast.storage.commits import CommitLog, CommitEntry
from holdfast.storage.scratch import scratch_scope

STAGES = ("clean", "segments", "detail", "release")


class RestartableExtract:
    """A named, resumable run of the extract job under a root folder shared by all runs.

    Each completed stage is checkpointed under ``runs/<run_id>``. The extracts are written to a draft
    under ``published`` and released together at the end, so readers see the previous run's output
    until then. To resume, create the job again with the same ``run_id`` and call :meth:`run`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        run_id: str,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self.releases = ReleaseStore(spark, f"{root}/published")
        self._spark = spark
        self._run_id = run_id
        self._settings = settings
        self._progress = CommitLog(spark, f"{root}/runs/{run_id}")

    def run(self, records_df: DataFrame, stop_after: str = STAGES[-1]) -> list[str]:
        """Run the pending stages up to and including ``stop_after``, and return their names.

        ``records_df`` is read only if the ``clean`` stage has not completed yet.
        """
        stage_handlers: dict[str, Callable[[CommitEntry], CommitEntry]] = {
            "clean": lambda state: self._clean(records_df),
            "segments": lambda state: self._write("segments", state),
            "detail": lambda state: self._write("detail", state),
            "release": self._release,
        }
        state = self._progress.latest() or {"finished": []}
        pending_stages = list(
            STAGES[len(state["finished"]) : STAGES.index(stop_after) + 1]
        )
        for stage in pending_stages:
            state = (
                state
                | stage_handlers[stage](state)
                | {"finished": [*state["finished"], stage]}
            )
            self._progress.commit(state)
        return pending_stages

    def _clean(self, records_df: DataFrame) -> CommitEntry:
        customers_dir = self._progress.new_folder()
        draft = self.releases.new_draft()
        with scratch_scope(self._spark):
            cleaning = clean_records(records_df, EXPORT_ORDER, settings=self._settings)
            scored_df = select_detail_columns(cleaning.features)
            draft_folder = self.releases.folder(draft)
            run_concurrently(
                self._spark,
                partial(scored_df.write.parquet, self._progress.path(customers_dir)),
                partial(
                    draft_folder.attach, "quarantine/customers", cleaning.set_aside
                ),
                partial(store_report, cleaning, draft_folder, len(records_df.columns)),
            )
        return {"customers": customers_dir, "draft": draft, "row_counts": {}}

    def _write(self, dataset: str, state: CommitEntry) -> CommitEntry:
        checkpoint_path = self._progress.path(state["customers"])
        customers_df = self._spark.read.schema(get_dataset_schema("detail")).parquet(
            checkpoint_path
        )
        draft_folder = self.releases.folder(state["draft"])
        row_count = draft_folder.write_dataset(dataset, customers_df, self._settings)
        return {"row_counts": state["row_counts"] | {dataset: row_count}}

    def _release(self, state: CommitEntry) -> CommitEntry:
        # A previous attempt may have stopped after releasing but before checkpointing this stage.
        metadata = {"run_id": self._run_id}
        if metadata not in self.releases.all_notes():
            draft_folder = self.releases.folder(state["draft"])
            draft_folder.write_dictionary(state["row_counts"], self._settings)
            self.releases.release(state["draft"], metadata)
        return {}

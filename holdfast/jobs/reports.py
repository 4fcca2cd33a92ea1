"""Run reports on data read, imputed, clamped and written, saved with the extracts and in a log."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from holdfast.actions import run_concurrently
from holdfast.functions.sql import create_constant_df
from holdfast.operators.cleaning import Cleaning
from holdfast.quality.audit import cleaning_audit, run_summary
from holdfast.sinks.extracts import ExtractFolder
from holdfast.storage.commits import CommitLog

_SUMMARY_METRICS = ("raw_rows", "customers", "segment_rows", "detail_rows")


class RunReport(NamedTuple):
    """A run's output folder, cleaning audit and single-row summary."""

    published: ExtractFolder
    audit: list[Row]
    summary: Row

    def metrics(self) -> list[list]:
        """Return the audit and summary as ``[step, field, metric, value]`` rows."""
        summary_rows = [
            ["summary", "all", name, float(self.summary[name])]
            for name in _SUMMARY_METRICS
        ]
        return [*map(list, self.audit), *summary_rows]


def store_report(
    cleaning: Cleaning, folder: ExtractFolder, raw_columns: int
) -> RunReport:
    """Write a run's cleaning audit and summary under ``reports/`` in its output folder."""
    audit_df = cleaning_audit(cleaning)
    summary_df = run_summary(cleaning, raw_columns)
    results = run_concurrently(
        folder.spark,
        lambda: folder.attach("reports/cleaning_audit", audit_df).collect(),
        lambda: folder.attach("reports/run_summary", summary_df).first(),
    )
    return RunReport(folder, *results)


class RunLog:
    """An append-only log of reports from published runs, which multiple jobs can share."""

    _SCHEMA = (
        "run_number BIGINT, job_name STRING, batch_id BIGINT, "
        "step STRING, field_name STRING, metric STRING, metric_value DOUBLE"
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._log = CommitLog(spark, root)

    def add(
        self, job_name: str, metrics: list[list], batch_id: int | None = None
    ) -> None:
        """Log a published run, unless it duplicates the latest entry for the same job and batch."""
        entry = {"run": [job_name, batch_id], "metrics": metrics}
        previous_entries = [
            other for other in self._log.history() if other["run"] == entry["run"]
        ]
        if previous_entries[-1:] != [entry]:
            self._log.commit(entry)

    def read(self) -> DataFrame:
        """Return 19 metric rows per run, with runs numbered from 1 in publication order."""
        rows = (
            (run_number, *entry["run"], *metric)
            for run_number, entry in enumerate(self._log.history(), start=1)
            for metric in entry["metrics"]
        )
        return create_constant_df(self._spark, rows, self._SCHEMA)

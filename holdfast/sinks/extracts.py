"""Publish the segment and detail extracts as CSV and Parquet, with a data dictionary."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.actions import run_concurrently
from holdfast.config import DEFAULT_SETTINGS, Settings
from holdfast.functions.numeric import exact_sum
from holdfast.functions.sql import literal, aliased_columns
from holdfast.operators.extracts import (
    high_risk_detail,
    order_segments,
    risk_order,
    segment_extract,
)
from holdfast.sinks.dictionary import (
    DATASET_COLUMNS,
    get_dataset_schema,
    render_dictionary_markdown,
)
from holdfast.sinks.formats import FILE_FORMATS, read_files, replace_table, write_files
from holdfast.storage.commits import CommitLog, CommitEntry
from holdfast.storage.files import SharedPath

DATASETS = tuple(DATASET_COLUMNS)

_BUILDERS = {"segments": segment_extract, "detail": high_risk_detail}

# Control totals let consumers verify that they have loaded a dataset completely.
_CONTROL_TOTALS = {
    "segments": {
        "customers": "coalesce(sum(total_customers), 0)",
        "churned_customers": "coalesce(sum(churned_customers), 0)",
        "revenue_at_risk": exact_sum("revenue_at_risk"),
    },
    "detail": {
        "customers": "count(customer_id)",
        "churned_customers": "coalesce(sum(churn_flag), 0)",
        "revenue_at_risk": exact_sum("monthly_revenue_at_risk"),
    },
}


@dataclass(frozen=True)
class ExtractFolder:
    """A folder with ``segments`` and ``detail`` in both formats, and ``data_dictionary.md``."""

    spark: SparkSession
    location: str

    def path(self, dataset: str, file_format: str) -> str:
        """Return the path of a dataset in the given format."""
        return f"{self.location}/{dataset}.{file_format}"

    def read(self, dataset: str, file_format: str = "parquet") -> DataFrame:
        """Read a published dataset with its declared schema and sort order."""
        df = self._scan(dataset, file_format)
        if dataset == "segments":
            return order_segments(df)
        # The detail extract is a top-N list, so it is small enough to sort in one partition.
        return df.coalesce(1).sortWithinPartitions(*risk_order())

    def write(self, features: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> None:
        """Write all extracts and the dictionary for the scored customers, overwriting old output."""
        write_tasks = (
            partial(self.write_dataset, name, features, settings) for name in DATASETS
        )
        row_counts = run_concurrently(self.spark, *write_tasks)
        self.write_dictionary(dict(zip(DATASETS, row_counts)), settings)

    def write_dataset(
        self, dataset: str, features: DataFrame, settings: Settings = DEFAULT_SETTINGS
    ) -> int:
        """Build a dataset once, write it in both formats and return its row count."""
        extract_df = _BUILDERS[dataset](features, settings)
        write_files(extract_df, self.path(dataset, "parquet"), "parquet")
        row_count, _ = run_concurrently(
            self.spark,
            self._scan(dataset, "parquet").count,
            partial(write_files, self.read(dataset), self.path(dataset, "csv"), "csv"),
        )
        return row_count

    def write_dictionary(
        self, row_counts: dict[str, int], settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        """Write the data dictionary for the published columns."""
        dictionary_path = SharedPath(self.spark, f"{self.location}/data_dictionary.md")
        dictionary_path.write_text(render_dictionary_markdown(row_counts, settings))

    def attach(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report or quarantine table alongside the extracts and read it back."""
        return replace_table(df, self.path(name, "parquet"))

    def manifest(self, file_formats: Sequence[str] = FILE_FORMATS) -> DataFrame:
        """Return one row of control totals per dataset and format, computed from the written files."""
        measure_tasks = (
            partial(self._measure, *args) for args in product(DATASETS, file_formats)
        )
        return reduce(
            DataFrame.unionByName, run_concurrently(self.spark, *measure_tasks)
        )

    def _measure(self, dataset: str, file_format: str) -> DataFrame:
        """Compute the manifest row for one dataset and format.

        Column names come from the Parquet footers or CSV headers. Missing columns count as null.
        """
        stored_df = read_files(self.spark, self.path(dataset, file_format), file_format)
        cast_exprs = {
            field.name: f"try_cast({field.name if field.name in stored_df.columns else 'NULL'} "
            f"AS {field.dataType.simpleString()})"
            for field in StructType.fromDDL(get_dataset_schema(dataset))
        }
        manifest_columns = aliased_columns(
            dataset=literal(dataset),
            file_format=literal(file_format),
            row_count="count(*)",
            column_names=literal(",".join(stored_df.columns)),
            **_CONTROL_TOTALS[dataset],
        )
        return stored_df.select(*aliased_columns(**cast_exprs)).agg(*manifest_columns)

    def _scan(self, dataset: str, file_format: str) -> DataFrame:
        path = self.path(dataset, file_format)
        return read_files(self.spark, path, file_format, get_dataset_schema(dataset))


class ReleaseStore:
    """Versioned releases of the extract folder. Readers only see fully committed releases."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._log = CommitLog(spark, root)

    def current(self) -> ExtractFolder:
        """Return the latest release. It is immutable, so its extracts are mutually consistent."""
        return self.folder(self._log.require_latest()["folder"])

    def latest_notes(self) -> CommitEntry:
        """Return the latest release's metadata, or an empty dict if there is no release."""
        entry = self._log.latest()
        return entry["notes"] if entry else {}

    def all_notes(self) -> list[CommitEntry]:
        """Return the metadata of every release, oldest first."""
        return [entry["notes"] for entry in self._log.history()]

    def new_draft(self) -> str:
        """Return a unique name for a staging folder, which is hidden from readers until released."""
        return self._log.new_folder()

    def folder(self, name: str) -> ExtractFolder:
        """Return the draft or release folder with the given name."""
        return ExtractFolder(self._spark, self._log.path(name))

    def release(self, draft_name: str, notes: CommitEntry) -> None:
        """Atomically promote a completed draft to the current release."""
        self._log.latest()
        self._log.commit({"folder": draft_name, "notes": notes})

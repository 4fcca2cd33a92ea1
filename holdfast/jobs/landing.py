"""Ingest a folder of CSV exports, which may have multiline quoted fields, into a Parquet table."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from holdfast.actions import run_concurrently
from holdfast.sinks.formats import replace_table
from holdfast.sources.csv_records import CsvExports
from holdfast.sources.text_folder import read_folder
from holdfast.storage.scratch import scratch_scope


class LandingResult(NamedTuple):
    """The output tables of the landing job, read back from storage."""

    landed: DataFrame
    refused: DataFrame


def land_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    extra_columns: Sequence[str] = (),
) -> LandingResult:
    """Write records from valid files to ``landed`` and list the rejected files in ``refused``.

    ``batch_id`` is the number in the file name. Values stay raw strings, including line breaks, and
    missing values become null. Each file is accepted or rejected as a whole, so a transfer truncated
    inside a quoted field is not mistaken for a short export. Rerunning overwrites both tables.
    """
    with scratch_scope(spark):
        files_df, lines_df = read_folder(spark, input_dir)
        exports = CsvExports.of(lines_df)
        malformed_df = (
            files_df.filter("reason IS NULL")
            .drop("reason")
            .join(exports.refused, "file_id")
        )
        misnamed_df = files_df.filter("reason IS NOT NULL")
        tables = {
            f"{output_dir}/landed": exports.records(*extra_columns),
            f"{output_dir}/refused": malformed_df.unionByName(
                misnamed_df, allowMissingColumns=True
            ),
        }
        write_tasks = (
            partial(replace_table, df.withColumnRenamed("file_id", "batch_id"), path)
            for path, df in tables.items()
        )
        return LandingResult(*run_concurrently(spark, *write_tasks))

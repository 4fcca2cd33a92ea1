"""Streaming ingestion of delivered CSV files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.actions import run_concurrently
from holdfast.functions.sql import aliased_columns
from holdfast.functions.text import yes_flag
from holdfast.quality.deliveries import validate_files
from holdfast.schema import FIELDS
from holdfast.sources.deliveries import Delivery
from holdfast.sources.text_folder import assign_file_ids
from holdfast.storage.append_table import AppendTable
from holdfast.streaming.base import MicroBatchJob


def _build_line_schema(*text_columns: str) -> str:
    return "file_id BIGINT, line_no BIGINT, " + ", ".join(
        f"{c} STRING" for c in text_columns
    )


class CsvIngest(MicroBatchJob):
    """Appends each incoming file's records to a landing table and quarantines its invalid lines.

    Use :func:`holdfast.sources.text_folder.watch_folder_text` as the source. A file never spans
    micro-batches, so its header is available for all its lines. ``files`` lists every file, with
    a reason if its header is invalid, its name contains no ID, or its ID is a duplicate.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.landed = AppendTable(spark, f"{root}/landed", _build_line_schema(*FIELDS))
        self.quarantine = AppendTable(
            spark, f"{root}/quarantine", _build_line_schema("reason", "line_text")
        )
        self.files = AppendTable(
            spark,
            f"{root}/files",
            "path STRING, file_id BIGINT, reason STRING, missing_columns STRING",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Validate and ingest the files in one micro-batch."""
        incoming_files = assign_file_ids(
            batch_df, used_ids=self.files.read().filter(f"load < {batch_id}")
        )
        delivery = Delivery.of(incoming_files.lines)
        run_concurrently(
            self.spark,
            partial(self.landed.append, delivery.records, batch_id),
            partial(self.quarantine.append, delivery.rejected_lines, batch_id),
            partial(self.files.append, validate_files(incoming_files), batch_id),
        )

    def file_summary(self) -> DataFrame:
        """Return per-file counts of landed, quarantined and churned rows and distinct customers."""
        landed_df = self.landed.read().selectExpr(
            "file_id", "true AS landed", "customer_id", "churn_flag"
        )
        rejected_df = self.quarantine.read().selectExpr("file_id", "false AS landed")
        return (
            landed_df.unionByName(rejected_df, allowMissingColumns=True)
            .groupBy("file_id")
            .agg(
                *aliased_columns(
                    landed_rows="count_if(landed)",
                    quarantined_rows="count_if(NOT landed)",
                    customers="count(DISTINCT customer_id)",
                    churned_rows=f"sum({yes_flag('churn_flag')})",
                )
            )
        )

"""Streaming scoring of account changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from holdfast.config import DEFAULT_SETTINGS, Settings
from holdfast.operators.cleaning import parse, score, unreadable
from holdfast.operators.statistics import Statistics
from holdfast.schema import DETAIL_COLUMNS
from holdfast.sinks.dictionary import get_columns_schema
from holdfast.sources.changes import select_change_columns, drop_deletes
from holdfast.streaming.base import StreamJob
from holdfast.streaming.copies import deduplicate_change_stream


class ScoredChanges(StreamJob):
    """Cleans and scores each change exactly once, using pre-fitted statistics.

    Spark's state store tracks seen IDs, and the file sink commits each micro-batch exactly once.
    Scored and quarantined changes are two partitions of the same sink, so they commit together.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        statistics: Statistics,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(spark, root)
        self._statistics = statistics
        self._settings = settings
        self._output = f"{root}/changes"

    def read(self) -> DataFrame:
        """Return one row per scored change."""
        return self._partition("scored").select("change_id", *DETAIL_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return changes with an unparseable ``senior_citizen``, with the reason and raw fields."""
        return unreadable(
            self._partition("quarantine"), keys=["change_id", "customer_id"]
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        deduplicated_df = deduplicate_change_stream(
            drop_deletes(select_change_columns(stream_df))
        )
        output_df = score(
            parse(deduplicated_df), self._statistics, self._settings
        ).selectExpr(
            "change_id",
            *DETAIL_COLUMNS,
            "raw_record",
            "IF(senior_citizen IS NULL, 'quarantine', 'scored') AS outcome",
        )
        writer = output_df.writeStream.format("parquet").partitionBy("outcome")
        return writer.option("path", self._output)

    def _partition(self, outcome: str) -> DataFrame:
        detail_schema = get_columns_schema(DETAIL_COLUMNS)
        schema = f"change_id BIGINT, {detail_schema}, raw_record STRING, outcome STRING"
        return (
            self.spark.read.schema(schema)
            .parquet(self._output)
            .filter(f"outcome = '{outcome}'")
        )

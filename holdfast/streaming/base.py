"""Shared support for streaming jobs: file sources, checkpointing and micro-batch handling."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from holdfast.storage.scratch import scratch_scope

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_query_start_lock = threading.Lock()


def watch_table(
    spark: SparkSession, folder: str, schema: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream with the given schema."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in the block, unless a state store is already configured.

    Without a watermark, state is unbounded, and Spark's default store would keep it all on-heap.
    """
    is_unset = spark.conf.get(STATE_STORE_SETTING, None) is None
    if is_unset:
        spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(STATE_STORE_SETTING)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output under ``root`` on shared storage."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query from its checkpoint, triggering every ``interval`` (e.g. "1 minute").

        Without an interval, the query processes all available input and then stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.root}/progress"
        )
        with _query_start_lock, _use_rocksdb_state_store(self.spark):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all input that has arrived since the last run, blocking until done."""
        self.start(stream_df).awaitTermination()

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""


class MicroBatchJob(StreamJob):
    """A streaming job that applies each micro-batch to its tables using ``foreachBatch``.

    After a failure, Spark replays the same batch with the same batch ID, so
    :meth:`process` must be idempotent.
    """

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._process_in_scope)

    def _process_in_scope(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.process(batch_df, batch_id)

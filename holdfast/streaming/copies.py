"""Deduplication of the change stream, regardless of how late duplicates arrive."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_change_stream(changes_df: DataFrame) -> DataFrame:
    """Deduplicate the stream by ``change_id``, tracking seen IDs in Spark's state store.

    Stateful deduplication shuffles every row by ID. Duplicates within each Arrow batch are
    dropped first, so a producer that keeps resending one change cannot overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["change_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return changes_df.mapInArrow(deduplicate_batches, changes_df.schema).dropDuplicates(
        ["change_id"]
    )

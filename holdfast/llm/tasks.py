"""Helpers for running NumPy code in Spark tasks on size-bounded blocks of text."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from importlib import resources
from itertools import starmap
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.llm.ragged import Ragged, weighted_slices
from holdfast.storage.files import SharedPath, TemporaryFolder
from holdfast.storage.scratch import get_shared_root

BLOCK_BYTES = 2**20
MEMO_BYTES = 36 * 2**20

# The JVM and the Python worker each hold several copies of a batch outside the executor heap.
_BATCH_BYTES = 7 * 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_MEMO_SCHEMA = pa.schema({"word": pa.binary(), "value": pa.binary()})

Columns = Sequence[pa.Array | np.ndarray | list]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain columns in ``schema`` order.

    If the session has no Arrow batch byte limit configured, set one suited to full-document rows.
    """
    spark = df.sparkSession
    _ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
            # Arrow's allocator would otherwise retain the worker's peak memory allocation.
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def iter_text_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Yield blocks of rows, each with the bytes of its non-null ``text`` column.

    A block contains at most ``block_bytes`` of text, or a single oversized document.
    """
    for batch in batches:
        for row_slice in weighted_slices(
            pc.binary_length(batch["text"]).to_numpy(), block_bytes
        ):
            block = batch[row_slice]
            yield block, Ragged.of_bytes(block["text"])


def map_text_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch, Ragged], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block of ``df`` produced by :func:`iter_text_blocks`."""
    return map_batches(
        df,
        lambda batches: starmap(func, iter_text_blocks(batches, block_bytes)),
        schema,
    )


class WordCache:
    """Caches the results of an expensive per-word function, up to ``MEMO_BYTES``.

    When full, the cache evicts its newer half, since common words tend to be seen first.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array]) -> None:
        self._compute = compute
        # Cached words and values, one batch per lookup, so growing the cache does not copy it.
        self._parts: list[pa.RecordBatch] = []

    def look_up(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the values of the distinct words and each input word's index into them."""
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.cast(pa.binary())
        cached = pa.Table.from_batches(self._parts, _MEMO_SCHEMA)
        # Build the hash table on the block's words, which are far fewer than the cached words.
        matches = pc.index_in(cached["word"], value_set=distinct_words)
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)

        new_words = distinct_words.take(miss_indices)
        new_entries = pa.record_batch(
            [new_words, self._compute(new_words)], schema=_MEMO_SCHEMA
        )
        values = pa.concat_arrays(
            [*cached["value"].filter(matches.is_valid()).chunks, new_entries["value"]]
        )
        value_indices = np.empty(len(distinct_words), np.int32)
        value_indices[np.concatenate([hit_indices, miss_indices])] = np.arange(
            len(distinct_words)
        )
        self._remember(new_entries)
        return values, value_indices[encoded.indices.to_numpy()]

    def _remember(self, new: pa.RecordBatch) -> None:
        if self._parts and self._parts[-1].nbytes < MEMO_BYTES // 64:
            new = pa.concat_batches([self._parts.pop(), new])
        self._parts.append(new)
        cumulative_bytes = np.cumsum([part.nbytes for part in self._parts])
        if cumulative_bytes[-1] > MEMO_BYTES:
            del self._parts[
                np.searchsorted(cumulative_bytes, MEMO_BYTES // 2, side="right") :
            ]


def _ship_package(spark: SparkSession) -> None:
    """Make the library importable on executors, even if it is installed only on the driver."""
    with _ship_lock:
        if spark.sparkContext not in _shipped_contexts:
            folder = TemporaryFolder(spark, get_shared_root(spark))
            archive = SharedPath(
                spark, f"{folder.location}/holdfast-{uuid.uuid4().hex}.zip"
            )
            archive.write_bytes(_zip_package())
            spark.sparkContext.addPyFile(archive.uri())
            _shipped_contexts.add(spark.sparkContext)


def _zip_package() -> bytes:
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        folders = [("holdfast", resources.files("holdfast"))]
        for prefix, folder in folders:
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{prefix}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    zip_file.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
    return archive.getvalue()

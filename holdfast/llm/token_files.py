"""Write a corpus as compressed token shards in ``doc_id`` order and read it back.

A token directory contains ``shards/`` (see :mod:`holdfast.llm.token_format`) and the Parquet table
``catalog``, which lists each shard with its global token offset. Each task attempt writes to unique
file names and the catalog is committed last, so orphaned files from a lost executor are never read.
Shard I/O uses ``pyarrow.fs``, which must have access to the directory.
"""

import re
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.documents import ROW_KEY_COLUMNS, TEXT_EXPR, TEXT_HASH_EXPR
from holdfast.llm.ragged import Ragged, lengths_to_offsets, weighted_slices
from holdfast.llm.tasks import Columns, map_batches, iter_text_blocks
from holdfast.llm.token_format import (
    DOCUMENT_DTYPE,
    ShardLayout,
    ShardReader,
    write_shard,
)
from holdfast.llm.tokens import TOKENIZER_BLOCK_BYTES, Encoder
from holdfast.operators.ordering import PartitionedOrdering, running_sum
from holdfast.storage.files import SharedPath
from holdfast.storage.scratch import materialize, shuffles_released, write_table

_IDS_PER_READ = 2**21


def write_tokens(
    docs: DataFrame,
    encoder: Encoder,
    path: str,
    layout: ShardLayout = ShardLayout(),
    shard_ids: int = 2**24,
) -> DataFrame:
    """Tokenize all documents into a new token directory, in ascending ``doc_id`` order.

    A task rolls over to a new shard once the current one reaches ``shard_ids`` tokens. Returns the
    catalog: ``file``, ``start``, ``n_ids``, ``n_documents`` and ``n_bytes``.

    Null or empty text encodes to just the end-of-document token. Each row is a separate document:
    null ``doc_id`` values sort first, and duplicates are ordered by text hash.
    """
    spark = docs.sparkSession
    if layout.planes not in ("byte", "bit") or layout.chunk_ids < 1:
        raise ValueError(f"Not a valid layout: {layout}")
    if SharedPath(spark, f"{path}/catalog").exists():
        raise FileExistsError(f"{path} already holds tokens")
    write_partition = partial(
        _write_shards, encoder, SharedPath(spark, path).uri(), layout, shard_ids
    )
    schema = "task INT, number INT, file STRING, n_ids BIGINT, n_documents BIGINT, n_bytes BIGINT"
    sorted_df = (
        docs.selectExpr("doc_id", TEXT_EXPR, TEXT_HASH_EXPR)
        .repartitionByRange(*ROW_KEY_COLUMNS)
        .sortWithinPartitions(*ROW_KEY_COLUMNS)
    )
    with shuffles_released(spark):
        shards = materialize(map_batches(sorted_df, write_partition, schema), "shards")
    cumulative_df = PartitionedOrdering(shards, [], ["task", "number"]).scan(
        shards, through=running_sum("n_ids")
    )
    catalog = cumulative_df.selectExpr(
        "file", "through - n_ids AS start", "n_ids", "n_documents", "n_bytes"
    )
    return write_table(catalog, f"{path}/catalog")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a token directory into a DataFrame with one row per document.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens``, and ``ids``
    (token ids packed as little-endian uint32).
    """
    shards = spark.read.parquet(f"{path}/catalog").select("file", "start")
    return map_batches(
        shards.repartition(max(1, shards.count())),
        partial(_read_shards, SharedPath(spark, path).uri()),
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY",
    )


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI for ``pyarrow.fs``, which does not support the s3a and s3n schemes."""
    return re.sub("^s3[an]:", "s3:", hadoop_uri)


def _write_shards(
    encoder: Encoder,
    uri: str,
    layout: ShardLayout,
    shard_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    filesystem, base_dir = FileSystem.from_uri(to_arrow_uri(uri))
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex
    for shard_index, (ids, documents) in enumerate(
        _encode_shards(encoder, shard_ids, batches)
    ):
        shard_path = f"shards/{partition_id:06}-{shard_index:04}-{attempt_id}.tokens"
        filesystem.create_dir(f"{base_dir}/shards")
        with filesystem.open_output_stream(f"{base_dir}/{shard_path}") as out:
            write_shard(out, ids, documents, layout)
            size_bytes = out.tell()
        yield [
            [partition_id],
            [shard_index],
            [shard_path],
            [len(ids)],
            [len(documents)],
            [size_bytes],
        ]


def _encode_shards(
    encoder: Encoder, shard_ids: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the token ids and document records for each shard."""
    ids, documents = [], []
    for block, texts in iter_text_blocks(
        batches, min(TOKENIZER_BLOCK_BYTES, shard_ids)
    ):
        encoded = encoder.encode(texts)
        records = np.empty(len(block), DOCUMENT_DTYPE)
        records["doc_id"] = block["doc_id"].fill_null(0)
        records["has_id"] = block["doc_id"].is_valid()
        records["n_tokens"] = encoded.lengths
        ids.append(encoded.values)
        documents.append(records)
        if sum(map(len, ids)) >= shard_ids:
            yield np.concatenate(ids), np.concatenate(documents)
            ids, documents = [], []
    if ids:
        yield np.concatenate(ids), np.concatenate(documents)


def _read_shards(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    filesystem, base_dir = FileSystem.from_uri(to_arrow_uri(uri))
    for shard in (row for batch in batches for row in batch.to_pylist()):
        with filesystem.open_input_file(f"{base_dir}/{shard['file']}") as file:
            reader = ShardReader(file)
            offsets = lengths_to_offsets(reader.documents["n_tokens"])
            for row_slice in weighted_slices(
                reader.documents["n_tokens"], _IDS_PER_READ
            ):
                documents, doc_offsets = (
                    reader.documents[row_slice],
                    offsets[row_slice.start : row_slice.stop + 1],
                )
                ids = Ragged(
                    reader.read(doc_offsets[0], doc_offsets[-1]).astype("<u4"),
                    doc_offsets - doc_offsets[0],
                )
                doc_ids = pa.array(
                    documents["doc_id"].copy(), mask=~documents["has_id"]
                )
                yield [
                    doc_ids,
                    shard["start"] + doc_offsets[:-1],
                    ids.lengths,
                    ids.to_binary(),
                ]

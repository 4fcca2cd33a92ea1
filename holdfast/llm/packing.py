"""Pack documents into fixed-length training sequences with little padding.

Spark computes a histogram of chunk lengths, :mod:`holdfast.llm.packing_plan` converts it into
slots, and the n-th chunk of each length is assigned to the n-th slot for that length. A slot is a
global token offset into the concatenation of all sequences, so dividing it by the window size
gives the sequence id and the offset within that sequence.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import aliased_columns
from holdfast.llm.documents import TEXT_EXPR
from holdfast.llm.packing_plan import PackPlacement, compute_pack_layout, plan_packs
from holdfast.llm.ragged import Ragged, concat_ranges
from holdfast.llm.tasks import Columns, map_text_blocks
from holdfast.llm.tokens import TOKENIZER_BLOCK_BYTES, Encoder
from holdfast.operators.ordering import PartitionedOrdering, row_number
from holdfast.storage.scratch import materialize

# Chunk rows include their token ids, so chunks of a frequent length are ranked in small slices.
_PIECES_PER_SLICE = 256

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "stop_rank",
    "first_position",
    "stride",
    "uses",
)


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    window: int = 1024,
    depth: int = 3,
    max_padding: float = 1.0,
) -> DataFrame:
    """Tokenise documents and pack all tokens into sequences of at most ``window`` tokens.

    Documents longer than the window are split into full-window chunks plus a remainder. ``depth``
    is the maximum number of chunks per pack that the least-squares solver considers.

    Some length distributions cannot be packed tightly, such as many copies of a 600-token text.
    ``max_padding`` limits the overall padding fraction across all sequences except the last. To
    meet the limit, the least-filled packs are concatenated, at the cost of one split per sequence.
    By default there is no limit, and documents that fit in the window are never split.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id`` (consecutive from 0), ``offset`` in that sequence, and ``ids``
    as bytes of ``encoder.id_type``. A null or empty text yields only the end token. Each input row
    is a separate document, even if its id is null or duplicated. Ties in length are broken by id,
    so the result does not depend on partitioning.
    """
    if window < 1 or depth < 1:
        raise ValueError("window and depth must be positive")
    if not 0 <= max_padding <= 1:
        raise ValueError("max_padding must be between 0 and 1")
    tokenized_df = map_text_blocks(
        docs.selectExpr("doc_id", TEXT_EXPR),
        partial(_chunk_documents, encoder, window),
        "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY",
        TOKENIZER_BLOCK_BYTES,
    )
    chunks_df = materialize(
        tokenized_df.selectExpr("*", "xxhash64(ids, doc_tokens) AS content"), "pieces"
    )
    # Safe to collect: there is at most one row per length, up to the window size.
    histogram = dict(chunks_df.groupBy("length").count().collect())
    layout = compute_pack_layout(
        plan_packs(histogram, window, depth), window, max_padding
    )
    # The slot table has only a few rows per length, regardless of the number of chunks.
    slot_ranges = np.array(list(_iter_slots(layout)), np.int64)
    slots_df = docs.sparkSession.createDataFrame(
        pa.table(list(slot_ranges.reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS)
    )

    sort_columns = ["doc_id", "start", "content"]
    ordering = PartitionedOrdering(
        chunks_df, ["length"], sort_columns, sum(histogram.values()), _PIECES_PER_SLICE
    )
    position_expr = "first_position + nth DIV uses * stride + nth % uses * length"
    assigned_df = (
        ordering.scan(chunks_df, rank=row_number())
        .join(F.broadcast(slots_df), "length")
        .filter("rank >= first_rank AND rank < stop_rank")
        .selectExpr("*", "rank - first_rank AS nth", f"{position_expr} AS position")
    )
    return _split_at_sequence_boundaries(
        assigned_df, window, np.dtype(encoder.id_type).itemsize
    )


def assemble_sequences(
    chunks_df: DataFrame,
    encoder: Encoder,
    window: int = 1024,
    pad_id: int | None = None,
) -> DataFrame:
    """Concatenate and pad the chunks of each sequence, returning ``(sequence_id, lengths, ids)``.

    ``lengths`` holds the chunk lengths for building attention masks. Sequences are padded with
    ``pad_id``, which defaults to the end token id. A sequence whose length is a power of two forms
    its own batch shape and is not padded.
    """
    pad_token = np.array(encoder.end_id if pad_id is None else pad_id, encoder.id_type)
    concatenated_ids = (
        "aggregate(pieces.ids, X'', (so_far, more) -> concat(so_far, more))"
    )
    padded_size = (
        f"INT(IF(bit_count(tokens) = 1, tokens, {window}) * {pad_token.itemsize})"
    )
    aggregations = aliased_columns(
        pieces="sort_array(collect_list(struct(offset, length, ids)))",
        tokens="sum(length)",
    )
    return (
        chunks_df.groupBy("sequence_id")
        .agg(*aggregations)
        .selectExpr(
            "sequence_id",
            "pieces.length AS lengths",
            f"rpad({concatenated_ids}, {padded_size}, X'{pad_token.tobytes().hex()}') AS ids",
        )
    )


def _chunk_documents(
    encoder: Encoder, window: int, block: pa.RecordBatch, texts: Ragged
) -> Columns:
    token_ids = encoder.encode(texts)
    chunk_counts = -(-token_ids.lengths // window)
    row_indices = np.repeat(np.arange(len(block)), chunk_counts)
    starts = concat_ranges(0, chunk_counts) * window
    chunks = Ragged(
        token_ids.values,
        np.append(token_ids.offsets[row_indices] + starts, len(token_ids.values)),
    )
    doc_ids = block["doc_id"].take(row_indices)
    return [
        doc_ids,
        starts,
        chunks.lengths,
        token_ids.lengths[row_indices],
        chunks.to_binary(),
    ]


def _split_at_sequence_boundaries(
    assigned_df: DataFrame, window: int, bytes_per_token: int
) -> DataFrame:
    """Assign each chunk a sequence id and offset, splitting chunks that span two sequences."""
    head_length = f"least(length, {window} - position % {window})"
    split_expr = f"stack(2, 0L, {head_length}, {head_length}, length - {head_length}) AS (skipped, taken)"
    return (
        assigned_df.selectExpr("*", split_expr)
        .filter("taken > 0")
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            "taken AS length",
            "doc_tokens",
            f"(position + skipped) DIV {window} AS sequence_id",
            f"(position + skipped) % {window} AS offset",
            f"substring(ids, INT(skipped * {bytes_per_token}) + 1, INT(taken * {bytes_per_token})) AS ids",
        )
    )


def _iter_slots(layout: Iterable[PackPlacement]) -> Iterator[tuple[int, ...]]:
    """Yield a row for each length in each pack, mapping a range of chunk ranks to positions."""
    assigned_counts: Counter[int] = Counter()
    pack_offset = 0
    for pack, repeats, stride in layout:
        position = pack_offset
        for length, slots_per_pack in Counter(pack).items():
            first_rank = assigned_counts[length] + 1
            yield length, first_rank, first_rank + slots_per_pack * repeats, position, stride, slots_per_pack
            assigned_counts[length] += slots_per_pack * repeats
            position += slots_per_pack * length
        pack_offset += repeats * stride

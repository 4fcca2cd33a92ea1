"""Exact substring deduplication using a suffix array built one bucket at a time.

A *window* is the first ``min_length`` bytes of a suffix. Its *anchor* (minimizer) is the minimum
hash of its n-grams and serves as the suffix's bucket key. Equal windows have equal anchors, so
duplicates are adjacent in the suffix array of a single bucket. Consecutive windows usually share
an anchor, so suffixes are shuffled as *runs*, each with one copy of the text it covers.

1. Count the anchors. Most buckets contain a single run and need no sorting.
2. Shuffle the remaining runs by bucket, sort the suffixes block by block with a difference cover
   (:mod:`holdfast.llm.suffix_sort`), and emit the first occurrence of each distinct window.
   Buckets too large for one block are first split using anchors over longer n-grams.
3. All other windows in those runs are duplicates. Remove the bytes they cover.

Hashes are used only for partitioning. Windows are always compared by their bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from holdfast.functions.sql import aliased_columns
from holdfast.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    sliding_hash,
    sliding_min,
    build_struct_lists,
    weighted_slices,
)
from holdfast.llm.suffix_sort import SuffixSorter, suffix_prefixes
from holdfast.llm.tasks import Columns, map_batches, map_text_blocks, iter_text_blocks
from holdfast.operators.joins import lookup_join
from holdfast.storage.scratch import materialize, shuffles_released

# Maximum bytes of text a task sorts at once. Larger buckets are considered hot and are split.
SORT_BLOCK_BYTES = 2**18
RUN_WINDOWS = 1024

# Hashing makes many passes over 8 bytes per byte of text, so a block should fit in the CPU cache.
_HASH_BLOCK_BYTES = 2**16

_SEGMENTS = "bucket BIGINT, doc_id BIGINT, start INT, text BINARY"


def remove_duplicate_substrings(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs earlier.

    Occurrences are ordered by document ID, then by start offset. They may overlap but never span
    documents, and are detected in the original input, before anything is removed.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (the maximal removed UTF-8 byte ranges, as
    ``start`` and exclusive ``end``) and ``kept``, which is binary because a removal may split a
    character. Nothing is removed from null, empty or short texts. IDs define the order, so rows
    with a null ID are dropped, and rows with the same ID are deduplicated using ``max(text)``.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    texts = _deduplicate_by_id(docs)
    with shuffles_released(docs.sparkSession):
        shared_runs = materialize(_find_shared_runs(texts, min_length), "shared-runs")

    def get_segments(condition: str) -> DataFrame:
        runs = _group_runs_by_document(shared_runs.filter(condition), "runs", "anchor")
        return map_text_blocks(
            texts.join(runs, "doc_id"),
            partial(_extract_segments, min_length),
            _SEGMENTS,
        )

    with shuffles_released(docs.sparkSession):
        rebucketed = _split_hot_buckets(get_segments("is_hot"), min_length)
    sortable = get_segments("NOT is_hot").unionByName(
        rebucketed.filter("is_hot IS NULL").drop("is_hot")
    )
    first_occurrences = map_batches(
        sortable.repartition("bucket").sortWithinPartitions("bucket"),
        partial(_sort_buckets, min_length),
        "doc_id BIGINT, start INT, length INT",
    ).unionByName(_split_buckets(rebucketed.filter("is_hot"), min_length))
    runs_by_doc = _group_runs_by_document(shared_runs, "shared").join(
        _group_runs_by_document(first_occurrences, "firsts"), "doc_id", "left"
    )
    return map_text_blocks(
        texts.join(runs_by_doc, "doc_id", "left"),
        partial(_remove_duplicate_spans, min_length),
        "doc_id BIGINT, n_bytes BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, "
        "kept BINARY",
    )


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one text per non-null ID, aggregating the texts only if there are duplicate IDs."""
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", "BINARY(coalesce(text, '')) AS text"
    )
    if texts.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return texts
    return texts.groupBy("doc_id").agg(*aliased_columns(text="max(text)"))


def _find_shared_runs(texts: DataFrame, min_length: int) -> DataFrame:
    """Return the runs whose anchor occurs more than once."""
    schema = "anchor BIGINT, doc_id BIGINT, start INT, length INT, places INT"
    runs = map_batches(texts, partial(_find_runs, min_length), schema)
    agg_exprs = aliased_columns(
        places="sum(places)", is_hot=f"sum(length + {min_length}) > {SORT_BLOCK_BYTES}"
    )
    anchors = runs.groupBy("anchor").agg(*agg_exprs).filter("places > 1")
    # Materializing this side gives it its own shuffle, which lets Spark split a skewed join key.
    return runs.drop("places").join(
        materialize(anchors.drop("places"), "anchors"), "anchor"
    )


def _group_runs_by_document(
    runs: DataFrame, name: str, *extra_fields: str
) -> DataFrame:
    fields = ", ".join(["start", "length", *extra_fields])
    return runs.groupBy("doc_id").agg(
        *aliased_columns(**{name: f"collect_list(struct({fields}))"})
    )


def _keep_first_occurrence(df: DataFrame, *keys: str) -> DataFrame:
    """Keep the first occurrence of each text. Map-side aggregation shuffles one copy per task."""
    deduplicated = df.groupBy(*keys, "text").agg(
        *aliased_columns(place="min(struct(doc_id, start))")
    )
    return deduplicated.select(*keys, "text", "place.*")


def _split_hot_buckets(segments: DataFrame, min_length: int) -> DataFrame:
    """Deduplicate the segments of hot buckets, then split and rebucket them by longer anchors.

    Skew comes from exact duplicates and common phrases. Duplicates are dropped, and a longer anchor
    includes the phrase's context. ``is_hot`` is true for buckets that remain hot, otherwise null.
    """
    subsegments = map_text_blocks(
        _keep_first_occurrence(segments),
        partial(_resplit_segments, min_length),
        _SEGMENTS,
        _HASH_BLOCK_BYTES,
    )
    subsegments = materialize(_keep_first_occurrence(subsegments, "bucket"), "pieces")
    bucket_stats = subsegments.groupBy("bucket").agg(
        *aliased_columns(is_hot=f"sum(length(text)) > {SORT_BLOCK_BYTES}")
    )
    return lookup_join(
        subsegments,
        bucket_stats.filter("is_hot"),
        ["bucket"],
        ["doc_id", "start"],
        "left",
    )


def _split_buckets(segments: DataFrame, min_length: int) -> DataFrame:
    """Find first occurrences in buckets that remain hot by grouping on the full window.

    Each group contains only equal windows, so no sorting is needed.
    """
    shift_expr = f"explode(sequence(0, length(text) - {min_length})) AS shift"
    windows = segments.selectExpr("*", shift_expr).selectExpr(
        "doc_id",
        "start + shift AS start",
        f"substring(text, shift + 1, {min_length}) AS text",
    )
    return _keep_first_occurrence(windows).selectExpr("doc_id", "start", "1 AS length")


def _find_runs(min_length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield the runs of all texts. Texts longer than a block are hashed in overlapping chunks."""
    for block, texts in iter_text_blocks(batches, _HASH_BLOCK_BYTES):
        for chunk_offset in range(0, len(texts.values), _HASH_BLOCK_BYTES):
            values = texts.values[
                chunk_offset : chunk_offset + _HASH_BLOCK_BYTES + min_length - 1
            ]
            chunk = Ragged(
                values, np.clip(texts.offsets - chunk_offset, 0, len(values))
            )
            yield _split_into_runs(
                chunk,
                block["doc_id"],
                chunk_offset,
                min_length,
                max(1, min_length // 4),
            )


def _split_into_runs(
    texts: Ragged,
    doc_ids: pa.Array,
    chunk_offset: int,
    min_length: int,
    ngram_size: int,
) -> Columns:
    """Split the windows into runs by anchor. ``places`` is 2 if the anchor recurs in the run."""
    hashes = sliding_hash(texts.values, ngram_size)
    anchors = sliding_min(hashes, min_length - ngram_size + 1)
    anchor_changed = anchors[1:] != anchors[:-1]
    # If the anchor slides out of the window but the minimum is unchanged, it must occur again.
    anchor_repeats = np.flatnonzero(
        (hashes[: len(anchor_changed)] == anchors[:-1]) & ~anchor_changed
    )

    window_ends = np.maximum(texts.offsets[:-1], texts.offsets[1:] - min_length + 1)
    boundaries = np.sort(
        np.concatenate([np.flatnonzero(anchor_changed) + 1, texts.offsets, window_ends])
    )
    starts = boundaries[:-1]
    lengths = np.diff(boundaries)
    starts = starts[lengths > 0]
    lengths = lengths[lengths > 0]
    in_bounds = starts < window_ends[texts.row_of(starts)]
    starts = starts[in_bounds]
    lengths = lengths[in_bounds]

    split_counts = -(-lengths // RUN_WINDOWS)
    ends = np.repeat(starts + lengths, split_counts)
    starts = (
        np.repeat(starts, split_counts) + concat_ranges(0, split_counts) * RUN_WINDOWS
    )
    ends = np.minimum(ends, starts + RUN_WINDOWS)
    rows = texts.row_of(starts)
    return [
        anchors[starts].view(np.int64),
        doc_ids.take(rows),
        chunk_offset + starts - texts.offsets[rows],
        ends - starts,
        1
        + (
            np.searchsorted(anchor_repeats, ends)
            > np.searchsorted(anchor_repeats, starts)
        ),
    ]


def _get_run_bounds(
    run_lists: pa.Array, texts: Ragged
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each document's runs, relative to the block."""
    runs = run_lists.flatten()
    rows = pc.list_parent_indices(run_lists).to_numpy()
    starts = texts.offsets[rows] + runs.field("start").to_numpy()
    return starts, starts + runs.field("length").to_numpy()


def _extract_segments(min_length: int, block: pa.RecordBatch, texts: Ragged) -> Columns:
    """Return each run with the text covered by its windows."""
    starts, ends = _get_run_bounds(block["runs"], texts)
    runs = block["runs"].flatten()
    data = texts.values.tobytes()
    return [
        runs.field("anchor"),
        block["doc_id"].take(pc.list_parent_indices(block["runs"])),
        runs.field("start"),
        [
            data[start : end + min_length - 1]
            for start, end in zip(starts.tolist(), ends.tolist())
        ],
    ]


def _resplit_segments(min_length: int, block: pa.RecordBatch, texts: Ragged) -> Columns:
    """Split segments into runs using anchor n-grams that span most of a window."""
    row_indices = pa.array(np.arange(len(block)))
    ngram_size = min_length - min_length // 5
    anchors, rows, shifts, lengths, _ = _split_into_runs(
        texts, row_indices, 0, min_length, ngram_size
    )
    starts = texts.offsets[rows.to_numpy()] + shifts
    data = texts.values.tobytes()
    ends = starts + lengths + min_length - 1
    return [
        anchors,
        block["doc_id"].take(rows),
        block["start"].take(rows).to_numpy() + shifts,
        [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
    ]


def _sort_buckets(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield first occurrences from segments sorted by bucket, in blocks of whole buckets."""
    pending = []
    for batch in batches:
        segments = pa.concat_batches([*pending, batch])
        buckets = segments["bucket"].to_numpy()
        boundaries = np.flatnonzero(
            np.concatenate([[True], buckets[1:] != buckets[:-1], [True]])
        )
        bucket_sizes = np.diff(Ragged.of_bytes(segments["text"]).offsets[boundaries])
        blocks = [
            segments[boundaries[bucket_slice.start] : boundaries[bucket_slice.stop]]
            for bucket_slice in weighted_slices(bucket_sizes, SORT_BLOCK_BYTES)
        ]
        pending = blocks[-1:]
        yield from (_find_first_occurrences(block, min_length) for block in blocks[:-1])
    yield from (_find_first_occurrences(block, min_length) for block in pending)


def _find_first_occurrences(segments: pa.RecordBatch, min_length: int) -> Columns:
    """Return the runs of windows with no earlier duplicate. Requires complete buckets."""
    # Sort in corpus order so the smallest position in the block is the earliest in the corpus.
    segments = segments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    codes = segments["text"].dictionary_encode().indices.to_numpy()
    segments = segments.take(np.unique(codes, return_index=True)[1])
    texts = Ragged.of_bytes(segments["text"])

    positions = concat_ranges(texts.offsets[:-1], texts.lengths - min_length + 1)
    suffix_array = SuffixSorter(texts.values).sort(positions)
    windows = suffix_prefixes(texts.values, min_length)[suffix_array]
    group_starts = np.flatnonzero(np.append(True, windows[1:] != windows[:-1]))
    first_positions = np.sort(np.minimum.reduceat(suffix_array, group_starts))

    rows = texts.row_of(first_positions)
    run_starts = np.flatnonzero(
        np.append(True, (np.diff(first_positions) > 1) | (np.diff(rows) > 0))
    )
    rows = rows[run_starts]
    return [
        segments["doc_id"].take(rows),
        segments["start"].to_numpy()[rows]
        + first_positions[run_starts]
        - texts.offsets[rows],
        np.diff(run_starts, append=len(first_positions)),
    ]


def _remove_duplicate_spans(
    min_length: int, block: pa.RecordBatch, texts: Ragged
) -> Columns:
    """Remove the bytes covered by shared windows that are not first occurrences."""
    # First occurrences lie within shared runs, so a boundary of either toggles the duplicate flag.
    run_bounds = [
        *_get_run_bounds(block["shared"], texts),
        *_get_run_bounds(block["firsts"], texts),
    ]
    run_bounds, counts = np.unique(np.concatenate(run_bounds), return_counts=True)
    toggles = np.zeros(len(texts.values) + 1, bool)
    toggles[run_bounds[counts % 2 == 1]] = True
    is_new = ~np.logical_xor.accumulate(toggles[:-1])
    is_kept = sliding_min(
        np.concatenate([np.ones(min_length - 1, bool), is_new]), min_length
    )

    span_bounds = np.union1d(
        np.flatnonzero(is_kept[1:] != is_kept[:-1]) + 1, texts.offsets
    )
    is_removed = ~is_kept[span_bounds[:-1]]
    starts = span_bounds[:-1][is_removed]
    ends = span_bounds[1:][is_removed]
    rows = texts.row_of(starts)
    doc_offsets = texts.offsets[rows]
    cumulative_removed = lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, texts.offsets)
    ]
    return [
        block["doc_id"],
        texts.lengths,
        build_struct_lists(
            rows, len(block), start=starts - doc_offsets, end=ends - doc_offsets
        ),
        Ragged(texts.values[is_kept], texts.offsets - cumulative_removed).to_binary(),
    ]

"""Detect benchmark contamination in training text by winnowing (Schleimer et al. 2003).

A *window* is a sequence of consecutive words, and its *fingerprint* is the minimum hash of its
k-grams. Adjacent windows usually share a fingerprint, so few need to be stored. Texts that share a
window always share its fingerprint, so no common span of at least the window length is missed.

Training fingerprints are joined with benchmark fingerprints. Each candidate match is expanded to
the windows that produced it, and those are compared word for word, so hash collisions cannot cause
false positives.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame

from holdfast.functions.sql import aliased_columns
from holdfast.llm.documents import (
    ROW_KEY_COLUMNS,
    TEXT_EXPR,
    TEXT_HASH_EXPR,
    exclude_rows,
)
from holdfast.llm.ragged import (
    Ragged,
    Words,
    concat_ranges,
    sliding_hash,
    sliding_min,
    build_struct_lists,
)
from holdfast.llm.tasks import Columns, map_text_blocks
from holdfast.operators.joins import broadcast_if_small, join_null_safe
from holdfast.storage.scratch import materialize

# Fixed size (8 MB) of the benchmark fingerprint bitmap, which filters out most training
# fingerprints map-side. A denser bitmap only passes more false positives on to the join.
BITMAP_BITS = 2**26

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_RUNS = "ARRAY<STRUCT<fingerprint: BIGINT, size: INT, first_word: INT, words: BINARY>>"


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10, gram: int = 7
) -> DataFrame:
    """Measure each document's overlap with ``benchmark_df`` (``item_id``, ``text``).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Every span of
    ``window`` consecutive words in an item is searched for. Shorter items are matched in full, and
    items with no words are ignored. ``gram`` is the k-gram size and affects only performance.

    Returns one row per input row, including those with null or duplicate ids: ``doc_id``,
    ``text_hash``, ``n_words``, ``n_hit`` (number of matched words), ``hit_words`` (their zero-based
    positions) and ``items`` (distinct ids of the matched items, sorted as strings). An item with a
    null id contributes matched words but is not listed in ``items``.
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must be between 1 and window")
    winnowed_items_df = map_text_blocks(
        benchmark_df.selectExpr("STRING(item_id) AS item_id", TEXT_EXPR),
        partial(_winnow_items, window, gram),
        f"item_id STRING, runs {_RUNS}",
    )
    item_runs_df = winnowed_items_df.selectExpr("item_id", "inline(runs)")
    item_windows_df = materialize(
        _expand_runs(item_runs_df).drop("first_word").distinct(), "item-windows"
    )
    # Safe to collect: there are at most `window` distinct sizes.
    sizes = sorted(
        row.size for row in item_windows_df.select("size").distinct().collect()
    )
    bitmap = docs_df.sparkSession.sparkContext.broadcast(_bitmap(item_windows_df))

    winnowed_docs_df = map_text_blocks(
        docs_df.selectExpr("doc_id", TEXT_HASH_EXPR, TEXT_EXPR),
        partial(_winnow_documents, sizes, gram, bitmap),
        f"doc_id BIGINT, text_hash BIGINT, n_words BIGINT, runs {_RUNS}",
    )
    winnowed_docs_df = materialize(winnowed_docs_df, "winnowed")
    candidates_df = winnowed_docs_df.selectExpr(*ROW_KEY_COLUMNS, "inline(runs)").join(
        broadcast_if_small(item_windows_df.select("fingerprint").distinct()),
        "fingerprint",
        "semi",
    )
    matches_df = _expand_runs(candidates_df).join(
        broadcast_if_small(item_windows_df), ["fingerprint", "size", "words"]
    )
    spans_expr = "collect_set(struct(first_word, size))"
    positions_expr = f"transform({spans_expr}, at -> sequence(at.first_word, at.first_word + at.size - 1))"
    contaminated_df = matches_df.groupBy(*ROW_KEY_COLUMNS).agg(
        *aliased_columns(
            hit_words=f"sort_array(array_distinct(flatten({positions_expr})))",
            items="sort_array(collect_set(item_id))",
        )
    )
    return join_null_safe(
        winnowed_docs_df, contaminated_df, ROW_KEY_COLUMNS, "left"
    ).selectExpr(
        *ROW_KEY_COLUMNS,
        "n_words",
        "BIGINT(coalesce(array_size(hit_words), 0)) AS n_hit",
        "coalesce(hit_words, array()) AS hit_words",
        "coalesce(items, array()) AS items",
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10, gram: int = 7
) -> DataFrame:
    """Drop the rows matched by :func:`find_contamination` and return the rest unchanged."""
    return exclude_rows(
        docs_df,
        find_contamination(docs_df, benchmark_df, window, gram).filter("n_hit > 0"),
    )


def _expand_runs(runs_df: DataFrame) -> DataFrame:
    """Explode each run of windows sharing a fingerprint into one row per window."""
    passthrough_columns = [
        name for name in runs_df.columns if name not in ("first_word", "words")
    ]
    return (
        runs_df.selectExpr(
            *passthrough_columns, "first_word", "split(STRING(words), ' ') AS words"
        )
        .selectExpr("*", "explode(sequence(0, size(words) - size)) AS shift")
        .selectExpr(
            *passthrough_columns,
            "first_word + shift AS first_word",
            "array_join(slice(words, shift + 1, size), ' ') AS words",
        )
    )


def _bitmap(item_windows_df: DataFrame) -> np.ndarray:
    """Build the fingerprint bitmap, aggregating in Spark so that only the bitmap is collected."""
    cells = (
        item_windows_df.selectExpr(f"pmod(fingerprint, {BITMAP_BITS}) AS bit")
        .groupBy(*aliased_columns(cell="bit DIV 64"))
        .agg(*aliased_columns(bits="bit_or(shiftleft(1L, INT(bit % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(BITMAP_BITS // 64, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"]
    return bitmap


def _hash_words(words: Words) -> np.ndarray:
    word_bytes = Ragged(np.frombuffer(words.data, np.uint8), words.starts).to_binary()
    encoded = word_bytes.dictionary_encode()
    hashes = map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False))
    return np.fromiter(hashes, np.uint64)[encoded.indices.to_numpy()]


def _winnow(
    hashes: np.ndarray, window_starts: np.ndarray, size: int, gram: int
) -> np.ndarray:
    """Return ``(fingerprint, size, start, stop)`` rows for the windows at ``window_starts``.

    Each row is a run of adjacent windows sharing a fingerprint. A run has fewer than ``2 * size``
    windows, so it stays short even in a text that repeats a single word.
    """
    gram = min(gram, size)
    fingerprints = sliding_min(sliding_hash(hashes, gram), size - gram + 1).view(
        np.int64
    )[window_starts]
    is_run_start = np.ones(len(window_starts), bool)
    is_run_start[1:] = (
        (fingerprints[1:] != fingerprints[:-1])
        | (np.diff(window_starts) > 1)
        | (size == 1)
    )
    is_run_start[:: 2 * size - 1] = True
    first = np.flatnonzero(is_run_start)
    last = np.flatnonzero(np.roll(is_run_start, -1))
    sizes = np.full(len(first), size)
    return np.stack(
        [fingerprints[first], sizes, window_starts[first], window_starts[last] + size],
        axis=1,
    )


def _build_run_lists(words: Words, runs: Sequence[np.ndarray]) -> pa.Array:
    """Build one list of runs per text, including the words that each run covers."""
    runs = np.concatenate([np.empty((0, 4), np.int64), *runs])
    fingerprints, sizes, starts, stops = runs[np.argsort(runs[:, 2])].T
    row_indices = np.searchsorted(words.offsets, starts, side="right") - 1
    return build_struct_lists(
        row_indices,
        len(words.offsets) - 1,
        fingerprint=fingerprints,
        size=sizes,
        first_word=starts - words.offsets[row_indices],
        words=pa.array(words.phrases(starts, stops), pa.binary()),
    )


def _winnow_items(
    window: int, gram: int, block: pa.RecordBatch, texts: Ragged
) -> Columns:
    words = Words.of(texts, _SEPARATORS)
    hashes = _hash_words(words)
    word_counts = np.diff(words.offsets)
    sizes, runs = np.minimum(word_counts, window), []
    for size in np.unique(sizes[sizes > 0]).tolist():
        window_starts = concat_ranges(
            words.offsets[:-1], np.where(sizes == size, word_counts - size + 1, 0)
        )
        runs.append(_winnow(hashes, window_starts, size, gram))
    return [block["item_id"], _build_run_lists(words, runs)]


def _winnow_documents(
    sizes: Sequence[int],
    gram: int,
    bitmap: Broadcast,
    block: pa.RecordBatch,
    texts: Ragged,
) -> Columns:
    words = Words.of(texts, _SEPARATORS)
    hashes = _hash_words(words)
    word_counts = np.diff(words.offsets)
    candidate_runs = []
    for size in sizes:
        window_starts = concat_ranges(
            words.offsets[:-1], np.maximum(word_counts - size + 1, 0)
        )
        runs = _winnow(hashes, window_starts, size, gram)
        bit_indices = runs[:, 0] % (64 * len(bitmap.value))
        candidate_runs.append(
            runs[bitmap.value[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1]
        )
    return [
        block["doc_id"],
        block["text_hash"],
        word_counts,
        _build_run_lists(words, candidate_runs),
    ]

"""Near-duplicate detection using SimHash with pigeonhole blocking (Manku et al. 2007).

Fingerprints are split into blocks, and two that differ in at most d bits match on all but d blocks.
Each combination of that many blocks is a blocking key. Fingerprints that share a key are candidate
pairs, which are verified by Hamming distance. Fingerprints are deduplicated before the search, and
each task emits a spanning forest of its matches instead of every pair.

A large cluster of near-duplicates produces buckets too big for an all-pairs comparison. Comparing
within slices of a bucket already connects most of the cluster, so only the few remaining
fingerprints need to be compared with the rest of the bucket.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from holdfast.functions.sql import array_literal, aliased_columns, with_sql
from holdfast.llm.components import connected_components
from holdfast.llm.documents import (
    ROW_KEY_COLUMNS,
    TEXT_EXPR,
    TEXT_HASH_EXPR,
    to_keyed_rows,
)
from holdfast.llm.ragged import (
    Ragged,
    Words,
    lengths_to_offsets,
    concat_ranges,
    weighted_slices,
)
from holdfast.llm.tasks import Columns, map_batches, map_text_blocks
from holdfast.operators.joins import broadcast_if_small, join_null_safe, lookup_join
from holdfast.storage.scratch import materialize

# Target number of fingerprints per bucket slice. Slices are compared two at a time.
SLICE_FINGERPRINTS = 512

# Salt the hash with the bucket so that slices from different buckets overlap.
_SLICE = "pmod(xxhash64(bucket, node), slices)"

_BITS = 64
_MAX_KEYS = 512
_WHITE_SPACE = b" \t\n\v\f\r"
_SHINGLES_AT_ONCE = 2**16
_PAIRS_AT_ONCE = 2**20
_VOTES_PER_BYTE = 255
_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def simhash_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``(doc_id, text_hash, fingerprint)`` for every row.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the
    XXH64 hash (seed 42) of more than half of the shingles, counting duplicates. A text shorter than
    a shingle is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return map_text_blocks(
        docs.selectExpr("doc_id", TEXT_HASH_EXPR, TEXT_EXPR),
        partial(_fingerprint_block, shingle_words),
        "doc_id BIGINT, text_hash BIGINT, fingerprint BIGINT",
        2**18,
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return :func:`simhash_fingerprints` with ``component_id``, the smallest ID in each group.

    Groups are connected components of fingerprints that differ in at most ``max_distance`` bits, so
    all texts with no words form one group. Each row is matched on its own text, even if its ID is
    null or duplicated; a group with only null IDs has a null ``component_id``. ``is_first`` flags
    the group's representative row and its exact duplicates. Ties on ID are broken by text hash.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be between 0 and {_BITS - 1}")
    fingerprints = materialize(
        simhash_fingerprints(docs, shingle_words), "fingerprints"
    )
    first_row_expr = "min(struct(doc_id IS NULL AS unnamed, doc_id, text_hash))"
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(*aliased_columns(first=first_row_expr)),
        "distinct",
    )

    components = fingerprint_components(distinct_df, max_distance)
    matched = distinct_df.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    matched = materialize(matched, "linked")
    representatives = matched.groupBy("component").agg(
        *aliased_columns(leader="min(first)")
    )
    # Materializing a join side gives it its own shuffle, which Spark needs to split a skewed key.
    assignments = matched.join(
        materialize(representatives, "leaders"), "component"
    ).select("fingerprint", "leader")
    first_rows = distinct_df.join(assignments, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(leader, first) AS first"
    )
    return fingerprints.join(
        materialize(first_rows, "firsts"), "fingerprint"
    ).selectExpr(
        *ROW_KEY_COLUMNS,
        "fingerprint",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AND text_hash = first.text_hash AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep only the first row, unchanged, of each group from :func:`find_near_duplicate_groups`.

    Among rows with the same ID and text, the one whose JSON representation sorts first is kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_keys = (
        groups.groupBy(*ROW_KEY_COLUMNS, "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
    )
    duplicate_keys = broadcast_if_small(duplicate_keys.drop("count"))
    keyed_rows = to_keyed_rows(docs)
    deduplicated = join_null_safe(keyed_rows, duplicate_keys, ROW_KEY_COLUMNS, "anti")
    tied_keys = duplicate_keys.filter("is_first")
    if not tied_keys.isEmpty():
        tied_rows = join_null_safe(keyed_rows, tied_keys, ROW_KEY_COLUMNS, "semi")
        deduplicated = deduplicated.union(
            tied_rows.groupBy(*ROW_KEY_COLUMNS).agg(
                *aliased_columns(row="min_by(row, to_json(row))")
            )
        )
    return deduplicated.select("row.*")


def build_blocking_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build signed bit masks so fingerprints within ``max_distance`` match under at least one.

    Larger inputs use more blocks, giving more and longer keys, so that unrelated fingerprints
    still rarely share a bucket. The number of blocks does not affect which matches are found.
    """
    num_blocks = max_distance + 1
    while (
        2 ** (_BITS * (num_blocks - max_distance) / num_blocks) < num_fingerprints
        and num_blocks < _BITS
        and math.comb(num_blocks + 1, max_distance) <= _MAX_KEYS
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, _BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def fingerprint_components(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(node, component)`` for each fingerprint within ``max_distance`` of another.

    ``distinct_df`` is a materialized table of distinct fingerprints.
    """

    def compute_components(tiles: DataFrame, *known_edges: DataFrame) -> DataFrame:
        edges = map_batches(
            tiles, partial(_verify_tiles, max_distance), "a BIGINT, b BIGINT"
        )
        return connected_components(reduce(DataFrame.union, known_edges, edges))

    masks = array_literal(
        build_blocking_masks(distinct_df.count(), max_distance), "BIGINT"
    )
    bucketed = distinct_df.selectExpr(
        "fingerprint", f"explode({masks}) AS mask"
    ).selectExpr("xxhash64(mask, fingerprint & mask) AS bucket", "fingerprint AS node")
    candidate_buckets = bucketed.groupBy("bucket").count().filter("count > 1")
    candidate_buckets = candidate_buckets.selectExpr(
        "bucket", f"ceil(count / {SLICE_FINGERPRINTS}) AS slices"
    )
    slices = _group_into_slices(
        bucketed.join(materialize(candidate_buckets, "buckets"), "bucket"),
        _SLICE,
        "slices",
    )
    components = compute_components(slices.selectExpr("members", "members AS others"))

    large_bucket_members = slices.filter("slices > 1").selectExpr(
        "bucket", "slices", "explode(members) AS node"
    )
    if large_bucket_members.isEmpty():
        return components
    components = materialize(components, "components")
    slices = _reslice_unmerged_buckets(large_bucket_members, components)
    if slices.isEmpty():
        return components
    unmerged_slices_expr = "explode(sequence(0L, least(slice, strays - 1))) AS slice"
    tiles = slices.selectExpr("bucket", unmerged_slices_expr, "members AS others").join(
        slices, ["bucket", "slice"]
    )
    return compute_components(tiles.select("members", "others"), components)


def _group_into_slices(members: DataFrame, number: str, carried: str) -> DataFrame:
    """Collect the ``members`` of each ``bucket`` and ``slice`` into a materialized table."""
    # Repartition, or rows coming from a join on bucket would be aggregated in one task per bucket.
    repartitioned = with_sql(members, slice=number).repartition("bucket", "slice")
    groups = repartitioned.groupBy("bucket", carried, "slice")
    return materialize(
        groups.agg(*aliased_columns(members="collect_list(node)")), "slices"
    )


def _reslice_unmerged_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Reslice the buckets that still span more than one connected component.

    The first ``strays`` slices contain the nodes outside the bucket's largest component.
    """
    members = members.join(components, "node", "left")
    members = materialize(
        with_sql(members, component="coalesce(component, node)"), "members"
    )
    agg_exprs = aliased_columns(
        largest="max(struct(count, component)).component",
        strays=f"ceil((sum(count) - max(count)) / {SLICE_FINGERPRINTS})",
    )
    bucket_stats = (
        members.groupBy("bucket", "component").count().groupBy("bucket").agg(*agg_exprs)
    )
    slice_expr = (
        f"IF(component = largest, strays + {_SLICE}, pmod(xxhash64(node), strays))"
    )
    members = lookup_join(
        members, bucket_stats.filter("strays > 0"), ["bucket"], spread_by=["node"]
    )
    return _group_into_slices(members, slice_expr, "strays")


def _fingerprint_block(
    shingle_words: int, block: pa.RecordBatch, texts: Ragged
) -> Columns:
    words = Words.of(texts, _WHITE_SPACE)
    nonempty_rows = np.flatnonzero(np.diff(words.offsets))
    doc_starts = words.offsets[nonempty_rows]
    doc_ends = words.offsets[nonempty_rows + 1]
    shingle_counts = np.maximum(doc_ends - doc_starts - shingle_words + 1, 1)
    shingle_starts = concat_ranges(doc_starts, shingle_counts)
    shingle_ends = np.minimum(
        shingle_starts + shingle_words, np.repeat(doc_ends, shingle_counts)
    )

    hashes = np.empty(len(shingle_starts), np.uint64)
    for start in range(0, len(shingle_starts), _SHINGLES_AT_ONCE):
        chunk = slice(start, start + _SHINGLES_AT_ONCE)
        digests = map(
            xxhash.xxh64_intdigest,
            words.phrases(shingle_starts[chunk], shingle_ends[chunk]),
            repeat(42),
        )
        hashes[chunk] = np.fromiter(digests, np.uint64)

    fingerprints = np.zeros(len(block), np.int64)
    fingerprints[nonempty_rows] = _majority_bits(hashes, shingle_counts)
    return [block["doc_id"], block["text_hash"], fingerprints]


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bitwise strict majority of each consecutive, non-empty group of ``counts`` hashes.

    Each sum counts eight bit positions, one per byte, over chunks too short to overflow a byte.
    """
    chunk_counts = -(-counts // _VOTES_PER_BYTE)
    starts = (
        np.repeat(lengths_to_offsets(counts)[:-1], chunk_counts)
        + concat_ranges(0, chunk_counts) * _VOTES_PER_BYTE
    )
    votes = np.empty((len(starts), _BITS), np.uint8)
    for bit in range(8):
        sums = np.add.reduceat(hashes >> np.uint64(bit) & _LOW_BIT_OF_EACH_BYTE, starts)
        votes[:, bit::8] = sums.view(np.uint8).reshape(-1, 8)
    totals = np.add.reduceat(
        votes, lengths_to_offsets(chunk_counts)[:-1], dtype=np.int64
    )
    return np.packbits(2 * totals > counts[:, None], bitorder="little").view(np.int64)


def _verify_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for tiles in batches:
        members, others = (
            tiles[side].flatten().to_numpy() for side in ("members", "others")
        )
        tile_indices = tiles["members"].value_parent_indices().to_numpy()
        sizes = tiles["others"].value_lengths().to_numpy()
        starts = lengths_to_offsets(sizes)[tile_indices]
        sizes = sizes[tile_indices]
        for chunk in weighted_slices(sizes, _PAIRS_AT_ONCE):
            a = np.repeat(members[chunk], sizes[chunk])
            b = others[concat_ranges(starts[chunk], sizes[chunk])]
            distances = np.bitwise_count((a ^ b).view(np.uint64))
            is_match = (distances > 0) & (distances <= max_distance)
            yield _build_star_edges(a[is_match], b[is_match])


def _build_star_edges(a: np.ndarray, b: np.ndarray) -> Columns:
    """Return edges linking the smallest node of each connected component to its other nodes."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[a] != roots[b]
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
    is_leaf = nodes[roots] != nodes
    return [nodes[roots[is_leaf]], nodes[is_leaf]]

"""Tests for SimHash pigeonhole blocking and near-duplicate grouping on synthetic data."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import simhash
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_prose


def labels_to_groups(labels):
    groups = defaultdict(set)
    for node, label in labels:
        groups[label].add(node)
    return {frozenset(group) for group in groups.values() if len(group) > 1}


@settings(deadline=None, database=None)
@given(
    st.sets(st.integers(0, 63), max_size=8), st.sampled_from([0, 10**3, 10**6, 10**11])
)
def test_similar_fingerprints_share_blocking_key_at_any_corpus_size(flipped_bits, size):
    difference = sum(1 << bit for bit in flipped_bits)
    assert any(
        mask & difference == 0
        for mask in simhash.build_blocking_masks(size, len(flipped_bits))
    )


@pytest.mark.parametrize("size", [10**4, 10**7, 3 * 10**10])
def test_blocking_keys_widen_with_corpus_size_to_keep_buckets_small(size):
    assert (
        size
        / 2
        ** min(
            (mask % 2**64).bit_count() for mask in simhash.build_blocking_masks(size, 4)
        )
        < 4
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.dictionaries(
            st.integers(0, 2**64 - 1),
            st.sampled_from([1, 2, 255, 256]),
            min_size=1,
            max_size=3,
        ),
        max_size=3,
    )
)
def test_majority_bits_handles_ties_and_counts_above_255(doc_hash_counts):
    doc_hashes = [
        [bits for bits, count in hash_counts.items() for _ in range(count)]
        for hash_counts in doc_hash_counts
    ]
    expected = [
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(bits >> bit & 1 for bits in hashes) > len(hashes)
        )
        for hashes in doc_hashes
    ]
    flat_hashes = np.array(
        [bits for hashes in doc_hashes for bits in hashes], np.uint64
    )
    actual = simhash._majority_bits(
        flat_hashes, np.array(list(map(len, doc_hashes)), np.int64)
    )
    assert actual.view(np.uint64).tolist() == expected


def test_bucket_splitting_preserves_connectivity_of_dense_groups_and_long_chains(
    spark, monkeypatch
):
    def flip_random_bits(bits, count, width=64):
        return bits ^ sum(1 << bit for bit in rng.sample(range(width), count))

    monkeypatch.setattr(simhash, "SLICE_FINGERPRINTS", 8)
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(60)]
    fingerprints += [
        flip_random_bits(bits, 4 + n % 2) for n, bits in enumerate(fingerprints)
    ]
    fingerprints += [flip_random_bits(fingerprints[0], 6, width=26) for _ in range(200)]
    for _ in range(40):
        fingerprints.append(flip_random_bits(fingerprints[-1], 4))
    signed_fingerprints = {bits - 2**63 for bits in fingerprints}

    fingerprints_df = make_df(
        spark, [(bits,) for bits in signed_fingerprints], "fingerprint BIGINT"
    )
    expected = brute_force.label_connected_components(
        {bits: bits for bits in signed_fingerprints}, 4
    )
    actual = simhash.fingerprint_components(fingerprints_df, 4).collect()
    assert labels_to_groups(actual) == labels_to_groups(expected.items())


@pytest.mark.usefixtures("as_if_huge")
def test_keeps_exactly_one_row_per_near_duplicate_group(spark):
    long_text = generate_prose("long", 3_000)
    rows = [
        (5, long_text + " more"),
        (8, long_text),
        (None, long_text.upper()),
        (2, generate_prose(2)),
        (2, generate_prose(2)),
        (2, generate_prose(3)),
        (None, generate_prose(4)),
        (None, generate_prose(4)),
        (None, generate_prose(5)),
        (7, None),
        (6, " "),
        (9, ""),
    ]
    ids, texts = zip(*rows)
    docs = documents(spark, texts, ids)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [rows[n] for n in (0, 3, 5, 6, 8, 10)]
    assert_same_rows(deduplicated_df.select("doc_id", "text").collect(), expected)

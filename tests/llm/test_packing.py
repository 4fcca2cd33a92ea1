"""Tests for packing plans and sequence assembly on synthetic texts."""

from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.packing import assemble_sequences, pack_documents
from holdfast.llm.packing_plan import (
    find_exact_combinations,
    compute_pack_layout,
    pack_best_fit,
    plan_packs,
    solve_repeat_counts,
)
from holdfast.llm.queries import load_packing_encoder
from holdfast.llm.tokens import cast_ids_to_uint32
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_prose

HISTOGRAMS = st.dictionaries(
    st.integers(1, 32), st.integers(1, 5) | st.integers(1, 10**11)
)


def test_enumerates_all_exact_combinations_up_to_max_depth():
    lengths = [0, 1, 2, 4, 5, 6, 9, 12]
    expected = {
        c[::-1] for c in combinations_with_replacement(lengths, 3) if sum(c) == 12
    }
    actual = find_exact_combinations(np.isin(np.arange(13), lengths), 3)
    assert sorted(map(tuple, actual.tolist())) == sorted(expected)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 10**6), min_size=40, max_size=40))
def test_repeat_counts_satisfy_nnls_optimality_conditions(histogram):
    counts = np.array([0.0, *histogram])
    combinations = find_exact_combinations(np.ones(41, bool), 3)
    repeats = solve_repeat_counts(combinations, counts)
    matrix = np.stack(
        [np.bincount(combination, minlength=41)[1:] for combination in combinations],
        axis=1,
    )
    gradient = matrix.T @ (counts[1:] - matrix @ repeats)
    assert repeats.min() >= 0 and gradient.max() < 0.06
    assert np.abs(gradient[repeats > 0]).max(initial=0) < 1e-3


@settings(deadline=None, database=None)
@given(HISTOGRAMS, st.integers(1, 4))
def test_plan_has_exactly_one_slot_per_piece(histogram, depth):
    slots = Counter()
    for pack, repeats in plan_packs(histogram, 32, depth).items():
        assert 0 < sum(pack) <= 32 and repeats > 0
        slots.update(
            {length: count * repeats for length, count in Counter(pack).items()}
        )
    assert slots == Counter(histogram)


def test_least_squares_finds_perfect_packing_missed_by_greedy_best_fit():
    assert plan_packs({4: 600, 3: 1200}, 10) == {(4, 3, 3): 600}
    assert (
        pack_best_fit(np.array([0, 0, 0, 1200, 600, 0, 0, 0, 0, 0, 0])).total() == 700
    )


def test_packing_skewed_lengths_is_valid_and_independent_of_partitioning(spark):
    texts = (
        [generate_prose(n, n) for n in range(1, 60)]
        + [generate_prose("hot", 5)] * 700
        + [None, ""]
    )
    docs = documents(spark, texts)
    encoder = load_packing_encoder()
    pieces, repartitioned_pieces = (
        cast_ids_to_uint32(pack_documents(docs.repartition(n), encoder, 64), encoder)
        .selectExpr("*", "crc32(ids) AS ids_crc32")
        .collect()
        for n in (1, 5)
    )
    texts_by_id = dict(enumerate(text or "" for text in texts))
    assert brute_force.assert_valid_packing(pieces, texts_by_id, 64) < 0.2
    assert sorted(pieces) == sorted(repartitioned_pieces)


@settings(deadline=None, database=None)
@given(HISTOGRAMS, st.sampled_from([0, 0.001, 0.1, 1]))
def test_layout_respects_max_padding_and_pads_only_before_first_split(
    histogram, max_padding
):
    tokens = position = 0
    for pack, repeats, stride in compute_pack_layout(
        plan_packs(histogram, 32), 32, max_padding
    ):
        assert stride == sum(pack) or (stride == 32 and position % 32 == 0)
        tokens = tokens + repeats * sum(pack)
        position = position + repeats * stride
    assert tokens == sum(length * count for length, count in histogram.items())
    assert position - tokens <= max_padding * position


@pytest.mark.parametrize("max_padding", [0, 0.02])
def test_poorly_fitting_duplicates_are_split_instead_of_padded(spark, max_padding):
    texts = (
        [" a b c" * 12] * 900
        + [generate_prose(n, n) for n in range(1, 40)]
        + [None, ""]
    )
    docs = documents(spark, texts)
    encoder = load_packing_encoder()
    packed_df = cast_ids_to_uint32(
        pack_documents(docs, encoder, 64, max_padding=max_padding), encoder
    )
    pieces = packed_df.selectExpr("*", "crc32(ids) AS ids_crc32").collect()
    texts_by_id = dict(enumerate(text or "" for text in texts))
    assert (
        brute_force.assert_valid_packing(pieces, texts_by_id, 64) < max_padding + 0.002
    )


def test_packs_every_row_and_pads_sequences_unless_length_is_power_of_two(spark):
    encoder = load_packing_encoder()
    docs = documents(spark, [" a" * 7, " a" * 7, " a" * 20, None], ids=[1, 1, None, 2])
    pieces_df = pack_documents(docs, encoder, window=12)
    sequences = assemble_sequences(pieces_df, encoder, window=12, pad_id=999).collect()
    token_id, _ = brute_force.tokenize_texts({0: " a"}, "byte_bpe_50k.json", 0)[0]
    assert sorted(
        (row.lengths, np.frombuffer(row.ids, "<u2").tolist()) for row in sequences
    ) == [
        ([8], [token_id] * 7 + [0]),
        ([8], [token_id] * 7 + [0]),
        ([9, 1], [token_id] * 8 + [0, 0, 999, 999]),
        ([12], [token_id] * 12),
    ]

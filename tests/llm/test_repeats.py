"""Tests for suffix sorting and substring deduplication on synthetic texts."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import repeats
from holdfast.llm.suffix_sort import DIFFERENCE_COVER, COVER_PERIOD, SuffixSorter
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_prose

REPEAT_UNITS = st.sampled_from([b"a", b"ab", b"\0", b"\xff", b"abcde\0"])
REPETITIVE_BYTES = st.lists(
    st.builds(bytes.__mul__, REPEAT_UNITS, st.integers(1, 90)), max_size=8
).map(b"".join)


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@settings(deadline=None, database=None)
@given(REPETITIVE_BYTES, st.integers(1, 3))
def test_sorts_suffix_bucket_lexicographically(text, stride):
    bucket = np.arange(0, len(text), stride)
    actual = SuffixSorter(np.frombuffer(text, np.uint8)).sort(bucket)
    assert actual.tolist() == sorted(bucket.tolist(), key=lambda start: text[start:])


@pytest.mark.parametrize(
    ("length", "block_bytes"), [(1, 2**18), (12, 2**18), (40, 400)]
)
def test_removed_spans_match_brute_force_with_and_without_skewed_buckets(
    spark, monkeypatch, length, block_bytes
):
    monkeypatch.setattr(repeats, "SORT_BLOCK_BYTES", block_bytes)
    rng = random.Random(length)
    parts = [generate_prose(n, rng.randint(1, 15)) for n in range(12)] + [
        "a",
        "ab" * 9,
        "abc" * 14,
        "é",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(150)]
    texts += [f"{n}{'xyz'[: n % 4] * (length // 2 + n)}{n}" for n in range(12)]
    result_df = repeats.remove_duplicate_substrings(
        documents(spark, texts).repartition(5), length
    )
    summary_df = result_df.selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(removed, 0L, (n, span) -> n + span.end - span.start)",
        "size(removed)",
        "sha2(kept, 256)",
    )
    assert_same_rows(
        summary_df.collect(),
        brute_force.repeated_passages(dict(enumerate(texts)), length),
    )


@pytest.mark.parametrize("phrase_length", [40, 60])
def test_common_phrase_in_many_contexts_is_sorted_without_splitting_by_window(
    spark, monkeypatch, phrase_length
):
    def split_buckets_spy(segments, min_length, original=repeats._split_buckets):
        segment_counts.append(segments.count())
        return original(segments, min_length)

    rng, segment_counts = random.Random(0), []
    phrase = rng.randbytes(phrase_length // 2).hex()
    texts = [
        rng.randbytes(50).hex() + phrase + rng.randbytes(50).hex() for _ in range(300)
    ] * 2
    monkeypatch.setattr(repeats, "SORT_BLOCK_BYTES", 2_000)
    monkeypatch.setattr(repeats, "_split_buckets", split_buckets_spy)
    rows = (
        repeats.remove_duplicate_substrings(documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept.decode() for row in rows] == texts[:300] + [""] * 300
    assert segment_counts == [0]


def test_keeps_first_occurrence_by_id_and_respects_document_boundaries(spark):
    texts = ["abcd-efgh", "xxab", "cdxx", "efgh", "efgh", "aaaa", "abcd", "zzzzz", None]
    docs = documents(spark, texts, ids=[9, 1, 2, 3, 3, 3, None, 4, 5])
    actual = {
        row.doc_id: row[2:]
        for row in repeats.remove_duplicate_substrings(docs, 4).collect()
    }
    assert actual == {
        1: ([], b"xxab"),
        2: ([], b"cdxx"),
        3: ([], b"efgh"),
        4: ([(1, 5)], b"z"),
        5: ([], b""),
        9: ([(5, 9)], b"abcd-"),
    }

"""Tests for winnowing-based decontamination against brute force, using synthetic benchmarks."""

import random

import pytest

from holdfast.llm import decontamination
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import BENCHMARK_SCHEMA, BENCHMARK_TEXT, documents, generate_prose


@pytest.mark.parametrize(
    ("window", "gram", "bits"), [(10, 7, 2**26), (10, 1, 64), (6, 6, 2**10)]
)
def test_finds_all_shared_windows_across_ngram_and_bitmap_sizes(
    spark, monkeypatch, window, gram, bits
):
    def random_text(max_words):
        return " ".join(
            rng.choices(["a", "B", "é"], [6, 3, 1], k=rng.randint(7, max_words))
        )

    monkeypatch.setattr(decontamination, "BITMAP_BITS", bits)
    rng = random.Random(gram)
    items = [(n, random_text(25)) for n in range(12)]
    texts = [random_text(80) for _ in range(200)]
    result_df = decontamination.find_contamination(
        documents(spark, texts), make_df(spark, items, BENCHMARK_SCHEMA), window, gram
    )
    digest_expr = "sha2(array_join(items, ','), 256)"
    result_df = result_df.selectExpr(
        "doc_id", "n_words", "n_hit", "size(items)", digest_expr, "n_hit > 0"
    )
    expected = brute_force.benchmark_contamination(
        dict(enumerate(texts)), items, window
    )
    assert {row[-1] for row in expected} == {True, False}
    assert_same_rows(result_df.collect(), expected)


def test_flags_and_drops_rows_by_text_despite_duplicate_or_null_ids(spark):
    leaked_text = "so " + " ".join(BENCHMARK_TEXT.split()[4:15])
    texts = [
        leaked_text,
        leaked_text,
        generate_prose(1),
        leaked_text,
        generate_prose(2),
        generate_prose(3),
        generate_prose(3),
        None,
    ]
    docs = documents(spark, texts, ids=[1, 1, 1, None, None, 2, 2, 3])
    benchmark_df = make_df(spark, [(7, BENCHMARK_TEXT)] * 2, BENCHMARK_SCHEMA)
    contaminated_df = decontamination.find_contamination(docs, benchmark_df).filter(
        "n_hit > 0"
    )
    assert_same_rows(
        contaminated_df.select("doc_id", "hit_words", "items").collect(),
        [(doc_id, list(range(1, 12)), ["7"]) for doc_id in (1, 1, None)],
    )
    clean_df = decontamination.drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert_same_rows(
        clean_df.collect(), [row for row in docs.collect() if row.text != leaked_text]
    )


def test_empty_benchmark_produces_no_matches(spark):
    empty_benchmark_df = make_df(spark, [], BENCHMARK_SCHEMA)
    result_df = decontamination.find_contamination(
        documents(spark, [BENCHMARK_TEXT]), empty_benchmark_df
    )
    assert result_df.select("n_words", "n_hit", "items").collect() == [(30, 0, [])]

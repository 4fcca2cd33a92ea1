"""Tests for language identification on synthetic languages."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import queries
from holdfast.llm.language import fit_language_model, identify_languages
from holdfast.llm.lattice import Lattice, PieceTrie
from holdfast.llm.ragged import Ragged
from holdfast.llm.tokens import vocabulary_path
from tests.builders import make_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    documents,
    generate_prose,
    with_colliding_columns,
)

PIECES = [bytes([code]) for code in range(256)] + [
    b"ab",
    b"ba",
    b"aba",
    b"abab",
    b"aaaa",
    b" a",
]


def enumerate_segmentations(word):
    if not word:
        return [[]]
    prefixes = [(n, piece) for n, piece in enumerate(PIECES) if word.startswith(piece)]
    return [
        [n, *rest]
        for n, piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :])
    ]


def test_lattice_sums_over_all_segmentations():
    words = [b"ababa", b"a", b" abab", b"aaaaaab", b"b\xff\0"]
    weights = np.arange(1, 6)
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    lattice = Lattice(PieceTrie(PIECES), Ragged.of_bytes(pa.array(words)))

    likelihoods, counts = [], np.zeros(len(PIECES))
    for word, weight in zip(words, weights):
        paths = [
            (path, probabilities[path].prod(axis=0))
            for path in enumerate_segmentations(word)
        ]
        likelihoods.append(sum(probability for _, probability in paths))
        for path, probability in paths:
            np.add.at(counts, path, weight * probability[0] / likelihoods[-1][0])
    assert np.allclose(
        lattice.log_likelihoods(np.log(probabilities)), np.log(likelihoods)
    )
    assert np.allclose(
        lattice.expected_counts(np.log(probabilities[:, 0]), weights), counts
    )


def test_predicts_language_of_held_out_documents(spark, medium_tables):
    predictions_df = queries.document_languages(spark, medium_tables).filter("held_out")
    labeled_df = predictions_df.join(
        spark.read.parquet(f"{medium_tables}/documents.parquet"), "doc_id"
    )
    outcomes = Counter(row.lang == row.lang_pred for row in labeled_df.collect())
    assert outcomes.total() > 150 and outcomes[True] >= 0.97 * outcomes.total()


def test_prediction_uses_full_text_and_handles_edge_cases(spark):
    rows = [
        (n, generate_prose(n, 80, lang), lang) for lang in SYLLABLES for n in range(10)
    ]
    rows += [(None, text, "ru-twin") for _, text, lang in rows if lang == "ru"]
    rows += [(1, None, "textless"), (1, "", "textless"), (2, generate_prose(0), None)]
    training_df = with_colliding_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))
    model = fit_language_model(
        training_df, vocabulary_path("byte_bpe_multi_50k.tiktoken"), iterations=2
    )
    assert model.languages == ("de", "en", "ru", "ru-twin")
    assert np.allclose(np.exp(model.log_probabilities.astype(float)).sum(axis=0), 1)

    mostly_german = f"{generate_prose('x', 3_000)} {generate_prose('y', 30_000, 'de')}"
    texts = [
        mostly_german,
        generate_prose("z"),
        generate_prose("z"),
        generate_prose("t", 9, "ru"),
        None,
        "",
        "1 + 1",
    ]
    predictions = identify_languages(
        documents(spark, texts, [1, 2, 2, None, 4, 5, 6]), model
    ).collect()
    assert [row[:2] for row in predictions] == [
        (1, "de"),
        (2, "en"),
        (2, "en"),
        (None, "ru"),
        (4, "und"),
        (5, "und"),
        (6, "und"),
    ]
    assert [row.score for row in predictions] == pytest.approx(
        [1, 1, 1, 0.5, 0, 0, 0], abs=1e-3
    )
    (long_word_row,) = identify_languages(
        documents(spark, ["sch" * 200_000]), model
    ).collect()
    assert long_word_row.lang_pred == "de" and math.isfinite(long_word_row.score)

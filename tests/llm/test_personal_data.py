"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import pytest

from holdfast.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import documents

# Bootstrapping learns the context "reach me at" from the seed phone numbers. That context
# matches the QX handles, from which it then learns the context "badge".
CHAINED_CONTEXT_TEXTS = [
    *(f"Please reach me at +1 555 010 {1000 + n} today." for n in range(12)),
    *(f"Or reach me at: QX-{4400 + n}, thanks" for n in range(5)),
    *(f"w{n} badge QX-{4400 + n}" for n in range(5)),
    "😀 Their Badge #ZZ9-77-31 was found",
    *(
        f"We met at noon, at {n} or at home, and the w{n} said the end."
        for n in range(40)
    ),
    *(f"w{n} the user{n}@example.com" for n in range(5)),
    "Look at build-2024-11 and the A380-800.",
    *["secret word +1 555 010 7777", "secret word AB-123456"] * 30,
]


def detect_learned_identifiers(spark, texts, **config_kwargs):
    rows = find_personal_data(
        documents(spark, texts), BootstrapConfig(**config_kwargs)
    ).collect()
    spans = ((texts[row.doc_id], span) for row in rows for span in row.spans)
    return sorted(
        text[span.start : span.end] for text, span in spans if span.kind == "identifier"
    )


def test_single_iteration_detects_identifiers_only_in_seed_contexts(spark):
    assert detect_learned_identifiers(spark, CHAINED_CONTEXT_TEXTS, iterations=1) == [
        f"QX-{4400 + n}" for n in range(5)
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_bootstrapping_learns_new_contexts_but_ignores_common_words_and_duplicates(
    spark,
):
    handles = [f"QX-{4400 + n}" for n in range(5)]
    assert detect_learned_identifiers(spark, CHAINED_CONTEXT_TEXTS) == sorted(
        [*handles, *handles, "ZZ9-77-31"]
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    api_key_texts = [f'api_key = "{n}{"f0" * 17}"' for n in range(4)]
    expected_redactions = {
        "é😀 a@example.org, 10.0.0.1@example.org!": "é😀 [EMAIL], [EMAIL]!",
        "+36227206271667": "[PHONE]",
        "4111 1111 1111 1111 or 4111 1111 1111 1112": "[CARD] or 4111 1111 1111 1112",
        "x 192.0.2.1 " * 20_000: "x [IP] " * 20_000,
        "KEY: k7-short9": "KEY: [IDENTIFIER]",
    } | dict.fromkeys(api_key_texts, 'api_key = "[IDENTIFIER]"')
    texts = [*expected_redactions, "+36227206271667", "version 1.2.3 of 2024", None, ""]
    docs = documents(spark, texts, ids=[None, 1, 1, 2, 3, 4, 5, 6, 7, 1, None, 8, 9])
    redacted_df = redact_personal_data(docs)
    assert redacted_df.dtypes == docs.dtypes
    expected = [
        (
            row.doc_id,
            text := expected_redactions.get(row.text, row.text),
            *row[2:4],
            len(text or ""),
            *row[5:],
        )
        for row in docs.collect()
    ]
    assert_same_rows(redacted_df.collect(), expected)

"""Tests for the SQL expressions shared by the text operators."""

from holdfast.llm.expressions import WORD_PATTERN, extract_all
from tests.llm.corpus import documents


def test_words_split_only_on_non_alphanumeric_ascii(spark):
    characters = [
        *map(chr, range(0x180)),
        "\u2003",
        "\u2028",
        "語",
        "\ufffd",
        "😀",
        "\U0010ffff",
    ]
    docs = documents(spark, [f"a{character}b" for character in characters])
    words_by_id = dict(
        docs.selectExpr("doc_id", extract_all("text", WORD_PATTERN)).collect()
    )
    for doc_id, character in enumerate(characters):
        is_separator = character.isascii() and not character.isalnum()
        assert words_by_id[doc_id] == (
            ["a", "b"] if is_separator else [f"a{character}b"]
        )

"""Small test corpora. All text, addresses, numbers and keys are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_arrow_table, make_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"

SYLLABLES = {
    "en": "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng".split(),
    "de": "sch ein ich ung ver der keit ge ch ü ö ß tz pf au ber zu lich".split(),
    "ru": "пр ст но то на ен ов ни ра во ко ли ть ся ый".split(),
}

# Column names that the operators use internally.
COLLIDING_COLUMNS = "row text_hash fingerprint spans kept start length ids words cohort count _i".split()


def generate_prose(seed: object, words: int = 120, lang: str = "en") -> str:
    """Generate deterministic sentences of pseudo-words, with a few sentences per line."""
    rng = random.Random(f"{seed}")
    tokens = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    ]
    for i in range(0, words, 9):
        tokens[i] = ("\n" if i % 27 == 18 else "") + tokens[i].capitalize()
        tokens[i - 1] += "."
    return " ".join(tokens).replace(" \n", "\n")


BENCHMARK_TEXT = generate_prose("item", 30)
BENCHMARK_ITEMS = [
    (10, BENCHMARK_TEXT),
    (9, " ".join(BENCHMARK_TEXT.split()[5:20])),
    (9, BENCHMARK_TEXT),
    (3, "Tiny naïve item"),
    (4, "loneword"),
    (5, "la " * 12),
    (6, " ... "),
    (7, None),
    (None, "an item without any id"),
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "two Words",
    "12345 67890 !!!",
    "a" * 99,
    "a" * 100,
    "a" * 5_000,
    "ab" * 70 + generate_prose(1) + "ab" * 90,
    "la " * 400,
    "É İ K ß  nbsp em \x00nul \x1c\x85 😀😀 語語語 é <|endoftext|> it's  'll\n\n x   y. ",
    "é" * 120 + "x" + "é" * 120,
    "same line\n" * 30 + "same line\r\n\n \n \n" + generate_prose(2),
    "* # | <b> $$ %% && " * 20 + generate_prose(3),
    f"{generate_prose(4)} {BENCHMARK_TEXT.upper()} {generate_prose(5)} LONEWORD; tiny, NAÏVE item; TINY naïve-item",
    " ".join(BENCHMARK_TEXT.split()[3:12]) + " and an item without any id",
    " ".join(BENCHMARK_TEXT.split()[-10:]),
    "😀 a@b.c_d@e.f a@@b.c x@y 1.2.3.4.5 999.1.1.1 0001.2.3.255 10.0.0.1@host.example.org",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 4111  1111 1111 1111, +1 (555) 010-9999. +1 23",
    "+36227206271667 +1.22.133.244.55 " + "7" * 30_000 + " 1.1.1." + "9" * 30,
    "MIT\nLicense; mit licenses, ÉMIT license. Apache-License 2.0 "
    "(GNU Lesser General Public License)",
    generate_prose("long", 40_000)
    + " MIT License "
    + generate_prose("long", 300)
    + " me@example.com",
    *[generate_prose("copied", 300)] * 3,
    *(generate_prose("copied", 300) + f" tail{n}" for n in range(4)),
    *(
        f"{generate_prose(n, 20 + n)} {generate_prose('shared', 45)} {generate_prose(-n, 40)}"
        for n in range(6, 30)
    ),
]


def make_document_rows(
    texts: Iterable[str | None], ids: Sequence[int | None] | None = None
) -> list[tuple]:
    """Build rows for the documents table. IDs default to a sequence starting at 0."""
    return [
        (i if ids is None else ids[i], text, "en", "web", text and len(text) or 0)
        for i, text in enumerate(texts)
    ]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame that also includes ``COLLIDING_COLUMNS``."""
    return with_colliding_columns(
        make_df(spark, make_document_rows(texts, ids), DOCUMENTS_SCHEMA)
    )


def with_colliding_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return docs.selectExpr("*", *(f"'extra' AS {name}" for name in COLLIDING_COLUMNS))


def write_corpus(
    directory: Path, document_rows: Iterable[tuple], benchmark_rows: Iterable[tuple]
) -> str:
    """Write the ``documents`` and ``benchmark`` Parquet tables and return the directory path."""
    pq.write_table(
        make_arrow_table(document_rows, DOCUMENTS_SCHEMA),
        directory / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table(benchmark_rows, BENCHMARK_SCHEMA),
        directory / "benchmark.parquet",
    )
    return str(directory)


def make_edge_case_rows() -> list[tuple]:
    """Build rows from the edge-case texts, with random IDs and nulls in every other column."""
    ids = random.Random(0).sample(range(-50, 1000), len(EDGE_CASE_TEXTS))
    ids[-1] = 2**62
    return [
        (
            doc_id,
            text,
            None if i % 7 == 0 else "en",
            None if i % 5 == 0 else "web",
            None,
        )
        for i, (doc_id, text) in enumerate(zip(ids, EDGE_CASE_TEXTS))
    ]

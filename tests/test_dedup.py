"""Tests that deduplication packs string columns into one value and restores them unchanged."""

from holdfast.operators.dedup import keep_last
from tests.compare import assert_same_rows

# Synthetic values: null, empty, the two packing markers, multibyte characters and invalid UTF-8.
HEX_TEXTS = [
    None,
    "",
    "61",
    "1F",
    "1E",
    "611F62",
    "20",
    "C3A9F09F9880",
    "FF",
    "00",
    "0A",
]
COLUMNS = [f"`text {n}`" for n in range(7)]


def create_versioned_rows(spark):
    rows = [
        (
            f"{text}/{position}",
            version,
            *(text if n == position else filler for n in range(len(COLUMNS))),
        )
        for text in HEX_TEXTS
        for position in (0, 3, 6)
        for version, filler in enumerate(["78", None if position == 3 else ""])
    ]
    schema = "key STRING, version INT, " + ", ".join(
        f"{name} STRING" for name in COLUMNS
    )
    unhex_exprs = (f"STRING(unhex({name})) AS {name}" for name in COLUMNS)
    return rows, spark.createDataFrame(rows, schema).selectExpr(
        "key", "version", *unhex_exprs
    )


def test_keep_last_preserves_arbitrary_bytes(spark):
    rows, df = create_versioned_rows(spark)
    latest_df = keep_last(df, ["key"], ["version"])
    hex_df = latest_df.selectExpr(
        "key", "version", *(f"hex({name})" for name in COLUMNS)
    )
    assert latest_df.dtypes == df.dtypes
    assert_same_rows(hex_df.collect(), [row for row in rows if row[1] == 1])


def test_string_columns_are_packed_for_sort_and_shuffle(spark, capsys):
    keep_last(create_versioned_rows(spark)[1], ["key"], ["version"]).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "struct(_joined, " in plan and "struct(text 0, " not in plan

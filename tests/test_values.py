"""Tests for raw text parsing, rounding and summation. The malformed values are synthetic."""

import random
from decimal import Decimal

import pytest

from holdfast.functions import csv, numeric, text
from holdfast.functions.scoring import matched_contract
from holdfast.functions.sql import create_constant_df, map_lookup
from tests.builders import make_df

PARSING_CASES = {
    text.present: {
        "NA": None,
        "None": None,
        "": None,
        "#N/A N/A": None,
        None: None,
        " ": " ",
        "none": "none",
        " NA": " NA",
    },
    text.label: {
        "\tYes": "Yes",
        "\xa0DSL\u3000": "DSL",
        "a b\x1f": "a b",
        " ": "",
        "null": None,
        "\u200bx": "\u200bx",
    },
    text.number: {
        " 12 ": 12,
        "1e3": 1000,
        "-5": -5,
        ".5": 0.5,
        "30.": 30,
        "+240": 240,
        "7\n": 7,
        "12d": None,
        "$70": None,
        "1,000": None,
        "1_000": None,
        "0x1p3": None,
        "NaN": None,
        "inf": None,
        "1e999": None,
        " ": None,
        ".": None,
        "1.2.3": None,
        "\xa012": None,
        "\uff11": None,
        None: None,
    },
    text.yes_flag: {
        " YES ": 1,
        "1": 1,
        "True": 1,
        "no": 0,
        "Y": 0,
        "1.0": 0,
        "yes!": 0,
        None: 0,
    },
    text.small_integer: {
        "0": 0,
        "1.0": 1,
        "2": 2,
        "-0.5": 0,
        "127.9": 127,
        "-128.9": -128,
        " TRUE": 1,
        "false": 0,
        "128": None,
        "-129": None,
        "Yes": None,
        None: None,
    },
    text.unreadable_reason: {
        None: "missing",
        "NA": "missing",
        "300": "out_of_range",
        "Y": "junk",
    },
    matched_contract: {
        " TWO YEAR": "Two Year",
        "one year": "One Year",
        "one-year": "Month-to-Month",
        "Unknown": "Month-to-Month",
        None: "Month-to-Month",
    },
    csv.csv_fields: {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","c""d",""': ["a,b", 'c"d', ""],
        'a"b,c\\': ['a"b', "c\\"],
        ' "a,b"': [' "a', 'b"'],
        '"open': None,
        '"a"b,c': None,
        '"a""': None,
    },
}


@pytest.mark.parametrize(
    "function", PARSING_CASES, ids=lambda function: function.__name__
)
def test_parses_text_as_documented(spark, function):
    raw_df = make_df(
        spark, [(raw,) for raw in PARSING_CASES[function]], "raw STRING"
    ).repartition(1)
    assert (
        dict(raw_df.selectExpr("raw", function("raw")).collect())
        == PARSING_CASES[function]
    )


def test_parses_long_quoted_field_without_truncation(spark):
    long_field = 'a "quote", ' * 30_000
    line = 'id,"' + long_field.replace('"', '""') + '"'
    fields = (
        make_df(spark, [(line,)], "line STRING")
        .selectExpr(csv.csv_fields("line"))
        .first()[0]
    )
    assert fields == ["id", long_field]


def test_special_characters_round_trip_as_sql_literals(spark):
    values = [
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "' OR 1=1 --",
        "\0\n\\u0041",
        "\U0001f600",
    ]
    df = create_constant_df(spark, [(value,) for value in values], "value STRING")
    assert [row.value for row in df.collect()] == values


def test_map_lookup_returns_null_for_missing_keys_in_large_and_empty_maps(spark):
    mapping = {key: f"export {key}" for key in (*range(1000), 2**40)}
    keys_df = make_df(
        spark, [(999,), (2**40,), (-1,), (None,)], "key BIGINT"
    ).repartition(1)
    result_df = keys_df.selectExpr(
        "key", map_lookup("key", mapping), map_lookup("key", {})
    )
    for key, value, empty_map_value in result_df.collect():
        assert (value, empty_map_value) == (mapping.get(key), None)


def test_rounding_scales_in_double_precision_and_rounds_half_to_even(spark):
    df = make_df(spark, [(0.125,), (1.015,), (2.665,), (-0.375,)], "x DOUBLE")
    rounded = df.selectExpr(numeric.round_half_even("x", 2)).collect()
    assert [row[0] for row in rounded] == [0.12, 1.01, 2.66, -0.38]


def test_sums_are_exact_regardless_of_partitioning(spark):
    rng = random.Random(1)
    amounts = [round(rng.uniform(-50, 120), 6) for _ in range(3000)]
    df = make_df(spark, [(amount,) for amount in [*amounts, None]], "x DOUBLE")
    sums = {
        df.repartition(n).selectExpr(numeric.exact_sum("x")).first()[0]
        for n in (1, 3, 11)
    }
    assert sums == {float(sum(Decimal(repr(amount)) for amount in amounts))}

"""Tests for features and both extracts, using six synthetic records with hand-computed results."""

import csv
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from holdfast.config import DEFAULT_SETTINGS, Bands, RiskRule
from holdfast.operators.cleaning import clean_records
from holdfast.operators.coercion import to_typed_values
from holdfast.operators.extracts import (
    high_risk_detail,
    get_top_risk_customers,
    segment_extract,
)
from holdfast.operators.features import add_features, required_source_fields
from holdfast.reports.dashboard import build_overview
from holdfast.reports.worklists import diff_high_risk_lists
from holdfast.schema import SEGMENT_KEYS
from holdfast.sinks.dictionary import build_data_dictionary
from holdfast.sinks.extracts import ExtractFolder
from holdfast.sinks.formats import FILE_FORMATS, write_files
from tests.builders import HIGH_RISK_FIELDS, make_df, record, make_records_df
from tests.compare import assert_same_rows, collect_by_customer

EXAMPLE_FIELDS = (
    "churn_flag",
    "tenure_months",
    "monthly_charges",
    "total_charges",
    "contract_type",
    "payment_method",
    "internet_service",
    "senior_citizen",
    "tech_support",
    "num_products",
    "last_activity_days",
)
EXAMPLE = [
    ("A", "No", 50, 10, 500, "Two Year", "Mailed Check", "DSL", 0, "Yes", 3, 1),
    ("B", " YES ", 2, 100, " ", "month-to-month", "Credit Card", "DSL", 0, "No", 1, 60),
    ("C", "0", "abc", 40, None, "Two Year", None, "Fiber Optic", 1, "Yes", None, 30),
    ("D", "maybe", 72, None, 3000, "Annual", "Bank Transfer", None, 0, "No", 2, None),
    ("E", "false", 12, 20, 240, "ONE YEAR", "Credit Card", " DSL ", 0, None, 1, 10),
    ("A", "true", 4, 96, 384, "Month-to-Month", "Credit Card", "DSL", 0, "Yes", 2, 40),
]


@pytest.fixture(scope="module")
def features(spark):
    records = [
        record(key, **dict(zip(EXAMPLE_FIELDS, values))) for key, *values in EXAMPLE
    ]
    return clean_records(make_records_df(spark, records)).features


def build_unrepaired_features(spark, records, settings=DEFAULT_SETTINGS):
    return add_features(to_typed_values(make_records_df(spark, records)), settings)


def test_features_match_expected_values(features):
    columns = (
        "customer_id",
        "total_charges",
        "tenure_group",
        "monthly_charges_group",
        "contract_type",
        "churn_risk_score",
        "monthly_revenue_at_risk",
        "projected_clv",
        "engagement_score",
    )
    expected = [
        ("A", 384.0, "0-6 mo", "$90+", "Month-to-Month", 85, 96.0, 576.0, 2),
        ("B", 200.0, "0-6 mo", "$90+", "Month-to-Month", 100, 99.84, 599.04, 1),
        ("C", 320.0, "7-12 mo", "$30-$55", "Two Year", 20, 0.0, 960.0, 2),
        ("D", 3000.0, "60+ mo", "$55-$75", "Month-to-Month", 55, 0.0, 408.0, 1),
        ("E", 240.0, "7-12 mo", "<$30", "One Year", 10, 0.0, 249.6, 1),
    ]
    assert_same_rows(features.select(*columns).collect(), expected)


def test_segments_are_aggregated_and_sorted_lexicographically(features):
    rows = segment_extract(features).collect()
    assert [row[:6] for row in rows] == [
        ("0-6 mo", "$90+", "Month-to-Month", "DSL", 0, "Credit Card"),
        ("60+ mo", "$55-$75", "Month-to-Month", "DSL", 0, "Bank Transfer"),
        ("7-12 mo", "$30-$55", "Two Year", "Fiber Optic", 1, "Credit Card"),
        ("7-12 mo", "<$30", "One Year", "DSL", 0, "Credit Card"),
    ]
    assert [row[6:] for row in rows] == [
        (2, 2, 1.0, 3.0, 97.92, 195.84, 195.84, 587.52, 92.5, 1.5, 2),
        (1, 0, 0.0, 69.6, 68.0, 68.0, 0.0, 408.0, 55.0, 1.0, 0),
        (1, 0, 0.0, 8.0, 40.0, 40.0, 0.0, 960.0, 20.0, 2.0, 0),
        (1, 0, 0.0, 12.0, 20.8, 20.8, 0.0, 249.6, 10.0, 1.0, 0),
    ]


def test_detail_threshold_is_lower_than_high_risk_count_threshold(features):
    assert [row.customer_id for row in high_risk_detail(features).collect()] == [
        "B",
        "A",
        "D",
    ]
    assert build_overview(features).first().high_risk_customers == 2


def test_data_dictionary_matches_extract_schemas_and_row_counts(features):
    entries = build_data_dictionary(features).collect()
    type_names = {"string": "string", "double": "float"}
    for dataset, build in {
        "segments": segment_extract,
        "detail": high_risk_detail,
    }.items():
        extract_df, dataset_entries = build(features), [
            entry for entry in entries if entry.dataset == dataset
        ]
        assert [entry[1:4] for entry in dataset_entries] == [
            (position, name, type_names.get(dtype, "int"))
            for position, (name, dtype) in enumerate(extract_df.dtypes, start=1)
        ]
        assert {entry.row_count for entry in dataset_entries} == {extract_df.count()}
    descriptions = {entry.column_name: entry.description for entry in entries}
    assert all(descriptions.values()) and "60" in descriptions["high_risk_customers"]


def test_top_n_breaks_ties_by_customer_id_with_nulls_last(spark):
    scores = [("C", 70), (None, 70), ("A", 70), ("B", 90)]
    customers_df = make_df(
        spark, scores, "customer_id STRING, churn_risk_score INT"
    ).repartition(3)
    assert [
        row.customer_id for row in get_top_risk_customers(customers_df, 3).collect()
    ] == ["B", "A", "C"]


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("rows", [1, 70, 700])
def test_top_n_prefilters_large_input_without_changing_result(spark, capsys, rows):
    scores = [
        (None, 90),
        *((f"it's {n * 7919 % 5000}", 50 + n % 3 * 20) for n in range(5000)),
    ]
    customers_df = make_df(
        spark, scores, "customer_id STRING, churn_risk_score INT"
    ).repartition(3)
    top_df = get_top_risk_customers(customers_df, rows)
    assert (
        top_df.collect() == sorted(scores, key=lambda s: (-s[1], not s[0], s[0]))[:rows]
    )
    top_df.explain(extended=True)
    plan = capsys.readouterr().out
    assert "Filter" in plan and "Coalesce" not in plan


def test_high_risk_diff_applies_row_limit_to_each_list(spark):
    records = [record(key, 1, **HIGH_RISK_FIELDS) for key in ("B", "C", "D", None)] + [
        record("A", 2, **HIGH_RISK_FIELDS)
    ]
    settings = replace(DEFAULT_SETTINGS, detail_rows=2)
    diff_df = diff_high_risk_lists(make_records_df(spark, records), settings)
    assert collect_by_customer(
        diff_df, "list_change", "previous_rank", "current_rank"
    ) == {
        "A": ("entered", None, 1),
        "B": ("stayed", 1, 2),
        "C": ("left", 2, None),
    }


def test_part_files_preserve_sort_order_and_manifest_reflects_written_files(
    spark, features, tmp_path
):
    def read_part_rows(dataset, file_format, columns):
        part_files = sorted(tmp_path.glob(f"{dataset}.{file_format}/part-*"))
        assert len(part_files) > 1
        for part_file in part_files:
            if file_format == "csv":
                rows = csv.DictReader(part_file.read_text().splitlines())
            else:
                rows = pq.read_table(part_file).to_pylist()
            yield from ([str(row[column]) for column in columns] for row in rows)

    folder = ExtractFolder(spark, str(tmp_path))
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 2)
    try:
        folder.write(features.repartition(3))
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    for file_format in FILE_FORMATS:
        segments = list(read_part_rows("segments", file_format, SEGMENT_KEYS))
        assert len(segments) == 4 and segments == sorted(segments)
        assert list(read_part_rows("detail", file_format, ["customer_id"])) == [
            ["B"],
            ["A"],
            ["D"],
        ]
        write_files(spark.range(7), folder.path("detail", file_format), file_format)
    detail_manifest_df = folder.manifest().filter("dataset = 'detail'")
    assert (
        detail_manifest_df.select("row_count", "column_names", "customers").collect()
        == [(7, "id", 0)] * 2
    )


def test_bands_include_upper_bound_and_exclude_zero(spark):
    cases = {
        (0, -5): ("nan", "nan"),
        (6, 30): ("0-6 mo", "<$30"),
        (6.5, 55): ("7-12 mo", "$30-$55"),
        (12, 75): ("7-12 mo", "$55-$75"),
        (60, 90): ("37-60 mo", "$75-$90"),
        (60.01, 90.01): ("60+ mo", "$90+"),
        (None, None): ("nan", "nan"),
    }
    banded_df = add_features(
        make_df(spark, cases, "tenure_months DOUBLE, monthly_charges DOUBLE")
    )
    assert {row[:2]: row[2:] for row in banded_df.collect()} == cases


def test_rule_thresholds_are_exclusive_and_nulls_score_zero(spark):
    fields = ("tenure_months", "monthly_charges", "last_activity_days", "num_products")
    records = [
        record("at", tech_support="no", **dict(zip(fields, (12, 75, 30, None)))),
        record("past", **dict(zip(fields, (11, 75.01, 31, 1))))
        | {"tech_support": "No", "contract_type": "Annual"},
    ]
    scored_df = build_unrepaired_features(spark, records)
    assert collect_by_customer(scored_df, "churn_risk_score") == {"at": 0, "past": 100}


def test_null_customer_id_is_excluded_only_from_total_customers(spark):
    overview = build_overview(
        build_unrepaired_features(spark, [record(None, churn_flag="Yes")])
    ).first()
    assert (
        overview.total_customers,
        overview.churned_customers,
        overview.churn_rate,
    ) == (0, 1, 1.0)


def test_custom_rules_apply_and_score_is_clamped(spark):
    rules = (
        RiskRule("single", "partner", "eq", "No", points=150),
        RiskRule("parent", "dependents", "eq", "Yes", points=-20),
    )
    settings = replace(DEFAULT_SETTINGS, risk_rules=rules)
    records = [record("A"), record("B", partner="Yes", dependents="Yes")]
    scored_df = build_unrepaired_features(spark, records, settings)
    assert collect_by_customer(scored_df, "churn_risk_score") == {"A": 100, "B": 0}
    assert {"partner", "dependents"} < set(
        required_source_fields(["churn_risk_score"], settings)
    )


def test_risk_score_supports_a_thousand_rules(spark):
    rules = tuple(
        RiskRule(f"over_{n}", "tenure_months", "gt", n, points=1) for n in range(1000)
    )
    scored_df = build_unrepaired_features(
        spark, [record("A")], replace(DEFAULT_SETTINGS, risk_rules=rules)
    )
    assert collect_by_customer(scored_df, "tenure_months", "churn_risk_score") == {
        "A": (24, 24)
    }


def test_invalid_settings_raise_value_error():
    with pytest.raises(ValueError, match="rising edges"):
        Bands("tenure_months", edges=(6, 0), labels=("a", "b"))
    with pytest.raises(ValueError, match="unknown comparison"):
        RiskRule("odd", "gender", "like", "M%", points=5)
    with pytest.raises(ValueError, match="shoe_size"):
        required_source_fields(["shoe_size"])

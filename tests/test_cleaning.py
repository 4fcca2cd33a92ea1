"""Tests for deduplication, imputation and winsorization against hand-computed synthetic data."""

import math

import numpy as np
import pytest

from holdfast.operators.cleaning import (
    UnreadableValueError,
    clean_current_records,
    clean_records,
    last_records,
    score,
)
from holdfast.operators.grouped_cleaning import clean_within_groups
from holdfast.operators.statistics import Statistics
from holdfast.plans import customers
from holdfast.plans.inputs import build_cleaning
from holdfast.schema import (
    WINSORIZED_FIELDS,
    FIELDS,
    MEDIAN_IMPUTED_FIELDS,
    MissingColumnsError,
)
from tests.builders import make_change, make_changes_df, record, make_records_df
from tests.compare import assert_same_rows, collect_by_customer


def clean(spark, records, **options):
    return clean_records(make_records_df(spark, records), **options)


def clean_column(spark, field, values):
    records = [record(str(i), **{field: value}) for i, value in enumerate(values)]
    values_by_customer = collect_by_customer(
        clean(spark, records, columns=[field]).customers, field
    )
    return [values_by_customer[str(i)] for i in range(len(values))]


def test_error_lists_all_missing_columns_in_schema_order(spark):
    records_df = (
        make_records_df(spark, [])
        .drop("gender")
        .withColumnRenamed("churn_flag", "Churn_Flag")
    )
    with pytest.raises(MissingColumnsError, match="churn_flag, gender"):
        clean_records(records_df)


def test_dedup_matches_ids_exactly_and_treats_missing_ids_as_one_customer(spark):
    ids = ["A", "B", "A", None, "NA", "a", "007", "7", " A"]
    latest_df = last_records(make_records_df(spark, map(record, ids)).repartition(3))
    expected = {"B": 1, "A": 2, None: 4, "a": 5, "007": 6, "7": 7, " A": 8}
    assert collect_by_customer(latest_df, "record_id") == expected


def test_dedup_prefers_later_batch_over_higher_record_id(spark):
    records = [record("A", batch_id=2, gender=None), record("A", batch_id=1)]
    latest_df = last_records(make_records_df(spark, records))
    assert collect_by_customer(latest_df, "record_id", "gender") == {"A": (0, None)}


def test_dedup_preserves_extra_columns_with_special_characters_in_name(spark):
    records_df = make_records_df(
        spark, [record("A", agent_note="old"), record("A", agent_note="new")]
    )
    (latest_row,) = last_records(
        records_df.withColumnRenamed("agent_note", "crm.`note` 2")
    ).collect()
    assert latest_row["crm.`note` 2"] == "new"


@pytest.mark.parametrize(
    ("field", "values", "expected"),
    [
        ("last_activity_days", [1, 2, 3, 10, "junk"], [1, 2, 3, 10, 2.5]),
        ("monthly_charges", [0, 10, 20, 30, 40], [0.4, 10, 20, 30, 39.6]),
        ("tenure_months", [0, None, None, None, 100], [2, 50, 50, 50, 98]),
        ("tenure_months", [None, "NA"], [None, None]),
        ("num_products", [3, None], [3, None]),
        ("payment_method", ["b", "a", "b", "a", None], ["b", "a", "b", "a", "a"]),
        (
            "payment_method",
            ["x", " x", "x ", "y", "y", "None"],
            ["x", "x", "x", "y", "y", "y"],
        ),
        ("internet_service", [" it's ", " it's ", None], ["it's"] * 3),
        ("internet_service", [None], ["Unknown"]),
        ("partner", [None, " ", "\tyes"], ["Unknown", "", "yes"]),
    ],
    ids=[
        "median is interpolated",
        "extremes are clamped",
        "bounds are those of the filled column",
        "a column without numbers stays null",
        "products are never filled",
        "the smallest mode wins a tie",
        "modes count padding",
        "a padded mode is stripped",
        "no mode",
        "other labels",
    ],
)
def test_cleans_column_values(spark, field, values, expected):
    assert clean_column(spark, field, values) == expected


def test_total_charges_are_derived_before_winsorization(spark):
    records = [
        record("A", tenure_months=2, monthly_charges=100, total_charges=" "),
        record("B"),
    ]
    actual = collect_by_customer(
        clean(spark, records).customers, "total_charges", "monthly_charges"
    )
    assert actual["A"] == (200, 99.5)


def test_invalid_latest_record_is_quarantined_or_raises_in_strict_mode(spark):
    records = [
        record("corrected", senior_citizen="Yes"),
        record("corrected"),
        record("spoiled"),
        record("spoiled", senior_citizen="300", monthly_charges=1000),
        record("blank", senior_citizen=None),
    ]
    result = clean(spark, records)
    assert collect_by_customer(result.customers, "monthly_charges") == {"corrected": 50}
    reasons = collect_by_customer(result.set_aside, "reason")
    assert reasons == {"spoiled": "out_of_range", "blank": "missing"}
    clean(spark, records[:3], strict=True)
    with pytest.raises(UnreadableValueError, match="2 customer"):
        clean(spark, records, strict=True)


def test_every_customer_is_either_cleaned_or_quarantined(spark, odd_tables, tmp_path):
    cleaned_df = customers.clean_customers(spark, odd_tables, output_dir=str(tmp_path))
    quarantined_df = spark.read.parquet(f"{tmp_path}/set-aside-customers")
    assert_same_rows(
        cleaned_df.select("customer_id")
        .union(quarantined_df.select("customer_id"))
        .collect(),
        customers.dedup_keep_last(spark, odd_tables).select("customer_id").collect(),
    )


def test_typed_accounts_are_cleaned_like_string_records(spark):
    accounts = [
        make_change(1, "A", 0, churn_flag=1, monthly_charges=math.nan),
        make_change(2, "B", 0, churn_flag=None, monthly_charges=-math.inf),
        make_change(3, "NA", 0, churn_flag=2, monthly_charges=80.0),
        make_change(4, "D", 0, senior_citizen=128),
    ]
    result = clean_current_records(make_changes_df(spark, accounts).select(*FIELDS))
    actual = collect_by_customer(result.customers, "churn_flag", "monthly_charges")
    assert actual == {"A": (1, 80), "B": (0, 80), "NA": (0, 80)}


def test_imputes_group_median_with_fallback_to_global_median(spark):
    charges = [
        ("a", "DSL", 20),
        ("b", "DSL", None),
        ("c", "Fiber Optic", 90),
        ("d", "Other", None),
    ]
    records = [
        record(key, internet_service=s, monthly_charges=c) for key, s, c in charges
    ]
    cleaned_df = clean_within_groups(clean(spark, records), "internet_service")
    assert collect_by_customer(cleaned_df, "monthly_charges") == {
        "a": 20,
        "b": 20,
        "c": 90,
        "d": 55,
    }


def test_approximate_statistics_are_within_tolerance_and_reproduce_output(
    spark, medium_tables, tmp_path
):
    def assert_within_rank_error(statistic, values, quantile):
        sorted_values, n = np.sort(values), len(values)
        min_rank = math.floor((quantile - 0.001) * n)
        max_rank = math.ceil((quantile + 0.001) * n) + 1
        assert (
            sorted_values[max(min_rank, 1) - 1]
            <= statistic
            <= sorted_values[min(max_rank, n) - 1]
        )

    result_df = customers.approx_customer_features(
        spark, medium_tables, output_dir=str(tmp_path)
    )
    approx_stats = Statistics.load(spark, f"{tmp_path}/statistics.json")
    exact = build_cleaning(spark, medium_tables)
    numeric_pdf = exact.unfilled.select(*MEDIAN_IMPUTED_FIELDS).toPandas()
    for field in MEDIAN_IMPUTED_FIELDS:
        assert_within_rank_error(
            approx_stats.medians[field], numeric_pdf[field].dropna(), 0.5
        )
    for field in WINSORIZED_FIELDS:
        for bound, quantile in zip(approx_stats.bounds[field], (0.01, 0.99)):
            assert_within_rank_error(
                bound, numeric_pdf[field].fillna(approx_stats.medians[field]), quantile
            )
    assert approx_stats.modes == exact.statistics.modes
    assert_same_rows(result_df.collect(), score(exact.unfilled, approx_stats).collect())

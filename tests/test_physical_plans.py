"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from holdfast.operators import cleaning, joins
from holdfast.operators.joins import lookup_join
from holdfast.plans import customers, deliveries, extracts, reports
from holdfast.reports.correlations import CORRELATION_FIELDS, compute_correlations
from holdfast.schema import EXPORT_ORDER


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def count_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def get_scanned_columns(plan):
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return set(re.findall(r"(\w+):", schema))


def test_cleaning_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, small_tables, plan_of, monkeypatch
):
    def materialize_spy(df, name, original_materialize=cleaning.materialize):
        plans.append(plan_of(df))
        return original_materialize(df, name)

    plans = []
    monkeypatch.setattr(cleaning, "materialize", materialize_spy)
    reports.churn_by_tenure(spark, small_tables)
    (plan,) = plans
    expected_columns = {
        *EXPORT_ORDER,
        "customer_id",
        "senior_citizen",
        "churn_flag",
        "tenure_months",
    }
    assert get_scanned_columns(plan) == expected_columns
    assert count_operators(plan, "Exchange") == 1 and "partial_max_by" in plan


@pytest.mark.parametrize(
    "query",
    [
        customers.typed_records,
        customers.customer_features,
        deliveries.csv_scan,
        reports.rescore_with_rules,
    ],
)
def test_row_level_transforms_avoid_shuffles_and_python_udfs(
    spark, small_tables, plan_of, query
):
    plan = plan_of(query(spark, small_tables))
    assert count_operators(plan, "Exchange") == 0 and "EvalPython" not in plan


def test_high_risk_detail_uses_top_n_instead_of_full_sort(spark, small_tables, plan_of):
    plan = plan_of(extracts.high_risk_detail(spark, small_tables))
    assert (
        count_operators(plan, "TakeOrderedAndProject") == 1
        and count_operators(plan, "Sort") == 0
    )


@pytest.mark.usefixtures("as_if_huge")
def test_lookup_join_is_salted_above_size_limit(spark, plan_of):
    fact_df = spark.range(100).selectExpr("id", "id % 2 AS key")
    lookup_df = spark.range(2).selectExpr("id AS key", "'x' AS name")
    assert "_salt" in plan_of(
        lookup_join(fact_df, lookup_df, ["key"], spread_by=["id"])
    )


@pytest.fixture
def hot_key_plans(as_if_huge, plan_of, monkeypatch):
    def materialize_spy(df, name, original_materialize=joins.materialize):
        if name == "hot-keys":
            plans.append(plan_of(df))
        return original_materialize(df, name)

    plans = []
    monkeypatch.setattr(joins, "materialize", materialize_spy)
    return plans


def test_correlations_detect_hot_keys_without_recomputing_joins(
    spark, small_tables, hot_key_plans
):
    compute_correlations(
        customers.customer_features(spark, small_tables), CORRELATION_FIELDS[:3]
    )
    assert len(hot_key_plans) == 3 and not any("Join" in plan for plan in hot_key_plans)


def test_csv_lines_are_parsed_once_after_shuffles(
    spark, small_tables, plan_of, hot_key_plans
):
    plan = plan_of(deliveries.csv_scan(spark, small_tables))
    nodes = [
        node for plan_text in (*hot_key_plans, plan) for node in plan_text.split("\n\n")
    ]
    assert sum("regexp_extract_all" in node for node in nodes) == 1
    shuffles = [node for node in nodes if re.match(r"\(\d+\) Exchange", node)]
    assert shuffles and not any("fields#" in node for node in shuffles)

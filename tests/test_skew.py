"""Test that operators that split hot keys exactly match their naive, single-task equivalents."""

import random
from datetime import timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.operators import ordering
from holdfast.operators.dedup import keep_last
from holdfast.operators.joins import lookup_join
from holdfast.operators.quantiles import (
    find_frequent_values,
    compute_column_quantiles,
    quantile_sql,
)
from holdfast.storage.scratch import materialize
from tests.builders import BASE_DATETIME, make_df
from tests.compare import assert_same_rows

NUM_ROWS = 900

pytestmark = pytest.mark.usefixtures("as_if_huge")


@pytest.fixture(scope="module")
def events(spark):
    """Build skewed events: a third of the rows share a hot key and another third have a null key."""
    rng = random.Random(3)
    timestamps = [None, *(BASE_DATETIME + timedelta(microseconds=n) for n in range(20))]
    rows = [
        (
            ["it's \\hot", None, f"k{n % 50}"][n % 3],
            rng.choice(timestamps),
            n,
            rng.randrange(99),
        )
        for n in range(NUM_ROWS)
    ]
    df = make_df(
        spark, rows, "key STRING, moment TIMESTAMP_NTZ, id BIGINT, amount BIGINT"
    )
    return materialize(df.repartition(4), "events")


@pytest.fixture
def without_coalescing(spark):
    """Disable AQE and broadcast joins so small shuffles stay distributed like large ones."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def get_max_key_share(df):
    partition_counts_df = df.groupBy("key", F.spark_partition_id()).count()
    return partition_counts_df.agg(F.max("count")).first()[0] / NUM_ROWS


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "whole table"])
def test_partitioned_scans_match_window_functions(events, keys):
    scanned_df = ordering.PartitionedOrdering(events, keys, ["moment", "id"]).scan(
        events,
        place=ordering.row_number(),
        so_far=ordering.running_sum("amount"),
        total=ordering.group_total("amount"),
        record=ordering.previous_max("nullif(amount, 98)"),
        before=ordering.previous("amount"),
        after=ordering.next_value("amount"),
    )
    partition_clause = "PARTITION BY key" if keys else ""
    window = f"{partition_clause} ORDER BY moment, id"
    expected_df = events.selectExpr(
        "*",
        f"row_number() OVER ({window})",
        f"sum(amount) OVER ({window})",
        f"sum(amount) OVER ({partition_clause})",
        f"max(nullif(amount, 98)) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        f"lag(amount) OVER ({window})",
        f"lead(amount) OVER ({window})",
    )
    assert_same_rows(scanned_df.collect(), expected_df.collect())


def test_scan_can_be_planned_with_max_slices(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 1)
    ids_df = spark.range(2 * ordering.MAX_SLICES)
    numbered_df = ordering.PartitionedOrdering(ids_df, [], ["id"]).scan(
        ids_df, place=ordering.row_number()
    )
    assert numbered_df.filter("place = id + 1").count() == 2 * ordering.MAX_SLICES


@pytest.mark.usefixtures("without_coalescing")
def test_scan_distributes_hot_key_across_tasks(events):
    scanned_df = ordering.PartitionedOrdering(events, ["key"], ["id"]).scan(
        events, place=ordering.row_number()
    )
    assert get_max_key_share(scanned_df.filter("place > 0")) < 0.25


@pytest.mark.usefixtures("without_coalescing")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_keys(spark, events, how):
    lookup_rows = [
        ("it's \\hot", "a"),
        (None, "b"),
        ("k2", "c"),
        ("k2", "d"),
        ("unused", "e"),
    ]
    lookup_df = make_df(spark, lookup_rows, "key STRING, name STRING")
    joined_df = lookup_join(events, lookup_df, ["key"], spread_by=["id"], how=how)
    expected_df = events.join(
        lookup_df, events.key.eqNullSafe(lookup_df.key), how
    ).drop(lookup_df.key)
    assert_same_rows(
        joined_df.select(*expected_df.columns).collect(), expected_df.collect()
    )
    assert get_max_key_share(joined_df.filter("name IS NOT NULL")) < 0.25


def test_keep_last_with_summed_columns_is_associative(events):
    def deduplicate(df):
        return keep_last(df, ["key"], ["id"], summed=["amount"])

    partials_df = deduplicate(events.filter("amount < 30")).union(
        deduplicate(events.filter("amount >= 30"))
    )
    expected_df = events.groupBy("key").agg(
        F.max_by("moment", "id"), F.max("id"), F.sum("amount")
    )
    assert_same_rows(deduplicate(partials_df).collect(), expected_df.collect())


@pytest.mark.parametrize(
    ("numbers", "nulls"),
    [(1, 0), (2, 5), (39, 0), (40, 0), (41, 0), (700, 90), (30, 3000)],
)
def test_quantiles_match_numpy_with_and_without_null_imputation(spark, numbers, nulls):
    values = np.random.default_rng(numbers).normal(size=numbers)
    df = make_df(
        spark, [(value,) for value in values.tolist() + [None] * nulls], "x DOUBLE"
    )
    probabilities = (0.0, 0.01, 0.5, 0.99, 1.0)
    quantiles = compute_column_quantiles(
        df,
        ["x"],
        skipping=f"array({', '.join(quantile_sql(p) for p in probabilities)})",
        filling=f"array({', '.join(quantile_sql(p, filler='0.25D') for p in probabilities)})",
    )["x"]
    assert quantiles.skipping == pytest.approx(np.quantile(values, probabilities))
    assert quantiles.filling == pytest.approx(
        np.quantile([*values, *[0.25] * nulls], probabilities)
    )


def test_frequent_value_threshold_is_inclusive(events):
    assert find_frequent_values(events, ["key", "id"], Fraction(1, 3)) == {
        "key": ["it's \\hot"],
        "id": [],
    }

"""Tests comparing sketch and sample estimates with exact results on the same data."""

import math

import numpy as np
import pytest

from holdfast.plans import customers, quality, reports
from holdfast.reports.samples import (
    BOX_PLOT_FIELDS,
    BOX_PLOT_FRACTIONS,
    sample_segments,
)
from holdfast.schema import SEGMENT_KEYS


@pytest.fixture(scope="module", params=["medium_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def records(spark, tables):
    typed_df = customers.typed_records(spark, tables)
    return typed_df.select("batch_id", "customer_id", "churn_flag").toPandas()


@pytest.fixture(scope="module")
def features(spark, tables):
    return customers.customer_features(spark, tables)


def test_approx_distinct_counts_are_within_five_percent(spark, tables, records):
    rows = quality.approx_distinct_customers(spark, tables).collect()
    assert sorted(row.batch_id for row in rows) == sorted(records.batch_id.unique())
    for row in rows:
        batch_pdf = records[records.batch_id == row.batch_id]
        cumulative_pdf = records[records.batch_id <= row.batch_id]
        churned_pdf = cumulative_pdf[cumulative_pdf.churn_flag == 1]
        exact_counts = [
            pdf.customer_id.nunique()
            for pdf in (batch_pdf, cumulative_pdf, churned_pdf)
        ]
        assert row.records == len(batch_pdf)
        assert list(row[2:]) == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_frequent_ids_includes_all_heavy_hitters_and_no_rare_ids(
    spark, tables, records
):
    shares = records.customer_id.fillna("").value_counts(normalize=True)
    frequent_df = quality.approx_frequent_ids(spark, tables)
    frequent_pdf = frequent_df.fillna("").toPandas().set_index("customer_id")
    assert frequent_pdf.index.is_unique
    assert shares.index[shares >= 0.002].isin(frequent_pdf.index).all()
    assert shares[frequent_pdf.index].min() >= 0.001
    assert np.allclose(
        frequent_pdf.estimated_share, shares[frequent_pdf.index], atol=0.001
    )
    assert np.allclose(
        frequent_pdf.estimated_share, frequent_pdf.estimated_records / len(records)
    )


def test_box_plot_quantiles_are_within_rank_error(spark, tables, features):
    groups = features.toPandas().groupby(["contract_type", "churn_flag"])
    rows = reports.approx_segment_quantiles(spark, tables).collect()
    assert len(rows) == len(groups) * len(BOX_PLOT_FIELDS)
    for row in rows:
        values = np.sort(groups.get_group(row[:2])[row.field_name].dropna())
        assert row.customers == (n := len(values))
        for name, quantile in BOX_PLOT_FRACTIONS.items():
            min_rank = math.floor((quantile - 0.005) * n)
            max_rank = math.ceil((quantile + 0.005) * n) + 1
            assert (
                values[max(min_rank, 1) - 1]
                <= row[name]
                <= values[min(max_rank, n) - 1]
            )


def test_stratified_sample_represents_every_segment(spark, tables, features):
    population_pdf = features.toPandas()
    sample_pdf = reports.segment_sample(spark, tables).toPandas()
    segment_sizes = population_pdf.groupby(list(SEGMENT_KEYS)).size()
    sample_groups = sample_pdf.groupby(list(SEGMENT_KEYS))
    assert sample_pdf.customer_id.is_unique and sample_groups.size().equals(
        segment_sizes.clip(upper=20)
    )
    assert np.allclose(sample_groups.sample_weight.sum(), segment_sizes)
    weights = sample_pdf.sample_weight
    error = (
        np.average(sample_pdf.churn_flag, weights=weights)
        - population_pdf.churn_flag.mean()
    )
    assert abs(error) <= 2.5 * np.linalg.norm(weights) / weights.sum()


def test_sample_depends_on_seed_but_not_on_partitioning(features):
    def sample_ids(num_partitions, seed):
        sample_df = sample_segments(
            features.repartition(num_partitions), per_segment=1, seed=seed
        )
        return set(sample_df.select("customer_id").collect())

    assert sample_ids(1, seed=0) == sample_ids(5, seed=0) != sample_ids(5, seed=1)

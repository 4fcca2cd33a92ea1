"""Tests for robust estimation and quality filtering, using corrupted synthetic text as bad data."""

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm.quality import QualityRules, drop_low_quality, evaluate_quality
from holdfast.llm.robust import RobustEstimates, chi_squared_quantile
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_prose, with_colliding_columns


@pytest.mark.parametrize(
    ("share", "freedom", "quantile"),
    [(0.5, 2, 1.3863), (0.975, 6, 14.449), (0.95, 1, 3.8415)],
)
def test_chi_squared_quantiles_match_reference_values(share, freedom, quantile):
    assert chi_squared_quantile(share, freedom) == pytest.approx(quantile, abs=1e-3)


def test_center_and_covariance_are_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    inliers = rng.multivariate_normal([5, -5], covariance, 2_000)
    # Multivariate outliers: each coordinate is in the normal range, but the combination is not.
    outliers = rng.normal([6.7, -6.7], 0.3, (1_000, 2))
    cohorts = {1: np.vstack([inliers, outliers]), 2: np.ones((50, 2)), 3: inliers[:5]}
    table = pa.table(
        {
            "cohort": [cohort for cohort, points in cohorts.items() for _ in points],
            "vector": np.vstack(list(cohorts.values())).tolist(),
        }
    )
    points_df = spark.createDataFrame(table)
    estimates = RobustEstimates(points_df, floors=[0.01, 0.01], min_rows=10)

    by_cohort = {row.cohort: row for row in estimates.table.collect()}
    precision = np.reshape(by_cohort[1].precision, (2, 2))
    assert by_cohort.keys() == {1, 2} and by_cohort[2].center == [1, 1]
    assert np.allclose(by_cohort[1].center, [5, -5], atol=0.1)
    assert np.allclose(np.linalg.inv(precision), covariance, atol=0.15)
    assert by_cohort[1].log_det == pytest.approx(-np.linalg.slogdet(precision)[1])
    for row in estimates.with_distance(points_df).filter("cohort = 1").collect():
        deviation = np.subtract(row.vector, by_cohort[1].center)
        assert row.squared_distance == pytest.approx(deviation @ precision @ deviation)


def test_quality_is_evaluated_per_language_and_source(spark):
    def make_tabular_text(seed):
        return generate_prose(seed).replace(" ", " | ")

    good_rows = [(n, generate_prose(n, 60 + 9 * n), "en", "web") for n in range(70)]
    good_rows += [(100 + n, make_tabular_text(n), "en", "tables") for n in range(25)]
    good_rows += [(200 + n, generate_prose(n).upper(), None, None) for n in range(25)]
    good_rows += [
        (300, generate_prose("a"), "en", "rare"),
        (None, generate_prose("b"), "rare", "rare"),
        good_rows[0],
    ]
    bad_rows = [
        (0, make_tabular_text("c"), "en", "web"),
        (None, generate_prose("d").upper(), "en", "web"),
        (100, make_tabular_text(0), "en", "rare"),
        (302, generate_prose("e").replace(" ", "$$$ "), "rare", None),
        (303, generate_prose("f", 49), "en", "web"),
        (304, generate_prose("g", 40) * 3, "en", "web"),
        (305, None, "en", "web"),
        (306, "", "en", "web"),
    ]
    docs = with_colliding_columns(
        make_df(spark, good_rows + bad_rows + bad_rows[:1] * 20, DOCUMENTS_SCHEMA)
    )
    filtered_df = drop_low_quality(docs, QualityRules(min_cohort=20, support=0.5))
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        filtered_df.select("doc_id", "text", "lang", "source").collect(), good_rows
    )


def test_filter_decisions_match_quality_labels(spark, medium_tables):
    decisions_df = evaluate_quality(
        spark.read.parquet(f"{medium_tables}/documents.parquet")
    )
    labeled_df = decisions_df.join(
        spark.read.parquet(f"{medium_tables}/labels.parquet"), "doc_id"
    )
    eligible_df = labeled_df.filter("NOT base_failed").selectExpr(
        "quality", "INT(kept) AS kept"
    )
    pass_rates = dict(eligible_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.2

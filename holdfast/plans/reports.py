"""Dashboard tables, worklists and analyses built from the current customer records."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.measures import MEASURE_INPUTS
from holdfast.plans.inputs import build_cleaning, load_scored_customers
from holdfast.reports import (
    associations,
    correlations,
    dashboard,
    samples,
    score_review,
    survival,
    value,
    worklists,
)
from holdfast.schema import DETAIL_COLUMNS, NUMERIC_FIELDS, SEGMENT_KEYS
from holdfast.sources.tables import read_table, subscriber_records


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline figures over all customers."""
    return dashboard.build_overview(
        load_scored_customers(spark, data_dir, MEASURE_INPUTS)
    )


def churn_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate for each tenure band."""
    return dashboard.churn_by_tenure(
        load_scored_customers(spark, data_dir, ["tenure_group", "churn_flag"])
    )


def risk_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean risk score by tenure band and contract type."""
    columns = ("tenure_group", "contract_type", "churn_risk_score")
    return dashboard.build_risk_heatmap(load_scored_customers(spark, data_dir, columns))


def segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the standard measures for every combination of dashboard filters."""
    return dashboard.build_segment_cube(
        load_scored_customers(spark, data_dir, DETAIL_COLUMNS)
    )


def churn_by_custom_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the standard measures by the analyst-defined bands in ``band_edges``."""
    customers = load_scored_customers(
        spark, data_dir, (*MEASURE_INPUTS, *NUMERIC_FIELDS)
    )
    return dashboard.measures_by_custom_bands(
        customers, read_table(spark, data_dir, "band_edges")
    )


def high_risk_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rules that contribute to each high-risk customer's score."""
    return worklists.explain_high_risk_scores(
        build_cleaning(spark, data_dir, ["churn_risk_score"])
    )


def top_risk_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-risk active customers in each segment."""
    columns = (*SEGMENT_KEYS, "churn_flag", "churn_risk_score")
    return worklists.top_risk_per_segment(
        load_scored_customers(spark, data_dir, columns)
    )


def retention_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all active customers by risk-weighted lifetime value."""
    columns = ("churn_flag", "churn_risk_score", "projected_clv")
    return worklists.rank_retention_priority(
        load_scored_customers(spark, data_dir, columns)
    )


def high_risk_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the high-risk drill-down list before and after the latest export."""
    return worklists.diff_high_risk_lists(subscriber_records(spark, data_dir))


def rescore_with_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer under each scheme in ``risk_rules``."""
    return score_review.rescore(
        load_scored_customers(spark, data_dir),
        read_table(spark, data_dir, "risk_rules"),
    )


def risk_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the risk score as a churn classifier at each threshold."""
    columns = ("churn_flag", "churn_risk_score", "monthly_revenue_at_risk")
    return score_review.sweep_thresholds(
        load_scored_customers(spark, data_dir, columns)
    )


def segment_loss_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank segments by lost revenue and flag those with significantly above-average churn."""
    columns = (*SEGMENT_KEYS, "churn_flag", "monthly_revenue_at_risk")
    return value.rank_segments_by_loss(load_scored_customers(spark, data_dir, columns))


def clv_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the standard measures by decile of projected lifetime value."""
    return value.compute_clv_deciles(
        load_scored_customers(spark, data_dir, MEASURE_INPUTS)
    )


def churn_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate and lift for every value of the sixteen attributes."""
    columns = (*associations.ATTRIBUTES, "churn_flag")
    return associations.churn_by_attribute(
        load_scored_customers(spark, data_dir, columns)
    )


def churn_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent attribute combinations with high churn lift."""
    columns = (*associations.PATTERN_ATTRIBUTES, "churn_flag")
    return associations.find_churn_patterns(
        load_scored_customers(spark, data_dir, columns)
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations of numeric fields, scores and churn."""
    return correlations.compute_correlations(
        load_scored_customers(spark, data_dir, correlations.CORRELATION_FIELDS)
    )


def tenure_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Kaplan-Meier survival curve over tenure months for each contract type."""
    columns = ("contract_type", "tenure_months", "churn_flag")
    return survival.compute_survival_curves(
        load_scored_customers(spark, data_dir, columns)
    )


def segment_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted sample of up to twenty customers from each segment."""
    return samples.sample_segments(
        load_scored_customers(spark, data_dir, DETAIL_COLUMNS)
    )


def approx_segment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate box-plot quantiles by contract type and churn status."""
    columns = (*samples.BOX_PLOT_GROUPS, *samples.BOX_PLOT_FIELDS)
    return samples.compute_box_plot_quantiles(
        load_scored_customers(spark, data_dir, columns)
    )

"""Stratified sampling and approximate quantiles of the customer base."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import literal, literal_list, aliased_columns, inline_rows
from holdfast.operators.ranking import top_n_per_group
from holdfast.schema import DETAIL_COLUMNS, SEGMENT_KEYS

BOX_PLOT_GROUPS = ("contract_type", "churn_flag")
BOX_PLOT_FIELDS = (
    "tenure_months",
    "monthly_charges",
    "total_charges",
    "last_activity_days",
    "projected_clv",
)
BOX_PLOT_FRACTIONS = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# The rank error of an approximate quantile is at most the group's row count divided by this value.
BOX_PLOT_ACCURACY = 2_000


def sample_segments(
    features: DataFrame, per_segment: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_segment`` customers per segment, with weights that sum to the segment size.

    Customers are selected by a hash of their ID, so the sample is independent of partitioning.
    """
    hash_order = [F.xxhash64(F.lit(seed), "customer_id"), F.col("customer_id")]
    sampled = top_n_per_group(
        features, SEGMENT_KEYS, hash_order, per_segment, rank="draw"
    )
    segment_sizes = features.groupBy(*SEGMENT_KEYS).agg(
        *aliased_columns(members="count(*)")
    )
    return sampled.join(segment_sizes, list(SEGMENT_KEYS)).select(
        *DETAIL_COLUMNS,
        *aliased_columns(sample_weight=f"members / least(members, {per_segment})"),
    )


def compute_box_plot_quantiles(features: DataFrame) -> DataFrame:
    """Compute five approximate quantiles of each box plot field, by contract type and churn flag."""
    fractions = f"array({literal_list(BOX_PLOT_FRACTIONS.values())})"
    quantile_aggs = {
        field: f"struct(count({field}) AS numbers, "
        f"percentile_approx({field}, {fractions}, {BOX_PLOT_ACCURACY}) AS quantiles)"
        for field in BOX_PLOT_FIELDS
    }
    unpivot_expr = inline_rows(
        {"field_name": literal(field), "customers": f"{field}.numbers"}
        | {
            name: f"{field}.quantiles[{index}]"
            for index, name in enumerate(BOX_PLOT_FRACTIONS)
        }
        for field in BOX_PLOT_FIELDS
    )
    groups = features.groupBy(*BOX_PLOT_GROUPS).agg(*aliased_columns(**quantile_aggs))
    return groups.selectExpr(*BOX_PLOT_GROUPS, unpivot_expr)

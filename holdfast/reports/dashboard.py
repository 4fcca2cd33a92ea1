"""Aggregate tables for the dashboard.

All are computed from customer-level rows. Averaging the extract's rounded means instead would give
a segment of ten customers the same weight as one of ten million.
"""

from pyspark.sql import DataFrame

from holdfast.config import DEFAULT_SETTINGS, Settings
from holdfast.functions.sql import literal, map_lookup, aliased_columns, inline_rows
from holdfast.operators.joins import lookup_join
from holdfast.operators.measures import (
    MEASURE_INPUTS,
    finalize_measures,
    aggregate_measures,
    rollup_aggregates,
    round_mean_sql,
    total_aggregates,
)
from holdfast.schema import CONTRACTS, NUMERIC_FIELDS, SEGMENT_KEYS

CONTRACT_COLUMNS = dict(zip(("month_to_month", "one_year", "two_year"), CONTRACTS))


def build_overview(
    features: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """One row with the eleven measures over all customers."""
    return aggregate_measures(features, [], settings)


def churn_by_tenure(
    features: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute churn per tenure band, sorted by ``group_order`` with the out-of-range band last."""
    bands = settings.tenure_bands
    band_order = {
        label: position
        for position, label in enumerate((*bands.labels, bands.outside_label), 1)
    }
    groups = features.groupBy("tenure_group").agg(
        *aliased_columns(
            group_order=map_lookup("tenure_group", band_order),
            total_customers="count(customer_id)",
            churned_customers="sum(churn_flag)",
            churn_rate=round_mean_sql("churn_rate", "avg(churn_flag)"),
        )
    )
    return groups.orderBy("group_order")


def build_risk_heatmap(
    features: DataFrame, group_col: str = "tenure_group"
) -> DataFrame:
    """Compute the mean risk score per ``group_col`` value, pivoted by contract type."""
    pivot_exprs = {
        column: round_mean_sql(
            "avg_churn_risk_score",
            f"avg(churn_risk_score) FILTER (WHERE contract_type = {literal(contract)})",
        )
        for column, contract in CONTRACT_COLUMNS.items()
    }
    return features.groupBy(group_col).agg(*aliased_columns(**pivot_exprs))


def build_segment_cube(
    features: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the measures for all 64 segment key grouping sets; ``rolled_up`` is the grouping ID.

    Customers are pre-aggregated by segment, so the 64x expansion applies only to segment rows.
    """
    segments = features.groupBy(*SEGMENT_KEYS).agg(*total_aggregates(settings))
    grouping_id = aliased_columns(rolled_up="INT(grouping_id())")
    cube = segments.cube(*SEGMENT_KEYS).agg(*grouping_id, *rollup_aggregates())
    return finalize_measures(cube)


def measures_by_custom_bands(
    features: DataFrame, bands: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the measures for each band in ``bands``. Bands may overlap, have gaps or be empty."""
    unpivot_expr = inline_rows(
        {"field_name": literal(field), "value": field} for field in NUMERIC_FIELDS
    )
    unpivoted = features.selectExpr(*MEASURE_INPUTS, unpivot_expr)
    ranges = bands.filter("NOT isnan(lower_edge) AND NOT isnan(upper_edge)").select(
        "band_id", "field_name", "lower_edge", "upper_edge"
    )
    band_totals = (
        lookup_join(
            unpivoted.filter("value IS NOT NULL"),
            ranges,
            ["field_name"],
            ["customer_id"],
        )
        .filter(
            "(value > lower_edge) IS NOT FALSE AND (value <= upper_edge) IS NOT FALSE"
        )
        .groupBy("band_id")
        .agg(*total_aggregates(settings))
    )
    band_labels = bands.select("band_id", "scheme_name", "band_label")
    return finalize_measures(band_labels.join(band_totals, "band_id", "left"))

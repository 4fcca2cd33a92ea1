"""Imputation and winsorization using per-group statistics."""

from pyspark.sql import DataFrame

from holdfast.functions.numeric import clamp
from holdfast.functions.sql import map_lookup, aliased_columns, with_sql
from holdfast.operators.cleaning import Cleaning
from holdfast.operators.joins import lookup_join
from holdfast.operators.quantiles import build_histogram, summarize_histogram
from holdfast.operators.repairs import derive_total_charges, fill_unknown, impute_modes
from holdfast.operators.statistics import median_and_bounds_exprs
from holdfast.schema import WINSORIZED_FIELDS, MEDIAN_IMPUTED_FIELDS
from holdfast.storage.scratch import materialize


def clean_within_groups(cleaning: Cleaning, group_col: str) -> DataFrame:
    """Impute and winsorize the valid customers' numeric fields per cleaned ``group_col`` label.

    A group with only nulls in a field falls back to the global median. Labels are free text and may
    have high cardinality, so their statistics are kept in a DataFrame and joined back.
    """
    customers_df = fill_unknown(impute_modes(cleaning.unfilled, cleaning.statistics))
    histogram_df = materialize(
        build_histogram(customers_df, MEDIAN_IMPUTED_FIELDS, [group_col]), "histogram"
    )
    global_median_expr = map_lookup("field_name", cleaning.statistics.medians)
    field_stats_df = summarize_histogram(
        histogram_df,
        [group_col],
        **median_and_bounds_exprs(cleaning.settings, global_median_expr),
    )
    pivot_exprs = {
        f"{field}_{stat}": f"max(IF(field_name = '{field}', {stat}, NULL))"
        for field in MEDIAN_IMPUTED_FIELDS
        for stat in ("median", "lower", "upper")
    }
    group_stats_df = field_stats_df.groupBy(group_col).agg(
        *aliased_columns(**pivot_exprs)
    )

    impute_exprs = {
        field: f"coalesce({field}, {field}_median)" for field in MEDIAN_IMPUTED_FIELDS
    }
    winsorize_exprs = {
        field: clamp(field, f"{field}_lower", f"{field}_upper")
        for field in WINSORIZED_FIELDS
    }
    return (
        lookup_join(
            customers_df, group_stats_df, [group_col], spread_by=["customer_id"]
        )
        .transform(with_sql, **impute_exprs)
        .transform(derive_total_charges)
        .transform(with_sql, **winsorize_exprs)
        .drop(*pivot_exprs)
    )

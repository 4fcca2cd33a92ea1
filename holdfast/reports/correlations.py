"""Pearson and Spearman correlations between the numeric columns, with pairwise null handling."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from holdfast.functions.numeric import round_six_decimals
from holdfast.functions.sql import (
    create_constant_df,
    literal,
    aliased_columns,
    inline_rows,
    with_sql,
)
from holdfast.operators.joins import estimate_fixed_width_bytes, lookup_join
from holdfast.operators.ordering import PartitionedOrdering, running_sum
from holdfast.schema import NUMERIC_FIELDS
from holdfast.storage.scratch import materialize

CORRELATION_FIELDS = (
    *NUMERIC_FIELDS,
    "churn_flag",
    "churn_risk_score",
    "engagement_score",
    "projected_clv",
)


def compute_correlations(
    features: DataFrame, fields: Sequence[str] = CORRELATION_FIELDS
) -> DataFrame:
    """Compute correlations for each pair of fields, over the rows where both are non-null.

    Ranks depend on which rows a pair excludes. Few fields contain nulls, so most pairs share the
    same null filter, and ranks are computed once per distinct filter rather than once per pair.
    """
    numeric_df = features.select(
        "customer_id", *aliased_columns(**{f: f"DOUBLE({f})" for f in fields})
    )
    numeric_df = materialize(numeric_df, "numbers")
    null_counts = numeric_df.agg(
        *aliased_columns(**{f: f"count_if({f} IS NULL)" for f in fields})
    ).first()
    pairs = list(combinations(sorted(fields), 2))
    pair_filters = {
        pair: " AND ".join(
            f"{field} IS NOT NULL" for field in pair if null_counts[field]
        )
        or "true"
        for pair in pairs
    }
    distinct_filters = sorted(set(pair_filters.values()))
    ranked = _with_mean_ranks(numeric_df, fields, distinct_filters)

    def build_moment_exprs(pair: tuple[str, str]) -> list[list[str]]:
        filter_index = distinct_filters.index(pair_filters[pair])
        values = [f"IF({pair_filters[pair]}, {field}, NULL)" for field in pair]
        ranks = [
            f"IF({pair_filters[pair]}, {field}_ranks[{filter_index}], NULL)"
            for field in pair
        ]
        return [
            [f"covar_pop({x}, {y})", _spread(x), _spread(y)] for x, y in (values, ranks)
        ]

    # Compute all moments in one aggregation, then derive each correlation from the single result row.
    pair_exprs = {
        pair: (f"count_if({pair_filters[pair]})", *build_moment_exprs(pair))
        for pair in pairs
    }
    agg_exprs = list(
        dict.fromkeys(
            e for count_expr, a, b in pair_exprs.values() for e in (count_expr, *a, *b)
        )
    )
    stats = dict(zip(agg_exprs, ranked.selectExpr(*agg_exprs).first()))
    rows = (
        (
            *pair,
            stats[count_expr],
            *(
                _correlation_from_covariance(*map(stats.get, exprs))
                for exprs in moment_exprs
            ),
        )
        for pair, (count_expr, *moment_exprs) in pair_exprs.items()
    )
    schema = "field_a STRING, field_b STRING, customers BIGINT, pearson DOUBLE, spearman DOUBLE"
    return create_constant_df(features.sparkSession, rows, schema)


def _spread(expr: str) -> str:
    """Return a SQL aggregate for the population standard deviation, null if the values are constant."""
    return f"IF(min({expr}) < max({expr}), stddev_pop({expr}), NULL)"


def _correlation_from_covariance(
    covariance: float | None, std_x: float | None, std_y: float | None
) -> float | None:
    """Divide the covariance by both standard deviations, returning None if the result is undefined."""
    correlation = covariance / (std_x * std_y) if std_x and std_y else math.nan
    return None if math.isnan(correlation) else correlation


def _with_mean_ranks(
    numeric_df: DataFrame, fields: Sequence[str], filters: Sequence[str]
) -> DataFrame:
    """Add ``<field>_ranks``, an array of the value's mean rank among the rows matching each filter."""
    indexes = range(len(filters))
    unpivot_expr = inline_rows(
        {"field_name": literal(f), "value": round_six_decimals(f)} for f in fields
    )
    tie_counts = {
        f"ties_{i}": f"count_if(value IS NOT NULL AND {filters[i]})" for i in indexes
    }
    counts = numeric_df.selectExpr("*", unpivot_expr).groupBy("field_name", "value")
    counts = materialize(
        counts.agg(*aliased_columns(**tie_counts, count="count(*)")), "histogram"
    )
    cardinalities = dict(counts.groupBy("field_name").count().collect())

    cumulative_counts = PartitionedOrdering(
        counts, ["field_name"], ["value"], sum(cardinalities.values())
    ).scan(counts, **{f"through_{i}": running_sum(f"ties_{i}") for i in indexes})
    mean_ranks = ", ".join(f"through_{i} - (ties_{i} - 1) / 2" for i in indexes)
    ranks = cumulative_counts.selectExpr(
        "field_name", "value", "count", f"array({mean_ranks}) AS ranks"
    )
    ranks = materialize(ranks, "ranks")

    for field in fields:
        field_ranks = ranks.filter(f"field_name = {literal(field)}")
        numeric_df = lookup_join(
            with_sql(numeric_df, value=round_six_decimals(field)),
            field_ranks.selectExpr("value", f"ranks AS {field}_ranks"),
            ["value"],
            spread_by=["customer_id"],
            lookup_bytes=estimate_fixed_width_bytes(
                cardinalities.get(field, 0), columns=4 + len(filters)
            ),
            key_counts=field_ranks,
        )
    return numeric_df.drop("value")

"""Value counts and exact quantiles for columns of any size and cardinality.

Spark's ``percentile`` merges every distinct value in one task's memory. This module first builds a
histogram, which is small for discrete values such as months and cents. It then computes cumulative
counts with a partitioned scan, which stays distributed even if every value is distinct.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Row

from holdfast.actions import cached
from holdfast.functions.sql import literal, aliased_columns, inline_rows, with_sql
from holdfast.operators.ordering import PartitionedOrdering, group_total, running_sum


def build_histogram(
    df: DataFrame, fields: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count each value, including null, as rows of ``(*keys, field_name, value, weight)``."""
    unpivot_expr = inline_rows(
        {"field_name": literal(field), "value": field} for field in fields
    )
    unpivoted_df = df.selectExpr(*keys, unpivot_expr)
    return unpivoted_df.groupBy(*keys, "field_name", "value").agg(
        *aliased_columns(weight="count(*)")
    )


def find_frequent_values(
    df: DataFrame, fields: Sequence[str], min_share: Fraction
) -> dict[str, list[str]]:
    """Return each field's values that occur in at least ``min_share`` of rows, as sorted strings.

    A field has at most ``1 / min_share`` such values, regardless of its cardinality.
    """
    strings_df = df.select(
        *aliased_columns(**{field: f"STRING({field})" for field in fields})
    )
    is_frequent = f"value IS NOT NULL AND weight >= {math.ceil(min_share * df.count())}"
    rows = build_histogram(strings_df, fields).filter(is_frequent).collect()
    return {
        field: sorted(r.value for r in rows if r.field_name == field)
        for field in fields
    }


def compute_column_quantiles(
    df: DataFrame, fields: Sequence[str], /, **measures: str
) -> dict[str, Row]:
    """Evaluate :func:`quantile_sql` measures per numeric field; all are null for empty input."""
    with cached(build_histogram(df, fields)) as histogram_df:
        summary_rows = summarize_histogram(histogram_df, **measures).collect()
    null_row = Row(**dict.fromkeys(measures))
    return dict.fromkeys(fields, null_row) | {
        row.field_name: row for row in summary_rows
    }


def summarize_histogram(
    histogram_df: DataFrame,
    keys: Sequence[str] = (),
    rows: int | None = None,
    /,
    **measures: str,
) -> DataFrame:
    """Evaluate :func:`quantile_sql` measures per key and field of a materialized histogram."""
    group_keys = [*keys, "field_name"]
    counts_df = with_sql(
        histogram_df,
        _numbers="IF(value IS NULL, 0, weight)",
        _nulls="IF(value IS NULL, weight, 0)",
    )
    cumulative_df = PartitionedOrdering(histogram_df, group_keys, ["value"], rows).scan(
        counts_df,
        _through=running_sum("_numbers"),
        _all_numbers=group_total("_numbers"),
        _all_nulls=group_total("_nulls"),
    )
    return cumulative_df.groupBy(*group_keys).agg(*aliased_columns(**measures))


def quantile_sql(fraction: float, filler: str | None = None) -> str:
    """Return SQL for the quantile, interpolated at position ``fraction * (n - 1)``.

    The expression is a measure for :func:`summarize_histogram`. Nulls are ignored unless ``filler``
    gives a value to impute. That value may itself be a quantile, so a median and the bounds of the
    median-imputed column can be computed in a single pass.
    """
    count_expr = "_all_numbers" if filler is None else "_all_numbers + _all_nulls"
    position = f"{literal(float(fraction))} * ({count_expr} - 1)"
    lower = _value_at_rank_sql(f"floor({position})", filler)
    upper = _value_at_rank_sql(f"ceil({position})", filler)
    return f"({lower} + ({upper} - {lower}) * max({position} - floor({position})))"


def _value_at_rank_sql(rank: str, filler: str | None) -> str:
    """Return SQL for the value at a zero-based rank, or null if the rank is out of range.

    After inserting m copies of ``filler`` into sorted values x, the value at rank r is ``filler``
    clamped between x[r - m] and x[r].
    """
    if filler is None:
        return f"min(IF({rank} >= 0 AND _through > {rank}, value, NULL))"
    lower_bound = _value_at_rank_sql(f"{rank} - _all_nulls", None)
    upper_bound = _value_at_rank_sql(rank, None)
    return f"greatest({lower_bound}, least({filler}, {upper_bound}))"

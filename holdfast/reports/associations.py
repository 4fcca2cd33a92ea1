"""Associations between churn and customer attributes, individually and in combination."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from holdfast.functions.sql import (
    array_literal,
    literal,
    aliased_columns,
    inline_rows,
    with_sql,
)
from holdfast.operators.joins import estimate_fixed_width_bytes, lookup_join
from holdfast.operators.quantiles import find_frequent_values
from holdfast.schema import CATEGORICAL_FIELDS, SEGMENT_KEYS
from holdfast.storage.scratch import materialize

ATTRIBUTES = (
    *CATEGORICAL_FIELDS,
    "tenure_group",
    "monthly_charges_group",
    "senior_citizen",
    "engagement_score",
)
PATTERN_ATTRIBUTES = (
    *SEGMENT_KEYS,
    "tech_support",
    "online_security",
    "paperless_billing",
    "dependents",
)

# Each attribute doubles the row count, so patterns are aggregated and pruned after this many.
ATTRIBUTES_PER_PASS = 4


def _sum_customer_counts(counts: DataFrame) -> tuple[int, int]:
    """Return the sums of ``customers`` and ``churned_customers``."""
    total_customers, total_churned = counts.selectExpr(
        "sum(customers)", "sum(churned_customers)"
    ).first()
    return total_customers or 0, total_churned or 0


def _count_customers(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    count_aggs = aliased_columns(
        customers="count(*)", churned_customers="sum(churn_flag)"
    )
    return materialize(df.groupBy(*keys).agg(*count_aggs), "customer-counts")


def churn_by_attribute(
    features: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Compute churn rate and lift per attribute value, along with each attribute's Cramer's V."""
    unpivot_expr = inline_rows(
        {"attribute": literal(name), "attribute_value": f"STRING({name})"}
        for name in attributes
    )
    unpivoted = features.selectExpr("churn_flag", unpivot_expr)
    counts = _count_customers(unpivoted, ["attribute", "attribute_value"])
    total_customers, total_churned = _sum_customer_counts(
        counts.filter(f"attribute = {literal(attributes[0])}")
    )
    base_rate = literal(total_churned / total_customers if total_customers else None)

    # For a binary outcome, each value's two chi-square terms simplify to a single term.
    residual = f"churned_customers - customers * {base_rate}"
    chi_square = f"sum(try_divide(pow({residual}, 2), customers * {base_rate} * (1 - {base_rate})))"
    effect_sizes = counts.groupBy("attribute").agg(
        *aliased_columns(cramers_v=f"sqrt(try_divide({chi_square}, {total_customers}))")
    )
    rates = with_sql(
        counts,
        churn_rate="churned_customers / customers",
        lift=f"try_divide(churned_customers / customers, {base_rate})",
    )
    # Safe to broadcast: there is only one row per attribute.
    return rates.join(effect_sizes.hint("broadcast"), "attribute")


def find_churn_patterns(
    features: DataFrame,
    attributes: Sequence[str] = PATTERN_ATTRIBUTES,
    min_support: Fraction = Fraction(1, 100),
    min_lift: Fraction = Fraction(3, 2),
) -> DataFrame:
    """Find all attribute value combinations that meet the minimum support and churn lift.

    Each attribute's frequent values are encoded as integers from 1, with 0 as a wildcard. Customers
    are counted per combination of codes, and patterns are then expanded a few attributes at a time.
    Patterns below ``min_support`` are pruned between passes, since adding a condition cannot
    increase support (the Apriori property).
    """
    names = sorted(attributes)
    value_arrays = {
        name: array_literal(frequent_values, "STRING")
        for name, frequent_values in find_frequent_values(
            features, names, min_support
        ).items()
    }
    code_exprs = {
        name: f"INT(array_position({value_arrays[name]}, STRING({name})))"
        for name in names
    }
    counts = _count_customers(with_sql(features, **code_exprs), names)
    total_customers, total_churned = _sum_customer_counts(counts)
    has_min_support = f"customers >= {math.ceil(total_customers * min_support)}"
    sum_aggs = aliased_columns(
        customers="sum(customers)", churned_customers="sum(churned_customers)"
    )

    for start in range(0, len(names), ATTRIBUTES_PER_PASS):
        end = start + ATTRIBUTES_PER_PASS
        expanded_cols = names[:end]
        pending_cols = names[end:]
        for name in names[start:end]:
            wildcard_or_value = f"explode(IF({name} > 0, array(0, {name}), array(0)))"
            counts = with_sql(counts, **{name: wildcard_or_value})
        counts = counts.groupBy(*names).agg(*sum_aggs)
        if pending_cols:
            counts = materialize(counts, "pattern-cells")
            frequent = (
                counts.groupBy(*expanded_cols)
                .agg(*sum_aggs)
                .filter(has_min_support)
                .select(*expanded_cols)
            )
            # Each subset of the attributes has at most 1 / min_support frequent patterns.
            max_bytes = estimate_fixed_width_bytes(
                math.ceil(2 ** len(expanded_cols) / min_support), len(expanded_cols)
            )
            counts = lookup_join(
                counts,
                frequent,
                expanded_cols,
                spread_by=pending_cols,
                lookup_bytes=max_bytes,
            )

    # Cross-multiply as decimals to avoid floating-point error for patterns exactly at the threshold.
    has_min_lift = (
        f"CAST(churned_customers AS DECIMAL(19)) * {total_customers * min_lift.denominator}"
        f" >= CAST(customers AS DECIMAL(19)) * {total_churned * min_lift.numerator}"
    )
    item_exprs = ", ".join(
        f"concat('{name}=', get({value_arrays[name]}, {name} - 1))" for name in names
    )
    patterns = with_sql(counts, items=f"array_compact(array({item_exprs}))").filter(
        f"churned_customers > 0 AND {has_min_support} AND {has_min_lift} AND array_size(items) > 0"
    )
    return patterns.selectExpr(
        "concat_ws(' & ', items) AS pattern",
        "array_size(items) AS pattern_size",
        "customers",
        "churned_customers",
        f"try_divide(churned_customers / customers, try_divide({total_churned}, {total_customers})) AS lift",
    )

"""Interpretable customer segments learned by a shallow decision tree."""

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.actions import run_concurrently
from holdfast.functions.sql import (
    array_literal,
    case_when,
    map_lookup,
    aliased_columns,
    with_sql,
)
from holdfast.models.churn import NUMERIC_PREDICTORS
from holdfast.models.encoding import MIN_LABEL_SHARE, VECTOR, distinct_quantiles
from holdfast.operators.quantiles import find_frequent_values
from holdfast.schema import CATEGORICAL_FIELDS
from holdfast.storage.scratch import materialize

MAX_TREE_DEPTH = 4
MIN_SEGMENT_SHARE = 0.01

_NUMERIC_FEATURES = (
    *NUMERIC_PREDICTORS,
    "senior_citizen",
    "engagement_score",
    "churn_risk_score",
)
_THRESHOLD_QUANTILES = tuple(step / 16 for step in range(1, 16))

# Rules must be readable and portable to other SQL tools, so only use labels that need no escaping.
_PLAIN_LABEL_PATTERN = re.compile(r"[\w /+-]*")
_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


class _SplitCondition(NamedTuple):
    """A predicate on one column and its null-safe negation."""

    holds: str
    fails: str


class _OrdinalFeature(NamedTuple):
    """Increasingly strict predicates on one column, and an expression counting the true ones."""

    height: str
    tests: list[_SplitCondition]


def tree_segments(features_df: DataFrame) -> DataFrame:
    """Return each customer's segment, with the segment's SQL rule and churn rate."""
    columns = ("customer_id", "churn_flag", *CATEGORICAL_FIELDS, *_NUMERIC_FEATURES)
    train_df = materialize(features_df.select(*columns), "training")
    rules = dict(enumerate(learn_rules(train_df)))
    segment_expr = case_when(
        ((rule, str(segment_id)) for segment_id, rule in rules.items())
    )
    segmented_df = with_sql(train_df, segment_id=segment_expr)
    churn_rates = dict(segmented_df.groupBy("segment_id").avg("churn_flag").collect())
    return segmented_df.select(
        "customer_id",
        "churn_flag",
        "segment_id",
        *aliased_columns(
            segment_rule=map_lookup("segment_id", rules),
            segment_churn_rate=f"DOUBLE({map_lookup('segment_id', churn_rates)})",
        ),
    )


def learn_rules(train_df: DataFrame) -> list[str]:
    """Learn mutually exclusive, exhaustive SQL rules of at most ``MAX_TREE_DEPTH`` predicates each.

    Features are ordinal-encoded, so each tree split maps to one of a feature's predicates. A
    regression tree is used because Spark's classifier merges leaves with the same majority class,
    and non-churners are the majority in nearly every segment.
    """
    ordinal_features = _build_ordinal_features(train_df)
    if not ordinal_features:
        return ["TRUE"]
    feature_exprs = ", ".join(
        f"DOUBLE({feature.height})" for feature in ordinal_features
    )
    encoded_df = train_df.withColumn(
        VECTOR, array_to_vector(F.expr(f"array({feature_exprs})"))
    )
    tree = DecisionTreeRegressor(
        labelCol="churn_flag",
        maxDepth=MAX_TREE_DEPTH,
        minWeightFractionPerNode=MIN_SEGMENT_SHARE,
        seed=0,
    ).fit(encoded_df)
    lines = map(str.strip, tree.toDebugString.splitlines())
    nodes = (line for line in lines if line.startswith(("If", "Predict")))
    return [
        " AND ".join(path) or "TRUE"
        for path in _get_leaf_paths(nodes, ordinal_features)
    ]


def _build_ordinal_features(df: DataFrame) -> list[_OrdinalFeature]:
    frequent_labels, thresholds, null_counts = run_concurrently(
        df.sparkSession,
        lambda: find_frequent_values(df, CATEGORICAL_FIELDS, MIN_LABEL_SHARE),
        lambda: distinct_quantiles(df, _NUMERIC_FEATURES, _THRESHOLD_QUANTILES),
        df.agg(
            *aliased_columns(
                **{field: f"count_if({field} IS NULL)" for field in _NUMERIC_FEATURES}
            )
        ).first,
    )
    one_hot_features = [
        _OrdinalFeature(
            f"{field} = '{value}'",
            [_SplitCondition(f"{field} = '{value}'", f"{field} <> '{value}'")],
        )
        for field, values in frequent_labels.items()
        for value in filter(_PLAIN_LABEL_PATTERN.fullmatch, values)
    ]
    return one_hot_features + [
        _build_threshold_feature(field, values, has_nulls=null_counts[field] > 0)
        for field, values in thresholds.items()
        if values
    ]


def _build_threshold_feature(
    field: str, thresholds: list[float], has_nulls: bool
) -> _OrdinalFeature:
    conditions = []
    for threshold in thresholds:
        at_most_expr = f"{field} <= {threshold}"
        negated_expr = (
            f"({at_most_expr} OR {field} IS NULL)" if has_nulls else at_most_expr
        )
        conditions.append(_SplitCondition(f"{field} > {threshold}", negated_expr))
    exceeded_expr = f"filter({array_literal(thresholds, 'DOUBLE')}, _threshold -> {field} > _threshold)"
    return _OrdinalFeature(f"array_size({exceeded_expr})", conditions)


def _get_leaf_paths(
    nodes: Iterator[str], features: list[_OrdinalFeature]
) -> list[list[str]]:
    """Consume the next subtree from pre-order ``nodes`` and return each leaf's path predicates."""
    split_match = _SPLIT_PATTERN.fullmatch(next(nodes))
    if split_match is None:
        return [[]]
    condition = features[int(split_match[1])].tests[math.floor(float(split_match[2]))]
    return [
        [branch, *path]
        for branch in (condition.fails, condition.holds)
        for path in _get_leaf_paths(nodes, features)
    ]

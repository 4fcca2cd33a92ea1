"""Fit the rule-based risk score's weights and calibrate it against observed churn."""

import math

import numpy as np
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame

from holdfast.actions import collect_bounded
from holdfast.config import DEFAULT_SETTINGS, Settings
from holdfast.functions.scoring import rule_holds
from holdfast.functions.sql import create_constant_df, aliased_columns, with_sql
from holdfast.models.newton import minimize
from holdfast.storage.scratch import materialize

MAX_RULE_COMBINATIONS = 100_000

_WEIGHTS_SCHEMA = (
    "term STRING, coefficient DOUBLE, odds_ratio DOUBLE, fitted_points DOUBLE"
)


def refit_rule_weights(
    features_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a ridge logistic regression of churn on the risk rules, scaling the points to total 100.

    Six rules have 64 combinations, and the counts per combination are sufficient statistics for
    the likelihood. Customers are therefore scanned once, regardless of the number of iterations.
    """
    rules = settings.risk_rules
    group_cols = aliased_columns(holds=f"array({', '.join(map(rule_holds, rules))})")
    counts_df = features_df.groupBy(*group_cols).agg(
        *aliased_columns(members="count(*)", churned="sum(churn_flag)")
    )
    count_rows = sorted(
        collect_bounded(counts_df, MAX_RULE_COMBINATIONS, "combinations of rules")
    )
    customer_counts = np.array([row.members for row in count_rows], dtype=float)
    churn_counts = np.array([row.churned for row in count_rows], dtype=float)

    terms = ["intercept", *(rule.name for rule in rules)]
    rows = [(term, None, None, None) for term in terms]
    if 0 < churn_counts.sum() < customer_counts.sum():
        design_matrix = np.array(
            [[True, *row.holds] for row in count_rows], dtype=float
        )
        coefficients = _fit_ridge_logistic(
            design_matrix, customer_counts, churn_counts
        ).tolist()
        l1_norm = sum(map(abs, coefficients[1:]))
        points = [
            None,
            *(100 * value / l1_norm if l1_norm else None for value in coefficients[1:]),
        ]
        rows = list(zip(terms, coefficients, map(math.exp, coefficients), points))
    return create_constant_df(features_df.sparkSession, rows, _WEIGHTS_SCHEMA)


def _fit_ridge_logistic(
    design_matrix: np.ndarray, customer_counts: np.ndarray, churn_counts: np.ndarray
) -> np.ndarray:
    """Fit with a unit L2 penalty on all but the intercept, setting rounding noise to 0."""
    penalty = np.diag([0.0] + [1.0] * (design_matrix.shape[1] - 1))

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        log_odds = design_matrix @ coefficients
        probability = np.exp(-np.logaddexp(0, -log_odds))
        penalty_gradient = penalty @ coefficients
        loss = customer_counts @ np.logaddexp(0, log_odds) - churn_counts @ log_odds
        gradient = design_matrix.T @ (customer_counts * probability - churn_counts)
        hessian = (
            design_matrix.T * customer_counts * probability * (1 - probability)
        ) @ design_matrix
        return (
            loss + coefficients @ penalty_gradient / 2,
            gradient + penalty_gradient,
            hessian + penalty,
        )

    coefficients = minimize(objective, design_matrix.shape[1])
    return np.where(np.abs(coefficients) < 1e-12, 0.0, coefficients)


def calibrate_score(features_df: DataFrame) -> DataFrame:
    """Return each score's observed churn rate and its probability from isotonic regression."""
    rates_df = features_df.groupBy("churn_risk_score").agg(
        *aliased_columns(customers="count(*)", observed_rate="avg(churn_flag)")
    )
    rates_df = materialize(
        with_sql(rates_df, score="DOUBLE(churn_risk_score)"), "score-rates"
    )
    isotonic = IsotonicRegression(
        featuresCol="score",
        labelCol="observed_rate",
        weightCol="customers",
        predictionCol="churn_probability",
    )
    return isotonic.fit(rates_df).transform(rates_df).drop("score")

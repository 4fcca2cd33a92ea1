"""A Cox proportional hazards model of churn, with tenure as the duration."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from holdfast.config import DEFAULT_SETTINGS, RiskRule, Settings
from holdfast.functions.scoring import rule_holds
from holdfast.functions.sql import create_constant_df, aliased_columns
from holdfast.models.newton import minimize
from holdfast.operators.ordering import PartitionedOrdering, running_sum
from holdfast.schema import TWO_YEAR
from holdfast.storage.scratch import materialize


def hazard_factors(settings: Settings = DEFAULT_SETTINGS) -> list[RiskRule]:
    """Return the covariates: the risk rules not based on tenure, plus a two-year contract flag."""
    rules = [rule for rule in settings.risk_rules if rule.field != "tenure_months"]
    return [*rules, RiskRule("two_year", "contract_type", "eq", TWO_YEAR, points=0)]


def fit_hazard_ratios(features_df: DataFrame, factors: Sequence[RiskRule]) -> DataFrame:
    """Estimate each factor's hazard ratio, with Breslow's method for ties and a unit L2 penalty.

    Customers are scanned once and aggregated by duration and *profile*, a bitmask of the factors
    that apply. Each Newton step then scans one row per duration with at least one churn event.
    """
    bit_exprs = (
        f"IF({rule_holds(rule)}, {1 << bit}, 0)" for bit, rule in enumerate(factors)
    )
    profile_expr = " + ".join(bit_exprs)
    counts_df = (
        features_df.where("tenure_months > 0")
        .groupBy("tenure_months", *aliased_columns(profile=profile_expr))
        .agg(*aliased_columns(members="count(*)", events="sum(churn_flag)"))
    )
    counts_df = materialize(counts_df, "durations")
    profile_totals = sorted(
        counts_df.groupBy("profile").sum("members", "events").collect()
    )
    profiles, customer_counts, event_counts = (
        np.array(profile_totals, dtype=np.int64).reshape(-1, 3).T
    )
    design_matrix = (profiles[:, None] >> np.arange(len(factors))) & 1

    coefficients = np.zeros(len(factors))
    if event_counts.any():
        risk_sets_df = _build_risk_sets(counts_df, profiles.tolist())
        observed = event_counts @ design_matrix

        def objective(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
            log_risk, expected, covariance = _sum_over_events(
                risk_sets_df, design_matrix, beta
            )
            loss = log_risk - observed @ beta + beta @ beta / 2
            return loss, expected - observed + beta, covariance + np.eye(len(beta))

        coefficients = minimize(objective, len(factors))

    factor_names = [rule.name for rule in factors]
    rows = zip(
        factor_names,
        (customer_counts @ design_matrix).tolist(),
        map(math.exp, coefficients),
    )
    schema = "term STRING, exposed_customers BIGINT, hazard_ratio DOUBLE"
    return create_constant_df(features_df.sparkSession, rows, schema)


def _build_risk_sets(counts_df: DataFrame, profiles: Sequence[int]) -> DataFrame:
    """Return the event count and the number at risk per profile for each duration with events."""
    exit_exprs = {
        f"ending_{p}": f"sum(IF(profile = {p}, members, 0))" for p in profiles
    }
    durations_df = counts_df.groupBy(
        *aliased_columns(longest_first="-tenure_months")
    ).agg(*aliased_columns(events="sum(events)", **exit_exprs))
    at_risk_exprs = {f"at_risk_{p}": running_sum(f"ending_{p}") for p in profiles}
    cumulative_df = PartitionedOrdering(durations_df, [], ["longest_first"]).scan(
        durations_df, **at_risk_exprs
    )
    return materialize(
        cumulative_df.where("events > 0").select("events", *at_risk_exprs), "risk-sets"
    )


def _sum_over_events(
    risk_sets_df: DataFrame, design_matrix: np.ndarray, beta: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Sum the log total risk and the factors' risk-weighted mean and covariance over all events."""
    relative_risk = np.exp(design_matrix @ beta)
    num_factors = len(beta)

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(1 + num_factors + num_factors * num_factors)
        for batch in batches:
            event_counts = batch.pop("events").to_numpy(float)
            profile_risk = batch.to_numpy(float) * relative_risk
            total_risk = profile_risk.sum(axis=1)
            weights = profile_risk / total_risk[:, None]
            means = weights @ design_matrix
            covariance = (
                design_matrix.T * (event_counts @ weights)
            ) @ design_matrix - (means.T * event_counts) @ means
            sums += np.r_[
                event_counts @ np.log(total_risk),
                event_counts @ means,
                covariance.ravel(),
            ]
        yield pd.DataFrame({"sums": [sums]})

    partition_sums = risk_sets_df.mapInPandas(
        sum_partition, "sums ARRAY<DOUBLE>"
    ).collect()
    sums = np.array([row.sums for row in partition_sums], dtype=float).sum(axis=0)
    return (
        sums[0],
        sums[1 : 1 + num_factors],
        sums[1 + num_factors :].reshape(num_factors, num_factors),
    )

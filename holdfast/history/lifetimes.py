"""Expected customer lifetimes from a Markov chain of month-to-month state transitions."""

import numpy as np
from pyspark.sql import DataFrame, Row

from holdfast.functions.sql import create_constant_df, aliased_columns, with_sql
from holdfast.history.spells import CUSTOMER_SPELL_WINDOW, History

MONTHLY_DISCOUNT = 0.99

# Three contract types and 101 scores give at most 303 states, regardless of customer count.
STATE_COLUMNS = ("contract_type", "churn_risk_score")


def expected_lifetime_value(history: History) -> DataFrame:
    """Compute each active customer's discounted expected months and CLV at current monthly charges.

    The expected months solve ``M = 1 + discount * P M``, where P is the observed transition matrix.
    Churn exits the chain. Each state is smoothed with one pseudo-observation that also exits, so
    a rarely observed state cannot have an infinite lifetime.
    """
    spells_df = with_sql(
        history.spells,
        state=f"IF(churn_flag = 0, struct({', '.join(STATE_COLUMNS)}), NULL)",
    )
    transitions_df = (
        with_sql(spells_df, next_state=f"lead(state) OVER ({CUSTOMER_SPELL_WINDOW})")
        .filter("state IS NOT NULL")
        .groupBy("state", "next_state")
        .agg(
            *aliased_columns(
                stays="sum(last_step - first_step)",
                endings=f"count_if(last_step < {history.final_step})",
            )
        )
    )
    expected_months_df = create_constant_df(
        history.spells.sparkSession,
        _solve_expected_months(transitions_df.collect()),
        "contract_type STRING, churn_risk_score INT, expected_months DOUBLE",
    )
    active_df = history.spells.filter(
        f"churn_flag = 0 AND last_step = {history.final_step}"
    )
    return active_df.join(
        expected_months_df.hint("broadcast"), list(STATE_COLUMNS)
    ).selectExpr(
        "customer_id",
        *STATE_COLUMNS,
        "expected_months",
        "expected_months * monthly_charges AS expected_clv",
    )


def _solve_expected_months(transitions: list[Row]) -> list[tuple[str, int, float]]:
    """Solve the linear system and return each state with its expected months."""
    state_index = {
        state: i for i, state in enumerate(sorted({row.state for row in transitions}))
    }
    transition_counts = np.zeros((len(state_index), len(state_index)))
    observations = np.ones(len(state_index))
    for row in transitions:
        from_index = state_index[row.state]
        observations[from_index] += row.stays + row.endings
        transition_counts[from_index, from_index] += row.stays
        if row.next_state is not None:
            transition_counts[from_index, state_index[row.next_state]] += row.endings
    discounted_probs = MONTHLY_DISCOUNT * transition_counts / observations[:, None]
    months = np.linalg.solve(
        np.eye(len(state_index)) - discounted_probs, np.ones(len(state_index))
    )
    return [(*state, value) for state, value in zip(state_index, months.tolist())]

"""SQL expressions for banding, contract matching and scoring over cleaned customer columns."""

from collections.abc import Iterable

from holdfast.config import COMPARISON_OPERATORS, MAX_SCORE, Bands, RiskRule
from holdfast.functions.sql import case_when, literal, literal_list, map_lookup, total
from holdfast.functions.text import matches_any_word
from holdfast.schema import (
    CONTRACTS,
    MONTH_TO_MONTH,
    ONE_YEAR,
    SERVICE_FIELDS,
    TWO_YEAR,
)


def band_label(bands: Bands) -> str:
    """Return the label of the band that contains the field's value."""
    descending_bands = reversed(list(zip(bands.edges, bands.labels)))
    return case_when(
        (
            (f"{bands.field} > {literal(edge)}", literal(name))
            for edge, name in descending_bands
        ),
        otherwise=literal(bands.outside_label),
    )


def is_known_contract(text: str) -> str:
    """Check whether the text is one of the three contract types, ignoring case and padding."""
    return f"coalesce({matches_any_word(text, *CONTRACTS)}, false)"


def matched_contract(text: str) -> str:
    """Normalize the text to a contract type, defaulting to month-to-month if none matches."""
    exact_branch = (f"{text} IN ({literal_list(CONTRACTS)})", text)
    lenient_branches = (
        (matches_any_word(text, name), literal(name)) for name in (ONE_YEAR, TWO_YEAR)
    )
    return case_when(
        [exact_branch, *lenient_branches], otherwise=literal(MONTH_TO_MONTH)
    )


def rule_holds(rule: RiskRule) -> str:
    """Check whether the rule matches the customer. A null field gives false, not null."""
    return f"coalesce({rule.field} {COMPARISON_OPERATORS[rule.comparison]} {literal(rule.value)}, false)"


def risk_score(rules: Iterable[RiskRule]) -> str:
    """Sum the points of all matching rules and clamp the total to between 0 and 100."""
    points = total([f"IF({rule_holds(rule)}, {rule.points}L, 0L)" for rule in rules])
    return f"INT(greatest(0, least({MAX_SCORE}, {points})))"


def lost_revenue() -> str:
    """Return the monthly charges for churned customers, and 0 otherwise."""
    return "IF(churn_flag = 1, monthly_charges, 0D)"


def lifetime_value(months_by_contract: Iterable[tuple[str, int]]) -> str:
    """Multiply the monthly charges by the assumed lifetime of the normalized contract type."""
    return f"monthly_charges * {map_lookup('contract_type', dict(months_by_contract))}"


def engagement_score() -> str:
    """Count how many of the five service columns are exactly ``Yes``."""
    return " + ".join(f"INT({service} <=> 'Yes')" for service in SERVICE_FIELDS)

"""Business rule configuration: bands, risk rules, lifetimes and thresholds.

Use ``dataclasses.replace(DEFAULT_SETTINGS, ...)`` to run any operator or job with custom rules.
"""

from dataclasses import dataclass

from holdfast.schema import MONTH_TO_MONTH, ONE_YEAR, TWO_YEAR

COMPARISON_OPERATORS = {"lt": "<", "le": "<=", "eq": "=", "ge": ">=", "gt": ">"}
MAX_SCORE = 100


@dataclass(frozen=True)
class Bands:
    """Contiguous bands for bucketing a numeric field.

    Band ``i`` covers ``(edges[i], edges[i + 1]]``; the last band has no upper bound. Nulls and
    values at or below the first edge get ``outside_label``.
    """

    field: str
    edges: tuple[float, ...]
    labels: tuple[str, ...]
    outside_label: str = "nan"

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) or list(self.edges) != sorted(
            set(self.edges)
        ):
            raise ValueError(
                f"Bands of {self.field} need rising edges and one label per edge"
            )


@dataclass(frozen=True)
class RiskRule:
    """A scoring rule that adds ``points`` when ``field <comparison> value`` is true."""

    name: str
    field: str
    comparison: str
    value: float | str
    points: int

    def __post_init__(self) -> None:
        if self.comparison not in COMPARISON_OPERATORS:
            raise ValueError(
                f"Rule {self.name} has the unknown comparison {self.comparison!r}"
            )


@dataclass(frozen=True)
class Settings:
    """Tunable analysis parameters. The defaults are the standard retention rules."""

    # Tenure and price are clamped to these quantiles.
    clamp_fractions: tuple[float, float] = (0.01, 0.99)

    tenure_bands: Bands = Bands(
        "tenure_months",
        edges=(0, 6, 12, 24, 36, 60),
        labels=("0-6 mo", "7-12 mo", "13-24 mo", "25-36 mo", "37-60 mo", "60+ mo"),
    )
    charge_bands: Bands = Bands(
        "monthly_charges",
        edges=(0, 30, 55, 75, 90),
        labels=("<$30", "$30-$55", "$55-$75", "$75-$90", "$90+"),
    )

    risk_rules: tuple[RiskRule, ...] = (
        RiskRule("month_to_month", "contract_type", "eq", MONTH_TO_MONTH, points=30),
        RiskRule("short_tenure", "tenure_months", "lt", 12, points=20),
        RiskRule("high_charges", "monthly_charges", "gt", 75, points=15),
        RiskRule("inactive", "last_activity_days", "gt", 30, points=20),
        RiskRule("few_products", "num_products", "le", 1, points=10),
        RiskRule("no_support", "tech_support", "eq", "No", points=5),
    )

    # Months of future billing assumed for each contract type.
    lifetime_months: tuple[tuple[str, int], ...] = (
        (MONTH_TO_MONTH, 6),
        (ONE_YEAR, 12),
        (TWO_YEAR, 24),
    )

    # Minimum score to count as high risk in segments; the drill-down list uses a lower threshold.
    high_risk_score: int = 60
    detail_min_score: int = 50
    detail_rows: int = 10_000


DEFAULT_SETTINGS = Settings()

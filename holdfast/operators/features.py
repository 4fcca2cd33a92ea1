"""The six derived customer features and the source fields that each depends on."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from holdfast.config import DEFAULT_SETTINGS, Settings
from holdfast.functions import scoring
from holdfast.functions.sql import with_sql
from holdfast.schema import FIELDS, SERVICE_FIELDS


class Feature(NamedTuple):
    """A derived column's SQL expression and input fields."""

    sql: str
    inputs: tuple[str, ...]


def feature_definitions(settings: Settings = DEFAULT_SETTINGS) -> dict[str, Feature]:
    """Return the feature definitions keyed by column name, in output order."""
    tenure_bands = settings.tenure_bands
    charge_bands = settings.charge_bands
    rules = settings.risk_rules
    return {
        "tenure_group": Feature(
            scoring.band_label(tenure_bands), (tenure_bands.field,)
        ),
        "monthly_charges_group": Feature(
            scoring.band_label(charge_bands), (charge_bands.field,)
        ),
        "churn_risk_score": Feature(
            scoring.risk_score(rules), tuple(r.field for r in rules)
        ),
        "monthly_revenue_at_risk": Feature(
            scoring.lost_revenue(), ("churn_flag", "monthly_charges")
        ),
        "projected_clv": Feature(
            scoring.lifetime_value(settings.lifetime_months),
            ("contract_type", "monthly_charges"),
        ),
        "engagement_score": Feature(scoring.engagement_score(), SERVICE_FIELDS),
    }


def required_source_fields(
    columns: Iterable[str], settings: Settings = DEFAULT_SETTINGS
) -> list[str]:
    """Return the source fields required to clean the customers and compute ``columns``."""
    dependencies = {
        name: feature.inputs for name, feature in feature_definitions(settings).items()
    }
    dependencies["total_charges"] = (
        "total_charges",
        "tenure_months",
        "monthly_charges",
    )
    required_fields = {"customer_id", "senior_citizen"}
    for column in columns:
        required_fields.update(dependencies.get(column, (column,)))
    if unknown_fields := required_fields.difference(FIELDS):
        raise ValueError(
            f"Not customer fields or features: {', '.join(sorted(unknown_fields))}"
        )
    return [field for field in FIELDS if field in required_fields]


def normalize_contract(customers_df: DataFrame) -> DataFrame:
    """Normalize ``contract_type`` to one of the three canonical values."""
    if "contract_type" not in customers_df.columns:
        return customers_df
    return with_sql(
        customers_df, contract_type=scoring.matched_contract("contract_type")
    )


def add_features(
    customers_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Normalize the contract type, then add every feature whose input columns are present."""
    available_cols = set(customers_df.columns)
    feature_exprs = {
        name: feature.sql
        for name, feature in feature_definitions(settings).items()
        if available_cols.issuperset(feature.inputs)
    }
    return with_sql(normalize_contract(customers_df), **feature_exprs)

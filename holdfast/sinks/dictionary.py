"""The data dictionary: the name, type and description of every published column."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from holdfast.config import DEFAULT_SETTINGS, Bands, Settings
from holdfast.functions.sql import literal, inline_rows
from holdfast.operators.extracts import count_extract_rows
from holdfast.operators.measures import MEASURES
from holdfast.schema import CONTRACTS, DETAIL_COLUMNS, SEGMENT_KEYS

DATASET_COLUMNS = {"segments": (*SEGMENT_KEYS, *MEASURES), "detail": DETAIL_COLUMNS}

# Each column's Spark type and description template. Placeholders are filled in from the settings.
_COLUMN_DEFINITIONS = {
    "customer_id": ("STRING", "Account id as the source sent it; null if it sent none"),
    "churn_flag": ("TINYINT", "1 if the customer has left, else 0"),
    "tenure_months": ("DOUBLE", "Months as a customer, after filling and clamping"),
    "tenure_group": ("STRING", "Tenure band: {tenure_bands}"),
    "monthly_charges": ("DOUBLE", "Monthly bill, after filling and clamping"),
    "monthly_charges_group": ("STRING", "Band of the monthly bill: {charge_bands}"),
    "contract_type": (
        "STRING",
        "One of {contracts}; unrecognised contracts count as the first",
    ),
    "internet_service": ("STRING", "Kind of internet access, as the source spells it"),
    "payment_method": ("STRING", "How the bill is paid, as the source spells it"),
    "senior_citizen": ("TINYINT", "1 for a senior citizen, 0 for others"),
    "churn_risk_score": ("INT", "Risk of leaving, from 0 to 100"),
    "monthly_revenue_at_risk": (
        "DOUBLE",
        "The monthly bill if the customer has left, else 0",
    ),
    "projected_clv": (
        "DOUBLE",
        "Monthly bill times the months assumed for the contract type",
    ),
    "engagement_score": (
        "INT",
        "How many of five optional services the customer holds",
    ),
    "last_activity_days": ("DOUBLE", "Days since the service was last used"),
    "total_customers": ("BIGINT", "Customers of the segment who have an id"),
    "churned_customers": ("BIGINT", "Customers of the segment who have left"),
    "churn_rate": ("DOUBLE", "Share of the segment that has left, from 0 to 1"),
    "avg_tenure_months": ("DOUBLE", "Average months as a customer"),
    "avg_monthly_charges": ("DOUBLE", "Average monthly bill"),
    "total_monthly_revenue": (
        "DOUBLE",
        "Monthly bills of all customers, including those who left",
    ),
    "revenue_at_risk": ("DOUBLE", "Monthly bills of the customers who have left"),
    "avg_clv": ("DOUBLE", "Average projected lifetime value"),
    "avg_churn_risk_score": ("DOUBLE", "Average risk of leaving, from 0 to 100"),
    "avg_engagement_score": (
        "DOUBLE",
        "Average number of optional services held, of five",
    ),
    "high_risk_customers": (
        "BIGINT",
        "Customers with a risk score of {high_risk_score} or more",
    ),
}
_DISPLAY_TYPES = {"STRING": "string", "DOUBLE": "float"}


class ColumnEntry(NamedTuple):
    """The data dictionary entry for one column."""

    dataset: str
    column_position: int
    column_name: str
    data_type: str
    description: str


def get_columns_schema(columns: Iterable[str]) -> str:
    """Return the DDL schema string for the given published columns."""
    return ", ".join(f"{name} {_COLUMN_DEFINITIONS[name][0]}" for name in columns)


def get_dataset_schema(dataset: str) -> str:
    """Return the DDL schema string for a published dataset."""
    return get_columns_schema(DATASET_COLUMNS[dataset])


def build_column_entries(
    dataset: str, settings: Settings = DEFAULT_SETTINGS
) -> list[ColumnEntry]:
    """Build a dataset's data dictionary entries, in column order."""
    template_values = {
        "tenure_bands": _format_band_labels(settings.tenure_bands),
        "charge_bands": _format_band_labels(settings.charge_bands),
        "contracts": ", ".join(CONTRACTS),
        "high_risk_score": settings.high_risk_score,
    }
    entries = []
    for position, name in enumerate(DATASET_COLUMNS[dataset], start=1):
        spark_type, template = _COLUMN_DEFINITIONS[name]
        data_type = _DISPLAY_TYPES.get(spark_type, "int")
        entries.append(
            ColumnEntry(
                dataset, position, name, data_type, template.format(**template_values)
            )
        )
    return entries


def build_data_dictionary(
    features: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the data dictionary as a DataFrame, with each dataset's row count derived from ``features``."""
    row_count_cols = {"segments": "segment_rows", "detail": "detail_rows"}
    entry_exprs = (
        {name: literal(value) for name, value in entry._asdict().items()}
        | {"row_count": count_col}
        for dataset, count_col in row_count_cols.items()
        for entry in build_column_entries(dataset, settings)
    )
    return count_extract_rows(features, settings).selectExpr(inline_rows(entry_exprs))


def render_dictionary_markdown(
    row_counts: Mapping[str, int], settings: Settings = DEFAULT_SETTINGS
) -> str:
    """Render the data dictionary as Markdown, to be published alongside the data files."""
    sections = ["# Data dictionary\n"]
    for dataset, row_count in row_counts.items():
        table_rows = "".join(
            f"| {entry.column_name} | {entry.data_type} | {entry.description} |\n"
            for entry in build_column_entries(dataset, settings)
        )
        table_header = "| Column | Type | Meaning |\n| --- | --- | --- |\n"
        sections.append(
            f"## {dataset} ({row_count:,} rows)\n\n{table_header}{table_rows}"
        )
    return "\n".join(sections)


def _format_band_labels(bands: Bands) -> str:
    return f"{', '.join(bands.labels)}; {bands.outside_label} outside them"

"""Impute and winsorize typed customers. Every step is a projection, so it also runs on a stream."""

from pyspark.sql import DataFrame

from holdfast.functions.numeric import clamp
from holdfast.functions.sql import existing_columns, literal, with_sql
from holdfast.functions.text import fill_label
from holdfast.operators.statistics import Statistics
from holdfast.schema import (
    WINSORIZED_FIELDS,
    MEDIAN_IMPUTED_FIELDS,
    MODE_IMPUTED_FIELDS,
    UNKNOWN_IMPUTED_FIELDS,
    UNKNOWN_LABEL,
)


def impute_medians(customers: DataFrame, statistics: Statistics) -> DataFrame:
    """Impute null tenure, monthly charges and days since last activity with their medians."""
    impute_exprs = {
        field: f"coalesce({field}, {literal(statistics.medians[field])})"
        for field in existing_columns(customers, MEDIAN_IMPUTED_FIELDS)
    }
    return with_sql(customers, **impute_exprs)


def derive_total_charges(customers: DataFrame) -> DataFrame:
    """Impute null ``total_charges`` as tenure times monthly charges."""
    if "total_charges" not in customers.columns:
        return customers
    total_expr = "coalesce(total_charges, tenure_months * monthly_charges)"
    return with_sql(customers, total_charges=total_expr)


def impute_modes(customers: DataFrame, statistics: Statistics) -> DataFrame:
    """Impute null contract, payment and internet labels with their modes, then trim whitespace."""
    fill_values = {
        field: statistics.modes[field]
        for field in existing_columns(customers, MODE_IMPUTED_FIELDS)
    }
    return _impute_labels(customers, fill_values)


def fill_unknown(customers: DataFrame) -> DataFrame:
    """Fill the remaining null labels with ``Unknown``, then trim whitespace."""
    return _impute_labels(
        customers,
        dict.fromkeys(
            existing_columns(customers, UNKNOWN_IMPUTED_FIELDS), UNKNOWN_LABEL
        ),
    )


def winsorize(customers: DataFrame, statistics: Statistics) -> DataFrame:
    """Clamp tenure and monthly charge outliers to the fitted bounds. No rows are dropped."""
    clamp_exprs = {
        field: clamp(field, *map(literal, statistics.bounds[field]))
        for field in existing_columns(customers, WINSORIZED_FIELDS)
    }
    return with_sql(customers, **clamp_exprs)


def impute_missing(customers: DataFrame, statistics: Statistics) -> DataFrame:
    """Apply all four imputation steps. ``num_products`` is never imputed."""
    return (
        customers.transform(impute_medians, statistics)
        .transform(derive_total_charges)
        .transform(impute_modes, statistics)
        .transform(fill_unknown)
    )


def impute_and_winsorize(customers: DataFrame, statistics: Statistics) -> DataFrame:
    """Impute, then winsorize. Order matters: derived totals use unclamped tenure and charges."""
    return winsorize(impute_missing(customers, statistics), statistics)


def _impute_labels(customers: DataFrame, fill_values: dict[str, str]) -> DataFrame:
    impute_exprs = {
        field: fill_label(field, fill_value)
        for field, fill_value in fill_values.items()
    }
    return with_sql(customers, **impute_exprs)

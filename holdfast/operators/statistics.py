"""The ten statistics fitted on customers for cleaning: medians, modes and winsorization bounds."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from holdfast.actions import run_concurrently
from holdfast.config import DEFAULT_SETTINGS, Settings
from holdfast.functions.sql import (
    existing_columns,
    literal,
    literal_list,
    aliased_columns,
)
from holdfast.operators.quantiles import (
    build_histogram,
    compute_column_quantiles,
    quantile_sql,
)
from holdfast.schema import (
    WINSORIZED_FIELDS,
    MEDIAN_IMPUTED_FIELDS,
    MODE_IMPUTED_FIELDS,
    UNKNOWN_LABEL,
)
from holdfast.storage.files import SharedPath

# An approximate quantile has a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

Medians = dict[str, float | None]
Bounds = dict[str, tuple[float | None, float | None]]


@dataclass(frozen=True)
class Statistics:
    """Fitted statistics by field. Medians and bounds are None for a field with no numeric data."""

    medians: Medians
    bounds: Bounds
    modes: dict[str, str]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the statistics to a JSON file so that later data can be scored consistently."""
        SharedPath(spark, path).write_text(json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Statistics":
        """Read statistics written by :meth:`save`."""
        saved = json.loads(SharedPath(spark, path).read_text())
        bounds = {field: tuple(pair) for field, pair in saved["bounds"].items()}
        return cls(saved["medians"], bounds, saved["modes"])


def fit_statistics(
    customers: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> Statistics:
    """Fit exact statistics on typed customers before imputation. Each column is read once."""
    (medians, bounds), modes = run_concurrently(
        customers.sparkSession,
        lambda: _compute_exact_quantiles(customers, settings),
        lambda: fit_modes(customers),
    )
    return Statistics(medians, bounds, modes)


def fit_approximate_statistics(
    customers: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> Statistics:
    """Fit like :func:`fit_statistics`, but estimate medians and bounds with fixed-size sketches."""
    (medians, bounds), modes = run_concurrently(
        customers.sparkSession,
        lambda: _compute_approx_quantiles(customers, settings),
        lambda: fit_modes(customers),
    )
    return Statistics(medians, bounds, modes)


def fit_modes(customers: DataFrame) -> dict[str, str]:
    """Return each mode-imputed field's most frequent untrimmed label. Ties go to the smallest."""
    fields = existing_columns(customers, MODE_IMPUTED_FIELDS)
    if not fields:
        return {}
    counts_df = build_histogram(customers, fields).filter("value IS NOT NULL")
    modes_df = counts_df.groupBy("field_name").agg(
        *aliased_columns(mode="min(struct(-weight, value)).value")
    )
    return dict.fromkeys(fields, UNKNOWN_LABEL) | dict(modes_df.collect())


def median_and_bounds_exprs(
    settings: Settings, fallback: str = "NULL"
) -> dict[str, str]:
    """Return SQL for a histogram's median (``fallback`` if null) and post-imputation bounds."""
    median = f"coalesce(round({quantile_sql(0.5)}, 6), {fallback})"
    lower, upper = (
        f"round({quantile_sql(p, filler=median)}, 6)" for p in settings.clamp_fractions
    )
    return {"median": median, "lower": lower, "upper": upper}


def _compute_exact_quantiles(
    customers: DataFrame, settings: Settings
) -> tuple[Medians, Bounds]:
    fields = existing_columns(customers, MEDIAN_IMPUTED_FIELDS)
    if not fields:
        return {}, {}
    quantiles = compute_column_quantiles(
        customers, fields, **median_and_bounds_exprs(settings)
    )
    medians = {field: quantiles[field].median for field in fields}
    bounds = {
        field: (quantiles[field].lower, quantiles[field].upper)
        for field in existing_columns(customers, WINSORIZED_FIELDS)
    }
    return medians, bounds


def _compute_approx_quantiles(
    customers: DataFrame, settings: Settings
) -> tuple[Medians, Bounds]:
    def estimate_percentiles(field_exprs: dict[str, str], fractions: str) -> dict:
        agg_exprs = {
            field: f"percentile_approx({expr}, {fractions}, {SKETCH_ACCURACY})"
            for field, expr in field_exprs.items()
        }
        return (
            customers.agg(*aliased_columns(**agg_exprs)).first().asDict()
            if agg_exprs
            else {}
        )

    medians = estimate_percentiles(
        {field: field for field in existing_columns(customers, MEDIAN_IMPUTED_FIELDS)},
        "0.5",
    )
    impute_exprs = {
        field: f"coalesce({field}, {literal(medians[field])})"
        for field in existing_columns(customers, WINSORIZED_FIELDS)
    }
    bounds = estimate_percentiles(
        impute_exprs, f"array({literal_list(settings.clamp_fractions)})"
    )
    return medians, {
        field: tuple(pair or (None, None)) for field, pair in bounds.items()
    }

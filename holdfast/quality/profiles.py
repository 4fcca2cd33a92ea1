"""Data profiling of raw values, before imputation masks quality issues."""

from pyspark.sql import DataFrame

from holdfast.config import DEFAULT_SETTINGS, Settings
from holdfast.functions import text
from holdfast.functions.scoring import band_label
from holdfast.functions.sql import (
    case_when,
    literal,
    literal_list,
    map_lookup,
    aliased_columns,
    inline_rows,
    with_sql,
)
from holdfast.operators.cleaning import last_records
from holdfast.operators.coercion import (
    coerce_numerics,
    nullify_missing_ids,
    to_typed_values,
)
from holdfast.operators.quantiles import (
    build_histogram,
    quantile_sql,
    summarize_histogram,
)
from holdfast.schema import (
    DECLARED_LABELS,
    EXPORT_ORDER,
    FIELDS,
    MODE_IMPUTED_FIELDS,
    NUMERIC_FIELDS,
)
from holdfast.sources.tables import get_batch_sizes
from holdfast.storage.scratch import materialize

IQR_MULTIPLIER = 1.5
INACTIVITY_THRESHOLD_DAYS = 30
MIN_SHARE = 0.0001


def profile_columns(records: DataFrame) -> DataFrame:
    """Count missing, padded, distinct and unparseable values for each field in each export.

    Values are aggregated first, so each distinct string is stripped and parsed only once.
    """
    histogram = with_sql(
        build_histogram(records, FIELDS, ["batch_id"]), value=text.present("value")
    )
    is_numeric = f"field_name IN ({literal_list(NUMERIC_FIELDS)})"
    parsed = with_sql(
        histogram, number=f"IF({is_numeric}, {text.number('value')}, NULL)"
    )

    def count_records_where(condition: str) -> str:
        return f"sum(IF({condition}, weight, 0))"

    unparseable_count = count_records_where("value IS NOT NULL AND number IS NULL")
    return parsed.groupBy("batch_id", "field_name").agg(
        *aliased_columns(
            records="sum(weight)",
            missing_values=count_records_where("value IS NULL"),
            padded_values=count_records_where(f"value != {text.strip('value')}"),
            distinct_values="count(value)",
            max_length="max(length(value))",
            junk_values=f"IF({is_numeric}, {unparseable_count}, NULL)",
            min_number="min(number)",
            max_number="max(number)",
        )
    )


def find_undeclared_labels(records: DataFrame) -> DataFrame:
    """Find undeclared contract, payment and internet labels, with record and customer counts."""
    unpivot_expr = inline_rows(
        {
            "field_name": literal(field),
            "label_value": f"IF({field} IN ({literal_list(declared)}), NULL, {text.label(field)})",
            "declared": f"array({literal_list(declared)})",
        }
        for field, declared in DECLARED_LABELS.items()
    )
    labels = nullify_missing_ids(records).selectExpr(
        "batch_id", "customer_id", unpivot_expr
    )
    suggested_label = case_when(
        (
            f"field_name = {literal(field)}",
            map_lookup(
                text.ascii_upper("label_value"),
                {name.upper(): name for name in declared},
            ),
        )
        for field, declared in DECLARED_LABELS.items()
    )
    return (
        labels.filter("NOT array_contains(declared, label_value)")
        .groupBy("field_name", "label_value")
        .agg(
            *aliased_columns(
                records="count(*)",
                customers="count(DISTINCT customer_id)",
                first_batch_id="min(batch_id)",
                suggested_label=suggested_label,
            )
        )
    )


def find_iqr_outliers(records: DataFrame) -> DataFrame:
    """Find numeric values outside the IQR fences in each customer's last raw record."""
    current_records = last_records(
        records.select(*EXPORT_ORDER, "customer_id", *NUMERIC_FIELDS)
    )
    parsed = materialize(
        coerce_numerics(current_records.drop(*EXPORT_ORDER)), "numbers"
    )
    histogram = materialize(build_histogram(parsed, NUMERIC_FIELDS), "histogram")
    fence_offset = f"{literal(IQR_MULTIPLIER)} * (q3 - q1)"
    fences = (
        summarize_histogram(histogram, q1=quantile_sql(0.25), q3=quantile_sql(0.75))
        .selectExpr(
            "field_name",
            f"round(q1 - {fence_offset}, 6)",
            f"round(q3 + {fence_offset}, 6)",
        )
        .collect()
    )
    fences_by_field = dict.fromkeys(NUMERIC_FIELDS, (None, None)) | {
        field: bounds for field, *bounds in fences
    }
    unpivot_expr = inline_rows(
        {
            "field_name": literal(field),
            "field_value": field,
            "lower_fence": f"DOUBLE({literal(lower)})",
            "upper_fence": f"DOUBLE({literal(upper)})",
        }
        for field, (lower, upper) in fences_by_field.items()
    )
    unpivoted = parsed.selectExpr("customer_id", unpivot_expr)
    return unpivoted.filter("field_value NOT BETWEEN lower_fence AND upper_fence")


def compute_feature_drift(
    records: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the population stability index (PSI) of six fields between consecutive exports.

    Nulls get their own bucket in every field, separate from values that fall outside all bands.
    """
    bucket_exprs = {
        bands.field: f"IF({bands.field} IS NULL, NULL, {band_label(bands)})"
        for bands in (settings.tenure_bands, settings.charge_bands)
    } | {
        "last_activity_days": f"STRING(last_activity_days > {INACTIVITY_THRESHOLD_DAYS})"
    }
    fields = [*bucket_exprs, *MODE_IMPUTED_FIELDS]
    typed = to_typed_values(records.select("batch_id", *fields))
    histogram = build_histogram(with_sql(typed, **bucket_exprs), fields, ["batch_id"])

    batch_sizes = get_batch_sizes(records)
    batch_ids = list(batch_sizes)
    next_batch_id = map_lookup("batch_id", dict(zip(batch_ids, batch_ids[1:])))
    previous_batch_id = map_lookup("batch_id", dict(zip(batch_ids[1:], batch_ids)))
    shares = with_sql(
        histogram, share=f"weight / {map_lookup('batch_id', batch_sizes)}"
    )
    # Emit each share twice: as the current value for its export and as the baseline for the next.
    comparison_rows = inline_rows(
        [
            {"batch_id": "batch_id", "now": "share", "before": "0D"},
            {"batch_id": f"BIGINT({next_batch_id})", "now": "0D", "before": "share"},
        ]
    )
    min_share = literal(MIN_SHARE)
    share_pairs = (
        shares.selectExpr("field_name", "value", comparison_rows)
        .groupBy("batch_id", "field_name", "value")
        .agg(
            *aliased_columns(
                now=f"greatest(max(now), {min_share})",
                before=f"greatest(max(before), {min_share})",
            )
        )
    )
    drift = share_pairs.groupBy("batch_id", "field_name").agg(
        *aliased_columns(
            previous_batch_id=f"BIGINT({previous_batch_id})",
            psi="sum((now - before) * ln(now / before))",
        )
    )
    return drift.filter("previous_batch_id IS NOT NULL")

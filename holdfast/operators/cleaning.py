"""Transform raw records into one clean, scored row per customer.

The raw records are scanned and shuffled once. Only each customer's latest record is parsed, and the
parsed table is materialized to scratch storage, so the statistics and all downstream queries read
only the columns they need.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from holdfast.config import DEFAULT_SETTINGS, Settings
from holdfast.functions.sql import existing_columns, aliased_columns, with_sql
from holdfast.functions.text import unreadable_reason
from holdfast.operators.coercion import (
    coerce_fields,
    nullify_missing_ids,
    parse_senior_citizen,
)
from holdfast.operators.dedup import keep_last
from holdfast.operators.features import add_features, required_source_fields
from holdfast.operators.repairs import impute_and_winsorize
from holdfast.operators.statistics import Statistics, fit_statistics
from holdfast.schema import EXPORT_ORDER, FIELDS, require_fields
from holdfast.storage.scratch import materialize

StatisticsFitter = Callable[[DataFrame, Settings], Statistics]


class UnreadableValueError(ValueError):
    """Raised in strict mode if a customer's latest record has an unparseable ``senior_citizen``."""


def last_records(records: DataFrame, order: Sequence[str] = EXPORT_ORDER) -> DataFrame:
    """Return each customer's latest record. Missing ids count as one customer with a null id."""
    return keep_last(nullify_missing_ids(records), ["customer_id"], order)


def get_latest_records_with_count(
    records: DataFrame, order: Sequence[str] = EXPORT_ORDER
) -> DataFrame:
    """Deduplicate like :func:`last_records`, adding each customer's ``record_count``."""
    with_count_df = with_sql(nullify_missing_ids(records), record_count="1L")
    return keep_last(with_count_df, ["customer_id"], order, summed=["record_count"])


def parse(records: DataFrame) -> DataFrame:
    """Cast the raw fields. Records to be quarantined keep their raw values in ``raw_record``."""
    raw_json_expr = f"to_json(struct({', '.join(existing_columns(records, FIELDS))}))"
    with_senior_df = with_sql(records, _senior=parse_senior_citizen(records))
    flagged_df = with_sql(
        with_senior_df,
        senior_citizen="_senior",
        raw_record=f"IF(_senior IS NULL, {raw_json_expr}, NULL)",
    )
    return coerce_fields(flagged_df.drop("_senior"))


def filter_readable(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed records that have a valid ``senior_citizen``."""
    return parsed_df.filter("senior_citizen IS NOT NULL").drop(
        "raw_record", "record_count"
    )


def unreadable(
    parsed_df: DataFrame, keys: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Return the quarantined records: their keys, rejection reason and raw fields as JSON."""
    raw_value_expr = "get_json_object(raw_record, '$.senior_citizen')"
    rejected_df = with_sql(
        parsed_df.filter("senior_citizen IS NULL"), raw_value=raw_value_expr
    )
    return rejected_df.select(
        *keys, *aliased_columns(reason=unreadable_reason("raw_value")), "raw_record"
    )


def score(
    typed: DataFrame, statistics: Statistics, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Impute, winsorize and add features using fitted statistics. Rows are scored independently."""
    return add_features(impute_and_winsorize(typed, statistics), settings)


@dataclass(frozen=True)
class Cleaning:
    """The stages of a cleaning run over a materialized table of one parsed record per customer."""

    parsed: DataFrame
    settings: Settings = DEFAULT_SETTINGS
    fit: StatisticsFitter = fit_statistics
    records_read: int | None = None

    @cached_property
    def raw_rows(self) -> int:
        """The input row count: ``records_read`` if given, else the count from deduplication."""
        if self.records_read is not None:
            return self.records_read
        count_expr = "record_count" if "record_count" in self.parsed.columns else "1L"
        return self.parsed.selectExpr(f"coalesce(sum({count_expr}), 0)").first()[0]

    @cached_property
    def unfilled(self) -> DataFrame:
        """The valid customers, typed but not yet imputed, trimmed or winsorized."""
        return filter_readable(self.parsed)

    @cached_property
    def set_aside(self) -> DataFrame:
        """The customers quarantined for an unparseable ``senior_citizen``."""
        return unreadable(self.parsed)

    @cached_property
    def statistics(self) -> Statistics:
        """The medians, modes and bounds of the valid customers, fitted on first use."""
        return self.fit(self.unfilled, self.settings)

    @cached_property
    def customers(self) -> DataFrame:
        """The valid customers, imputed and winsorized."""
        return impute_and_winsorize(self.unfilled, self.statistics)

    @cached_property
    def features(self) -> DataFrame:
        """The cleaned customers with their band, score and revenue features."""
        return add_features(self.customers, self.settings)

    def require_all_readable(self) -> None:
        """Raise :class:`UnreadableValueError` if any customer would be quarantined."""
        rejected_count, example_id = self.set_aside.selectExpr(
            "count(*)", "min(customer_id)"
        ).first()
        if rejected_count:
            raise UnreadableValueError(
                f"senior_citizen is unreadable for {rejected_count:,} customer(s), such as {example_id!r}"
            )


def clean_current_records(
    current_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    fit: StatisticsFitter = fit_statistics,
    records_read: int | None = None,
) -> Cleaning:
    """Clean a table that is already deduplicated to one raw record per customer."""
    return Cleaning(
        materialize(parse(current_df), "customers"), settings, fit, records_read
    )


def clean_records(
    records: DataFrame,
    order: Sequence[str] = EXPORT_ORDER,
    *,
    columns: Iterable[str] = FIELDS,
    strict: bool = False,
    settings: Settings = DEFAULT_SETTINGS,
    fit: StatisticsFitter = fit_statistics,
) -> Cleaning:
    """Validate raw records, deduplicate to each customer's latest by ``order``, and clean them.

    ``columns`` lists the fields and features that the caller needs; source fields they don't depend
    on are pruned. With ``strict``, an invalid customer fails the run instead of being quarantined.
    """
    require_fields(records.columns)
    pruned_df = records.select(*order, *required_source_fields(columns, settings))
    cleaning = clean_current_records(
        get_latest_records_with_count(pruned_df, order).drop(*order), settings, fit
    )
    if strict:
        cleaning.require_all_readable()
    return cleaning

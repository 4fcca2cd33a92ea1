"""Parse CSV files with multiline quoted fields without reading any whole file in a single task.

Whether a line starts inside a quoted field depends on all preceding lines. However, a line can only
preserve, toggle or set that state. The state can therefore be derived from the last line that set
it and the number of toggles since, using two partitioned prefix scans over only the lines that
contain a quote.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from holdfast.functions import csv
from holdfast.functions.sql import literal, aliased_columns, with_sql
from holdfast.operators.joins import broadcast_if_small, lookup_join
from holdfast.operators.ordering import (
    PartitionedOrdering,
    previous_max,
    row_number,
    running_sum,
)
from holdfast.schema import DELIVERY_ORDER
from holdfast.sources.deliveries import (
    REQUIRED_COLUMNS_SQL,
    select_required_fields,
    split_content,
    with_header_layouts,
)
from holdfast.storage.scratch import materialize


class CsvExports(NamedTuple):
    """CSV files with headers, each validated independently and accepted or rejected as a whole."""

    # (file_id, names) for each file with a complete header.
    headers: DataFrame
    # (file_id, record_no, names, positions, fields) for the records of the valid files.
    parsed: DataFrame
    # (file_id, record_no, reason) for the first error in each rejected file: "missing_columns",
    # "too_many_fields" or "unclosed_quote". The header is record 0.
    refused: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> "CsvExports":
        """Parse ``(file_id, line_no, line_text)`` rows, skipping blank lines between records.

        A quote counts as unclosed if the file ends inside it, or if a later line closes it in the
        middle of other text, as happens when a truncated field runs into the next record's opening
        quote.
        """
        raw_records = materialize(_assemble_records(lines), "records")
        numbered = PartitionedOrdering(raw_records, ["file_id"], ["line_no"]).scan(
            raw_records, place=row_number()
        )
        records = numbered.selectExpr("file_id", "place - 1 AS record_no", "content")
        records = materialize(split_content(records, "fields", loose=True), "records")

        headers = records.filter("record_no = 0 AND fields IS NOT NULL")
        headers = headers.selectExpr("file_id", "fields AS names")
        records_with_layouts = with_header_layouts(
            records, headers, spread_by="record_no"
        )
        reason_sql = f"""CASE
            WHEN fields IS NULL THEN 'unclosed_quote'
            WHEN record_no = 0 AND size(array_except({REQUIRED_COLUMNS_SQL}, fields)) > 0
                THEN 'missing_columns'
            WHEN array_size(fields) > array_size(names) THEN 'too_many_fields' END"""
        errors = with_sql(records_with_layouts, reason=reason_sql).filter(
            "reason IS NOT NULL"
        )
        first_error_aggs = aliased_columns(
            record_no="min(record_no)", reason="min_by(reason, record_no)"
        )
        rejected_files = materialize(
            errors.groupBy("file_id").agg(*first_error_aggs), "refused"
        )
        valid_records = lookup_join(
            records_with_layouts.filter("record_no > 0"),
            rejected_files.select("file_id"),
            ["file_id"],
            spread_by=["record_no"],
            how="anti",
        )
        return cls(headers, valid_records, rejected_files)

    def records(self, *extra_columns: str) -> DataFrame:
        """Return ``file_id``, ``record_no`` and the required and extra fields, null if missing."""
        extra_exprs = {
            name: f"get(fields, INT(array_position(names, {literal(name)})) - 1)"
            for name in extra_columns
        }
        return select_required_fields(
            self.parsed, ["file_id", "record_no"], extra_exprs
        )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Return ``(file_id, line_no, content)`` per record, with null content if it is unterminated."""
    strip_bom_sql = (
        f"IF(line_no = 1, {csv.strip_byte_order_mark('line_text')}, line_text)"
    )
    lines = with_sql(lines, line_text=strip_bom_sql)
    spans = materialize(_find_multiline_spans(lines), "spans")

    cutoffs = (
        spans.filter("is_broken")
        .groupBy("file_id")
        .agg(*aliased_columns(cut="min(first_line)"))
    )
    lines = lookup_join(lines, cutoffs, ["file_id"], spread_by=["line_no"], how="left")
    span_lines = (
        spans.join(cutoffs, "file_id", "left")
        .filter("cut IS NULL OR first_line < cut")
        .selectExpr(
            "file_id",
            "first_line",
            "explode(sequence(first_line, last_line)) AS line_no",
        )
    )
    lines = lines.filter("cut IS NULL OR line_no <= cut").join(
        broadcast_if_small(span_lines), list(DELIVERY_ORDER), "left"
    )
    sorted_lines_sql = "sort_array(collect_list(struct(line_no, line_text))).line_text"
    multiline_groups = lines.filter("first_line IS NOT NULL").groupBy(
        "file_id", "first_line"
    )
    single_lines = lines.filter(
        f"first_line IS NULL AND {csv.has_content('line_text')}"
    )
    return (
        single_lines.selectExpr(
            *DELIVERY_ORDER, "IF(line_no = cut, NULL, line_text) AS text"
        )
        .union(
            multiline_groups.agg(
                *aliased_columns(text=f"array_join({sorted_lines_sql}, chr(10))")
            )
        )
        .selectExpr(*DELIVERY_ORDER, f"{csv.strip_carriage_return('text')} AS content")
    )


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return ``(file_id, first_line, last_line, is_broken)`` for each multiline record."""
    quote_flags = lines.filter(csv.has_quote("line_text")).select(
        *DELIVERY_ORDER,
        *aliased_columns(
            opens=csv.has_unclosed_quote("line_text"),
            stays=csv.quoted_field_continues("line_text"),
            closes_badly=csv.has_malformed_closing_quote("line_text"),
        ),
    )
    quote_flags = with_sql(
        materialize(quote_flags, "quotes"), flip="INT(opens AND NOT stays)"
    )
    line_ordering = PartitionedOrdering(quote_flags, ["file_id"], ["line_no"])
    toggle_counts = line_ordering.scan(quote_flags, flips=running_sum("flip"))
    set_state_sql = (
        "IF(opens = stays, struct(line_no, INT(opens) - flips AS base), NULL)"
    )
    quote_states = with_sql(
        line_ordering.scan(
            materialize(toggle_counts, "flips"), last_set=previous_max(set_state_sql)
        ),
        starts_inside="pmod(coalesce(last_set.base, 0) + flips - flip, 2) = 1",
    )
    span_lines = materialize(quote_states.filter("starts_inside OR opens"), "states")
    with_span_start = line_ordering.scan(
        span_lines, opened_at=previous_max("IF(starts_inside, NULL, line_no)")
    )
    with_span_start = with_sql(
        with_span_start, first_line="IF(starts_inside, opened_at, line_no)"
    )
    return with_span_start.groupBy("file_id", "first_line").agg(
        *aliased_columns(
            last_line="max(line_no)",
            is_broken="bool_or(starts_inside AND closes_badly) "
            "OR NOT bool_or(starts_inside AND NOT stays)",
        )
    )

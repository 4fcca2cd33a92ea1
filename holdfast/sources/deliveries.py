"""Parse delivered CSV files from numbered lines, using each file's own header.

Only the headers are collected per file. Data lines stay in their input partitions, so one huge file
is parsed with the same parallelism as a thousand small ones.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.functions import csv
from holdfast.functions.sql import (
    case_when,
    literal_list,
    aliased_columns,
    inline_rows,
    with_sql,
)
from holdfast.functions.text import present
from holdfast.operators.dedup import keep_last
from holdfast.operators.joins import fits_broadcast, lookup_join, measure_bytes
from holdfast.schema import DELIVERY_ORDER, FIELDS
from holdfast.storage.scratch import materialize

REQUIRED_COLUMNS_SQL = f"array({literal_list(FIELDS)})"


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return ``(file_id, names)`` for each file whose first line is non-empty and validly quoted."""
    content_sql = csv.strip_byte_order_mark(csv.strip_carriage_return("line_text"))
    headers = with_sql(lines.filter("line_no = 1"), content=content_sql).filter(
        "content != ''"
    )
    return (
        split_content(headers, "names")
        .select("file_id", "names")
        .filter("names IS NOT NULL")
    )


def with_header_layouts(df: DataFrame, headers: DataFrame, spread_by: str) -> DataFrame:
    """Add each row's header ``names`` and the ``positions`` of the required fields in that header.

    Both are null if the file is missing a required column. Many files share a few layouts, so if
    the per-file layouts are too large to broadcast, the join goes through a layout ID instead.
    """
    valid_headers = headers.filter(
        f"array_size(array_except({REQUIRED_COLUMNS_SQL}, names)) = 0"
    )
    positions_sql = f"transform({REQUIRED_COLUMNS_SQL}, name -> INT(array_position(names, name)) - 1)"
    layouts = materialize(with_sql(valid_headers, positions=positions_sql), "layouts")
    size_bytes = measure_bytes(layouts)
    if fits_broadcast(size_bytes):
        return lookup_join(df, layouts, ["file_id"], [spread_by], "left", size_bytes)

    distinct_layouts = layouts.groupBy("names", "positions").agg(
        *aliased_columns(layout_id="min(file_id)")
    )
    layout_ids = layouts.join(distinct_layouts, "names").select("file_id", "layout_id")
    df = lookup_join(df, layout_ids, ["file_id"], [spread_by], "left")
    df = lookup_join(
        df, distinct_layouts, ["layout_id"], ["file_id", spread_by], "left"
    )
    return df.drop("layout_id")


def split_content(df: DataFrame, output_column: str, loose: bool = False) -> DataFrame:
    """Replace ``content`` with an array column of its parsed CSV fields.

    Exploding a one-element array ensures each line is parsed once. With a plain column, the
    optimizer would duplicate the parsing expression in every pushed-down filter.
    """
    fields_sql = f"explode(array({csv.csv_fields('content', loose)}))"
    return with_sql(df, **{output_column: fields_sql}).drop("content")


def select_required_fields(
    parsed: DataFrame, keys: Sequence[str], extra_exprs: Mapping[str, str] | None = None
) -> DataFrame:
    """Select the keys, required fields and any extra expressions from rows with header layouts."""
    field_exprs = {
        field: f"get(fields, get(positions, {i}))" for i, field in enumerate(FIELDS)
    }
    field_exprs |= extra_exprs or {}
    # A single-row generator keeps the two projections in separate codegen methods. When fused, they
    # are too large for the JVM to JIT-compile and run three times slower.
    projected = parsed.selectExpr(*keys, inline_rows([field_exprs]))
    return with_sql(projected, **{name: present(name) for name in field_exprs})


@dataclass(frozen=True)
class Delivery:
    """The non-empty data lines of a set of files, classified as valid records or rejected lines."""

    classified: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> "Delivery":
        """Validate the headers in ``(file_id, line_no, line_text)`` and classify the data lines."""
        data_lines = lines.filter(f"line_no > 1 AND {csv.has_content('line_text')}")
        lines_with_layouts = with_header_layouts(
            data_lines, parse_headers(lines), spread_by="line_no"
        )
        content_sql = csv.strip_carriage_return("line_text")
        parsed = split_content(
            with_sql(lines_with_layouts, content=content_sql), "fields"
        )
        reason_sql = case_when(
            [
                ("names IS NULL", "'bad_header'"),
                ("fields IS NULL", "'bad_quote'"),
                ("array_size(fields) > array_size(names)", "'too_many_fields'"),
                ("fields = names", "'repeated_header'"),
            ]
        )
        return cls(with_sql(parsed, reason=reason_sql))

    @property
    def records(self) -> DataFrame:
        """``file_id``, ``line_no`` and the required fields as raw strings, null if missing."""
        return select_required_fields(
            self.classified.filter("reason IS NULL"), DELIVERY_ORDER
        )

    @property
    def last_records(self) -> DataFrame:
        """The required fields of each customer's latest record, by file ID and then line number."""
        return keep_last(self.records, ["customer_id"], DELIVERY_ORDER).select(*FIELDS)

    @property
    def rejected_lines(self) -> DataFrame:
        """The raw lines that failed validation, each with its first matching rejection reason."""
        rejected = self.classified.filter("reason IS NOT NULL")
        return rejected.select(*DELIVERY_ORDER, "reason", "line_text")

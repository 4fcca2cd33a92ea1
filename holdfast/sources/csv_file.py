"""Read a customer CSV in input order, from one file or from part files with the same header."""

import re
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from holdfast.functions.csv import csv_fields, has_unclosed_quote
from holdfast.functions.sql import literal, aliased_columns
from holdfast.operators.joins import estimate_fixed_width_bytes, lookup_join
from holdfast.schema import FIELDS, require_fields
from holdfast.sources.csv_records import CsvExports
from holdfast.sources.text_folder import CountedLines, scan_text

# Input order: part files in natural sort order, then splits by offset, then rows in read order.
CSV_ORDER = ("part", "split_start", "split_row")

_CORRUPT_RECORD_COLUMN = "_irregular_record"
_NEWLINE_CHARS = literal("\r\n")

_PARSE_ERROR_MESSAGES = {
    "unclosed_quote": "opens a quoted field that is never properly closed",
    "too_many_fields": "has more fields than the header",
}


class BrokenCsvError(ValueError):
    """Raised when a CSV input cannot be parsed without losing or misaligning values."""


@dataclass(frozen=True)
class CustomerCsv:
    """The header and records of a customer CSV."""

    header: list[str]
    # The twenty required fields as strings, plus the CSV_ORDER columns.
    records: DataFrame


def read_customer_csv(
    spark: SparkSession, path: str, multiline: bool | None = None
) -> CustomerCsv:
    """Read a customer CSV, matching columns by exact header name.

    Missing required columns and unclosed quoted fields raise immediately. Extra columns are
    ignored, and the first occurrence of a duplicate column name is used. Short records are padded
    with nulls. A record with too many fields, or a part file with a different header, fails the
    read. Part files are sorted in natural order, so ``part-10`` comes after ``part-2``.

    Files are always split across tasks, but reassembling multiline records takes extra steps. By
    default, an initial scan detects whether there are any. Set ``multiline`` to skip that scan;
    with False, the caller must guarantee that every line is one record.
    """
    text_df = spark.read.text(path)
    if multiline is None:
        multiline = not text_df.filter(has_unclosed_quote("value")).isEmpty()
    if multiline:
        return _read_multiline_records(spark, path)
    return _read_single_line_records(
        spark, path, _assign_part_ids(text_df.inputFiles())
    )


def _assign_part_ids(files: list[str]) -> pa.Table:
    """Return ``(path, file_id)`` in natural sort order, with paths normalized to match a scan's."""

    def natural_sort_key(path: str) -> tuple[list, str]:
        tokens = re.split("([0-9]+)", unquote(path))
        return [int(token) if i % 2 else token for i, token in enumerate(tokens)], path

    paths = [
        path.replace(":///", ":/", 1) for path in sorted(files, key=natural_sort_key)
    ]
    file_ids = pa.array(range(len(paths)), pa.int64())
    return pa.table({"path": pa.array(paths, pa.string()), "file_id": file_ids})


def _read_single_line_records(
    spark: SparkSession, path: str, part_ids: pa.Table
) -> CustomerCsv:
    header = [name or "" for name in spark.read.csv(path, escape='"').first() or ()]
    require_fields(header)

    column_names = _deduplicate_column_names(header)
    schema = StructType(
        [
            StructField(name, StringType())
            for name in (*column_names, _CORRUPT_RECORD_COLUMN)
        ]
    )
    # Spark validates each part file's header against the schema, which fails for renamed columns.
    has_renamed_columns = column_names != header
    if has_renamed_columns:
        _require_equal_headers(spark, path)
    # With column pruning enabled, Spark would not detect records with the wrong field count.
    validating_reader = spark.read.options(
        escape='"', columnPruning=False, enforceSchema=has_renamed_columns
    )
    raw_df = validating_reader.csv(
        path, schema, header=True, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )
    records = raw_df.filter(_max_fields_check_sql(len(header))).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS split_row",
        *FIELDS,
    )
    size_bytes = part_ids.nbytes + estimate_fixed_width_bytes(len(part_ids), columns=2)
    records = lookup_join(
        records, spark.createDataFrame(part_ids), ["path"], FIELDS, "left", size_bytes
    )
    part_sql = (
        "coalesce(file_id, raise_error(concat('The input changed: ', path))) AS part"
    )
    return CustomerCsv(header, records.selectExpr(part_sql, *CSV_ORDER[1:], *FIELDS))


def _read_multiline_records(spark: SparkSession, path: str) -> CustomerCsv:
    counted_lines = CountedLines(scan_text(spark.read, path))
    # Safe to collect: this is no larger than the input file listing the driver already holds.
    part_ids = _assign_part_ids([row.path for row in counted_lines.paths().collect()])
    exports = CsvExports.of(counted_lines.numbered(spark.createDataFrame(part_ids)))
    error = (
        exports.refused.filter("reason != 'missing_columns'").orderBy("file_id").first()
    )
    if error:
        part_path = part_ids["path"][error.file_id]
        raise BrokenCsvError(
            f"Record {error.record_no:,} of {part_path} {_PARSE_ERROR_MESSAGES[error.reason]}"
        )
    headers = [row.names for row in exports.headers.select("names").distinct().take(2)]
    if len(headers) > 1:
        raise BrokenCsvError(f"The parts of {path} have different headers")
    if any("\r" in name for header in headers for name in header):
        raise BrokenCsvError(
            f"{path} has quoted line breaks, so its lines must end in LF or CRLF"
        )
    require_fields(headers[0] if headers else ())
    order_exprs = ("file_id AS part", "0L AS split_start", "record_no AS split_row")
    return CustomerCsv(headers[0], exports.records().selectExpr(*order_exprs, *FIELDS))


def _require_equal_headers(spark: SparkSession, path: str) -> None:
    lines = spark.read.text(path)
    if len(lines.inputFiles()) == 1:
        return
    first_split_lines = lines.filter("_metadata.file_block_start = 0").selectExpr(
        "_metadata.file_path AS part", "monotonically_increasing_id() AS place", "value"
    )
    headers = first_split_lines.groupBy("part").agg(
        *aliased_columns(line="min_by(value, place)")
    )
    if headers.selectExpr(csv_fields("line")).distinct().count() > 1:
        raise BrokenCsvError(f"The parts of {path} have different headers")


def _deduplicate_column_names(header: list[str]) -> list[str]:
    """Replace extra column names that are empty or ambiguous to Spark with placeholders."""
    used_names = {"", _CORRUPT_RECORD_COLUMN, *FIELDS}
    names = []
    for position, name in enumerate(header):
        is_required = name in FIELDS and name not in names
        names.append(
            name
            if is_required or name.lower() not in used_names
            else f"_extra_{position}"
        )
        used_names.add(name.lower())
    return names


def _max_fields_check_sql(max_fields: int) -> str:
    """Build a predicate that keeps every row but raises on one Spark would silently truncate."""
    record_sql = f"btrim({_CORRUPT_RECORD_COLUMN}, {_NEWLINE_CHARS})"
    # Spark disallows scanning only the corrupt record column, so also reference customer_id.
    message = "'A record of %s has more fields than the header: %s'"
    error_sql = (
        f"raise_error(format_string({message}, customer_id, {_CORRUPT_RECORD_COLUMN}))"
    )
    return f"IF(array_size({csv_fields(record_sql, loose=True)}) > {max_fields}, {error_sql}, true)"

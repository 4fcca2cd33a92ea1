"""Validation checks that run on delivered files before they are loaded."""

from pyspark.sql import DataFrame

from holdfast.functions.csv import has_content
from holdfast.functions.sql import case_when, aliased_columns, with_sql
from holdfast.functions.text import small_integer, unreadable_reason
from holdfast.operators.dedup import keep_last
from holdfast.operators.joins import lookup_join
from holdfast.operators.ordering import PartitionedOrdering, row_number
from holdfast.schema import DELIVERY_ORDER
from holdfast.sources.deliveries import REQUIRED_COLUMNS_SQL, parse_headers
from holdfast.sources.text_folder import NumberedFiles
from holdfast.storage.scratch import materialize


def build_header_report(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Report missing, extra and duplicate header columns for each file in ``lines`` or ``files``."""
    file_ids = lines.select("file_id")
    if files is not None:
        file_ids = file_ids.union(files.select("file_id"))
    headers = file_ids.distinct().join(parse_headers(lines), "file_id", "left")
    missing_columns = f"array_except({REQUIRED_COLUMNS_SQL}, names)"
    is_duplicate = "array_size(names) - array_size(array_remove(names, name)) > 1"
    duplicate_columns = f"filter(array_distinct(names), name -> {is_duplicate})"
    return with_sql(headers, names="coalesce(names, array())").select(
        "file_id",
        *aliased_columns(
            column_count="array_size(names)",
            is_valid=f"array_size({missing_columns}) = 0",
            missing_columns=f"concat_ws(',', {missing_columns})",
            extra_columns=f"concat_ws(',', array_except(names, {REQUIRED_COLUMNS_SQL}))",
            repeated_columns=f"concat_ws(',', {duplicate_columns})",
        ),
    )


def validate_files(delivered: NumberedFiles) -> DataFrame:
    """Return ``(path, file_id, reason, missing_columns)``, with a null reason for accepted files."""
    invalid_headers = build_header_report(delivered.lines).filter("NOT is_valid")
    return delivered.files.join(invalid_headers, "file_id", "left").selectExpr(
        "path",
        "file_id",
        "coalesce(reason, IF(NOT is_valid, 'bad_header', NULL)) AS reason",
        "IF(reason IS NULL, missing_columns, NULL) AS missing_columns",
    )


def reconcile_deliveries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each file's data line count with its declared row count and flag duplicate files."""
    manifest = files.select("file_id", "source_system", "declared_rows")
    file_stats = manifest.join(_summarize_files(lines), "file_id", "left").fillna(
        {"data_lines": 0}
    )
    file_stats = materialize(file_stats, "files")
    duplicate_groups = (
        file_stats.groupBy("fingerprint")
        .agg(*aliased_columns(original="min(file_id)", copies="count(*)"))
        .filter("copies > 1")
    )
    count_status = case_when(
        [
            ("declared_rows IS NULL", "'undeclared'"),
            ("data_lines < declared_rows", "'short'"),
            ("data_lines = declared_rows", "'complete'"),
        ],
        otherwise="'excess'",
    )
    joined = lookup_join(
        file_stats, duplicate_groups, ["fingerprint"], spread_by=["file_id"], how="left"
    )
    return joined.select(
        *manifest.columns,
        "data_lines",
        *aliased_columns(
            count_status=count_status,
            duplicate_of="IF(data_lines > 0 AND original < file_id, original, NULL)",
        ),
    )


def _summarize_files(lines: DataFrame) -> DataFrame:
    """Compute each file's data line count and an order-sensitive fingerprint of its lines.

    The fingerprint is the line count plus two independent 64-bit hashes, each combining every line
    with its position in the file. Partial hashes can be merged in any order, so no task has to
    process a whole file. The line number serves as the position, so only files with gaps in their
    line numbers need to be sorted.
    """
    line_hashes = lines.select(
        *DELIVERY_ORDER,
        *aliased_columns(
            is_data=f"line_no > 1 AND {has_content('line_text')}",
            first_hash="xxhash64(1, line_text)",
            second_hash="xxhash64(2, line_text)",
        ),
    )
    fingerprints = materialize(
        _compute_fingerprints(with_sql(line_hashes, place="line_no")), "fingerprints"
    )
    files_with_gaps = fingerprints.filter("has_gaps").select("file_id")
    if files_with_gaps.isEmpty():
        return fingerprints
    unsorted = materialize(
        lookup_join(line_hashes, files_with_gaps, ["file_id"], ["line_no"]),
        "line-hashes",
    )
    renumbered = PartitionedOrdering(unsorted, ["file_id"], ["line_no"]).scan(
        unsorted, place=row_number()
    )
    return fingerprints.filter("NOT has_gaps").unionByName(
        _compute_fingerprints(renumbered)
    )


def _compute_fingerprints(line_hashes: DataFrame) -> DataFrame:
    fingerprint_parts = "count(*), bit_xor(xxhash64(place, first_hash)), bit_xor(xxhash64(place, second_hash))"
    return line_hashes.groupBy("file_id").agg(
        *aliased_columns(
            data_lines="count_if(is_data)",
            fingerprint=f"concat_ws(':', {fingerprint_parts})",
            has_gaps="min(place) != 1 OR max(place) != count(*)",
        )
    )


def find_invalid_senior_citizen_records(records: DataFrame) -> DataFrame:
    """Return the delivered records whose ``senior_citizen`` value cannot be parsed.

    Only each customer's last record is cleaned, so only that record can fail a strict run.
    """
    raw_values = records.selectExpr(
        *DELIVERY_ORDER, "customer_id", "senior_citizen AS raw_value"
    )
    reason = f"IF({small_integer('raw_value')} IS NULL, {unreadable_reason('raw_value')}, NULL)"
    validated = materialize(with_sql(raw_values, reason=reason), "senior-citizens")
    fatal_records = (
        keep_last(validated, ["customer_id"], DELIVERY_ORDER)
        .filter("reason IS NOT NULL")
        .selectExpr(*DELIVERY_ORDER, "true AS is_fatal")
    )
    invalid_records = validated.filter("reason IS NOT NULL")
    return invalid_records.join(fatal_records, list(DELIVERY_ORDER), "left").fillna(
        {"is_fatal": False}
    )

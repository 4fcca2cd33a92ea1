"""Read a folder of delivered files as numbered lines, without forcing a file into a single task."""

from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from holdfast.functions.sql import case_when, literal, aliased_columns, with_sql
from holdfast.operators.joins import lookup_join
from holdfast.session import set_default_conf
from holdfast.storage.scratch import materialize

# A file's ID comes from its "file_id=12" folder, falling back to the last number in its name.
_FOLDER_ID_PATTERN = r"/file_id=(-?\d+)/[^/]*\z"
_FILENAME_ID_PATTERN = r"(\d+)[^\d/]*\z"

LISTING_TASKS_PER_CORE = 2
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


class NumberedFiles(NamedTuple):
    """Delivered files and their lines. Lines of files rejected for their ID are excluded."""

    # (path, file_id, reason), where the reason is null, "no_file_id" or "duplicate_file_id".
    files: DataFrame
    # (file_id, line_no, line_text)
    lines: DataFrame


class CountedLines:
    """Scanned lines, materialized with the per-split counts needed to assign line numbers.

    Lines are counted within each input split, and a split's offset is the sum of the preceding
    splits' counts. The counters are materialized first because a rescan may use different splits.
    """

    def __init__(self, text: DataFrame) -> None:
        # Deliveries mix thousands of tiny files with a few huge ones, so rebalance to avoid skew.
        lines_with_counter = with_sql(text, counter="monotonically_increasing_id()")
        self._lines = materialize(
            lines_with_counter.hint("rebalance", "counter"), "lines"
        )
        splits = self._lines.groupBy("path", "split_start").agg(
            *aliased_columns(first_counter="min(counter)", lines="count(*)")
        )
        # Materialize, or Spark would merge this aggregate into later ones and sort a path per line.
        self._splits = materialize(splits, "splits")

    def paths(self) -> DataFrame:
        """Return the ``path`` of every non-empty file."""
        return self._splits.select("path").distinct()

    def numbered(self, file_ids: DataFrame) -> DataFrame:
        """Return ``(file_id, line_no, line_text)``, 1-based, for the files in ``(path, file_id)``."""
        preceding_lines_sql = (
            "sum(lines) OVER (PARTITION BY path ORDER BY split_start) - lines"
        )
        offsets = self._splits.join(file_ids, "path").selectExpr(
            "path",
            "split_start",
            "file_id",
            f"{preceding_lines_sql} - first_counter + 1 AS shift",
        )
        lines_with_offsets = lookup_join(
            self._lines, offsets, ["path", "split_start"], spread_by=["counter"]
        )
        return lines_with_offsets.selectExpr(
            "file_id", "counter + shift AS line_no", "line_text"
        )


def read_folder(spark: SparkSession, folder: str) -> NumberedFiles:
    """Recursively read all files under the folder as numbered lines."""
    _limit_listing_parallelism(spark)
    return assign_file_ids(
        scan_text(spark.read.option("recursiveFileLookup", True), folder)
    )


def watch_folder_text(
    spark: SparkSession, folder: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the lines of incoming files. Pass each micro-batch to :func:`assign_file_ids`."""
    _limit_listing_parallelism(spark)
    reader = spark.readStream.option("recursiveFileLookup", True)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return scan_text(reader, folder)


def assign_file_ids(
    text: DataFrame, used_ids: DataFrame | None = None
) -> NumberedFiles:
    """Extract each scanned file's ID from its path and number its lines.

    If several files share an ID, the first by path keeps it, unless it is already in ``used_ids``.
    """
    counted_lines = CountedLines(text)
    files = with_sql(counted_lines.paths(), file_id=_file_id_sql("path"))
    candidates = files.selectExpr("file_id", "path AS owner")
    if used_ids is not None:
        candidates = candidates.union(used_ids.selectExpr("file_id", "'' AS owner"))
    owners = candidates.groupBy("file_id").agg(*aliased_columns(owner="min(owner)"))
    reason_sql = case_when(
        [("file_id IS NULL", "'no_file_id'"), ("path != owner", "'duplicate_file_id'")]
    )
    files = files.join(owners, "file_id", "left").select(
        "path", "file_id", *aliased_columns(reason=reason_sql)
    )
    files = materialize(files, "files")
    return NumberedFiles(files, counted_lines.numbered(files.filter("reason IS NULL")))


def scan_text(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Return ``(path, split_start, line_text)`` for every line the reader finds in the folder."""
    return reader.text(folder, lineSep="\n").selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def _limit_listing_parallelism(spark: SparkSession) -> None:
    """Cap the number of file listing tasks.

    By default Spark starts one task per subfolder, whose overhead outweighs the few files it lists.
    """
    max_tasks = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    set_default_conf(spark, _LISTING_PARALLELISM_SETTING, max_tasks)


def _file_id_sql(path_column: str) -> str:
    id_exprs = (
        f"try_cast(regexp_extract(url_decode({path_column}), {literal(pattern)}, 1) AS BIGINT)"
        for pattern in (_FOLDER_ID_PATTERN, _FILENAME_ID_PATTERN)
    )
    return f"coalesce({', '.join(id_exprs)})"

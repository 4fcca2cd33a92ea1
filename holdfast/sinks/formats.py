"""CSV and Parquet readers and writers that round-trip values losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession

FILE_FORMATS = ("csv", "parquet")

# Escape quotes by doubling them and preserve whitespace. Null is written as an empty field and the
# empty string as "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_files(frame: DataFrame, path: str, file_format: str) -> None:
    """Overwrite ``path`` with a folder of part files, preserving the DataFrame's row order."""
    options = _CSV_OPTIONS if file_format == "csv" else {}
    frame.write.save(path, format=file_format, mode="overwrite", **options)


def replace_table(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    write_files(frame, path, "parquet")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def read_files(
    spark: SparkSession, path: str, file_format: str, schema: str | None = None
) -> DataFrame:
    """Read the output of :func:`write_files`. Without a schema, columns come from the files."""
    reader = (
        spark.read.schema(schema) if schema else spark.read.option("mergeSchema", True)
    )
    if file_format == "csv":
        # Spark reads "" as null by default, so set nullValue to a sentinel that is not in the data.
        null_sentinel = uuid.uuid4().hex
        reader = reader.options(
            **_CSV_OPTIONS,
            nullValue=null_sentinel,
            multiLine=True,
            lineSep="\n",
            enforceSchema=False
        )
    return reader.load(path, format=file_format)

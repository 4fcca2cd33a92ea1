"""Input loaders and path helpers shared by most queries."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.cleaning import Cleaning, clean_records
from holdfast.schema import FIELDS
from holdfast.sources.deliveries import Delivery
from holdfast.sources.tables import csv_lines, subscriber_records
from holdfast.storage.scratch import new_scratch_path


def build_cleaning(
    spark: SparkSession, data_dir: str, columns: Iterable[str] = FIELDS
) -> Cleaning:
    """Clean the landed exports, reading only the source fields that ``columns`` depend on."""
    return clean_records(subscriber_records(spark, data_dir), columns=columns)


def load_scored_customers(
    spark: SparkSession, data_dir: str, columns: Iterable[str] = FIELDS
) -> DataFrame:
    """Load cleaned customers with at least their ID and the requested fields and features."""
    return build_cleaning(spark, data_dir, columns).features


def load_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    """Load the delivered CSV files that have not been ingested yet."""
    return Delivery.of(csv_lines(spark, data_dir))


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for ``name`` under ``output_dir``, falling back to a new scratch path."""
    return f"{output_dir}/{name}" if output_dir else new_scratch_path(spark, name)

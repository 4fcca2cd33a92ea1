"""Helpers for tuning Spark settings whose defaults do not suit this library's inputs."""

import re

from pyspark.sql import SparkSession

PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def set_default_conf(spark: SparkSession, key: str, value: int) -> None:
    """Set a session config value unless it is already set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def ensure_min_shuffle_partitions(spark: SparkSession, min_partitions: int) -> None:
    """Raise the initial shuffle partition count to at least ``min_partitions``.

    Adaptive query execution (AQE) coalesces small partitions. The setting has no effect without AQE.
    """
    default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    if min_partitions > int(
        spark.conf.get(PARTITIONS_SETTING, None) or default_partitions
    ):
        spark.conf.set(PARTITIONS_SETTING, min_partitions)


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Parse a size config value such as ``128m`` into bytes, returning 0 if it is unset."""
    number, unit = re.match(
        r"\s*(-?\d+)([kmgtp]?)", spark.conf.get(key, "0").lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")

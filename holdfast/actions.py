"""Helpers for Spark actions: concurrent execution, bounded collects and scoped caching."""

import contextvars
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results, or raise the first failure."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, inherit_job_group(task))
            for task in tasks
        ]
    return [future.result() for future in futures]


def collect_bounded(frame: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising instead of truncating if it exceeds ``max_rows``."""
    rows = frame.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows:,} {description}")
    return rows


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the ``with`` block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()

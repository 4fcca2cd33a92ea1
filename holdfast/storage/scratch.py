"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A result that is read more than once is written there as Parquet. Unlike a cache, it survives the
loss of executors, holds no memory, and lets each later pass read only the columns that it needs.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from holdfast.storage.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)
_application_folders: dict[str, TemporaryFolder] = {}


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.partition("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="holdfast-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path that lives until the current scratch scope, or the application, ends."""
    folder = _scoped_folder.get()
    if folder is None:
        root = get_shared_root(spark)
        if root not in _application_folders:
            _application_folders[root] = TemporaryFolder(spark, root)
        folder = _application_folders[root]
    return f"{folder.location}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit.

    Jobs and streams wrap each unit of work in a scope so tables do not accumulate in long runs.
    """
    folder = TemporaryFolder(spark, get_shared_root(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection.

    A job with several heavy steps then only needs enough disk space for its largest step.
    """
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) != "true"
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame, name: str) -> DataFrame:
    """Write the DataFrame to a scratch table to avoid recomputation and truncate its lineage."""
    return write_table(frame, new_scratch_path(frame.sparkSession, name))

"""A Parquet table that is overwritten atomically, so readers never see a partial write."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.storage.commits import CommitLog


class VersionedTable:
    """Writes each version to a new directory, then commits it. A failed write has no effect."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._log = CommitLog(spark, root)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._log.latest() is not None

    def load(self) -> int | None:
        """Return the load ID of the latest version, if any."""
        return (self._log.latest() or {}).get("load")

    def read(self) -> DataFrame:
        """Read the latest version."""
        commit = self._log.require_latest()
        schema = StructType.fromJson(commit["schema"])
        return self._spark.read.schema(schema).parquet(self._log.path(commit["folder"]))

    def replace(self, df: DataFrame, load_id: int | None = None) -> None:
        """Commit ``df`` as the next version. It may be derived from this table."""
        folder = self._log.new_folder()
        df.write.parquet(self._log.path(folder))
        self._log.commit(
            {"folder": folder, "schema": df.schema.jsonValue(), "load": load_id}
        )

"""An append-only Parquet table partitioned by load ID."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql import create_constant_df
from holdfast.storage.files import SharedPath


class AppendTable:
    """A table with one partition per load. Reruns overwrite it, so appends are idempotent."""

    def __init__(self, spark: SparkSession, location: str, schema: str) -> None:
        self._spark = spark
        self._location = location
        self._schema = schema

    def append(self, df: DataFrame, load_id: int) -> None:
        """Write the load's partition, overwriting any partial output from a failed attempt."""
        df.write.parquet(f"{self._location}/load={load_id}", mode="overwrite")

    def read(self) -> DataFrame:
        """Return all rows with their ``load`` column, or an empty DataFrame before the first load."""
        schema = f"{self._schema}, load BIGINT"
        if not SharedPath(self._spark, self._location).exists():
            return create_constant_df(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(self._location)

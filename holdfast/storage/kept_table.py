"""A merge-on-read table maintained by incremental upserts, with each load applied exactly once."""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.operators.joins import fits_broadcast, estimate_fixed_width_bytes
from holdfast.storage.commits import CommitLog, CommitEntry
from holdfast.storage.scratch import write_table

MAX_PARTS = 16

# At or above this ratio of base to delta rows, a read shuffles only the keys in the delta.
SELECTIVE_MERGE_RATIO = 10


class _Part(NamedTuple):
    folder: str
    rows: int


class UpsertTable:
    """A table with one row per ``key``, stored as a few Parquet folders tracked by a commit log.

    An upsert writes only the incoming rows, and a read merges the folders with ``reduce``. That
    function must return one row per key, regardless of how its input is ordered or grouped.
    A folder is compacted only once the newer ones together exceed its size, so write cost scales
    with the size of the loads rather than the size of the table.

    Load IDs must increase. A load that is already committed is skipped, so retries are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: str,
        reduce: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._spark = spark
        self._key = key
        self._reduce = reduce
        self._log = CommitLog(spark, root)

    def last_load(self) -> int | None:
        """Return the latest load ID, or None if no load has been committed."""
        entry = self._log.latest()
        return entry["load"] if entry else None

    def holds(self, load: int) -> bool:
        """Return whether this load or a later one has been committed."""
        latest_load = self.last_load()
        return latest_load is not None and load <= latest_load

    def all_notes(self) -> list[CommitEntry | None]:
        """Return the metadata committed with each load, oldest first."""
        return [entry["notes"] for entry in self._log.history()]

    def read(self, as_of_load: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of the given load."""
        if as_of_load is None:
            entry = self._log.require_latest()
        else:
            entry = {entry["load"]: entry for entry in self._log.history()}[as_of_load]
        return self._merged(_parts(entry), StructType.fromJson(entry["schema"]))

    def read_some(self, key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Read a subset of keys without merging the rest.

        ``key_filter`` must keep either all rows for a key or none of them.
        """
        entry = self._log.require_latest()
        return self._reduce(
            key_filter(self._scan(_parts(entry), StructType.fromJson(entry["schema"])))
        )

    def read_loads(self, loads: Sequence[int]) -> DataFrame:
        """Read the snapshot as of the first of these consecutive loads, plus the others' deltas.

        Each row has a ``load`` column. Reducing the rows up to a load gives that load's snapshot.
        """
        entries_by_load = {entry["load"]: entry for entry in self._log.history()}

        def read_load(load: int) -> DataFrame:
            entry = entries_by_load[load]
            is_full_snapshot = load == loads[0] or "incoming" not in entry
            parts = _parts(entry) if is_full_snapshot else [_Part(*entry["incoming"])]
            rows = self._merged(parts, StructType.fromJson(entry["schema"]))
            return rows.withColumn("load", F.lit(load))

        return reduce(DataFrame.unionByName, map(read_load, loads))

    def upsert(
        self, rows: DataFrame, load: int, notes: CommitEntry | None = None
    ) -> None:
        """Atomically upsert rows into the table, unless the load is already committed."""
        if self.holds(load):
            return
        entry = self._log.latest()
        incoming_df = self._reduce(rows)
        new_part = self._write(incoming_df)
        parts = [*(_parts(entry) if entry else ()), new_part]
        row_counts = [part.rows for part in parts]
        compaction_candidates = [
            i for i, count in enumerate(row_counts) if sum(row_counts[i + 1 :]) > count
        ]
        if 0 in compaction_candidates or len(parts) > MAX_PARTS:
            compact_from = min(compaction_candidates, default=len(parts) - 2)
            parts[compact_from:] = [
                self._write(self._merged(parts[compact_from:], incoming_df.schema))
            ]
        schema = incoming_df.schema.jsonValue()
        self._log.commit(
            {
                "load": load,
                "parts": parts,
                "incoming": new_part,
                "schema": schema,
                "notes": notes,
            }
        )

    def _write(self, rows: DataFrame) -> _Part:
        folder = self._log.new_folder()
        return _Part(folder, write_table(rows, self._log.path(folder)).count())

    def _scan(self, parts: list[_Part], schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(self._log.path(p.folder) for p in parts)
        )

    def _merged(self, parts: list[_Part], schema: StructType) -> DataFrame:
        base_part, *delta_parts = parts
        delta_row_count = sum(part.rows for part in delta_parts)
        if not delta_row_count:
            return self._scan([base_part], schema)
        is_small_delta = delta_row_count * SELECTIVE_MERGE_RATIO <= base_part.rows
        if not (
            is_small_delta
            and fits_broadcast(estimate_fixed_width_bytes(delta_row_count, columns=1))
        ):
            return self._reduce(self._scan(parts, schema))

        base_df = self._scan([base_part], schema)
        delta_df = self._scan(delta_parts, schema)
        delta_key_hashes = F.broadcast(
            delta_df.select(F.xxhash64(self._key).alias("_touched"))
        )
        join_condition = F.xxhash64(self._key) == F.col("_touched")
        merged_df = self._reduce(
            base_df.join(delta_key_hashes, join_condition, "semi").unionByName(delta_df)
        )
        return base_df.join(delta_key_hashes, join_condition, "anti").unionByName(
            merged_df
        )


def _parts(entry: CommitEntry) -> list[_Part]:
    return [_Part(*part) for part in entry["parts"]]

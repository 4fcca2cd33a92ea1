"""Skew-resistant joins that handle large lookup tables and hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from holdfast.functions.sql import with_sql
from holdfast.storage.scratch import materialize

BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT = 100_000
MAX_HOT_KEYS = 10_000
MAX_SALTS = 10_000

_ROW_OVERHEAD_BYTES = 24


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    joined_df = left.join(right.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined_df.drop(*key_aliases.values())


def estimate_fixed_width_bytes(rows: int, columns: int) -> int:
    """Estimate the hash table size, in bytes, of rows that have only numeric columns."""
    return rows * (_ROW_OVERHEAD_BYTES + 8 * columns)


def measure_bytes(df: DataFrame) -> int:
    """Return the uncompressed size in bytes, measured from the rows rather than file sizes."""
    size_exprs = [str(estimate_fixed_width_bytes(1, len(df.columns)))] + [
        f"coalesce(octet_length(STRING({field.name})), 0L)"
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def fits_broadcast(size_bytes: int) -> bool:
    """Return whether a table of this measured size is within the broadcast threshold."""
    return size_bytes <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if its measured size allows."""
    materialized_df = materialize(df, "lookup")
    return (
        F.broadcast(materialized_df)
        if fits_broadcast(measure_bytes(materialized_df))
        else materialized_df
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table that has few rows per join key.

    The lookup is materialized and measured unless ``lookup_bytes`` is given. A small lookup is
    broadcast. Otherwise both sides are shuffled, and hot keys are salted with the hash of
    ``spread_by``, which should distinguish the fact rows within a key. The join is null-safe.

    Detecting hot keys takes an extra pass over the fact table's keys, unless ``key_counts``
    already provides a ``count`` for each key.
    """
    if lookup_bytes is None:
        lookup = materialize(lookup, "lookup")
        lookup_bytes = measure_bytes(lookup)
    if fits_broadcast(lookup_bytes):
        return join_null_safe(facts, F.broadcast(lookup), keys, how)

    key_hash = f"xxhash64({', '.join(keys)})"
    counts_df = with_sql(facts, count="1L") if key_counts is None else key_counts
    hot_keys_df = F.broadcast(
        _find_hot_keys(counts_df.selectExpr(f"{key_hash} AS _hash", "count"))
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts_df = with_sql(df, _hash=key_hash).join(
            hot_keys_df, "_hash", "left"
        )
        return with_sql(
            with_salt_counts_df.fillna({"_salts": 1}), _salt=salt_expr
        ).drop("_hash", "_salts")

    salted_facts_df = add_salt(facts, f"pmod(xxhash64({', '.join(spread_by)}), _salts)")
    replicated_lookup_df = add_salt(lookup, "explode(sequence(0L, _salts - 1))")
    return join_null_safe(
        salted_facts_df, replicated_lookup_df, [*keys, "_salt"], how
    ).drop("_salt")


def _find_hot_keys(counts_df: DataFrame) -> DataFrame:
    """Return the number of salt buckets for each of the most frequent keys.

    A key beyond the limit holds at most 1 / MAX_HOT_KEYS of the fact rows and is not salted.
    """
    key_counts_df = counts_df.groupBy("_hash").agg(F.sum("count").alias("count"))
    hot_keys_df = (
        key_counts_df.filter(f"count > {ROWS_PER_SALT}")
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    salt_count_expr = f"least(ceil(count / {ROWS_PER_SALT}), {MAX_SALTS}) AS _salts"
    return materialize(hot_keys_df.selectExpr("_hash", salt_count_expr), "hot-keys")

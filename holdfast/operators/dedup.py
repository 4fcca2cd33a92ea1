"""Deduplication that keeps the latest row for each key."""

import math
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from holdfast.functions.sql import literal, aliased_columns, quoted, with_sql
from holdfast.session import get_conf_bytes, ensure_min_shuffle_partitions
from holdfast.sources.tables import SPLIT_BYTES, SPLIT_SETTING

# Target rows per task. Sorting this many customer records takes about 150 MB.
TASK_ROWS = 500_000
# Up to this multiple of TASK_ROWS, sorting in place is still cheaper than an extra shuffle.
_MAX_OVERLOAD = 3

# Each string column adds about twelve bytes of overhead per row. With at least this many, they are
# packed into a single column for the sort and shuffle.
_MIN_JOINED_TEXTS = 6
_SEPARATOR = literal("\x1f")
_NULL_MARK = literal("\x1e")

# The size Spark reports for a source with no size estimate, such as a database.
_UNKNOWN_BYTES = 2**63 - 1


def keep_last(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    summed: Sequence[str] = (),
    least: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key, with the key's sum of ``summed`` and minimum of ``least``.

    Null keys form their own group. The operation is associative: applying it to a union of its own
    outputs gives the same result as applying it to the union of their inputs.

    It runs as an aggregate, so map-side partial aggregation leaves one row per key and task before
    the shuffle. Even a skewed key with a third of the table sends its reducer only one row per
    task. Every column of ``frame`` is shuffled, so prune unused columns first.

    The partial aggregation is sort-based. If the session is configured with large input splits, or
    the Parquet files have large row groups (which cannot be split), the rows are counted and a
    large table is first repartitioned across more tasks, at the cost of an extra shuffle.
    Reduce tasks also sort. If the session has fewer than one shuffle partition per ``SPLIT_BYTES``
    of source files, the setting is raised to that number and is not restored afterwards.
    """
    agg_exprs = {name: f"sum({name})" for name in summed} | {
        name: f"min({name})" for name in least
    }
    value_fields = [
        field for field in frame.schema if field.name not in (*keys, *order, *agg_exprs)
    ]
    texts = [
        quoted(field.name) for field in value_fields if field.dataType == StringType()
    ]
    if len(texts) >= _MIN_JOINED_TEXTS:
        latest_df = keep_last(
            _pack_text_columns(frame, texts), keys, order, summed, least
        )
        return _unpack_text_columns(latest_df, texts).selectExpr(
            *map(quoted, frame.columns)
        )

    value_cols = [quoted(field.name) for field in value_fields]
    # Pack the values into a struct first, so the aggregate copies one block instead of every field.
    # Account ids share a common prefix, so sorting on their hash makes comparisons cheaper.
    packed_df = frame.selectExpr(
        *keys,
        *agg_exprs,
        f"xxhash64({', '.join(keys)}) AS _hash",
        f"struct({', '.join(order)}) AS _position",
        f"struct({', '.join(value_cols)}) AS _values",
    )
    ensure_min_shuffle_partitions(
        frame.sparkSession, math.ceil(_get_source_size_bytes(frame) / SPLIT_BYTES)
    )
    latest_df = (
        _repartition_large_splits(packed_df)
        .groupBy("_hash", *keys)
        .agg(
            *aliased_columns(
                _position="max(_position)", _values="max_by(_values, _position)"
            ),
            *aliased_columns(**agg_exprs),
        )
    )
    flattened_df = latest_df.selectExpr(*keys, "_values.*", "_position.*", *agg_exprs)
    return flattened_df.selectExpr(*map(quoted, frame.columns))


def _get_source_relations(frame: DataFrame) -> list[JavaObject]:
    """Return the plan's source relations. Their files are already listed, so nothing is read."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    leaf_nodes = (leaves.apply(i) for i in range(leaves.size()))
    return [
        node.relation() for node in leaf_nodes if node.nodeName() == "LogicalRelation"
    ]


def _get_source_size_bytes(frame: DataFrame) -> int:
    """Return the total size of the source files, ignoring sources of unknown size."""
    sizes = (relation.sizeInBytes() for relation in _get_source_relations(frame))
    return sum(size for size in sizes if size != _UNKNOWN_BYTES)


def _exceeds_task_row_limit(frame: DataFrame) -> bool:
    """Return whether any task gets too many rows of a Parquet source. Reads only file footers."""
    spark = frame.sparkSession
    for relation in _get_source_relations(frame):
        if relation.toString() == "parquet" and relation.sizeInBytes() > SPLIT_BYTES:
            source_df = DataFrame(
                spark._jsparkSession.baseRelationToDataFrame(relation), spark
            )
            partition_counts_df = (
                source_df.select().groupBy(F.spark_partition_id()).count()
            )
            if not partition_counts_df.filter(
                f"count > {_MAX_OVERLOAD * TASK_ROWS}"
            ).isEmpty():
                return True
    return False


def _repartition_large_splits(packed_df: DataFrame) -> DataFrame:
    """Repartition large input splits by key hash and position, which also spreads skewed keys."""
    spark = packed_df.sparkSession
    if packed_df.isStreaming:
        return packed_df
    exceeds_row_limit = _exceeds_task_row_limit(packed_df)
    if not exceeds_row_limit and get_conf_bytes(spark, SPLIT_SETTING) <= SPLIT_BYTES:
        return packed_df
    num_tasks = math.ceil(packed_df.count() / TASK_ROWS)
    num_cores = spark.sparkContext.defaultParallelism
    # Spark already reads a small table as one split per core, as far as its row groups allow.
    if num_tasks <= (_MAX_OVERLOAD if exceeds_row_limit else num_cores):
        return packed_df
    return packed_df.repartition(max(num_tasks, num_cores), "_hash", "_position")


def _pack_text_columns(frame: DataFrame, texts: Sequence[str]) -> DataFrame:
    """Pack string columns into ``_joined``, or the array ``_apart`` if they can't round-trip."""
    column_list = ", ".join(texts)
    null_encoded_list = ", ".join(
        f"coalesce({column}, {_NULL_MARK})" for column in texts
    )
    has_reserved_chars = f"contains(_all, {_SEPARATOR}) OR contains(_all, {_NULL_MARK})"
    flagged_df = with_sql(frame, _all=f"concat_ws(' ', {column_list})").selectExpr(
        "*", f"{has_reserved_chars} OR NOT is_valid_utf8(_all) AS _is_odd"
    )
    return flagged_df.selectExpr(
        *(column for column in map(quoted, frame.columns) if column not in texts),
        f"IF(_is_odd, NULL, concat_ws({_SEPARATOR}, {null_encoded_list})) AS _joined",
        f"IF(_is_odd, array({column_list}), NULL) AS _apart",
    )


def _unpack_text_columns(frame: DataFrame, texts: Sequence[str]) -> DataFrame:
    """Restore the string columns packed by :func:`_pack_text_columns`."""
    split_df = with_sql(
        frame, _pieces=f"coalesce(_apart, split(_joined, {_SEPARATOR}))"
    )
    unpack_exprs = (
        f"IF(_apart IS NULL AND _pieces[{i}] = {_NULL_MARK}, NULL, _pieces[{i}]) AS {column}"
        for i, column in enumerate(texts)
    )
    return split_df.selectExpr("*", *unpack_exprs)

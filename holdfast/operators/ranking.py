"""Ranking operators that avoid sorting an entire table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numeric import combine_amount, split_amount
from holdfast.functions.sql import literal_list, aliased_columns, with_sql
from holdfast.operators.ordering import PartitionedOrdering, group_total, running_sum

# Above this row count, top_n prefilters by a sampled threshold before merging candidates.
MAX_MERGED_ROWS = 200_000

_BOUND_RANK = 32
_HASH_RANGE = 2**32


def top_n(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows of a materialized table, sorted ascending by ``order``.

    The ``order`` expressions must uniquely identify each row. Each task keeps a heap of ``n`` rows
    and one task merges the heaps. To keep this merge from growing with the number of tasks, a
    large table is first filtered to about ``2 * n`` rows.
    """
    if n and df.count() > max(MAX_MERGED_ROWS, 2 * n):
        df = _prefilter_top_n(df, f"struct({', '.join(order)})", n)
    return df.orderBy(*map(F.expr, order)).limit(n)


def _prefilter_top_n(df: DataFrame, key: str, n: int) -> DataFrame:
    """Filter to rows up to a sampled sort key threshold, verifying that at least ``n`` remain."""
    keys_df = df.selectExpr(f"{key} AS key")
    key_type = keys_df.schema["key"].dataType.simpleString()
    hash_threshold = _HASH_RANGE * _BOUND_RANK // (2 * n)
    while True:
        sample_df = keys_df.filter(
            f"pmod(xxhash64(key), {_HASH_RANGE}) < {hash_threshold}"
        )
        top_rows = sample_df.orderBy("key").take(_BOUND_RANK)
        if len(top_rows) < _BOUND_RANK:
            return df
        candidates_df = df.filter(
            f"{key} <= CAST(struct({literal_list(top_rows[-1].key)}) AS {key_type})"
        )
        if candidates_df.count() >= n:
            return candidates_df
        hash_threshold //= 2


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in the column named by ``rank``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default), Spark also
    applies the limit before the shuffle, so a hot key shuffles at most ``n`` rows per partition.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(window)).filter(f"{rank} <= {n}")


def add_cumulative_totals(
    df: DataFrame, amount: str, members: str, order: Sequence[str]
) -> DataFrame:
    """Add running totals to a materialized table, in ascending order of the ``order`` expressions.

    Adds ``cumulative_members`` and ``cumulative_amount``, the running sums of two non-null
    columns, and ``cumulative_share``, the running fraction of the total amount (null if it is 0).
    """
    sort_keys = {f"_sort_{index}": expression for index, expression in enumerate(order)}
    units, millionths = split_amount(amount)
    amount_parts_df = with_sql(df, **sort_keys, _units=units, _millionths=millionths)
    totals_df = PartitionedOrdering(amount_parts_df, [], list(sort_keys)).scan(
        amount_parts_df,
        cumulative_members=running_sum(members),
        _units_so_far=running_sum("_units"),
        _millionths_so_far=running_sum("_millionths"),
        _all_units=group_total("_units"),
        _all_millionths=group_total("_millionths"),
    )
    running_amount = combine_amount("_units_so_far", "_millionths_so_far")
    running_share = f"try_divide({running_amount}, {combine_amount('_all_units', '_all_millionths')})"
    return totals_df.select(
        *df.columns,
        "cumulative_members",
        *aliased_columns(
            cumulative_amount=running_amount, cumulative_share=running_share
        ),
    )

"""Skew-resistant running totals, lag and lead for groups of any size.

A window function sends each group to one task, which becomes a bottleneck for a hot key or a
global ranking. :class:`PartitionedOrdering` range-partitions the rows into evenly sized slices at
sampled boundaries (cuts) and runs the window within each slice. Results for groups that span
slices are then combined using one summary row per slice. The sample affects only load balancing,
never the result.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from holdfast.functions.sql import literal, literal_list, aliased_columns, with_sql
from holdfast.operators.joins import join_null_safe

SLICE_ROWS = 50_000
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 16

_JSON_OPTIONS = "map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"

_SO_FAR = "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_BEFORE = "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_WHOLE = "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"


class ScanSpec(NamedTuple):
    """SQL templates for the four steps that compute a window function as a parallel scan."""

    within_slice: str
    slice_summary: str
    across_slices: str
    combine: str


def running_sum(column: str) -> ScanSpec:
    """Return a scan for the sum of a non-null column up to and including the current row."""
    return ScanSpec(
        within_slice=f"sum({column}) {_SO_FAR}",
        slice_summary=f"sum({column})",
        across_slices="sum({summary}) " + _BEFORE,
        combine="{local} + coalesce({carried}, 0)",
    )


def row_number() -> ScanSpec:
    """Return a scan for the 1-based row number within the group, as a bigint."""
    return running_sum("1L")


def group_total(column: str) -> ScanSpec:
    """Return a scan for the sum of a non-null column over the entire group."""
    return ScanSpec(
        within_slice=f"sum({column}) {_WHOLE}",
        slice_summary=f"sum({column})",
        across_slices="sum({summary}) " + _WHOLE,
        combine="coalesce({carried}, {local})",
    )


def previous_max(column: str) -> ScanSpec:
    """Return a scan for the maximum non-null value in preceding rows, null if there is none."""
    return ScanSpec(
        within_slice=f"max({column}) {_BEFORE}",
        slice_summary=f"max({column})",
        across_slices="max({summary}) " + _BEFORE,
        combine="greatest({local}, {carried})",
    )


def previous(column: str) -> ScanSpec:
    """Return a scan for the ``lag`` of a non-null column, null in the group's first row."""
    return _offset_scan(column, shift="lag", edge="max_by")


def next_value(column: str) -> ScanSpec:
    """Return a scan for the ``lead`` of a non-null column, null in the group's last row."""
    return _offset_scan(column, shift="lead", edge="min_by")


def _offset_scan(column: str, shift: str, edge: str) -> ScanSpec:
    return ScanSpec(
        within_slice=f"{shift}({column}) OVER ({{window}})",
        slice_summary=f"{edge}({column}, {{position}})",
        across_slices=shift + "({summary}) OVER ({window})",
        combine="coalesce({local}, {carried})",
    )


class PartitionedOrdering:
    """Rows grouped by ``keys``, sorted ascending by ``order`` and split into evenly sized slices.

    ``order`` must be unique within a group. Without keys, the whole table is one group. The
    constructor counts and samples the key and order columns, and a scan rereads the groups that
    were split, so the DataFrame should be materialized or cheap to recompute. Pass ``rows`` if the
    row count is known, and a smaller ``slice_rows`` if the rows are wide.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        rows: int | None = None,
        slice_rows: int | None = None,
    ) -> None:
        self._slice_rows = min(slice_rows or SLICE_ROWS, SLICE_ROWS)
        self._keys = list(keys)
        self._order = ", ".join(order)
        self._key_hash = f"xxhash64({', '.join(keys)})" if keys else "0"
        self._positions = df.select(*keys, *order)
        self._cuts = self._sample_cuts(df.count() if rows is None else rows)
        # Only a group that contains a slice boundary can span slices.
        split_group_hashes = literal_list(
            sorted({boundary.key_hash for boundary in self._cuts})
        )
        self._is_cut = f"{self._key_hash} IN ({split_group_hashes})"

    def scan(self, df: DataFrame, /, **scans: ScanSpec) -> DataFrame:
        """Add one column per keyword argument to the original DataFrame or one derived from it."""
        slice_keys = [*self._keys, "_slice"]
        window = f"PARTITION BY {', '.join(slice_keys)} ORDER BY {self._order}"
        sliced_df = with_sql(df, _slice=self._slice_of_row())
        local_df = with_sql(
            sliced_df,
            **{
                name: spec.within_slice.format(window=window)
                for name, spec in scans.items()
            },
        )
        if not self._cuts:
            return local_df.drop("_slice")

        # Each boundary adds at most two summary rows, so at most 2 * MAX_SLICES are broadcast.
        carry_df = F.broadcast(self._carried(sliced_df.filter(self._is_cut), scans))
        combine_exprs = {
            name: spec.combine.format(local=name, carried=f"_carried.{name}")
            for name, spec in scans.items()
        }
        combined_df = with_sql(
            join_null_safe(local_df, carry_df, slice_keys, "left"), **combine_exprs
        )
        return combined_df.drop("_slice", "_carried")

    def _carried(self, rows: DataFrame, scans: dict[str, ScanSpec]) -> DataFrame:
        """Compute the carry-over values for each slice of a split group from its other slices."""
        sort_key = f"struct({self._order})"
        summary_exprs = {
            name: spec.slice_summary.format(position=sort_key)
            for name, spec in scans.items()
        }
        summaries_df = rows.groupBy(*self._keys, "_slice").agg(
            *aliased_columns(**summary_exprs)
        )
        partition_clause = f"PARTITION BY {', '.join(self._keys)}" if self._keys else ""
        window = f"{partition_clause} ORDER BY _slice"
        carry_sql = ", ".join(
            f"{spec.across_slices.format(summary=name, window=window)} AS {name}"
            for name, spec in scans.items()
        )
        return summaries_df.selectExpr(
            *self._keys, "_slice", f"struct({carry_sql}) AS _carried"
        )

    def _sample_cuts(self, rows: int) -> list[Row]:
        """Return evenly spaced slice boundaries as JSON sort keys, from a bounded-size sample."""
        num_slices = min(math.ceil(rows / self._slice_rows), MAX_SLICES)
        if num_slices < 2:
            return []
        boundary_cols = aliased_columns(
            position=f"to_json(struct(*), {_JSON_OPTIONS})", key_hash=self._key_hash
        )
        sample = (
            self._positions.sample(
                min(1.0, num_slices * SAMPLES_PER_SLICE / rows), seed=0
            )
            .repartition(1)
            .sortWithinPartitions(*self._positions.columns)
            .select(*boundary_cols)
            .collect()
        )
        stride = max(1, math.ceil(len(sample) / num_slices))
        return sample[stride::stride]

    def _slice_of_row(self) -> str:
        """Return SQL for a row's slice index: the number of boundaries at or before the row.

        Rows in a group without boundaries get 0. The expression is a binary search over a constant
        array. The steps must stay inside one lambda: as a chain of projections, the optimizer
        would expand them into an exponentially large plan.
        """
        if not self._cuts:
            return "0"
        boundaries_json = literal(
            f"[{','.join(boundary.position for boundary in self._cuts)}]"
        )
        array_type = literal(ArrayType(self._positions.schema).json())
        boundaries = (
            f"sort_array(from_json({boundaries_json}, {array_type}, {_JSON_OPTIONS}))"
        )
        step_sizes = literal_list(
            1 << bit for bit in reversed(range(len(self._cuts).bit_length()))
        )
        can_advance = f"try_element_at({boundaries}, _passed + _step) <= _position"
        step_lambda = f"(_passed, _step) -> IF({can_advance}, _passed + _step, _passed)"
        search_lambda = f"_position -> aggregate(array({step_sizes}), 0, {step_lambda})"
        # Use a one-element array so the row's sort key is built once rather than at every step.
        sort_key_array = f"array(struct({', '.join(self._positions.columns)}))"
        return f"IF({self._is_cut}, transform({sort_key_array}, {search_lambda})[0], 0)"

"""Approximate customer ID statistics, computed in one scan without shuffling the IDs."""

from pyspark.sql import DataFrame

from holdfast.functions.sql import literal, aliased_columns, with_sql
from holdfast.functions.text import yes_flag
from holdfast.operators.coercion import nullify_missing_ids

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION_BITS = 14

# With this many counters, the count error is below 0.03% of the total row count.
MAX_TRACKED_IDS = 10_000
MIN_REPORTED_SHARE = 0.0015

# Per-partition sketches are merged in two stages: first in this many tasks, then in a single task.
MERGE_TASKS = 64
_MERGE_TASK_EXPR = f"spark_partition_id() % {MERGE_TASKS}"


def estimate_distinct_customers(records: DataFrame) -> DataFrame:
    """Estimate per-batch and cumulative distinct customer counts with HyperLogLog."""
    churned_id_expr = f"IF({yes_flag('churn_flag')} = 1, customer_id, NULL)"
    partial_sketches = (
        with_sql(nullify_missing_ids(records), task=_MERGE_TASK_EXPR)
        .groupBy("batch_id", "task")
        .agg(
            *aliased_columns(
                records="count(*)",
                seen=f"hll_sketch_agg(customer_id, {HLL_PRECISION_BITS})",
                churned=f"hll_sketch_agg({churned_id_expr}, {HLL_PRECISION_BITS})",
            )
        )
    )
    batch_sketches = partial_sketches.groupBy("batch_id").agg(
        *aliased_columns(
            records="sum(records)",
            seen="hll_union_agg(seen)",
            churned="hll_union_agg(churned)",
        )
    )
    # The unpartitioned window is safe because there is only one row per batch.
    cumulative_template = (
        "hll_sketch_estimate(hll_union_agg({}) OVER (ORDER BY batch_id))"
    )
    return batch_sketches.select(
        "batch_id",
        "records",
        *aliased_columns(
            batch_customers="hll_sketch_estimate(seen)",
            cumulative_customers=cumulative_template.format("seen"),
            ever_churned=cumulative_template.format("churned"),
        ),
    )


def find_frequent_ids(records: DataFrame) -> DataFrame:
    """Find heavy-hitter IDs with a frequent-items sketch, treating all missing IDs as one key.

    Every ID with at least 0.2% of the rows is reported, and none with under 0.1%.
    """
    # An empty string already counts as a missing ID, so it is a safe null sentinel in the sketch.
    sketch_expr = (
        f"approx_top_k_accumulate(coalesce(customer_id, ''), {MAX_TRACKED_IDS})"
    )
    partial_sketches = (
        with_sql(nullify_missing_ids(records), task=_MERGE_TASK_EXPR)
        .groupBy("task")
        .agg(*aliased_columns(records="count(*)", sketch=sketch_expr))
    )
    # Group by a constant so that empty input yields no rows instead of an unreadable sketch.
    merged_sketch = partial_sketches.groupBy(*aliased_columns(everything="true")).agg(
        *aliased_columns(
            records="sum(records)",
            sketch=f"approx_top_k_combine(sketch, {MAX_TRACKED_IDS})",
        )
    )
    counts = merged_sketch.selectExpr(
        "records", f"inline(approx_top_k_estimate(sketch, {MAX_TRACKED_IDS}))"
    )
    shares = counts.select(
        *aliased_columns(
            customer_id="nullif(item, '')",
            estimated_records="count",
            estimated_share="count / records",
        )
    )
    return shares.filter(f"estimated_share >= {literal(MIN_REPORTED_SHARE)}")

"""Reports on the concentration of revenue and customer lifetime value."""

from pyspark.sql import DataFrame

from holdfast.config import DEFAULT_SETTINGS, Settings
from holdfast.functions.numeric import exact_sum, round_six_decimals
from holdfast.functions.sql import case_when, literal, aliased_columns, with_sql
from holdfast.operators.joins import lookup_join
from holdfast.operators.measures import (
    MEASURE_INPUTS,
    finalize_measures,
    total_aggregates,
)
from holdfast.operators.ordering import PartitionedOrdering, row_number
from holdfast.operators.ranking import add_cumulative_totals
from holdfast.schema import SEGMENT_KEYS
from holdfast.storage.scratch import materialize

NUM_DECILES = 10
HOTSPOT_Z_THRESHOLD = 3


def rank_segments_by_loss(features: DataFrame) -> DataFrame:
    """Rank segments by lost revenue, with a z-score of their churn against the overall rate."""
    segments = features.groupBy(*SEGMENT_KEYS).agg(
        *aliased_columns(
            revenue_at_risk=exact_sum("monthly_revenue_at_risk"),
            members="count(*)",
            churned="sum(churn_flag)",
        )
    )
    segments = materialize(segments, "segments")
    base_rate = literal(segments.selectExpr("sum(churned) / sum(members)").first()[0])

    # Tied segments get the same rank and cumulative share, so group equal losses before ranking.
    losses = segments.groupBy("revenue_at_risk").agg(
        *aliased_columns(ties="count(*)", loss=exact_sum("revenue_at_risk"))
    )
    ranks = add_cumulative_totals(
        losses, amount="loss", members="ties", order=["-revenue_at_risk"]
    )
    z_score = f"try_divide(churned - members * {base_rate}, sqrt(members * {base_rate} * (1 - {base_rate})))"
    return lookup_join(
        segments, ranks, ["revenue_at_risk"], spread_by=SEGMENT_KEYS
    ).selectExpr(
        *SEGMENT_KEYS,
        "revenue_at_risk",
        "cumulative_members - ties + 1 AS loss_rank",
        "cumulative_share",
        f"{z_score} AS excess_churn_z",
        f"coalesce({z_score} > {HOTSPOT_Z_THRESHOLD}, false) AS is_hotspot",
    )


def compute_clv_deciles(
    features: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the measures per decile of projected lifetime value, with decile 1 the highest."""
    sort_keys = {
        "no_value": "projected_clv IS NULL",
        "falling_value": f"-{round_six_decimals('projected_clv')}",
        "no_id": "customer_id IS NULL",
    }
    customers = with_sql(features.select(*MEASURE_INPUTS), **sort_keys)
    row_count = customers.count()
    ordering = PartitionedOrdering(
        customers, [], [*sort_keys, "customer_id"], row_count
    )

    decile_size, remainder = divmod(row_count, NUM_DECILES)
    decile_expr = case_when(
        (f"place <= {decile * decile_size + min(decile, remainder)}", str(decile))
        for decile in range(1, NUM_DECILES + 1)
    )
    decile_totals = (
        ordering.scan(customers, place=row_number())
        .groupBy(*aliased_columns(decile=decile_expr))
        .agg(
            *aliased_columns(
                min_clv="min(projected_clv)", max_clv="max(projected_clv)"
            ),
            *total_aggregates(settings),
        )
    )
    return finalize_measures(decile_totals)

"""Union and upsert operators for landed exports and newly delivered records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import case_when, literal, aliased_columns
from holdfast.operators.coercion import nullify_missing_fields
from holdfast.operators.ordering import PartitionedOrdering, row_number
from holdfast.schema import DELIVERY_ORDER, EXPORT_ORDER, FIELDS
from holdfast.storage.scratch import materialize

# 'batch' sorts before 'file', so deliveries come after all exports.
UNION_ORDER = ("origin", "origin_id", "origin_row")


def append_deliveries(exported_df: DataFrame, delivered_df: DataFrame) -> DataFrame:
    """Append delivered records to exported records and add a zero-based ``row_position``."""

    def add_origin_columns(
        df: DataFrame, origin: str, order: tuple[str, str]
    ) -> DataFrame:
        origin_exprs = dict(zip(UNION_ORDER, (literal(origin), *order)))
        return df.select(*aliased_columns(**origin_exprs), *FIELDS)

    combined_df = add_origin_columns(
        nullify_missing_fields(exported_df), "batch", EXPORT_ORDER
    ).unionByName(
        add_origin_columns(
            materialize(delivered_df, "delivered"), "file", DELIVERY_ORDER
        )
    )
    numbered_df = PartitionedOrdering(combined_df, [], UNION_ORDER).scan(
        combined_df, place=row_number()
    )
    return numbered_df.selectExpr("place - 1 AS row_position", *UNION_ORDER, *FIELDS)


def upsert_customers(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Upsert source rows into the target by customer ID, recording each row's ``merge_action``.

    Both sides have one row per customer, so the join has no hot key. Null IDs match each other.
    """
    row_struct = f"struct({', '.join(FIELDS)})"
    target_structs_df = target_df.selectExpr(
        "customer_id AS kept_id", f"{row_struct} AS kept"
    )
    source_structs_df = source_df.selectExpr(
        "customer_id AS incoming_id", f"{row_struct} AS incoming"
    )
    action_expr = case_when(
        [
            ("kept IS NULL", "'inserted'"),
            ("incoming IS NULL", "'kept'"),
            ("kept <=> incoming", "'unchanged'"),
        ],
        otherwise="'updated'",
    )
    joined_df = target_structs_df.join(
        source_structs_df, F.expr("kept_id <=> incoming_id"), "full"
    )
    merged_df = joined_df.select(
        *aliased_columns(winner="coalesce(incoming, kept)", merge_action=action_expr)
    )
    return merged_df.select("winner.*", "merge_action")

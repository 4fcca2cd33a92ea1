"""Helpers for joining an operator's results back to its input rows.

The row key is ``doc_id`` plus the hash of the text. Different texts with a null or shared id
therefore get separate results, while duplicate rows share the same result.
"""

from pyspark.sql import DataFrame

from holdfast.operators.joins import broadcast_if_small, join_null_safe

ROW_KEY_COLUMNS = ("doc_id", "text_hash")
TEXT_HASH_EXPR = "xxhash64(coalesce(text, '')) AS text_hash"
TEXT_EXPR = "coalesce(text, '') AS text"


def to_keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Return the row key and the input columns, nested in a ``row`` struct to avoid name clashes."""
    return docs_df.selectExpr("doc_id", TEXT_HASH_EXPR, "struct(*) AS row")


def exclude_rows(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the documents whose row key is not in ``rejected_df``, preserving all columns."""
    rejected_keys_df = broadcast_if_small(rejected_df.select(*ROW_KEY_COLUMNS))
    return join_null_safe(
        to_keyed_rows(docs_df), rejected_keys_df, ROW_KEY_COLUMNS, "anti"
    ).select("row.*")

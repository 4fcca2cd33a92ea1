"""Point-in-time scored state of every customer as of each export.

Later exports include only some customers; the rest are forward-filled from their latest record. A
*spell* is one record plus the range of exports for which it is valid. Trend queries aggregate spells
before exploding them by export, which avoids generating a row per customer per export.

Exports are identified by *step*: their zero-based index among the available exports.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.config import DEFAULT_SETTINGS, Settings
from holdfast.functions.sql import array_literal, with_sql
from holdfast.operators.cleaning import filter_readable, score
from holdfast.operators.coercion import coerce_fields, nullify_missing_ids
from holdfast.operators.dedup import keep_last
from holdfast.operators.features import required_source_fields
from holdfast.operators.statistics import fit_statistics
from holdfast.schema import EXPORT_ORDER, require_fields
from holdfast.sources.tables import list_batch_ids
from holdfast.storage.scratch import materialize

SNAPSHOT_COLUMNS = (
    "churn_flag",
    "contract_type",
    "tenure_months",
    "monthly_charges",
    "churn_risk_score",
)

# A customer has at most one spell per export, regardless of record count. The hash only speeds
# up the sort, because ids share a common prefix.
CUSTOMER_SPELL_WINDOW = (
    "PARTITION BY xxhash64(customer_id), customer_id ORDER BY first_step"
)


@dataclass(frozen=True)
class History:
    """Scored spells, valid from ``first_step`` to ``last_step``, and the batch id of each step."""

    spells: DataFrame
    batches: tuple[int, ...]

    @classmethod
    def of(
        cls,
        records_df: DataFrame,
        columns: Iterable[str] = SNAPSHOT_COLUMNS,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> "History":
        """Build spells with the given fields and features for all customers with a non-null id.

        All spells are cleaned with statistics fitted on the current customers, so a difference
        between two exports reflects a real change in the customer. No customers are quarantined.
        """
        require_fields(records_df.columns)
        batch_ids = tuple(list_batch_ids(records_df))
        projected_df = nullify_missing_ids(
            records_df.select(*EXPORT_ORDER, *required_source_fields(columns, settings))
        )
        typed_df = coerce_fields(
            keep_last(projected_df, ["customer_id", "batch_id"], ["record_id"])
        )
        step_expr = (
            f"INT(array_position({array_literal(batch_ids, 'BIGINT')}, batch_id)) - 1"
        )
        spell_starts_df = with_sql(typed_df, first_step=step_expr)
        next_start = (
            f"lead(first_step, 1, {len(batch_ids)}) OVER ({CUSTOMER_SPELL_WINDOW})"
        )
        spell_ranges_df = with_sql(
            spell_starts_df.drop("batch_id"), last_step=f"{next_start} - 1"
        )
        spells_df = materialize(spell_ranges_df, "spells")

        current_df = filter_readable(
            spells_df.filter(f"last_step = {len(batch_ids) - 1}")
        )
        statistics = fit_statistics(current_df, settings)
        return cls(
            score(spells_df.filter("customer_id IS NOT NULL"), statistics, settings),
            batch_ids,
        )

    @property
    def final_step(self) -> int:
        """The step of the latest export."""
        return len(self.batches) - 1

    def batch_at(self, step: str) -> str:
        """Return a SQL expression that maps a step to its batch id."""
        return f"get({array_literal(self.batches, 'BIGINT')}, {step})"

    def per_export(self, ranges_df: DataFrame) -> DataFrame:
        """Explode each spell, or spell aggregate, into one row per ``step`` and ``batch_id``."""
        exploded_df = with_sql(
            ranges_df, step="explode(sequence(first_step, last_step))"
        )
        return with_sql(exploded_df, batch_id=self.batch_at("step"))

    def snapshots(self) -> DataFrame:
        """Return one row per export for each customer seen in or before that export."""
        return self.per_export(self.spells).select(
            "batch_id", "customer_id", "record_id", *SNAPSHOT_COLUMNS
        )


def write_snapshots(snapshots_df: DataFrame, path: str) -> DataFrame:
    """Write snapshots partitioned by export, then read back and return the full table.

    Dynamic partition overwrite replaces only the exports in ``snapshots_df``, so a single export
    can be backfilled on its own.
    """
    writer = snapshots_df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy="batch_id")
    table_df = snapshots_df.sparkSession.read.schema(snapshots_df.schema).parquet(path)
    return table_df.select(*snapshots_df.columns)

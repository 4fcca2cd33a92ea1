"""Encode customer columns as Spark ML feature vectors."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.actions import run_concurrently
from holdfast.functions.sql import array_literal, aliased_columns
from holdfast.operators.quantiles import (
    find_frequent_values,
    compute_column_quantiles,
    quantile_sql,
)

VECTOR = "features"

# Rarer categories get no one-hot feature, which caps a column at 200 features even on dirty data.
MIN_LABEL_SHARE = Fraction(1, 200)
KNOT_FRACTIONS = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)

# Maximum bytes of feature vectors that a task caches and scans in each training pass.
TASK_VECTOR_BYTES = 64 * 2**20


class OneHotEncoding(NamedTuple):
    """One-hot encoding of a column's frequent categories. Other values encode as all zeros."""

    field: str
    values: list[str]

    @property
    def width(self) -> int:
        """The number of encoded features."""
        return len(self.values)

    def terms(self) -> str:
        """Return SQL for the one-hot array, sliced from a zero-padded constant with a single 1."""
        padded_one_hot = array_literal(
            [0] * self.width + [1] + [0] * self.width, "DOUBLE"
        )
        return (
            f"slice({padded_one_hot}, {self.width + 2} - {self._place()}, {self.width})"
        )

    def effect(self, weights: Sequence[float]) -> str:
        """Return SQL for the dot product of the encoded features and ``weights``."""
        return f"get({array_literal([0.0, *weights], 'DOUBLE')}, {self._place()})"

    def _place(self) -> str:
        categories = array_literal(self.values, "STRING")
        return f"INT(coalesce(array_position({categories}, STRING({self.field})), 0))"


class PiecewiseLinearEncoding(NamedTuple):
    """Encoding of a numeric column as a null indicator plus a 0-to-1 ramp per knot interval.

    The ramps let a linear model fit a nonlinear effect. They are clamped beyond the outer knots, so
    sentinel values such as 9999 do not distort the fit.
    """

    field: str
    knots: list[float]

    @property
    def width(self) -> int:
        """The number of encoded features."""
        return max(len(self.knots), 1)

    def terms(self) -> str:
        """Return SQL for the array of encoded features.

        The lambda prevents Spark codegen from fusing the whole encoding into a single method, which
        would exceed the JVM's method size limit.
        """
        lower_knots = array_literal(self.knots[:-1], "DOUBLE")
        upper_knots = array_literal(self.knots[1:], "DOUBLE")
        ramp_expr = f"least(1D, greatest(0D, ({self.field} - _low) / (_high - _low)))"
        ramps = f"zip_with({lower_knots}, {upper_knots}, (_low, _high) -> {ramp_expr})"
        return f"concat(array(DOUBLE({self.field} IS NULL)), {ramps})"

    def effect(self, weights: Sequence[float]) -> str:
        """Return SQL for the dot product of the encoded features and ``weights``."""
        products = f"zip_with({self.terms()}, {array_literal(weights, 'DOUBLE')}, (_x, _w) -> _x * _w)"
        return f"aggregate({products}, 0D, (_sum, _product) -> _sum + _product)"


@dataclass(frozen=True)
class Encoding:
    """The frequent values of each categorical column and the knots of each numeric column.

    Fitting uses only the predictors, never the target. All encoded features are non-null and lie
    in [0, 1].
    """

    labels: dict[str, list[str]]
    knots: dict[str, list[float]]

    @classmethod
    def fit(
        cls, customers: DataFrame, labels: Sequence[str], numeric_columns: Sequence[str]
    ) -> "Encoding":
        """Compute the frequent categories and the knots, scanning each column once."""
        return cls(
            *run_concurrently(
                customers.sparkSession,
                lambda: find_frequent_values(customers, labels, MIN_LABEL_SHARE),
                lambda: distinct_quantiles(customers, numeric_columns, KNOT_FRACTIONS),
            )
        )

    @property
    def attributes(self) -> list[OneHotEncoding | PiecewiseLinearEncoding]:
        """The per-column encodings, in feature vector order."""
        one_hot_encodings = [
            OneHotEncoding(field, values) for field, values in self.labels.items()
        ]
        return one_hot_encodings + [
            PiecewiseLinearEncoding(field, knots) for field, knots in self.knots.items()
        ]

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return sum(attribute.width for attribute in self.attributes)

    def apply(self, customers: DataFrame) -> DataFrame:
        """Add the feature vector as Spark ML's default ``features`` column."""
        feature_exprs = ", ".join(attribute.terms() for attribute in self.attributes)
        return customers.withColumn(
            VECTOR, array_to_vector(F.expr(f"concat({feature_exprs})"))
        )

    def examples(
        self,
        customers: DataFrame,
        outcome: str,
        weight: str = "1",
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Build training rows with ``features``, ``label``, ``weight`` and the ``keep`` columns."""
        label_and_weight = aliased_columns(
            label=f"DOUBLE({outcome})", weight=f"DOUBLE({weight})"
        )
        return self.apply(self._spread(customers)).select(
            VECTOR, *label_and_weight, *keep
        )

    def _spread(self, customers: DataFrame) -> DataFrame:
        """Repartition based on the estimated size of the feature vectors, before building them.

        A vector is many times larger than its source row, so the input splits are too coarse.
        """
        min_partitions = math.ceil(
            customers.count() * 8 * self.width / TASK_VECTOR_BYTES
        )
        if min_partitions <= 1:
            return customers
        parallelism = customers.sparkSession.sparkContext.defaultParallelism
        return customers.repartition(
            math.ceil(min_partitions / parallelism) * parallelism
        )


def distinct_quantiles(
    customers: DataFrame, fields: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Return each numeric field's distinct quantiles, rounded to two decimals, sorted ascending."""
    numeric_df = customers.select(
        *aliased_columns(**{field: f"DOUBLE({field})" for field in fields})
    )
    quantile_exprs = ", ".join(
        f"round({quantile_sql(probability)}, 2)" for probability in probabilities
    )
    quantiles = compute_column_quantiles(
        numeric_df, fields, points=f"array({quantile_exprs})"
    )
    return {
        field: sorted(set(quantiles[field].points or ()) - {None}) for field in fields
    }

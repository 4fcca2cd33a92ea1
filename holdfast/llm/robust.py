"""Minimum covariance determinant (MCD) estimates for any number of cohorts, in pure Spark SQL.

The estimate is the mean and covariance of the most concentrated subset of a cohort, so outliers
cannot mask themselves by inflating it. It is computed with concentration steps (Rousseeuw and Van
Driessen 1999): select the rows closest to the current estimate, then refit on those rows.

Each step is a single pass over all cohorts. Rows are aggregated into narrow distance bins before
the shuffle, so a cohort of any size reduces to a few hundred rows and documents are never sorted.
"""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from holdfast.functions.sql import literal, aliased_columns, total, with_sql
from holdfast.operators.joins import estimate_fixed_width_bytes, lookup_join
from holdfast.storage.scratch import materialize

_BINS_PER_LOG_UNIT = 32
# Stop iterating once no log-determinant decreases by more than this.
_CONVERGENCE_TOLERANCE = 0.02
_REWEIGHTING_QUANTILE = 0.975


def chi_squared_cdf(value: float, dof: int) -> float:
    """Compute the chi-squared CDF using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    terms = range(int(4 * x) + 50)
    return sum(
        math.exp((shape + n) * math.log(x) - x - math.lgamma(shape + n + 1))
        for n in terms
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Return the squared Mahalanobis distance covering ``probability`` of a normal distribution."""
    low, high = 0.0, 200.0 + 4 * dof
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_squared_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


class RobustEstimates:
    """Reweighted MCD estimates per ``cohort``, fitted on a materialized table of ``vector`` arrays.

    ``support`` is the fraction of a cohort used for the raw estimate, including ties at the cutoff.
    The squares of ``floors`` are added to the variances, so a feature that is constant in most rows
    cannot make the covariance matrix singular. Cohorts with fewer than ``min_rows`` rows get no
    estimate.

    The fit is initialized from both the classical estimate and the median ball estimate (Olive and
    Hawkins 2010), and the result with the smaller determinant is selected. Early steps use fewer
    rows, so that the covariance shape is learned before a nearby outlier cluster can be included.
    ``table`` contains ``cohort``, ``rows``, ``center``, ``precision`` (row-major) and ``log_det``.
    """

    def __init__(
        self,
        points: DataFrame,
        floors: Sequence[float],
        support: float = 0.6,
        min_rows: int = 1,
        max_steps: int = 10,
    ) -> None:
        if not 0.5 <= support < 1:
            raise ValueError("support must be at least 0.5 and below 1")
        self._floors, self._size = floors, len(floors)
        self._pairs = list(product(range(self._size), repeat=2))
        self._points = points.select("cohort", "vector")

        estimates = materialize(
            self._starts().filter(f"rows >= {min_rows}"), "estimates"
        )
        self._bytes = estimate_fixed_width_bytes(
            estimates.count(), self._size * (self._size + 1) + 12
        )
        for fraction in (support / 4, support / 2, support):
            estimates = materialize(self._concentrate(estimates, fraction), "estimates")
        for _ in range(max_steps):
            estimates = materialize(self._concentrate(estimates, support), "estimates")
            if estimates.filter(
                f"earlier_log_det - log_det > {_CONVERGENCE_TOLERANCE}"
            ).isEmpty():
                break
        self.table = materialize(self._reweight(estimates), "estimates")

    def with_distance(self, df: DataFrame) -> DataFrame:
        """Add each ``vector``'s ``squared_distance`` from its ``cohort``, or null if unknown."""
        return self._measure(df, self.table, "left").select(
            *df.columns, "squared_distance"
        )

    def _starts(self) -> DataFrame:
        classical = self._estimate(
            self._points.groupBy("cohort").agg(
                *aliased_columns(**self._moments(), rows="count(*)")
            ),
            1.0,
        )
        # Rounding to a quarter of the floor keeps cardinality low and suffices for initial medians.
        bin_widths = [literal(floor / 4) for floor in self._floors]
        rounded_sql = ", ".join(
            f"rint(vector[{i}] / {width}) * {width}"
            for i, width in enumerate(bin_widths)
        )
        axis_values = self._points.selectExpr(
            "cohort", f"posexplode(array({rounded_sql})) AS (axis, value)"
        )
        cumulative_counts = with_sql(
            axis_values.groupBy("cohort", "axis", "value")
            .count()
            .repartition("cohort"),
            through="sum(count) OVER (PARTITION BY cohort, axis ORDER BY value)",
            rows="sum(count) OVER (PARTITION BY cohort, axis)",
        )
        medians = (
            f"min(IF(axis = {i} AND 2 * through >= rows, value, NULL))"
            for i in range(self._size)
        )
        diagonal_precision = ", ".join(
            literal((i == j) / self._floors[i] ** 2) for i, j in self._pairs
        )
        median_ball = cumulative_counts.groupBy("cohort").agg(
            *aliased_columns(
                rows="max(rows)",
                center=f"array({', '.join(medians)})",
                precision=f"array({diagonal_precision})",
                log_det="DOUBLE('inf')",
            )
        )
        return with_sql(classical, start="0").unionByName(
            with_sql(median_ball, start="1")
        )

    def _concentrate(self, estimates: DataFrame, support: float) -> DataFrame:
        moments = self._moments()
        bins = (
            self._measure(self._points, estimates)
            .groupBy(
                "cohort",
                "start",
                "rows",
                *aliased_columns(
                    earlier_log_det="log_det",
                    bin=f"floor({_BINS_PER_LOG_UNIT} * log1p(squared_distance))",
                ),
            )
            .agg(*aliased_columns(**moments))
        )
        support_moments = (
            with_sql(
                bins, nearer="sum(n) OVER (PARTITION BY cohort, start ORDER BY bin) - n"
            )
            .filter(f"nearer < {literal(support)} * rows")
            .groupBy("cohort", "start", "rows", "earlier_log_det")
            .agg(*aliased_columns(**{name: f"sum({name})" for name in moments}))
        )
        return self._estimate(support_moments, self._consistency(support))

    def _reweight(self, estimates: DataFrame) -> DataFrame:
        """Refit on all inliers of each cohort's lowest-determinant estimate."""
        rank_expr = "row_number() OVER (PARTITION BY cohort ORDER BY log_det, start)"
        best_estimates = with_sql(estimates, place=rank_expr).filter("place = 1")
        threshold = chi_squared_quantile(_REWEIGHTING_QUANTILE, self._size)
        inliers = self._measure(self._points, best_estimates).filter(
            f"squared_distance <= {literal(threshold)}"
        )
        moment_sums = inliers.groupBy("cohort", "rows").agg(
            *aliased_columns(**self._moments())
        )
        return self._estimate(moment_sums, self._consistency(_REWEIGHTING_QUANTILE))

    def _measure(
        self, df: DataFrame, estimates: DataFrame, how: str = "inner"
    ) -> DataFrame:
        joined = lookup_join(df, estimates, ["cohort"], df.columns, how, self._bytes)
        deviations = [f"(vector[{i}] - center[{i}])" for i in range(self._size)]
        terms = [
            f"{1 if i == j else 2} * precision[{i * self._size + j}] * {deviations[i]} * {deviations[j]}"
            for i, j in self._pairs
            if i <= j
        ]
        return with_sql(joined, squared_distance=f"abs({total(terms)})")

    def _moments(self) -> dict[str, str]:
        """Return the aggregate expressions needed to compute the mean and covariance."""
        return (
            {"n": "count(*)"}
            | {f"s_{i}": f"sum(vector[{i}])" for i in range(self._size)}
            | {
                f"s_{i}_{j}": f"sum(vector[{i}] * vector[{j}])"
                for i, j in self._pairs
                if i <= j
            }
        )

    def _consistency(self, fraction: float) -> float:
        """Return the covariance consistency factor for the central ``fraction`` of normal data."""
        return fraction / chi_squared_cdf(
            chi_squared_quantile(fraction, self._size), self._size + 2
        )

    def _estimate(self, moment_sums: DataFrame, scale: float) -> DataFrame:
        """Compute an estimate from moments. The sweep operator gives the negated matrix inverse."""
        size = self._size
        covariance = ", ".join(
            f"{literal(scale)} * (s_{min(i, j)}_{max(i, j)} - s_{i} * s_{j} / n) / n"
            f" + {literal((i == j) * self._floors[i] ** 2.0)}"
            for i, j in self._pairs
        )
        pivot = f"m.cells[k * {size + 1}]"
        row = f"at DIV {size}"
        column = f"at % {size}"
        cell_expr = (
            f"CASE WHEN {row} = k AND {column} = k THEN -1 / x "
            f"WHEN {row} = k OR {column} = k THEN x / {pivot} "
            f"ELSE x - m.cells[k * {size} + {row}] * m.cells[k * {size} + {column}] / {pivot} END"
        )
        sweep_expr = (
            f"aggregate(sequence(0, {size - 1}), struct(array({covariance}) AS cells, 0D AS log), "
            f"(m, k) -> struct(transform(m.cells, (x, at) -> {cell_expr}), m.log + ln({pivot})))"
        )
        return with_sql(
            with_sql(moment_sums, swept=sweep_expr),
            center=f"array({', '.join(f's_{i} / n' for i in range(size))})",
            precision="transform(swept.cells, x -> -x)",
            log_det="swept.log",
        ).drop("swept", *self._moments())

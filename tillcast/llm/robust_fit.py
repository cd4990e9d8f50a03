"""Minimum covariance determinant (MCD) estimation for many strata at once, in Spark SQL.

Runs the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999) on all points, from two
deterministic initial estimates. Each step selects the points nearest to the current estimate without
sorting them: moments are aggregated into narrow distance bins, and the nearest bins are summed.
Partial aggregation thus reduces a skewed stratum to a few hundred rows per task before the shuffle.

Points have a non-null ``stratum`` and the coordinates ``x0``, ``x1``, ... Every covariance matrix
is regularized by adding the identity, so coordinates should be scaled to units of the smallest
meaningful difference. A coordinate that is constant in a stratum cannot make the matrix singular.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, least, lit, log2, row_number

from tillcast.functions.columns import to_aliased_columns
from tillcast.llm import chi_square
from tillcast.operators import skew
from tillcast.sources import scratch

_FIT_KEY = ("stratum", "start")
_SHELLS_PER_DOUBLING = 16
_REWEIGHTING_QUANTILE = 0.975
_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class MinCovDetEstimator:
    """Estimate location and scatter from the most concentrated ``support`` fraction of each stratum.

    Iteration stops when no log-determinant decreases by at least ``tolerance``, or after
    ``max_steps`` steps.
    """

    dimensions: int
    support: float = 0.75
    tolerance: float = 0.01
    max_steps: int = 50

    def fit(self, points: DataFrame) -> DataFrame:
        """Return each stratum's reweighted means ``m0``, ... and Cholesky factor ``l0_0``, ..."""
        fits = scratch.stage_as_parquet(self._starts(points), "fits")
        can_broadcast = skew.is_broadcastable(fits)
        for _ in range(self.max_steps):
            scored = self.with_distance(points, fits, can_broadcast)
            fits = scratch.stage_as_parquet(self._concentrated(scored), "fits")
            if fits.filter(f"former_log_det - log_det >= {self.tolerance}").isEmpty():
                break
        rank = row_number().over(
            Window.partitionBy("stratum").orderBy("log_det", "start")
        )
        best_fits = fits.withColumn("rank", rank).filter("rank = 1")
        cutoff = chi_square.quantile(_REWEIGHTING_QUANTILE, self.dimensions)
        inliers = self.with_distance(points, best_fits, can_broadcast).filter(
            f"distance2 <= {cutoff}"
        )
        moment_sums = inliers.groupBy("stratum").agg(
            *to_aliased_columns(self._moments())
        )
        return scratch.stage_as_parquet(
            self._estimated(moment_sums, _REWEIGHTING_QUANTILE), "fits"
        )

    def with_distance(
        self, points: DataFrame, fits: DataFrame, known_small: bool = False
    ) -> DataFrame:
        """Add the squared Mahalanobis distance ``distance2``, or null if the stratum has no fit."""
        scored = skew.skew_join(points, fits, ["stratum"], known_small=known_small)
        for i in self._axes:
            substitution_terms = "".join(f" - l{i}_{j} * z{j}" for j in range(i))
            scored = scored.selectExpr(
                "*", f"(x{i} - m{i}{substitution_terms}) / l{i}_{i} AS z{i}"
            )
        sum_of_squares = " + ".join(f"z{i} * z{i}" for i in self._axes)
        return scored.selectExpr("*", f"{sum_of_squares} AS distance2")

    @property
    def _axes(self) -> range:
        return range(self.dimensions)

    @property
    def _cells(self) -> list[tuple[int, int]]:
        return [(i, j) for i in self._axes for j in range(i + 1)]

    def _moments(self) -> dict[str, str]:
        first_moments = {f"s{i}": f"sum(x{i})" for i in self._axes}
        second_moments = {f"s{i}_{j}": f"sum(x{i} * x{j})" for i, j in self._cells}
        return {"n": "count(*)"} | first_moments | second_moments

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build two initial estimates centered on the medians: one spherical, one scaled by IQR."""
        quartiles = {
            f"q{i}": f"percentile_approx(x{i}, array(.25, .5, .75))" for i in self._axes
        }
        scale_template = f"start * (q{{0}}[2] - q{{0}}[0]) / {_NORMAL_IQR}"
        return (
            points.groupBy("stratum")
            .agg(*to_aliased_columns(quartiles))
            .selectExpr("*", "explode(array(0, 1)) AS start")
            .selectExpr(
                *_FIT_KEY,
                "double('inf') AS log_det",
                *(f"q{i}[1] AS m{i}" for i in self._axes),
                *(
                    f"hypot(1, {scale_template.format(i)}) AS l{i}_{i}"
                    for i in self._axes
                ),
                *(f"0D AS l{i}_{j}" for i, j in self._cells if i != j),
            )
        )

    def _concentrated(self, scored: DataFrame) -> DataFrame:
        """Run one C-step: refit on the nearest points, giving the boundary bin a partial weight."""
        moments = self._moments()
        distance_bin = floor(
            _SHELLS_PER_DOUBLING * log2(col("distance2") + 1e-3)
        ).alias("shell")
        bin_moments = scored.groupBy(*_FIT_KEY, distance_bin).agg(
            *to_aliased_columns(moments | {"log_det": "max(log_det)"})
        )
        fit_window = Window.partitionBy(*_FIT_KEY)
        preceding_count = F.sum("n").over(fit_window.orderBy("shell")) - col("n")
        remaining_count = (
            ceil(self.support * F.sum("n").over(fit_window)) - preceding_count
        )
        moment_sums = (
            bin_moments.withColumn("part", least(remaining_count / col("n"), lit(1.0)))
            .filter("part > 0")
            .groupBy(*_FIT_KEY)
            .agg(
                F.max("log_det").alias("former_log_det"),
                *to_aliased_columns({name: f"sum(part * {name})" for name in moments}),
            )
        )
        return self._estimated(moment_sums, self.support)

    def _estimated(self, moment_sums: DataFrame, fraction: float) -> DataFrame:
        """Compute means and Cholesky factors from the moments of the nearest ``fraction`` of points."""
        cutoff = chi_square.quantile(fraction, self.dimensions)
        consistency_factor = fraction / chi_square.cdf(cutoff, self.dimensions + 2)
        fits = moment_sums.selectExpr("*", *(f"s{i} / n AS m{i}" for i in self._axes))

        def build_residual_sql(i: int, j: int) -> str:
            covariance = (
                f"{consistency_factor}D * (s{i}_{j} / n - m{i} * m{j}) + {int(i == j)}"
            )
            return covariance + "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))

        for j in self._axes:
            pivot = f"sqrt({build_residual_sql(j, j)})"
            cholesky_exprs = (
                f"({build_residual_sql(i, j)}) / {pivot} AS l{i}_{j}"
                for i in self._axes[j:]
            )
            fits = fits.selectExpr("*", *cholesky_exprs)
        log_det = " + ".join(f"2 * ln(l{i}_{i})" for i in self._axes)
        return fits.selectExpr("*", f"{log_det} AS log_det").drop(*self._moments())

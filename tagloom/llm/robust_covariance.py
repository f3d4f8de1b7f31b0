"""Minimum covariance determinant (MCD) estimation for many groups at once (Rousseeuw and Van Driessen, 1999).

A group's estimate is the mean and covariance of the half of its points with the smallest covariance determinant.
A *concentration step* (C-step) refits on the half nearest to the current estimate and never increases the determinant.
Each step is one aggregation over all points: moments are summed in narrow distance bins, and each group's bins are
selected in order of increasing distance. A group of any size therefore reaches its task as a few hundred rows.

The identity matrix is added to every covariance, as in the regularized estimator of Boudt et al. (2020). Scale each
coordinate so that one unit is a negligible difference; a coordinate that is constant for most points is then harmless.
"""

import math
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tagloom.scaling.scratch import stored
from tagloom.scaling.skew import broadcast_or_salted_join

# Bins are 2% wide in squared distance. The boundary bin gets the fractional weight needed to complete the half.
_BINS_PER_LOG_UNIT = 50
# A fit has converged when a step lowers its log determinant by less than this.
_CONVERGENCE_TOLERANCE = 0.01
# The final estimate uses all points whose squared distance from the best fit is within this chi-squared quantile.
_REWEIGHTING_QUANTILE = 0.975


def chi_squared_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-squared CDF with `dof` degrees of freedom at `value`."""
    half = value / 2
    probability = math.erf(math.sqrt(half)) if dof % 2 else 1 - math.exp(-half)
    for k in range(2 - dof % 2, dof, 2):
        probability -= half ** (k / 2) * math.exp(-half) / math.gamma(k / 2 + 1)
    return probability


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Invert `chi_squared_cdf` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_squared_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


@dataclass(frozen=True)
class Estimates:
    """A table of `count` rows with each `cohort`'s location `m<i>` and covariance Cholesky factor `l<i>_<j>`."""

    table: DataFrame
    count: int
    dimensions: int

    def with_distance(self, points: DataFrame, how: str = "inner") -> DataFrame:
        """Join each point to its cohort's estimates and add its squared Mahalanobis `distance`."""
        df = broadcast_or_salted_join(
            points, self.table, self.count * len(self.table.columns), ["cohort"], how
        )
        for i in range(self.dimensions):
            solved_terms = "".join(f" - l{i}_{j} * z{j}" for j in range(i))
            df = df.selectExpr("*", f"(x{i} - m{i}{solved_terms}) / l{i}_{i} AS z{i}")
        return df.selectExpr(
            "*",
            " + ".join(f"z{i} * z{i}" for i in range(self.dimensions)) + " AS distance",
        )


def fit_robust_estimates(points: DataFrame, dimensions: int) -> Estimates:
    """Fit each non-null `cohort` of `points`, whose coordinates are `x0`, `x1` and so on. `points` is read many times.

    Each cohort is initialized twice: from its coordinate-wise median and from its empirical mean and covariance.
    C-steps run until both fits converge, and the one with the smaller determinant is reweighted.
    """
    fitter = _Fitter(points, dimensions)
    unconverged = fitter.keep(
        fitter.ordinary_start().unionByName(fitter.median_start())
    )
    steps = None
    while unconverged.count:
        progress = Observation()
        step = stored(
            fitter.concentrate(unconverged).observe(
                progress, F.count_if(~F.col("settled")).alias("moving")
            )
        )
        steps = step if steps is None else steps.unionByName(step)
        unconverged = Estimates(
            step.filter("NOT settled").drop("settled"),
            progress.get["moving"],
            dimensions,
        )
    if steps is None:
        return unconverged
    rank_sql = "row_number() OVER (PARTITION BY cohort ORDER BY round(log_det, 9), start) AS rank"
    best_fits = fitter.keep(
        steps.filter("settled").selectExpr("*", rank_sql).filter("rank = 1")
    )
    return fitter.keep(fitter.reweight(best_fits))


class _Fitter:
    def __init__(self, points: DataFrame, dimensions: int):
        self.points = points
        self.dimensions = dimensions
        self.axes = range(dimensions)
        self.pairs = [(i, j) for j, i in combinations_with_replacement(self.axes, 2)]
        terms = {"n": "1D"} | {f"s{i}": f"x{i}" for i in self.axes}
        terms |= {f"s{i}_{j}": f"x{i} * x{j}" for i, j in self.pairs}
        self.moments = list(terms)
        self.sums = [F.expr(f"sum({term}) AS {name}") for name, term in terms.items()]
        self.shape = [
            *(f"m{i}" for i in self.axes),
            *(f"l{i}_{j}" for i, j in self.pairs),
        ]

    def keep(self, estimates: DataFrame) -> Estimates:
        table = stored(estimates)
        return Estimates(table, table.count(), self.dimensions)

    def ordinary_start(self) -> DataFrame:
        fitted = self._factorized(self.points.groupBy("cohort").agg(*self.sums), 1.0)
        return fitted.selectExpr(
            "cohort", "'mean' AS start", *self.shape, "double('inf') AS log_det"
        )

    def median_start(self) -> DataFrame:
        """Initialize from medians computed on a histogram of the coordinates rounded to 0.1."""
        rounded_sql = ", ".join(f"rint(x{i} * 10) / 10" for i in self.axes)
        counts = self.points.selectExpr(
            "cohort", f"posexplode(array({rounded_sql})) AS (axis, value)"
        )
        counts = counts.groupBy("cohort", "axis", "value").count().repartition("cohort")
        sum_sql = "sum(count) OVER (PARTITION BY cohort, axis"
        upper_half = counts.selectExpr(
            "*", f"2 * {sum_sql} ORDER BY value) >= {sum_sql}) AS upper"
        ).filter("upper")
        medians = upper_half.groupBy("cohort").agg(
            *(F.expr(f"min(IF(axis = {i}, value, NULL)) AS m{i}") for i in self.axes)
        )
        identity = [f"{int(i == j)}D AS l{i}_{j}" for i, j in self.pairs]
        return medians.selectExpr(
            "*", "'median' AS start", *identity, "double('inf') AS log_det"
        )

    def concentrate(self, estimates: Estimates) -> DataFrame:
        fit_keys = ["cohort", "start", "log_det"]
        distance_bin = F.expr(f"floor(log1p(distance) * {_BINS_PER_LOG_UNIT}) AS shell")
        bins = (
            estimates.with_distance(self.points)
            .groupBy(*fit_keys, distance_bin)
            .agg(*self.sums)
        )
        support_size = f"floor((sum(n) OVER (PARTITION BY cohort, start) + {self.dimensions + 1}) / 2)"
        preceding_count = "sum(n) OVER (PARTITION BY cohort, start ORDER BY shell) - n"
        weighted = bins.selectExpr(
            "*", f"least(1, ({support_size} - ({preceding_count})) / n) AS weight"
        ).filter("weight > 0")
        moments = weighted.groupBy(*fit_keys).agg(
            *(F.expr(f"sum(weight * {name}) AS {name}") for name in self.moments)
        )
        log_det = " + ".join(f"2 * ln(l{i}_{i})" for i in self.axes)
        return self._factorized(moments, 0.5).selectExpr(
            "cohort",
            "start",
            *self.shape,
            f"{log_det} > log_det - {_CONVERGENCE_TOLERANCE} AS settled",
            f"{log_det} AS log_det",
        )

    def reweight(self, estimates: Estimates) -> DataFrame:
        is_inlier = F.col("distance") <= chi_squared_quantile(
            _REWEIGHTING_QUANTILE, self.dimensions
        )
        moments = (
            estimates.with_distance(self.points)
            .filter(is_inlier)
            .groupBy("cohort")
            .agg(*self.sums)
        )
        return self._factorized(moments, _REWEIGHTING_QUANTILE).select(
            "cohort", *self.shape
        )

    def _factorized(self, moments: DataFrame, support_fraction: float) -> DataFrame:
        """Add the mean and Cholesky factor, corrected for truncating a normal to its central `support_fraction`."""
        correction = support_fraction / chi_squared_cdf(
            chi_squared_quantile(support_fraction, self.dimensions), self.dimensions + 2
        )
        df = moments.selectExpr("*", *(f"s{i} / n AS m{i}" for i in self.axes))

        def residual_sql(i: int, j: int) -> str:
            solved_terms = "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))
            return f"{correction}D * (s{i}_{j} / n - m{i} * m{j}){solved_terms}"

        for j in self.axes:
            df = df.selectExpr("*", f"sqrt(1 + {residual_sql(j, j)}) AS l{j}_{j}")
            df = df.selectExpr(
                "*",
                *(
                    f"({residual_sql(i, j)}) / l{j}_{j} AS l{i}_{j}"
                    for i in self.axes
                    if i > j
                ),
            )
        return df

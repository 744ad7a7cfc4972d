"""Minimum covariance determinant (MCD) estimation for any number of groups in parallel.

Implements the C-step algorithm of Rousseeuw and Van Driessen (1999) with deterministic
initialization and ridge regularization. Only built-in Spark functions are used, even for the matrix
algebra: each step is one partial aggregation over the rows, and no group is ever collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.scratch import ScratchSpace
from millrace.operators.frames import MAX_BROADCAST_BYTES

# Bins per unit of log distance. Histograms rank rows without a sort and can be merged exactly.
_BINS_PER_UNIT = 16
# Stop iterating when no cohort's log determinant decreases by more than this per dimension.
_CONVERGENCE_TOLERANCE = 0.01
_REWEIGHTING_LEVEL = 0.975


def chi_square_quantile(level: float, dimensions: int) -> float:
    """Return the Wilson-Hilferty approximation of a chi-square quantile."""
    variance = 2 / (9 * dimensions)
    return (
        dimensions
        * (1 - variance + NormalDist().inv_cdf(level) * math.sqrt(variance)) ** 3
    )


@dataclass(frozen=True)
class MinimumCovariance:
    """Fits a robust mean and covariance matrix to the vectors ``x`` of each ``cohort``.

    ``support`` is the fraction of each cohort assumed to be inliers. ``floors`` holds one standard
    deviation per dimension. Their squares are added to the covariance diagonal so that a nearly
    constant dimension does not make the matrix singular.
    """

    floors: Sequence[float]
    support: float = 0.6
    max_steps: int = 20

    def distances(
        self, vectors: DataFrame, training: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Add the squared Mahalanobis ``distance``, or null for cohorts without training rows."""
        n_dims = len(self.floors)
        # Weight the boundary bin fractionally so the subset matches the support fraction exactly.
        support_weight = f"greatest(0, least(1, ({self.support} - below) / share))"
        model = scratch.write(
            self._around_medians(training).withColumn("log_det", F.lit(math.inf))
        )
        for _ in range(self.max_steps):
            bins = self._histogram(self._measured(training, model, scratch))
            previous_model = model
            model = scratch.write(self._estimate(bins, support_weight))
            improvement = previous_model["log_det"] - model["log_det"]
            converged = (
                model.join(previous_model, "cohort")
                .where(improvement > n_dims * _CONVERGENCE_TOLERANCE)
                .isEmpty()
            )
            scratch.drop(previous_model)
            if converged:
                break

        # Reweighting step: the MCD subset underestimates the covariance, so refit on all inliers
        # after rescaling the distances to match the median expected for normally distributed data.
        scale = f"greatest(1, median / {chi_square_quantile(0.5, n_dims)})"
        inlier_weight = f"int(nearest <= {scale} * {chi_square_quantile(_REWEIGHTING_LEVEL, n_dims)})"
        bins = self._histogram(self._measured(training, model, scratch))
        return self._measured(
            vectors, scratch.write(self._estimate(bins, inlier_weight)), scratch
        )

    def _pairs(self) -> list[tuple[int, int]]:
        return [(i, j) for i in range(len(self.floors)) for j in range(i + 1)]

    def _around_medians(self, vectors: DataFrame) -> DataFrame:
        """Initialize with per-dimension medians and a diagonal covariance from ``floors``."""
        values = vectors.select("cohort", F.posexplode("x").alias("axis", "value"))
        bin_width = F.lit(list(self.floors))[F.col("axis")] / 4
        bins = values.groupBy(
            "cohort",
            "axis",
            (F.round(F.col("value") / bin_width) * bin_width).alias("at"),
        )
        axis_window = Window.partitionBy("cohort", "axis")
        cdf = F.sum("count").over(axis_window.orderBy("at")) / F.sum("count").over(
            axis_window
        )
        upper_half = bins.count().withColumn("share", cdf).where("share >= 0.5")
        median_exprs = [
            f"min(if(axis = {i}, at, null)) as mean_{i}"
            for i in range(len(self.floors))
        ]
        medians = upper_half.groupBy("cohort").agg(*map(F.expr, median_exprs))
        return self._factored(
            medians.selectExpr("*", *[f"0D as cov_{i}_{j}" for i, j in self._pairs()])
        )

    def _histogram(self, scored: DataFrame) -> DataFrame:
        """Aggregate moments by cohort and distance bin, adding the fraction ``below`` and median."""
        agg_exprs = [f"sum(x[{i}]) as sum_{i}" for i in range(len(self.floors))]
        agg_exprs += [f"sum(x[{i}] * x[{j}]) as sum_{i}_{j}" for i, j in self._pairs()]
        distance_bin = F.floor(F.log(F.col("distance") + 0.01) * _BINS_PER_UNIT).alias(
            "bin"
        )
        agg_exprs += ["count(*) as size", "min(distance) as nearest"]
        cohort_window = Window.partitionBy("cohort")
        return (
            scored.groupBy("cohort", distance_bin)
            .agg(*map(F.expr, agg_exprs))
            .withColumn("share", F.col("size") / F.sum("size").over(cohort_window))
            .withColumn(
                "below",
                F.sum("share").over(cohort_window.orderBy("bin")) - F.col("share"),
            )
            .withColumn(
                "median",
                F.max(F.expr("if(below <= 0.5, nearest, null)")).over(cohort_window),
            )
        )

    def _estimate(self, bins: DataFrame, weight_expr: str) -> DataFrame:
        def build_mean_expr(name: str) -> str:
            return f"sum(weight * {name}) / sum(weight * size)"

        moment_exprs = [
            f"{build_mean_expr(f'sum_{i}')} as mean_{i}"
            for i in range(len(self.floors))
        ]
        moment_exprs += [
            f"{build_mean_expr(f'sum_{i}_{j}')} as raw_{i}_{j}"
            for i, j in self._pairs()
        ]
        covariance_exprs = [
            f"raw_{i}_{j} - mean_{i} * mean_{j} as cov_{i}_{j}"
            for i, j in self._pairs()
        ]
        grouped = bins.withColumn("weight", F.expr(weight_expr)).groupBy("cohort")
        return self._factored(
            grouped.agg(*map(F.expr, moment_exprs)).selectExpr("*", *covariance_exprs)
        )

    def _factored(self, moments: DataFrame) -> DataFrame:
        """Return the means and the regularized covariance's Cholesky factor and log determinant."""
        for i, j in self._pairs():
            residual = " - ".join(
                [f"cov_{i}_{j}", *(f"low_{i}_{k} * low_{j}_{k}" for k in range(j))]
            )
            entry = (
                f"sqrt({residual} + {self.floors[i] ** 2:e})"
                if i == j
                else f"({residual}) / low_{j}_{j}"
            )
            moments = moments.selectExpr("*", f"{entry} as low_{i}_{j}")
        axes = range(len(self.floors))
        log_det = " + ".join(f"2 * ln(low_{i}_{i})" for i in axes)
        model_cols = [f"mean_{i}" for i in axes] + [
            f"low_{i}_{j}" for i, j in self._pairs()
        ]
        return moments.selectExpr("cohort", *model_cols, f"{log_det} as log_det")

    def _measured(
        self, vectors: DataFrame, model: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        can_broadcast = scratch.size(model) <= MAX_BROADCAST_BYTES // 4
        joined = vectors.join(
            F.broadcast(model) if can_broadcast else model, "cohort", "left"
        )
        axes = range(len(self.floors))
        for i in axes:
            residual = " - ".join(
                [f"x[{i}] - mean_{i}", *(f"low_{i}_{k} * z_{k}" for k in range(i))]
            )
            joined = joined.selectExpr("*", f"({residual}) / low_{i}_{i} as z_{i}")
        distance = F.expr(" + ".join(f"z_{i} * z_{i}" for i in axes))
        return joined.select(*vectors.columns, distance.alias("distance"))

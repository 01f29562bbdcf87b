"""Minimum-covariance-determinant estimates for any number of strata, in built-in functions only.

The estimate is the mean and covariance of the half of the points whose covariance has the least
determinant. Concentration steps approach it (Rousseeuw and Van Driessen, 1999) from deterministic
starts (Hubert, Rousseeuw and Verdonck, 2012). All points take part in every step: they are summed
into thin rings of distance before the shuffle, so no stratum is ever sorted or gathered.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnan, lit, log2, percentile_approx, struct

from clickmart.operators.joins import lookup_join
from clickmart.sources.scratch import TempTables, materialize

SUPPORT_FRACTION = 0.5
REWEIGHTING_LEVEL = 0.975
TOLERANCE = 0.01
"""A start has settled once a step lowers its log determinant by less than this."""

_BINS_PER_DOUBLING = 8


def chi_square_cdf(dimensions: int, squared_distance: float) -> float:
    """The share of a normal distribution that lies within a squared Mahalanobis distance."""
    half, shape = squared_distance / 2, dimensions / 2
    powers = (shape + term for term in range(int(squared_distance) + 100))
    return sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(dimensions: int, share: float) -> float:
    """The inverse of `chi_square_share`."""
    low, high = 0.0, 200.0 + 4 * dimensions
    while high - low > 1e-9:
        middle = (low + high) / 2
        if chi_square_cdf(dimensions, middle) < share:
            low = middle
        else:
            high = middle
    return high


class RobustCovariance:
    """Fits points that have a `stratum` and the coordinates `x0`, `x1` and so on.

    `least_spreads` has a standard deviation per coordinate, whose square is added to each variance.
    That keeps an estimate regular where most points agree in a coordinate.
    """

    def __init__(self, least_spreads: Sequence[float]):
        self._spreads = least_spreads
        self._axes = range(len(least_spreads))
        self._pairs = list(combinations_with_replacement(self._axes, 2))
        self.coordinates = [f"x{axis}" for axis in self._axes]
        self._terms = {"n": "1D"} | {f"s{i}": f"x{i}" for i in self._axes}
        self._terms |= {f"s{i}_{j}": f"x{i} * x{j}" for i, j in self._pairs}

    def squared_distance(self) -> Column:
        """Of a point from the estimate that it has been joined to."""
        terms = (
            f"{1 if i == j else 2} * inverse[{i * len(self._axes) + j}]"
            f" * (x{i} - center[{i}]) * (x{j} - center[{j}])"
            for i, j in self._pairs
        )
        return expr(f"greatest({' + '.join(terms)}, 0D)")

    def fit(self, points: DataFrame) -> DataFrame:
        """Per `stratum`: the reweighted `center`, and the `inverse` of the covariance, by rows.

        `points` is read once per step, so it should be stored.
        """
        with TempTables(points.sparkSession) as working:
            fits = working.store(self._starts(points))
            while not (moving := fits.filter("NOT settled")).isEmpty():
                stepped = fits.filter("settled").unionByName(
                    self._concentrate(points, moving)
                )
                spent, fits = fits, working.store(stepped.hint("rebalance"))
                working.drop(spent)
            least = F.min(struct("log_determinant", "start", "center", "covariance"))
            best = (
                fits.groupBy("stratum")
                .agg(least.alias("best"))
                .select("stratum", "best.*")
            )
            raw = working.store(
                self._inverted(best, self._consistency(SUPPORT_FRACTION))
            )
            limit = chi_square_quantile(len(self._axes), REWEIGHTING_LEVEL)
            measured = lookup_join(points, raw, ["stratum"], store=False)
            near = measured.filter(self.squared_distance() <= limit)
            moments = self._moments(
                near.groupBy("stratum").agg(*self._sums()), "stratum"
            )
            final = self._inverted(moments, self._consistency(REWEIGHTING_LEVEL))
            return materialize(final.select("stratum", "center", "inverse"))

    def _sums(self) -> list[Column]:
        return [expr(f"sum({term}) AS {name}") for name, term in self._terms.items()]

    def _moments(self, sums: DataFrame, *kept: str) -> DataFrame:
        center = ", ".join(f"s{i} / n" for i in self._axes)
        cells = (sorted((row, column)) for row in self._axes for column in self._axes)
        covariance = ", ".join(f"(s{i}_{j} - s{i} * s{j} / n) / n" for i, j in cells)
        return sums.selectExpr(
            *kept, f"array({center}) center", f"array({covariance}) covariance"
        )

    def _starts(self, points: DataFrame) -> DataFrame:
        """The plain mean and covariance, and the medians with the quartile spreads."""
        quartiles = [f"q{axis}" for axis in self._axes]
        found = [
            percentile_approx(coordinate, [0.25, 0.5, 0.75], 200).alias(name)
            for coordinate, name in zip(self.coordinates, quartiles)
        ]
        medians = ", ".join(f"{name}[1]" for name in quartiles)
        spreads = ", ".join(
            f"pow(({row}[2] - {row}[0]) / 1.349, 2)" if row == column else "0D"
            for row in quartiles
            for column in quartiles
        )
        sums = points.groupBy("stratum").agg(*self._sums(), *found)
        starts = self._moments(sums, "stratum", *quartiles).selectExpr(
            "stratum",
            f"stack(2, 'mean', center, covariance, 'median', array({medians}), array({spreads}))"
            " AS (start, center, covariance)",
        )
        unranked = {"log_determinant": lit(math.inf), "settled": lit(False)}
        return self._inverted(starts).withColumns(unranked)

    def _concentrate(self, points: DataFrame, fits: DataFrame) -> DataFrame:
        """Refit each start on the half of its stratum that lies nearest to it."""
        fits = fits.withColumnRenamed("log_determinant", "before")
        fit = ["stratum", "start", "before"]
        ring = F.floor(_BINS_PER_DOUBLING * log2(self.squared_distance() + 0.01)).alias(
            "ring"
        )
        measured = lookup_join(points, fits, ["stratum"], store=False)
        rings = measured.groupBy(*fit, ring).agg(*self._sums())
        whole = Window.partitionBy(fit)
        nearer = F.sum("n").over(whole.orderBy("ring")) - col("n")
        wanted = (SUPPORT_FRACTION * F.sum("n").over(whole) - nearer) / col("n")
        shares = rings.withColumn("share", F.least(wanted, lit(1.0))).filter(
            "share > 0"
        )
        sums = [expr(f"sum(share * {name}) AS {name}") for name in self._terms]
        refitted = self._inverted(self._moments(shares.groupBy(fit).agg(*sums), *fit))
        settled = col("before") - col("log_determinant") < TOLERANCE
        return refitted.withColumn("settled", settled | isnan("log_determinant")).drop(
            "before"
        )

    def _consistency(self, share: float) -> float:
        """By how much the innermost `share` of normal points understates their covariance."""
        size = len(self._axes)
        return share / chi_square_cdf(size + 2, chi_square_quantile(size, share))

    def _inverted(self, fits: DataFrame, factor: float = 1.0) -> DataFrame:
        """Add `inverse` and `log_determinant` of the scaled covariance, by sweeping each pivot."""
        size = len(self._axes)
        floors = (
            self._spreads[i] ** 2 * (i == j) for i in self._axes for j in self._axes
        )
        floor = f"array({', '.join(f'{value}D' for value in floors)})"
        regular = (
            f"zip_with(covariance, {floor}, (own, least) -> {factor}D * own + least)"
        )
        row = f"int(at DIV {size})"
        column = f"at % {size}"
        pivot = f"swept.cells[k * {size + 1}]"
        crossing = (
            f"swept.cells[{row} * {size} + k] * swept.cells[k * {size} + {column}]"
        )
        inverted = f"""aggregate(
            sequence(0, {size - 1}),
            named_struct('cells', {regular}, 'log_determinant', 0D),
            (swept, k) -> named_struct(
                'cells', transform(swept.cells, (cell, at) -> CASE
                    WHEN {row} = k AND {column} = k THEN -1 / cell
                    WHEN {row} = k OR {column} = k THEN cell / {pivot}
                    ELSE cell - {crossing} / {pivot} END),
                'log_determinant', swept.log_determinant + ln({pivot})),
            swept -> named_struct(
                'inverse', transform(swept.cells, cell -> -cell),
                'log_determinant', swept.log_determinant))"""
        return fits.drop("log_determinant").selectExpr(
            "*", f"inline(array({inverted}))"
        )

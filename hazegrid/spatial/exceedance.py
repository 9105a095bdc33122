"""Prediction intervals and PM2.5 exceedance probabilities for kriged cells, calibrated on leave-one-out errors.

Kriging variance is correct on average but dominated by rare spikes, so a normal distribution with that variance is
too wide for typical hours and too narrow for spikes. An empirical error distribution is fitted instead: each
station-hour is predicted from the other stations, its error is divided by the predicted standard deviation, and these
scores are binned. Only the histogram is collected to the driver, and each cell's probability is looked up from it.
"""

from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazegrid.functions.index_proxy import HIGH_PM25, exceeds_threshold
from hazegrid.functions.vocabulary import constant
from hazegrid.spatial.exposure import area_weighted_mean, region_exposure
from hazegrid.spatial.grid import CITY_GRID, Grid

COVERAGE = 0.9

# Bins are uniform in asinh(score): under 0.01 standard deviations wide near zero, covering scores up to +/-1,490.
_BINS, _REACH = 2048, 8.0
_BIN_EDGES = np.linspace(-_REACH, _REACH, _BINS + 1)
_NORMAL_CDF = np.array([NormalDist().cdf(score) for score in np.sinh(_BIN_EDGES)])

# Pseudo-count of the normal prior, so a network with few or no scores still gets a usable distribution.
_PRIOR_SCORES = 20

# Errors are autocorrelated, so whole stations are held out. Small folds keep the fitted distribution representative.
_FOLDS = 10


@dataclass(frozen=True)
class ErrorDistribution:
    """Empirical distribution of scores (standardized errors), built from histogram ``counts``."""

    counts: np.ndarray

    def quantile(self, probability: float) -> float:
        """Return the score at the given cumulative probability."""
        return float(np.sinh(np.interp(probability, self._shares_below(), _BIN_EDGES)))

    def share_above(self, score: Column) -> Column:
        """Return the fraction of scores above ``score`` (the survival function), interpolated within its bin."""
        cdf = constant(self._shares_below().tolist(), "array<double>")
        bin_idx = _bin_index(score)
        lower_cdf = F.get(cdf, bin_idx)
        upper_cdf = F.get(cdf, bin_idx + 1)
        return 1 - (
            lower_cdf + (_bin_position(score) - bin_idx) * (upper_cdf - lower_cdf)
        )

    def outlook(
        self, threshold: float = HIGH_PM25, coverage: float = COVERAGE
    ) -> dict[str, Column]:
        """Build prediction interval and exceedance probability columns from ``value`` and a positive ``variance``.

        ``lower`` and ``upper`` bound an interval with the given ``coverage`` and are clipped at zero. ``high_chance``
        is the exceedance probability. Calibration is marginal over all locations and hours, not conditional on each.
        """
        if not 0 < coverage < 1:
            raise ValueError("The coverage of an interval must lie between 0 and 1.")
        value = F.col("value")
        stddev = F.sqrt("variance")
        tail = (1 - coverage) / 2
        return {
            "lower": F.greatest(value + self.quantile(tail) * stddev, F.lit(0.0)),
            "upper": F.greatest(value + self.quantile(1 - tail) * stddev, F.lit(0.0)),
            "high_chance": self.share_above((threshold - value) / stddev),
        }

    def _shares_below(self) -> np.ndarray:
        """Return the CDF at each bin edge, smoothed with the normal prior."""
        cumulative_counts = (
            np.concatenate([[0], self.counts.cumsum()]) + _PRIOR_SCORES * _NORMAL_CDF
        )
        return cumulative_counts / cumulative_counts[-1]


@dataclass(frozen=True)
class Calibration:
    """Score histograms for each of the station ``folds``, kept separate for cross-validation."""

    folds: np.ndarray

    @classmethod
    def fit(cls, predictions: DataFrame) -> "Calibration":
        """Build per-fold score histograms from rows of ``location_id``, ``actual``, ``value`` and ``variance``."""
        score = (F.col("actual") - F.col("value")) / F.sqrt("variance")
        folds = np.zeros((_FOLDS, _BINS))
        for fold, bin_idx, count in (
            predictions.groupBy(_fold_index(), _bin_index(score)).count().collect()
        ):
            folds[fold, bin_idx] = count
        return cls(folds)

    @property
    def curve(self) -> ErrorDistribution:
        """The error distribution pooled across all stations."""
        return ErrorDistribution(self.folds.sum(axis=0))

    def scorecard(
        self,
        predictions: DataFrame,
        threshold: float = HIGH_PM25,
        coverage: float = COVERAGE,
    ) -> DataFrame:
        """Return one row of out-of-fold metrics for each of the ``calibrated`` and ``normal`` distributions.

        A good distribution has empirical coverage (``covered``) close to ``coverage``, a small interval ``mean_width``
        and a low ``brier`` score, the mean squared error of its exceedance probabilities.
        """

        def build_forecast(label: str, counts: np.ndarray) -> Column:
            columns = ErrorDistribution(counts).outlook(threshold, coverage)
            return F.struct(
                F.lit(label).alias("curve"),
                *(column.alias(name) for name, column in columns.items())
            )

        train_counts = enumerate(self.curve.counts - self.folds)
        out_of_fold = F.coalesce(
            *(
                F.when(_fold_index() == fold, build_forecast("calibrated", counts))
                for fold, counts in train_counts
            )
        )
        forecasts = F.array(out_of_fold, build_forecast("normal", np.zeros(_BINS)))
        return (
            predictions.select("actual", F.inline(forecasts))
            .groupBy("curve")
            .agg(
                F.count("*").alias("predictions"),
                F.expr("avg(int(actual BETWEEN lower AND upper)) AS covered"),
                F.expr("avg(upper - lower) AS mean_width"),
                F.avg(
                    (
                        F.col("high_chance")
                        - exceeds_threshold("actual", threshold).cast("int")
                    )
                    ** 2
                ).alias("brier"),
            )
        )


def region_risk(
    cells: DataFrame,
    regions: DataFrame,
    grid: Grid = CITY_GRID,
    threshold: float = HIGH_PM25,
) -> DataFrame:
    """Compute hourly region exposure from cells with :meth:`ErrorDistribution.outlook` columns for the same threshold.

    Estimates are smoother than true concentrations, so ``high_share`` is often 0 or 1. ``expected_share`` weights
    cells by exceedance probability instead. ``sure_share`` counts cells whose lower bound exceeds the threshold, and
    ``possible_share`` those whose upper bound does; a wide gap between them means the station data is inconclusive.
    """
    shares = {
        "expected_share": F.col("high_chance"),
        "sure_share": exceeds_threshold("lower", threshold).cast("int"),
        "possible_share": exceeds_threshold("upper", threshold).cast("int"),
    }
    return region_exposure(
        cells,
        regions,
        grid,
        threshold,
        *(area_weighted_mean(column).alias(name) for name, column in shares.items())
    )


def _bin_position(score: Column) -> Column:
    """Return the fractional bin index of a score, clamped to the histogram range."""
    return (
        F.least(F.greatest(F.asinh(score), F.lit(-_REACH)), F.lit(_REACH)) + _REACH
    ) * (_BINS / (2 * _REACH))


def _bin_index(score: Column) -> Column:
    return F.least(_bin_position(score).cast("int"), F.lit(_BINS - 1))


def _fold_index() -> Column:
    return F.pmod(F.xxhash64("location_id"), F.lit(_FOLDS))

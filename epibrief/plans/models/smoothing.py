"""Empirical Bayes smoothing of test positivity for small areas.

With few tests, an area's raw positivity is mostly sampling noise. It is therefore shrunk toward a beta prior, fitted
to all areas by maximising the beta-binomial likelihood. Spark sums the likelihood terms over the per-area counts for
many candidate priors in each pass, and only those sums are collected to the driver.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.columns import array_literal
from epibrief.functions.numbers import count_rows, ratio, strict_sums
from epibrief.operators.selection import global_aggregate
from epibrief.plans.lab.seven_day import in_window, prefilter_to_windows
from epibrief.plans.lab.submissions import dated_submissions
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.feeds import LAB_REPORTS
from epibrief.sources.workspace import checkpoint

# Offset added to the argument before evaluating the asymptotic log-gamma and digamma series.
_SHIFT = 8
# Grid of log prior strengths, log(a + b), used to bracket the likelihood maxima.
_LOG_STRENGTHS = np.arange(-16.0, 29.0)
# Subintervals per bracket, and the number of refinement rounds before the final linear interpolation.
_PARTS, _CUTS = 32, 3
_MAX_ITERATIONS = 100


class _Likelihood:
    """Beta-binomial likelihood over all areas, for arrays of priors parameterised by log(a + b) and log(a / b)."""

    def __init__(self, areas: DataFrame):
        outcomes = F.posexplode(
            F.array("positives", F.col("tests") - F.col("positives"), "tests")
        )
        counts = areas.select(outcomes.alias("outcome", "n")).groupBy("outcome", "n")
        self._counts = checkpoint(counts.agg(count_rows().alias("areas")))
        self._slope, self._excess = (
            term(F.col("x"), F.col("n")) for term in (_slope, _excess)
        )
        self.totals = self._sums(F.col("n"), np.ones(3))

    def best_odds(
        self, log_strengths: np.ndarray, log_odds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the maximum-likelihood log odds at each prior strength using Newton's method.

        Also return the gradient of the log-likelihood with respect to log strength at each solution.
        """
        epsilon = 1e-4
        for _ in range(_MAX_ITERATIONS):
            priors = _to_beta_parameters(
                log_strengths, np.stack([log_odds, log_odds + epsilon])
            )
            slopes = self._sums(self._slope, priors)
            residual, perturbed_residual = np.log(slopes[0] / slopes[1])
            step = np.clip(epsilon * residual / (residual - perturbed_residual), -3, 3)
            if np.abs(step).max() < 1e-6:
                gradient, perturbed_gradient = np.tensordot(
                    [1, 1, -1], priors * slopes, axes=1
                )
                return (
                    log_odds + step,
                    gradient + (perturbed_gradient - gradient) * step / epsilon,
                )
            log_odds = log_odds + step
        raise RuntimeError(
            f"The prior's mean did not settle in {_MAX_ITERATIONS} passes."
        )

    def gain_over_pooling(self, priors: np.ndarray) -> np.ndarray:
        """Return each prior's log-likelihood gain over a single pooled rate for all areas."""
        pooled_rates = self.totals[:2, None] / self.totals[2]
        mean_shift_term = self.totals[:2] @ np.log(
            priors[:2] / priors[2] / pooled_rates
        )
        return np.array([1, 1, -1]) @ self._sums(self._excess, priors) + mean_shift_term

    def _sums(self, term: Column, priors: np.ndarray) -> np.ndarray:
        """Sum `term` in one pass: over positives for each a, negatives for each b, and tests for each a + b."""
        num_priors = priors[0].size
        offset = F.col("outcome") * num_priors
        outcome_params = F.slice(
            array_literal(priors.ravel().tolist(), "double"), offset + 1, num_priors
        )
        candidates = self._counts.select(
            "*", F.posexplode(outcome_params).alias("trial", "x")
        )
        sums = (
            candidates.groupBy(offset + F.col("trial"))
            .agg(F.sum(term * F.col("areas")))
            .collect()
        )
        return np.reshape([total for _, total in sorted(sums)], priors.shape)


def smooth_positivity(areas: DataFrame) -> DataFrame:
    """Add `prior_mean` and `smoothed_positivity` to areas with 0 <= positives <= tests and some tests.

    If the areas differ no more than chance explains, there is no best prior, and both are the pooled share.
    """
    areas = checkpoint(areas)
    prior = fit_prior(areas)
    if prior is None:
        pooled_rate = global_aggregate(areas, ratio(F.sum("positives"), F.sum("tests")))
        return areas.withColumns(
            {"prior_mean": pooled_rate, "smoothed_positivity": pooled_rate}
        )
    a, b = prior
    smoothed = (F.col("positives") + a) / (F.col("tests") + a + b)
    return areas.withColumns(
        {"prior_mean": F.lit(a / (a + b)), "smoothed_positivity": smoothed}
    )


def fit_prior(areas: DataFrame) -> tuple[float, float] | None:
    """Return the maximum-likelihood beta parameters (a, b), or None if no finite pair is optimal.

    The likelihood can have several local maxima, e.g. when one very large area matches the pooled rate. The full grid
    of strengths a + b is therefore searched, each at its optimal mean. The best maximum must exceed the likelihood
    under complete pooling (the zero-variance limit).
    """
    if areas.filter("positives > 0 and positives < tests").isEmpty():
        return None
    likelihood = _Likelihood(areas)
    log_strengths = _LOG_STRENGTHS[None]
    log_odds = np.full_like(
        log_strengths, np.log(likelihood.totals[0] / likelihood.totals[1])
    )
    for refinement in range(_CUTS + 1):
        log_odds, gradients = likelihood.best_odds(log_strengths, log_odds)
        peaks = (gradients[:, :-1] > 0) & (gradients[:, 1:] <= 0)
        # The initial grid search may find several maxima. Within a bracket, any after the first are rounding noise.
        rows, cols = np.nonzero(
            peaks & (peaks.cumsum(axis=1) == 1) if refinement else peaks
        )
        if not len(rows):
            return None
        lower, upper = (
            np.stack([log_strengths, log_odds, gradients])[:, rows, indices]
            for indices in (cols, cols + 1)
        )
        log_strengths, log_odds, _ = np.linspace(lower, upper, _PARTS + 1, axis=-1)

    maxima = _to_beta_parameters(
        *(lower + (upper - lower) * lower[2] / (lower[2] - upper[2]))[:2]
    )
    gradients = likelihood.gain_over_pooling(
        maxima
    )  # From here on, holds log-likelihood gains over pooling.
    a, b, _ = maxima[:, gradients.argmax()].tolist()
    rounding_error = 1e-9 + 1e-14 * likelihood.totals[2]
    return (a, b) if gradients.max() > rounding_error else None


def _to_beta_parameters(log_strengths: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Convert log strengths and log odds to stacked arrays of a, b and a + b."""
    a, b = (np.exp(log_strengths) / (1 + np.exp(sign * log_odds)) for sign in (-1, 1))
    return np.stack([a, b, a + b])


def _excess(x: Column, count: Column) -> Column:
    """Compute lgamma(x + count) - lgamma(x) - count * log(x), which tends to zero for large x."""
    low, high = x + _SHIFT, x + _SHIFT + count
    leading = (low - 0.5) * F.log1p(count / low) + count * (
        F.log1p((count + _SHIFT) / x) - 1
    )
    series = (
        (1 / high - 1 / low) / 12
        - (high**-3 - low**-3) / 360
        + (high**-5 - low**-5) / 1260
    )
    return leading + series - sum(F.log1p(count / (x + i)) for i in range(_SHIFT))


def _slope(x: Column, count: Column) -> Column:
    """Compute digamma(x + count) - digamma(x), the derivative of lgamma(x + count) - lgamma(x)."""

    def series(y: Column) -> Column:
        inverse_square = 1 / (y * y)
        return 0.5 / y + inverse_square * (
            1 / 12 - inverse_square * (1 / 120 - inverse_square / 252)
        )

    low = x + _SHIFT
    shifted = F.log1p(count / low) + series(low) - series(low + count)
    return shifted + sum(count / ((x + i) * (x + i + count)) for i in range(_SHIFT))


def smooth_small_area_positivity(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Smooth each area's positivity in the reporting window by shrinking it toward a prior fitted to all areas."""
    areas = (
        dated_submissions(
            prefilter_to_windows(
                LAB_REPORTS.read(spark, input_dir), [settings.run_date], settings
            )
        )
        .filter(in_window(F.lit(settings.run_date), settings))
        .groupBy("entity")
        .agg(*strict_sums("tests", "positives"))
    )
    return smooth_positivity(
        areas.filter("tests > 0 and positives between 0 and tests")
    )

"""Isotonic calibration: fit a non-decreasing curve that maps a classifier's raw scores to probabilities."""

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epibrief.functions.columns import array_literal

_CALIBRATION_STEPS = 1000
# Weight of the raw score blended into the curve, to preserve the ranking of texts where the curve is flat.
_RAW_SCORE_WEIGHT = 0.01


def fit_calibration(scored_df: DataFrame) -> list[float]:
    """Estimate the probability that `label` is 1 at evenly spaced `raw` scores from 0 to 1.

    The scores should be out-of-sample predictions. Spark aggregates rows by score bin, so at most about a thousand
    are collected. One correctly classified pseudo-example is added at each end, so empty input gives a straight line.
    """
    score_bin = F.round(_clip_to_unit_interval(F.col("raw")) * _CALIBRATION_STEPS).cast(
        "int"
    )
    bin_stats = sorted(
        scored_df.groupBy(score_bin).agg(F.sum("label"), F.count("label")).collect()
    )
    bins, positives, counts = zip(
        (-1, 0, 1), *bin_stats, (_CALIBRATION_STEPS + 1, 1, 1), strict=True
    )
    grid = np.arange(_CALIBRATION_STEPS + 1)
    curve = np.interp(grid, bins, isotonic_means(positives, counts))
    return (
        (curve + _RAW_SCORE_WEIGHT * (grid / _CALIBRATION_STEPS - curve))
        .round(12)
        .tolist()
    )


def apply_calibration(raw_score: Column, curve: Sequence[float]) -> Column:
    """Map a raw score to a probability by linear interpolation between the two nearest points of the curve."""
    points = array_literal(curve, "double")
    position = _clip_to_unit_interval(raw_score) * _CALIBRATION_STEPS
    index = F.least(position.cast("int"), F.lit(_CALIBRATION_STEPS - 1))
    return _clip_to_unit_interval(
        points[index] + (position - index) * (points[index + 1] - points[index])
    )


def isotonic_means(sums: Iterable[float], counts: Iterable[float]) -> list[float]:
    """Return the non-decreasing weighted least-squares fit to `sums / counts`, using pool adjacent violators (PAVA)."""
    pools: list[tuple[float, float, int]] = []
    for pool in ((total, count, 1) for total, count in zip(sums, counts, strict=True)):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = tuple(
                left + right for left, right in zip(pools.pop(), pool, strict=True)
            )
        pools.append(pool)
    return [total / count for total, count, width in pools for _ in range(width)]


def _clip_to_unit_interval(value: Column) -> Column:
    return F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0))

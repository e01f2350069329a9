"""Impute test counts for the days on which an area did not report.

Tests are modelled as an entity level times a day level, fitted so that the totals over observed entity-days match
the data for every entity and every day. Entity levels stay in Spark. Only the day levels, one value per calendar
day, pass through the driver between iterations.
"""

from collections import deque
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.columns import without_inlining, array_literal
from epibrief.plans.lab.submissions import filter_dated_reports
from epibrief.sources.feeds import LAB_REPORTS
from epibrief.sources.workspace import checkpoint

_TOLERANCE = 1e-10
_MAX_ITERATIONS = 2000
_MAX_LOG_STEP = 3.0
_LBFGS_HISTORY_SIZE = 300


def estimate_gaps(reports: DataFrame) -> DataFrame:
    """Compute `estimated_tests` for each missing day between an entity's first and last observed day.

    An entity-day is observed if its test total is positive. Days with no observations from any entity are not imputed.
    """
    observed = checkpoint(
        reports.groupBy("entity", "report_date")
        .agg(F.sum("tests").alias("tests"))
        .filter("tests > 0")
    )
    day_totals = dict(sorted(observed.groupBy("report_date").sum("tests").collect()))
    days = array_literal(day_totals, "date")
    entities = checkpoint(
        observed.withColumn(
            "place",
            without_inlining(
                F.array_position(days, F.col("report_date")).cast("int") - 1
            ),
        )
        .groupBy("entity")
        .agg(F.sum("tests").alias("total"), F.collect_list("place").alias("places"))
    )
    totals = np.array(list(day_totals.values()), float)
    day_levels = array_literal(
        fit_day_levels(partial(_compute_fitted_day_totals, entities), totals), "double"
    )

    gap_indices = F.array_except(
        F.sequence(F.array_min("places"), F.array_max("places")), "places"
    )
    return (
        entities.withColumn("level", _entity_level(day_levels))
        .select("entity", "level", F.explode(gap_indices).alias("place"))
        .select(
            "entity",
            F.get(days, "place").alias("report_date"),
            (F.col("level") * F.get(day_levels, "place")).alias("estimated_tests"),
        )
    )


def fit_day_levels(
    predict_totals: Callable[[np.ndarray], np.ndarray], totals: np.ndarray
) -> np.ndarray:
    """Solve for the day levels at which `predict_totals` matches the observed `totals`.

    The difference between the two is the gradient of a convex function of the log levels, which L-BFGS minimises,
    typically in under ten passes. Iterative proportional fitting would need thousands when parts of the panel
    have few days in common.
    """
    levels = totals / predict_totals(np.ones_like(totals))
    fitted = predict_totals(levels)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    step = None
    for _ in range(_MAX_ITERATIONS):
        if np.allclose(fitted, totals, rtol=_TOLERANCE, atol=0):
            return levels
        if step is None:
            step = _compute_lbfgs_direction(
                fitted - totals, (fitted + totals) / 2, history
            )
        trial_totals = predict_totals(levels * np.exp(step))
        if (trial_totals - totals) @ step > (totals - fitted) @ step / 2:
            # Backtrack after an overshoot: the objective is rising at more than half its initial rate of descent.
            step /= 2
            continue
        if (trial_totals - fitted) @ step > 0:
            history.append((step, trial_totals - fitted))
        levels = levels * np.exp(step)
        fitted = trial_totals
        step = None
    raise RuntimeError(f"The day levels did not settle in {_MAX_ITERATIONS} passes.")


def _entity_level(day_levels: Column) -> Column:
    """Return the entity level at which the fitted values for its observed days sum to its observed total."""
    return F.col("total") / F.aggregate(
        "places", F.lit(0.0), lambda acc, day_index: acc + F.get(day_levels, day_index)
    )


def _compute_fitted_day_totals(
    entities: DataFrame, day_levels: np.ndarray
) -> np.ndarray:
    """Sum the fitted values of observed entities per day in one pass, scaling each entity to match its own total."""
    entity_levels = entities.withColumn(
        "level", _entity_level(array_literal(day_levels, "double"))
    )
    level_sums = (
        entity_levels.select("level", F.explode("places").alias("place"))
        .groupBy("place")
        .sum("level")
    )
    return day_levels * [level_sum for _, level_sum in sorted(level_sums.collect())]


def _compute_lbfgs_direction(
    gradient: np.ndarray, curvature: np.ndarray, history: deque
) -> np.ndarray:
    """Compute the L-BFGS search direction by two-loop recursion over previous steps and their gradient changes."""
    weights = []
    for step, gradient_delta in reversed(history):
        weights.append(step @ gradient / (step @ gradient_delta))
        gradient = gradient - weights[-1] * gradient_delta
    direction = gradient / curvature
    for (step, gradient_delta), weight in zip(history, reversed(weights), strict=True):
        direction += step * (
            weight - gradient_delta @ direction / (step @ gradient_delta)
        )
    return -direction / max(1.0, np.abs(direction).max() / _MAX_LOG_STEP)


def estimate_unreported_tests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute test counts for gaps in the daily panel from the fitted entity and day levels."""
    return estimate_gaps(filter_dated_reports(LAB_REPORTS.read(spark, input_dir)))

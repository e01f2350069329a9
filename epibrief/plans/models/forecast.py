"""Forecast next week's cases per area with a single regression pooled across all areas.

The model predicts a week's growth from the growth of the previous two weeks. Modelling growth allows areas of
any size to be pooled. Each feature also has a variant weighted by case volume, since growth is noisy over a few
cases and reliable over thousands. Features are selected by validating on the last training weeks, never on the
weeks being forecast.
"""

from datetime import date, timedelta
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.dates import week_start
from epibrief.functions.numbers import non_negative_or_zero
from epibrief.operators.panel import day_range_window
from epibrief.plans.cases.feed import case_days
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.feeds import DAILY_CASES
from epibrief.sources.workspace import checkpoint

# Candidate weekly case counts at which the volume weight reaches 0.5.
_HALF_WEIGHT_CASES = (10, 50, 250)
# An intercept and two trends, plus each candidate's volume weight and its interactions with both trends.
_NUM_FEATURES = 3 + 3 * len(_HALF_WEIGHT_CASES)
_VALIDATION_WEEKS = 4
_RIDGE_PENALTY = 1e-5


def aggregate_complete_weeks(panel: DataFrame) -> DataFrame:
    """Sum each entity's `cases` by week (starting Sunday), keeping only weeks with data for all seven days."""
    return (
        panel.groupBy("entity", week_start("report_date").alias("week_start"))
        .agg(F.sum("new_cases").alias("cases"), F.count("new_cases").alias("days"))
        .filter("days = 7")
        .drop("days")
    )


def backtest(
    weekly_cases: DataFrame, first_week: date, last_week: date, max_growth: float = 1.0
) -> DataFrame:
    """Train on the weeks before `first_week`, then make one-week-ahead forecasts from `first_week` to `last_week`.

    There is no minimum training size; with no examples at all, the forecast is the previous week's count. Weekly log
    growth is clipped to +/- `max_growth`, as larger jumps are assumed to be corrections or backlogs, not trends.
    """
    examples = checkpoint(
        _build_examples(
            weekly_cases.filter(F.col("week_start") <= last_week), max_growth
        )
    )
    coefficients = _fit(examples.filter(F.col("week_start") < first_week), first_week)
    growth = sum(
        F.get("terms", index) * value
        for index, value in enumerate(coefficients.tolist())
    )
    forecast = F.greatest(
        F.expm1(_log_cases("previous_cases") + _clip_growth(growth, max_growth)),
        F.lit(0.0),
    )
    return examples.filter(F.col("week_start") >= first_week).select(
        "entity",
        "week_start",
        "previous_cases",
        F.col("cases").alias("actual_cases"),
        forecast.alias("forecast_cases"),
    )


def _build_examples(weekly_cases: DataFrame, max_growth: float) -> DataFrame:
    """Build the target (`growth`) and lagged features (`terms`) for each week that follows two complete weeks."""

    def log_growth(from_column: str, to_column: str) -> Column:
        return _clip_growth(_log_cases(to_column) - _log_cases(from_column), max_growth)

    lagged_cases = {
        f"cases_{lag}": F.max("cases").over(
            day_range_window(-7 * lag, -7 * lag, day="week_start")
        )
        for lag in (1, 2, 3)
    }
    older_trend = F.when(F.isnull("cases_3"), 0.0).otherwise(
        log_growth("cases_3", "cases_2")
    )
    base_features = [F.lit(1.0), log_growth("cases_2", "cases_1"), older_trend]
    weights = (
        non_negative_or_zero("cases_1") / (non_negative_or_zero("cases_1") + k)
        for k in _HALF_WEIGHT_CASES
    )
    return (
        weekly_cases.withColumns(lagged_cases)
        .filter("cases_1 is not null and cases_2 is not null")
        .select(
            "entity",
            "week_start",
            "cases",
            F.col("cases_1").alias("previous_cases"),
            log_growth("cases_1", "cases").alias("growth"),
            F.array(
                *base_features,
                *(feature * weight for weight in weights for feature in base_features),
            ).alias("terms"),
        )
    )


def _fit(examples: DataFrame, first_week: date) -> np.ndarray:
    """Select features on the held-out validation weeks, then refit on all examples and return the coefficients."""
    train_gram, validation_gram = _compute_gram_matrices(
        examples, first_week - timedelta(weeks=_VALIDATION_WEEKS)
    )

    def validation_error(indices: list[int]) -> float:
        residual_coefs = np.append(_solve_ridge(train_gram, indices), -1)
        return round(
            residual_coefs
            @ validation_gram
            @ residual_coefs
            / max(validation_gram[0, 0], 1),
            9,
        )

    feature_groups = [
        (1, 2, *range(start, start + 3)) for start in range(3, _NUM_FEATURES, 3)
    ]
    subsets_by_size = (
        [0, *subset]
        for size in range(6)
        for group in feature_groups
        for subset in combinations(group, size)
    )
    return _solve_ridge(
        train_gram + validation_gram, min(subsets_by_size, key=validation_error)
    )


def _compute_gram_matrices(examples: DataFrame, split_week: date) -> np.ndarray:
    """Compute weighted Gram matrices of the features and target: one for weeks before `split_week`, one for the rest.

    Larger areas get more weight because their growth is less noisy.
    """
    values = F.array_append("terms", F.col("growth"))
    weight = F.sqrt(non_negative_or_zero("previous_cases") + 1)
    products = F.flatten(
        F.transform(
            values,
            lambda left: F.transform(values, lambda right: weight * left * right),
        )
    )
    entries = examples.select(
        (F.col("week_start") >= split_week).cast("int").alias("part"),
        F.posexplode(products),
    )
    gram_matrices = np.zeros((2, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
    for split_index, flat_index, total in (
        entries.groupBy("part", "pos").sum("col").collect()
    ):
        gram_matrices[split_index].flat[flat_index] = total
    return gram_matrices


def _solve_ridge(gram: np.ndarray, indices: list[int]) -> np.ndarray:
    """Solve ridge regression for the features at `indices`. The intercept (index 0) is not penalised."""
    penalty = _RIDGE_PENALTY * gram[0, 0] * np.diag(np.sign(indices))
    coefficients = np.zeros(_NUM_FEATURES)
    coefficients[indices] = (
        np.linalg.pinv(gram[np.ix_(indices, indices)] + penalty) @ gram[indices, -1]
    )
    return coefficients


def _log_cases(column: str) -> Column:
    return F.log1p(non_negative_or_zero(column))


def _clip_growth(growth: Column, limit: float) -> Column:
    return F.least(F.greatest(growth, F.lit(-limit)), F.lit(limit))


def forecast_weekly_cases(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    test_weeks: int = 4,
    max_growth: float = 1.0,
) -> DataFrame:
    """Forecast each area's cases one week ahead, for the last `test_weeks` full weeks before the run date."""
    current_week = settings.run_date - timedelta(
        days=settings.run_date.isoweekday() % 7
    )
    areas = case_days(DAILY_CASES.read(spark, input_dir)).filter(
        F.col("entity") != settings.total_name
    )
    first_week, last_week = (
        current_week - timedelta(weeks=lag) for lag in (test_weeks, 1)
    )
    return backtest(aggregate_complete_weeks(areas), first_week, last_week, max_growth)

"""Sustained rises in weekly positivity, an early sign that testing is falling behind an outbreak."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.numbers import count_rows
from epibrief.operators.panel import entity_window
from epibrief.plans.lab.weekly import weekly_testing_summary
from epibrief.settings import DEFAULTS, Settings


def find_rising_streaks(summary: DataFrame, min_rises: int = 3) -> DataFrame:
    """Find streaks of at least `min_rises` consecutive week-over-week increases in positivity."""
    window = entity_window("week_start")
    rising_weeks = summary.withColumns(
        {
            "previous_week": F.lag("week_start").over(window),
            "previous": F.lag("positivity").over(window),
        }
    ).filter("datediff(week_start, previous_week) = 7 and positivity > previous")
    # Gaps and islands: subtracting row_number weeks gives the same date for every week in a streak.
    streak_key = F.date_sub("week_start", F.row_number().over(window) * 7)
    return (
        rising_weeks.withColumn("streak", streak_key)
        .groupBy("entity", "streak")
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            count_rows().cast("int").alias("rises"),
            F.min("previous").alias("positivity_before"),
            F.max("positivity").alias("positivity_after"),
        )
        .filter(F.col("rises") >= min_rises)
        .drop("streak")
    )


def rising_positivity_streaks(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find periods in which an entity's weekly positivity rose for at least three consecutive weeks."""
    return find_rising_streaks(weekly_testing_summary(spark, input_dir, settings))

"""Segment each entity's time series of new cases into waves.

Daily cases are first smoothed into a level. A trough is a day from which the level reaches a rise threshold in both
directions before dropping any lower; every trough starts a new wave. The threshold is relative for large areas and
allows for Poisson noise in small ones, so neither weekend dips nor a few random cases split a wave.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epibrief.functions.numbers import non_negative_or_zero
from epibrief.operators.panel import day_range_window, entity_window, cumulative_window
from epibrief.plans.cases.feed import case_days
from epibrief.sources.feeds import DAILY_CASES


def with_smoothed_level(panel: DataFrame) -> DataFrame:
    """Add `level`, a centred seven-day moving average that removes weekly seasonality, applied twice to smooth steps.

    Days with null case counts are dropped, and negative corrections are treated as zero.
    """
    week_window = day_range_window(-3, 3)
    return (
        panel.filter("new_cases is not null")
        .select(
            "entity",
            "report_date",
            "new_cases",
            F.avg(non_negative_or_zero("new_cases")).over(week_window).alias("level"),
        )
        .withColumn("level", F.avg("level").over(week_window))
    )


def find_waves(
    levels: DataFrame, min_rise: float = 1.5, min_peak: float = 1.0
) -> DataFrame:
    """Return one row per entity and wave. An entity's waves cover all its days, without overlap.

    `phase` is 'over' if another wave follows. The last wave is 'falling' once the level has dropped significantly from
    its peak, and 'ongoing' until then. An entity whose level never reaches `min_peak` cases a day has no waves.
    """
    waves = (
        _mark_troughs(levels, min_rise)
        .withColumn(
            "wave_no",
            (F.count_if("is_trough").over(cumulative_window()) + 1).cast("int"),
        )
        .groupBy("entity", "wave_no")
        .agg(
            F.min("report_date").alias("onset_date"),
            F.min_by("report_date", F.struct(-F.col("level"), "report_date")).alias(
                "peak_date"
            ),
            F.max("report_date").alias("end_date"),
            F.max("level").alias("peak_level"),
            F.sum("new_cases").alias("cases"),
            F.max_by("level", "report_date").alias("end_level"),
        )
    )
    entity_partition = Window.partitionBy("entity")
    phase = (
        F.when(F.col("wave_no") < F.max("wave_no").over(entity_partition), "over")
        .when(
            F.col("peak_level") >= _rise_threshold(F.col("end_level"), min_rise),
            "falling",
        )
        .otherwise("ongoing")
    )
    labelled_waves = waves.withColumns(
        {"phase": phase, "highest": F.max("peak_level").over(entity_partition)}
    )
    return labelled_waves.filter(F.col("highest") >= min_peak).drop(
        "end_level", "highest"
    )


def _rise_threshold(level: Column, min_rise: float) -> Column:
    """Return the threshold for a significant rise: at least `min_rise` times `level`, and beyond Poisson noise."""
    return F.greatest(level * min_rise, level + 2 * F.sqrt(level + 1))


def _mark_troughs(levels: DataFrame, min_rise: float) -> DataFrame:
    """Add `is_trough`. If several days tie for the same minimum, the earliest is flagged.

    Only local minima are tested, and only against the entity's turning points, as the curve is monotonic between them.
    """
    day, level = F.col("report_date"), F.col("level")
    prev_level = F.lag(level).over(entity_window())
    next_level = F.lead(level).over(entity_window())
    is_on_slope = F.coalesce((prev_level > level) == (level > next_level), F.lit(False))
    turning_point = F.when(~F.col("is_on_slope"), F.struct(day.alias("day"), level))

    threshold = _rise_threshold(level, min_rise)
    before = F.filter(
        "turns",
        lambda t: (t["day"] < day)
        & ((t["level"] <= level) | (t["level"] >= threshold)),
    )
    after = F.filter(
        "turns",
        lambda t: (t["day"] > day) & ((t["level"] < level) | (t["level"] >= threshold)),
    )
    rises_on_both_sides = (F.array_max(before)["level"] >= threshold) & (
        F.array_min(after)["level"] >= threshold
    )
    return (
        levels.withColumns(
            {
                "is_on_slope": is_on_slope,
                "is_dip": (prev_level > level) & (next_level >= level),
            }
        )
        .withColumn(
            "turns", F.collect_list(turning_point).over(Window.partitionBy("entity"))
        )
        .select(
            *levels.columns,
            F.when(F.col("is_dip"), rises_on_both_sides).alias("is_trough")
        )
    )


def segment_case_waves(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split each entity's history of new cases into waves, each with its onset, peak and end."""
    return find_waves(
        with_smoothed_level(case_days(DAILY_CASES.read(spark, input_dir)))
    )

"""Predict which lab reports will be missing in an upcoming week, so that they can be followed up in time.

The two predictors are the entity's historical miss rate for that weekday and the days since its last report at
the start of the week. Features for every past week are built the same way, using only earlier weeks. The model
is a lookup table of miss rates per feature combination, so training is a single aggregation.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epibrief.functions.numbers import count_rows
from epibrief.operators.panel import densify, observed_days, repartition_by_entity
from epibrief.plans.lab.submissions import filter_dated_reports
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.feeds import LAB_REPORTS
from epibrief.sources.workspace import checkpoint

# At most 13 * 6 * 7 combinations, which bounds the size of the broadcast model.
_FEATURE_COLUMNS = ["habit_band", "silence_band", "days_ahead"]
_MISS_RATE_BINS = 12
_RECENCY_BINS = 5
# Prior weights in days. Weekday rates shrink toward the entity's rate, and feature group rates toward the weekday rate.
_WEEKDAY_PRIOR = 2
_FEATURE_GROUP_PRIOR = 20
# The default week starts this long before the run date, so that late reports have had time to arrive.
_SETTLING_TIME = timedelta(days=21)


def build_reporting_history(reports: DataFrame) -> DataFrame:
    """Return a `missed` flag and forward-filled `last_report` per entity and observed day, from its first report on."""
    reported = (
        reports.select("entity", "report_date")
        .distinct()
        .withColumn("last_report", F.col("report_date"))
    )
    num_entities, num_days = reports.agg(
        F.approx_count_distinct("entity"), F.approx_count_distinct("report_date")
    ).first()
    reported = repartition_by_entity(reported, num_entities * num_days)
    history = densify(reported, observed_days(reports), carry=["last_report"]).filter(
        "last_report is not null"
    )
    return history.withColumn("missed", ~F.col("has_row")).drop("has_row")


def predict_week(history: DataFrame, first_day: date) -> DataFrame:
    """Predict `miss_probability` for the seven days starting on `first_day`, training only on earlier days."""
    features = checkpoint(_build_features(history, first_day))
    model = (
        features.filter(F.col("report_date") < first_day)
        .groupBy(_FEATURE_COLUMNS)
        .agg(F.count_if("missed").alias("misses"), count_rows().alias("days"))
    )
    group_rate = _smoothed_rate(
        F.col("misses"), F.col("days"), F.col("habit"), _FEATURE_GROUP_PRIOR
    )
    return (
        features.filter(F.col("report_date") >= first_day)
        .join(F.broadcast(model), _FEATURE_COLUMNS, "left")
        .select(
            "entity",
            "report_date",
            "missed",
            F.coalesce(group_rate, "habit").alias("miss_probability"),
        )
    )


def _build_features(history: DataFrame, first_day: date) -> DataFrame:
    """Build each day's features as of the start of its week. Weeks start on the weekday of `first_day`."""
    offset = F.datediff("report_date", F.lit(first_day))
    earlier_weeks, same_weekday = (
        Window.partitionBy(keys)
        .orderBy("week")
        .rangeBetween(Window.unboundedPreceding, -1)
        for keys in (["entity"], ["entity", "days_ahead"])
    )
    miss = F.col("missed").cast("int")
    weekday_misses = F.coalesce(F.sum(miss).over(same_weekday), F.lit(0))
    miss_rate = _smoothed_rate(
        weekday_misses,
        count_rows().over(same_weekday),
        F.avg(miss).over(earlier_weeks),
        _WEEKDAY_PRIOR,
    )
    days_since_report = F.datediff(
        "report_date", F.max("last_report").over(earlier_weeks)
    ) - F.col("days_ahead")
    recency_bin = F.least(F.ceil(F.log2(days_since_report)), F.lit(_RECENCY_BINS))
    return (
        history.filter(offset < 7)
        .withColumns({"week": F.floor(offset / 7), "days_ahead": F.pmod(offset, 7)})
        .withColumns({"habit": miss_rate, "silence_band": recency_bin})
        .filter("habit is not null")
        .withColumn("habit_band", F.floor(F.sqrt("habit") * _MISS_RATE_BINS))
        .select("entity", "report_date", "missed", "habit", *_FEATURE_COLUMNS)
    )


def _smoothed_rate(
    misses: Column, days: Column, prior_rate: Column, prior_days: int
) -> Column:
    return (misses + prior_rate * prior_days) / (days + prior_days)


def predict_missed_reports(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    first_day: date | None = None,
) -> DataFrame:
    """Predict each entity's missed lab reports for a held-out week, and return them with the actual outcomes."""
    history = build_reporting_history(
        filter_dated_reports(LAB_REPORTS.read(spark, input_dir))
    )
    return predict_week(history, first_day or settings.run_date - _SETTLING_TIME)

"""Approximate statistics over the full lab feed, computed in a single scan with bounded-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.dates import month_start, week_start
from epibrief.functions.numbers import count_rows, ratio
from epibrief.plans.lab.submissions import filter_dated_reports
from epibrief.sources.feeds import LAB_REPORTS
from epibrief.sources.store import store
from epibrief.sources.workspace import resolve_output_folder

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
WINDOW_DAYS = (1, 7, 31)

# The relative rank error of each quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# 2^14 registers give distinct counts a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14
# Tracking this many entities bounds each count's error to 0.1 percent of the total row count.
_MAX_ITEMS_TRACKED = 3000


def compute_weekly_quantiles(reports: DataFrame) -> DataFrame:
    """Estimate weekly quantiles of percent positive per submission, excluding corrections and out-of-range values."""
    percent = F.coalesce("percent_positive", ratio("positives", "tests", per=100))
    estimates = F.percentile_approx(
        percent, list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        reports.filter((F.col("tests") > 0) & percent.between(0, 100))
        .groupBy(week_start("report_date").alias("week_start"))
        .agg(count_rows().alias("submissions"), estimates.alias("estimates"))
        .withColumns(
            {name: F.get("estimates", index) for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def daily_entity_sketches(reports: DataFrame) -> DataFrame:
    """Return each day's row count and HyperLogLog sketch of entities. Names are hashed so that '' is not ignored."""
    sketch = F.hll_sketch_agg(F.xxhash64("entity"), _HLL_LG_CONFIG_K)
    return reports.groupBy("report_date").agg(
        count_rows().alias("submissions"), sketch.alias("sketch")
    )


def estimate_trailing_entity_counts(sketches: DataFrame) -> DataFrame:
    """Estimate each day's distinct entities over the trailing `WINDOW_DAYS` windows by merging daily sketches."""
    age = F.col("age")

    def estimate_distinct_count(window_days: int) -> Column:
        merged = F.hll_union_agg(F.when(age < window_days, F.col("sketch")))
        # An unmerged sketch's estimate depends on input order. A self-union makes it order-independent.
        return F.hll_sketch_estimate(F.hll_union(merged, merged)).alias(
            f"entities_{window_days}d"
        )

    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(WINDOW_DAYS) - 1)))
        )
        .groupBy(F.date_add("report_date", age).alias("report_date"))
        .agg(
            F.sum(F.when(age == 0, F.col("submissions"))).alias("submissions"),
            *map(estimate_distinct_count, WINDOW_DAYS),
        )
        .filter("submissions is not null")
    )


def find_heavy_submitters(reports: DataFrame) -> DataFrame:
    """Find monthly heavy hitters: every entity with at least 1 percent of the rows, and none below 0.5 percent."""
    top_k = F.call_function(
        "approx_top_k", F.col("entity"), F.lit(200), F.lit(_MAX_ITEMS_TRACKED)
    )
    return (
        reports.groupBy(month_start("report_date").alias("month_start"))
        .agg(count_rows().alias("month_rows"), top_k.alias("frequent"))
        .select(
            "month_start",
            "month_rows",
            F.inline("frequent").alias("entity", "estimated_rows"),
        )
        .filter("estimated_rows >= 0.0075 * month_rows")
        .select("month_start", "entity", "month_rows", "estimated_rows")
    )


def approx_positivity_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the weekly distribution of percent positive across all submissions."""
    return compute_weekly_quantiles(
        filter_dated_reports(LAB_REPORTS.read(spark, input_dir))
    )


def approx_reporting_entities(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a sketch of each day's entities, and estimate how many reported in the last 1, 7 and 31 days."""
    sketches = daily_entity_sketches(
        filter_dated_reports(LAB_REPORTS.read(spark, input_dir))
    )
    return estimate_trailing_entity_counts(
        store(
            sketches,
            f"{resolve_output_folder(spark, output_dir)}/daily_entity_sketches",
        )
    )


def approx_heavy_submitters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find entities whose share of a month's rows is large enough to skew per-submission averages."""
    return find_heavy_submitters(
        filter_dated_reports(LAB_REPORTS.read(spark, input_dir))
    )

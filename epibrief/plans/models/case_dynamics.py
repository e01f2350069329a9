"""Per-entity regressions computed as aggregates: case growth rates and the lag from cases to deaths."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epibrief.functions.numbers import count_rows, ratio
from epibrief.operators.panel import day_range_window
from epibrief.operators.selection import last_day
from epibrief.plans.cases.feed import case_days, dated_cases
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.feeds import DAILY_CASES

# Correlations at or below the minimum are ignored, and those within the tolerance are treated as tied.
_MIN_CORRELATION = 1e-6
_CORRELATION_TIE_TOLERANCE = 1e-9


def fit_growth_rates(
    panel: DataFrame, end_date: Column, window_days: int, min_points: int = 3
) -> DataFrame:
    """Fit a linear trend to each entity's ln(new cases + 1) over the `window_days` calendar days ending on `end_date`.

    A `daily_factor` above 1 indicates growth, and `fitted_level` is the fitted value on `end_date`. Negative
    corrections and missing days are excluded rather than treated as zero.
    """
    offset = F.col("offset")
    log_cases = F.log1p("new_cases")
    return (
        panel.withColumn("offset", F.datediff("report_date", end_date))
        .filter((offset > -window_days) & (F.col("new_cases") >= 0))
        .groupBy("entity")
        .agg(
            count_rows().cast("int").alias("points"),
            F.exp(F.regr_slope(log_cases, offset)).alias("daily_factor"),
            F.exp(F.regr_intercept(log_cases, offset)).alias("fitted_level"),
        )
        .filter(F.col("points") >= min_points)
    )


def estimate_death_lags(
    panel: DataFrame, max_lag: int = 28, min_pairs: int = 28
) -> DataFrame:
    """Find the lag per entity that maximises the correlation between new deaths and earlier new cases.

    Ties go to the shortest lag. Lagged pairs are built and aggregated within the entity's partition, so they are
    never shuffled.
    """
    later_deaths = F.when(
        F.isnotnull("new_deaths"),
        F.struct(F.col("report_date").alias("died_on"), "new_deaths"),
    )
    stddev_product = F.sqrt(F.var_pop("new_cases") * F.var_pop("new_deaths"))
    lag_stats = (
        panel.withColumn(
            "later", F.collect_list(later_deaths).over(day_range_window(0, max_lag))
        )
        .filter("new_cases is not null")
        .select("entity", "report_date", "new_cases", F.inline("later"))
        .groupBy("entity", F.datediff("died_on", "report_date").alias("lag_days"))
        .agg(
            count_rows().cast("int").alias("pairs"),
            ratio(F.covar_pop("new_cases", "new_deaths"), stddev_product).alias(
                "correlation"
            ),
            ratio(F.sum("new_deaths"), F.sum("new_cases")).alias("fatality_ratio"),
        )
        .filter(
            (F.col("pairs") >= min_pairs) & (F.col("correlation") > _MIN_CORRELATION)
        )
    )
    output_columns = ("lag_days", "pairs", "correlation", "fatality_ratio")
    return (
        lag_stats.withColumn(
            "best", F.max("correlation").over(Window.partitionBy("entity"))
        )
        .filter(F.col("best") - F.col("correlation") <= _CORRELATION_TIE_TOLERANCE)
        .groupBy("entity")
        .agg(*(F.min_by(name, "lag_days").alias(name) for name in output_columns))
    )


def case_growth_rates(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a growth trend to every entity's new cases over the period of the brief's trend charts."""
    cases = DAILY_CASES.read(spark, input_dir)
    return fit_growth_rates(
        case_days(cases), last_day(dated_cases(cases)), settings.trend_points
    )


def case_to_death_lag(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each entity's case-to-death lag in days, and its fatality ratio at that lag."""
    return estimate_death_lags(case_days(DAILY_CASES.read(spark, input_dir)))

"""Submission-level views of the lab feed.

The feed can be heavily skewed toward one submitter, so these views avoid windows partitioned by entity.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.dates import (
    combine_date_and_time,
    parse_date,
    parse_second_of_day,
)
from epibrief.operators.ordering import number_rows, add_running_sums
from epibrief.operators.panel import find_missing_entity_days
from epibrief.plans.lab.submissions import dated_submissions
from epibrief.sources.feeds import LAB_REPORTS


def with_parsed_times(reports: DataFrame) -> DataFrame:
    """Add `report_date`, `second_of_day`, `reported_ts` and `update_date`; unparseable values become null."""
    return reports.withColumns(
        {
            "report_date": parse_date("reported_at"),
            "second_of_day": parse_second_of_day("reported_at"),
            "update_date": parse_date("updated_at"),
        }
    ).withColumn("reported_ts", combine_date_and_time("report_date", "second_of_day"))


def compute_submission_running_totals(
    submissions: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Compute sequence numbers and running totals per entity. A total is null from its first null input onward."""
    count_columns = ("tests", "positives")
    running_sums = add_running_sums(
        submissions.select("entity", "report_date", "submission_id", *count_columns),
        group_by=["entity"],
        order_by=["report_date", "submission_id"],
        amounts={
            "seq_no": F.lit(1),
            **{name: F.col(name) for name in count_columns},
            **{f"unknown_{name}": F.isnull(name).cast("int") for name in count_columns},
        },
        partitions=partitions,
    )
    totals = (
        F.when(F.col(f"unknown_{name}") == 0, F.col(name)).alias(f"running_{name}")
        for name in count_columns
    )
    return running_sums.select(
        "entity", "seq_no", "submission_id", "report_date", *totals
    )


def _get_sort_partition_count(feed: DataFrame) -> int:
    """Return the larger of the feed's partition count and the default parallelism."""
    return max(
        feed.rdd.getNumPartitions(), feed.sparkSession.sparkContext.defaultParallelism
    )


def parse_submission_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the dates and time of day of every lab row without failing on malformed values."""
    parsed = with_parsed_times(LAB_REPORTS.read(spark, input_dir))
    return parsed.select(
        "submission_id", "report_date", "second_of_day", "reported_ts", "update_date"
    )


def sort_submissions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign global row numbers ordered by entity, report time and submission ID, with nulls last."""
    columns = ["submission_id", "entity", "reported_ts", "tests"]
    reports = LAB_REPORTS.read(spark, input_dir)
    sort_keys = ["entity", "reported_ts", "submission_id"]
    numbered = number_rows(
        with_parsed_times(reports).select(columns),
        sort_keys,
        partitions=_get_sort_partition_count(reports),
    )
    return numbered.select("position", *columns)


def densify_submissions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the raw lab rows plus a null-filled row for each missing combination of entity and observed date.

    A null entity or date is treated as a distinct key value, so every input row is preserved.
    """
    submissions = (
        LAB_REPORTS.read(spark, input_dir)
        .withColumn("report_date", parse_date("reported_at"))
        .select(
            "entity",
            "report_date",
            "submission_id",
            "tests",
            "positives",
            "percent_positive",
        )
    )
    return submissions.unionByName(
        find_missing_entity_days(submissions), allowMissingColumns=True
    )


def running_sum_by_submission(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each entity's running totals of tests and positives after each submission."""
    reports = LAB_REPORTS.read(spark, input_dir)
    return compute_submission_running_totals(
        dated_submissions(reports), _get_sort_partition_count(reports)
    )

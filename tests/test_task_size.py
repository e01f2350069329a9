"""Test that jobs with row fan-out scale their task count with feed size. All test data is synthetic."""

from collections.abc import Iterator
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epibrief.operators import panel
from epibrief.plans.models.missed_reports import build_reporting_history, predict_week
from epibrief.plans.quality.delays import find_restated_windows
from tests.support import configured, rows_of

ENTITIES, DAYS = 200, 20


@pytest.fixture
def submissions(spark, monkeypatch) -> Iterator[DataFrame]:
    """Yield enough late-arriving rows for eight tasks, in a session configured with one shuffle partition."""
    monkeypatch.setattr(panel, "_CELLS_PER_TASK", ENTITIES * DAYS // 8)
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield spark.range(ENTITIES * DAYS).selectExpr(
            f"string(id div {DAYS}) as entity",
            f"date'2021-03-01' + int(id % {DAYS}) as report_date",
            "'2021-05-01' as updated_at",
            "id as tests",
            "id as positives",
        )


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [
        row_count
        for _, row_count in rows_of(
            df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
    ]


def test_restated_windows_have_bounded_partition_sizes(submissions):
    partition_sizes = count_rows_per_partition(find_restated_windows(submissions))
    assert (
        sum(partition_sizes) == ENTITIES * (DAYS + 6)
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_missed_report_predictions_have_bounded_partition_sizes(submissions):
    partition_sizes = count_rows_per_partition(
        predict_week(build_reporting_history(submissions), date(2021, 3, 14))
    )
    assert (
        sum(partition_sizes) == ENTITIES * 7
        and max(partition_sizes) < sum(partition_sizes) / 4
    )

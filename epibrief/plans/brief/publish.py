"""Atomic publication of the daily brief.

Each edition is stored in `brief/run_date=<day>/version=<n>/`: a Parquet folder per dataset, the display tables
under `csv/`, and invalid input rows under `quarantine/`. It becomes visible atomically once all writes
finish. A rerun adds an edition that supersedes only the earlier editions for the same run date.

All datasets are built from the two clean tables, so the raw feeds are read only to refresh those tables.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.display import format_date_stamp
from epibrief.operators.totals import count_rows_per_frame
from epibrief.plans.brief.care_homes import build_care_home_table
from epibrief.plans.brief.display_table import DisplayTable
from epibrief.plans.brief.recent_days import build_recent_days
from epibrief.plans.brief.situation import build_situation_table
from epibrief.plans.brief.trends import axis_ranges, trend_points
from epibrief.plans.cases.clean import CleanCases
from epibrief.plans.lab.figures import compute_current_lab_metrics
from epibrief.plans.lab.submissions import CleanLabReports
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.feeds import CARE_DEATHS, ENTITIES, POPULATION
from epibrief.sources.store import VersionedFolder, write_csv
from epibrief.sources.workspace import (
    checkpoint,
    resolve_output_folder,
    run_concurrently,
)


def read_published(
    spark: SparkSession, output_dir: str, run_date: date, dataset: str
) -> DataFrame:
    """Read a dataset from the latest edition of a run date's brief."""
    return spark.read.parquet(
        f"{get_editions_folder(spark, output_dir, run_date).newest()}/{dataset}"
    )


def get_editions_folder(
    spark: SparkSession, output_dir: str, run_date: date
) -> VersionedFolder:
    """Return the versioned folder containing all editions of a run date's brief."""
    return VersionedFolder(spark, f"{output_dir}/brief/run_date={run_date}")


def publish_daily_brief(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build and publish every table and series of the run date's brief, and return the row count per dataset."""
    folder = resolve_output_folder(spark, output_dir)
    load_tasks = [
        partial(CleanCases, spark, input_dir, settings.clean_dir or folder),
        partial(
            CleanLabReports, spark, input_dir, settings.clean_dir or folder, settings
        ),
        *(
            partial(feed.read, spark, input_dir)
            for feed in (POPULATION, ENTITIES, CARE_DEATHS)
        ),
    ]
    cases, lab, population, entities, returns = run_concurrently(spark, load_tasks)

    def prepare_cases() -> tuple[DataFrame, DataFrame]:
        cases.table.refresh()
        return cases.table.stored.read(), cases.table.stored.read(
            only=[cases.last_day()]
        )

    def prepare_lab_metrics() -> DataFrame:
        lab.table.refresh()
        return checkpoint(compute_current_lab_metrics(lab.read(), population, settings))

    refresh_tasks = [
        prepare_cases,
        prepare_lab_metrics,
        cases.quarantine.refresh,
        lab.quarantine.refresh,
    ]
    (history, snapshot), testing, *_ = run_concurrently(spark, refresh_tasks)
    rejected = cases.quarantine.stored.read()
    datasets = {
        "situation_table": partial(
            build_situation_table, snapshot, testing, population, entities, settings
        ),
        "recent_days_matrix": partial(
            build_recent_days, history, entities, settings, cases.last_day()
        ),
        "care_home_deaths_table": partial(
            build_care_home_table, snapshot, population, entities, returns, settings
        ),
        "national_trend_series": partial(trend_points, history, settings),
        "trend_value_range": partial(
            axis_ranges, history.unionByName(rejected, allowMissingColumns=True)
        ),
    }
    quarantines = {
        "quarantine/lab_reports": lab.quarantine.stored.read,
        "quarantine/daily_cases": lambda: rejected,
    }
    with get_editions_folder(spark, folder, settings.run_date).new_version() as edition:
        builders = {**datasets, **quarantines}
        written = run_concurrently(
            spark,
            [
                partial(_write_dataset, build, edition, name)
                for name, build in builders.items()
            ],
        )

    counts = count_rows_per_frame(
        {
            name: rows
            for name, rows in zip(builders, written, strict=True)
            if name in datasets
        },
        "dataset",
    )
    run_date = F.lit(settings.run_date)
    return counts.select(
        run_date.alias("run_date"), format_date_stamp(run_date).alias("run_stamp"), "*"
    )


def _write_dataset(
    build: Callable[[], DataFrame | DisplayTable], edition: str, name: str
) -> DataFrame:
    """Write a dataset as Parquet, plus CSV for a display table, and return the rows read back from Parquet."""
    dataset, path = build(), f"{edition}/{name}"
    rows = dataset.rows if isinstance(dataset, DisplayTable) else dataset
    write_tasks = [partial(rows.write.parquet, path)]
    if isinstance(dataset, DisplayTable):
        write_tasks.append(partial(write_csv, dataset.display, f"{edition}/csv/{name}"))
    run_concurrently(rows.sparkSession, write_tasks)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

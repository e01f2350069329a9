"""The brief's table of each location's last reported days, with a pair of columns per date."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.columns import array_literal
from epibrief.functions.dates import date_literal
from epibrief.functions.display import format_count, long_date, relabel
from epibrief.operators.joins import find_unmatched_rows
from epibrief.operators.reshape import map_to_columns
from epibrief.operators.selection import last_n_per_group
from epibrief.plans.brief.display_table import DisplayTable
from epibrief.plans.cases.clean import CaseSource
from epibrief.plans.cases.feed import case_days
from epibrief.plans.entities.dimension import with_display_position, with_sort_rank
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.feeds import ENTITIES
from epibrief.sources.store import store_csv
from epibrief.sources.workspace import resolve_output_folder

# The published headers of each date's columns, in order; the date is appended after a comma.
MEASURE_HEADERS = {"total_cases": "Total cases", "new_cases": "Total new cases"}


def get_last_reported_days(
    dated: DataFrame, num_days: int, last_day: date | None = None
) -> DataFrame:
    """Return each entity's latest `num_days` reported days from the case panel, regardless of age.

    Given the `last_day` of a date-partitioned table, most entities need only the latest partitions. Older rows
    reach the aggregate and the window only for entities with too few recent days.
    """
    if last_day:
        is_recent = F.col("report_date") > F.date_sub(
            date_literal(last_day), 2 * num_days
        )
        recent = dated.filter(is_recent)
        complete_entities = (
            recent.groupBy("entity")
            .agg(F.count_distinct("report_date").alias("days"))
            .filter(f"days >= {num_days}")
        )
        dated = recent.unionByName(
            find_unmatched_rows(dated.filter(~is_recent), complete_entities, ["entity"])
        )
    return last_n_per_group(case_days(dated), ["entity"], "report_date", num_days)


def build_recent_days(
    dated: DataFrame,
    entities: DataFrame,
    settings: Settings = DEFAULTS,
    last_day: date | None = None,
) -> DisplayTable:
    """Build the wide display table and its long-format `rows`, with one row per cell.

    Each entity shows its own latest dates, so a lagging entity adds columns that are empty for the others.
    """
    recent_days = get_last_reported_days(dated, settings.recent_days, last_day)
    by_entity = recent_days.groupBy("entity").agg(
        F.collect_list(F.struct("report_date", *MEASURE_HEADERS)).alias("days")
    )
    ordered = with_display_position(with_sort_rank(by_entity, entities), settings)

    # Collect the dates because the plan needs the column names. This is at most one row per calendar day.
    dates = ordered.select(F.explode("days.report_date").alias("day")).distinct()
    labels = dict(sorted(dates.select("day", long_date("day")).collect()))
    headers = [
        f"{measure}, {label}"
        for label in labels.values()
        for measure in MEASURE_HEADERS.values()
    ]

    def build_cell_entries(day: Column) -> Column:
        date_index = (
            F.array_position(array_literal(labels, "date"), day["report_date"]).cast(
                "int"
            )
            - 1
        )
        return F.array(
            *(
                F.struct(
                    date_index * len(MEASURE_HEADERS) + offset,
                    format_count(day[measure]),
                )
                for offset, measure in enumerate(MEASURE_HEADERS, start=1)
            )
        )

    locations = ordered.select(
        "position",
        relabel("entity", settings.total_name, settings.total_label).alias("location"),
        F.map_from_entries(F.flatten(F.transform("days", build_cell_entries))).alias(
            "cells"
        ),
    )
    header = F.element_at(array_literal(headers, "string"), F.col("column_no"))
    rows = locations.select(
        "position", "location", F.explode("cells").alias("column_no", "cell")
    ).select("position", "location", "column_no", header.alias("header"), "cell")
    wide = map_to_columns(locations, ["location"], "cells", headers).withColumnRenamed(
        "location", "Location"
    )
    return DisplayTable(rows, wide)


def recent_days_matrix(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each location's most recent total and new cases as a wide CSV table, and return it in long format."""
    cases = CaseSource(spark, input_dir, settings)
    table = build_recent_days(
        cases.history(), ENTITIES.read(spark, input_dir), settings, cases.known_last_day
    )
    store_csv(
        table.display, f"{resolve_output_folder(spark, output_dir)}/recent_days_matrix"
    )
    return table.rows

"""Reporting settings that vary by deployment or run date."""

import tomllib
from dataclasses import dataclass, fields, replace
from datetime import date


@dataclass(frozen=True)
class Cohort:
    """A fixed cohort that was tested once, belongs to no area and is included in the national total.

    The defaults describe the repatriated travellers: their name in each feed and their single set of results.
    """

    lab_name: str = "Repatriated"
    case_name: str = "Repatriated travellers"
    tested_on: date | None = date(2020, 1, 1)
    tests: int = 76
    positives: int = 13


@dataclass(frozen=True)
class Settings:
    """Names, dates and period lengths shared by all jobs.

    Attributes:
        run_date: Date the brief is issued. Scheduled runs always set it; the fixed default keeps
            ad-hoc calls reproducible.
        total_name: Name of the national total in the feeds.
        total_label: Label of the national total in display tables.
        cohort: The fixed cohort of the daily testing panel.
        window_days: Length of the reporting window of the seven-day summary.
        window_lag: Days from the end of that window to the run date, to allow for late-arriving reports.
        extract_days: Calendar days in the daily extracts.
        history_start: Start date of the weekly history; earlier lab data is incomplete.
        history_weeks: Weeks retained per entity in the weekly history.
        recent_days: Days per entity in the table of recent cases.
        trend_points: Number of reports in each trend chart.
        files_per_batch: Maximum input files per streaming micro-batch; the rest are deferred to later batches.
        state_partitions: Number of streaming state partitions. It can't change after the first run, so allow for growth.
        clean_dir: Output directory of `clean_lab_reports` and `clean_case_feed`. While its tables are up to date,
            the lab jobs and the brief's tables read them instead of parsing the feeds.
    """

    run_date: date = date(2021, 5, 20)
    total_name: str = "Nationwide"
    total_label: str = "Total"
    cohort: Cohort = Cohort()
    window_days: int = 7
    window_lag: int = 2
    extract_days: int = 31
    history_start: date = date(2021, 1, 23)
    history_weeks: int = 12
    recent_days: int = 7
    trend_points: int = 14
    files_per_batch: int = 10_000
    state_partitions: int = 32
    clean_dir: str = ""

    def __post_init__(self) -> None:
        for field in fields(self):
            value = getattr(self, field.name)
            min_value = 0 if field.name == "window_lag" else 1
            if not isinstance(value, field.type):
                raise TypeError(
                    f"{field.name} must be of type {field.type.__name__}, not {value!r}"
                )
            if field.type is int and value < min_value:
                raise ValueError(
                    f"{field.name} must be at least {min_value}, not {value}"
                )

    def with_toml(self, text: str) -> "Settings":
        """Return a copy of these settings with overrides from the TOML text. Unknown keys raise an error."""
        overrides = tomllib.loads(text)
        return replace(
            self,
            cohort=replace(self.cohort, **overrides.pop("cohort", {})),
            **overrides,
        )

    @property
    def window_ages(self) -> range:
        """The offset of each date in the reporting window, in days before the run date, most recent first."""
        return range(self.window_lag, self.window_lag + self.window_days)


DEFAULTS = Settings()

"""Spark jobs that turn case counts and lab submissions into a daily surveillance brief."""

from epibrief.settings import DEFAULTS, Cohort, Settings

__all__ = ["DEFAULTS", "Cohort", "Settings"]

"""Job discovery. A job is a public function whose first two parameters are `spark` and `input_dir`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from epibrief import plans, streaming

Job = Callable[..., DataFrame]


@cache
def all_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs, keyed by name and ordered by module."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if _is_job(name, member) and member.__module__ == module_info.name:
                    jobs[name] = member
    return jobs


def summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def _is_job(name: str, member: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "input_dir"]

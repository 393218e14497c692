"""Registry of built-in jobs: functions that take a SparkSession and a data directory and return a DataFrame."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_JOB_PACKAGES = ("ridelake.plans", "ridelake.streaming")
_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register ``function`` as a CLI job under its own name."""
    _jobs[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package in _JOB_PACKAGES:
        for module in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))

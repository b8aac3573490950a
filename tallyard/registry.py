"""Job registry. A job is a function that takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

# Packages whose `jobs` module is scanned for jobs.
JOB_PACKAGES = (
    "plans",
    "quality",
    "reports",
    "matching",
    "models",
    "streaming",
    "synthetic",
)


def get_package_jobs(package: str) -> dict[str, Job]:
    """Return the public functions of a package's `jobs` module, in definition order."""
    module = import_module(f"tallyard.{package}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs from all packages, keyed by name."""
    return {
        name: job
        for package in JOB_PACKAGES
        for name, job in get_package_jobs(package).items()
    }

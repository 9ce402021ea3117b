"""Job discovery. A job is a function that takes a Spark session and a data directory and returns a DataFrame."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("sources", "plans", "streaming", "audits", "reports", "models")


def discover_jobs() -> dict[str, Job]:
    """Scan the job packages in order and return all jobs, keyed by name."""
    jobs = {}
    for package in (import_module(f"starloom.{name}") for name in _JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            jobs.update(inspect.getmembers(import_module(module.name), _is_job))
    return jobs


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )

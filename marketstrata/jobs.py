"""Registry of jobs that can be run by name.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` is a directory of
``<table>.parquet`` inputs or the root of a loaded warehouse. Jobs that write tables also accept a
``warehouse``; without one they write to a new trial warehouse.
"""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
_J = TypeVar("_J", bound=Job)

_PACKAGES = (
    "analytics",
    "incremental",
    "learning",
    "models",
    "plans",
    "quality",
    "sources",
    "streaming",
)
_JOB_REGISTRY: dict[str, Job] = {}


def job(function: _J) -> _J:
    """Register ``function`` as a command-line job under its own name."""
    _JOB_REGISTRY[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name and sorted by module."""
    for package_name in _PACKAGES:
        package = importlib.import_module(f"marketstrata.{package_name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOB_REGISTRY.items(), key=lambda item: item[1].__module__))

"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from signalframe.plans import (
    drift,
    features,
    ingestion,
    monitoring,
    prices,
    promotion,
    refresh,
    reports,
    serving,
    signals,
    streams,
    tracking,
    training,
    updates,
    workflow,
)

_JOB_MODULES = (
    ingestion,
    prices,
    signals,
    features,
    updates,
    refresh,
    reports,
    training,
    tracking,
    serving,
    promotion,
    drift,
    monitoring,
    workflow,
    streams,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = discover_jobs(*_JOB_MODULES)

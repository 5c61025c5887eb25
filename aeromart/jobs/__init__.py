"""Runnable jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write tables also accept `warehouse_dir`; if it is omitted, they use an empty scratch warehouse.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_MODULES = (
    "ingest",
    "typed",
    "upkeep",
    "seating",
    "audits",
    "passenger_reports",
    "flight_reports",
    "ground_reports",
    "live",
    "estimates",
    "predictions",
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    modules = (
        import_module(f"{__name__}.{module_name}") for module_name in JOB_MODULES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

"""Predefined reports over a snapshot folder.

Each takes ``(spark, folder)`` and returns a DataFrame. Reports that need stored tables or a stream
build them in a new temporary warehouse and read their results from it.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Report = Callable[[SparkSession, str], DataFrame]

_REPORT_MODULES = (
    "frames",
    "sessions",
    "fleet",
    "live",
    "health",
    "profiling",
    "streams",
    "models",
)


def all_reports() -> dict[str, Report]:
    """Return all report functions, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{topic}") for topic in _REPORT_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }

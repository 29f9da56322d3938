"""Report discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from paysift.plans import (
    cleaning,
    detectors,
    fraud,
    live,
    modelling,
    profiling,
    quality,
    steps,
    stores,
    storing,
)

Report = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    steps,
    cleaning,
    storing,
    quality,
    profiling,
    stores,
    fraud,
    modelling,
    detectors,
    live,
)


def discover_reports() -> dict[str, Report]:
    """Return all public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(report: Report) -> str | None:
    """Return the report's reference SQL query, or None if it has none."""
    return getattr(inspect.getmodule(report), f"{report.__name__.upper()}_SQL", None)

"""Query registry used by the CLI to look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pitwall.queries import (
    deliveries,
    estimates,
    findings,
    geography,
    layers,
    maintenance,
    models,
    quality,
    releases,
    seasons,
    steps,
    streams,
)

_JOB_MODULES = (layers, deliveries, quality, maintenance, releases)
_REPORT_MODULES = (seasons, geography, estimates, models, findings)
_MODULES = (*_JOB_MODULES, *_REPORT_MODULES, streams, steps)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

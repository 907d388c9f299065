"""Registry of all batch and streaming jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from reelrank.plans import (
    charts,
    ingest,
    insights,
    learning,
    personal,
    profile,
    rebuild,
    recommendations,
    similarity,
)
from reelrank.streaming import catalog, requests, votes

Jobs = dict[str, Callable[..., DataFrame]]

_JOB_MODULES = (
    ingest,
    profile,
    charts,
    similarity,
    recommendations,
    insights,
    personal,
    learning,
    rebuild,
    catalog,
    requests,
    votes,
)


def discover_jobs(module: ModuleType) -> Jobs:
    """Find public functions defined in ``module`` that take ``spark`` and ``data_dir`` first."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = {
    name: job for module in _JOB_MODULES for name, job in discover_jobs(module).items()
}

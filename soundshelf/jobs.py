"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from soundshelf.plans import (
    cluster_reports,
    clustering,
    evaluation,
    exploration,
    ingest,
    listeners,
    lookup,
    preparation,
    recommendation,
    reduction,
    similarity,
    storage,
)
from soundshelf.streaming import arrivals, folders, learning, monitoring, serving

# Every public function defined in these modules is registered as a job.
JOB_MODULES = (
    ingest,
    storage,
    lookup,
    preparation,
    exploration,
    reduction,
    clustering,
    cluster_reports,
    recommendation,
    similarity,
    listeners,
    evaluation,
    arrivals,
    folders,
    serving,
    monitoring,
    learning,
)

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(*JOB_MODULES)

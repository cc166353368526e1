"""Catalog of all jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cohort_release.jobs import (
    audits,
    comparison,
    delivery,
    draws,
    eligibility,
    extraction,
    ingestion,
    learning,
    registry,
    strata,
    streams,
)

JOB_MODULES = (
    extraction,
    ingestion,
    eligibility,
    strata,
    draws,
    registry,
    delivery,
    audits,
    comparison,
    learning,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

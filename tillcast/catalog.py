"""Registry of jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillcast.plans.analytics import jobs as analytics
from tillcast.plans.cleaning import jobs as cleaning
from tillcast.plans.explaining import jobs as explaining
from tillcast.plans.features import jobs as features
from tillcast.plans.forecasting import jobs as forecasting
from tillcast.plans.ingest import jobs as ingest
from tillcast.plans.modelling import jobs as modelling
from tillcast.plans.retrieval import jobs as retrieval
from tillcast.plans.updates import jobs as updates
from tillcast.plans.workflow import jobs as workflow
from tillcast.streaming import jobs as streaming

_JOB_MODULES = (
    workflow,
    ingest,
    cleaning,
    features,
    analytics,
    forecasting,
    modelling,
    explaining,
    retrieval,
    updates,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def get_job_description(name: str) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(JOBS[name]).splitlines()[0]

"""Registry of jobs that can be run by name. Each takes a session and a folder, and returns a DataFrame."""

import inspect
from collections.abc import Callable, Mapping
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame

from tallydesk import dictionary
from tallydesk.history import assignments, companies, conversations, customers
from tallydesk.learning import account_churn, breach_risk, customer_churn, topics
from tallydesk.metrics import dashboards
from tallydesk.panels import queue
from tallydesk.plans import build, models
from tallydesk.quality import parity, sharing, source_audits, warehouse_tests
from tallydesk.reports import accounts, agents, cohorts, revenue, reviews, sla, support
from tallydesk.sketches import distinct, percentiles
from tallydesk.sources import exports
from tallydesk.streaming import alerts, counters, ingest, serving

Job = Callable[..., DataFrame]

_PARSERS = {
    str: str,
    str | None: str,
    int: int,
    date: date.fromisoformat,
    datetime | None: datetime.fromisoformat,
}


def _discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    def is_job(function: Callable) -> bool:
        parameters = inspect.signature(function).parameters.values()
        required = [
            parameter.name
            for parameter in parameters
            if parameter.default is parameter.empty
        ]
        return required in (["spark", "folder"], ["spark", "source"])

    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_") and is_job(function)
    }


JOBS_BY_AREA = {
    "Loading": _discover_jobs(exports, ingest),
    "Warehouse": _discover_jobs(build, models, dictionary),
    "Data quality": _discover_jobs(warehouse_tests, source_audits, parity, sharing),
    "Metrics": _discover_jobs(dashboards),
    "Reports": _discover_jobs(
        support, agents, accounts, reviews, sla, revenue, cohorts
    ),
    "Panels": _discover_jobs(queue, serving),
    "History": _discover_jobs(companies, conversations, assignments, customers),
    "Live tables": _discover_jobs(counters, alerts),
    "Sketches": _discover_jobs(percentiles, distinct),
    "Learning": _discover_jobs(customer_churn, account_churn, breach_risk, topics),
}
JOBS = {name: job for jobs in JOBS_BY_AREA.values() for name, job in jobs.items()}


def parse_options(job_name: str, raw_options: Mapping[str, str]) -> dict:
    """Parse string options into the types declared by the job's optional parameters."""
    _, _, *optional_params = inspect.signature(JOBS[job_name]).parameters.values()
    parsers = {
        param.name: _PARSERS[param.annotation]
        for param in optional_params
        if param.annotation in _PARSERS
    }
    if unknown := sorted(raw_options.keys() - parsers.keys()):
        raise ValueError(
            f"{job_name} does not take {', '.join(unknown)}; it takes {', '.join(parsers) or 'no options'}"
        )
    return {option: parsers[option](value) for option, value in raw_options.items()}


def summary(job_name: str) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(JOBS[job_name]).splitlines()[0]

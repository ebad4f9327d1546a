"""Registry of warehouse models with their layers, inputs and keys, listed in dependency order."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallydesk.plans import accounts, agents, growth, marts, sla, staging, threads

VIEW_LAYERS = ("raw", "staging")
TABLE_LAYERS = ("dwh", "mart")


@dataclass(frozen=True)
class Model:
    """A warehouse model definition.

    ``define`` takes the inputs in order (or the SparkSession if there are none), then the run time if ``timed``.

    Large tables are range-partitioned on ``dated_by`` and ``key``. Each file then covers a
    narrow date range, which enables file skipping for queries on recent weeks.
    """

    layer: str
    define: Callable[..., DataFrame]
    inputs: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    timed: bool = False
    dated_by: str | None = None

    @property
    def description(self) -> str:
        return (
            self.define.description
            if self.layer == "staging"
            else inspect.getdoc(self.define)
        )


MODELS = {
    "stg_companies": Model(
        "staging", staging.companies, ("raw_companies",), key=("company_id",)
    ),
    "stg_customers": Model(
        "staging", staging.customers, ("raw_customers",), key=("customer_id",)
    ),
    "stg_tenants": Model(
        "staging", staging.tenants, ("raw_tenants",), key=("tenant_id",)
    ),
    "stg_threads": Model(
        "staging", staging.threads, ("raw_threads",), key=("thread_id",)
    ),
    "stg_thread_events": Model(
        "staging", staging.thread_events, ("raw_thread_events",)
    ),
    "stg_sla_breaches": Model("staging", staging.sla_breaches, ("raw_sla_breaches",)),
    "stg_company_snapshots": Model(
        "staging",
        staging.company_snapshots,
        ("raw_company_snapshots",),
        key=("company_id", "snapshot_month"),
    ),
    "time_spine": Model("dwh", threads.time_spine, key=("date_day",)),
    "fact_threads": Model(
        "dwh",
        threads.fact_threads,
        ("stg_threads", "stg_companies"),
        key=("thread_id",),
        dated_by="created_date",
    ),
    "dim_thread": Model(
        "dwh",
        threads.dim_thread,
        ("fact_threads", "stg_customers"),
        key=("thread_id",),
        timed=True,
    ),
    "fact_thread_measures": Model(
        "dwh", threads.fact_thread_measures, ("fact_threads",), key=threads.DAILY_GRAIN
    ),
    "fact_agent_daily": Model(
        "dwh",
        agents.fact_agent_daily,
        ("stg_threads", "stg_sla_breaches"),
        key=("activity_date", "agent_id"),
        dated_by="activity_date",
    ),
    "dim_agent_workload": Model(
        "dwh", agents.dim_agent_workload, ("fact_agent_daily",), key=("agent_id",)
    ),
    "fact_sla_performance": Model(
        "dwh",
        sla.fact_sla_performance,
        ("stg_sla_breaches", "stg_threads"),
        key=sla.MONTHLY_GRAIN,
        dated_by="breach_month",
    ),
    "dim_customer": Model(
        "dwh",
        accounts.dim_customer,
        ("stg_customers", "stg_companies", "stg_tenants", "stg_threads"),
        key=("customer_id",),
        timed=True,
    ),
    "dim_company": Model(
        "dwh",
        accounts.dim_company,
        (
            "stg_companies",
            "dim_customer",
            "stg_tenants",
            "stg_threads",
            "stg_sla_breaches",
        ),
        key=("company_id",),
    ),
    "fact_company_cohorts": Model(
        "dwh",
        growth.fact_company_cohorts,
        ("stg_companies", "stg_company_snapshots"),
        key=growth.COHORT_GRAIN,
    ),
    "fact_mrr_monthly": Model(
        "dwh",
        growth.fact_mrr_monthly,
        ("stg_company_snapshots",),
        key=growth.REVENUE_GRAIN,
    ),
    "mart_support_monthly": Model(
        "mart",
        marts.mart_support_monthly,
        ("fact_threads",),
        key=("report_month", "company_id", "company_tier"),
    ),
    "mart_revenue_monthly": Model(
        "mart",
        marts.mart_revenue_monthly,
        ("fact_mrr_monthly",),
        key=("report_month", "company_tier"),
    ),
    "mart_sla_monthly": Model(
        "mart",
        marts.mart_sla_monthly,
        ("fact_sla_performance",),
        key=("report_month", "company_tier"),
    ),
    "mart_customer_health": Model(
        "mart", marts.mart_customer_health, ("dim_customer",), key=("company_tier",)
    ),
}


def get_models_in_layers(*layers: str) -> list[str]:
    """Return the names of the models in the given layers."""
    return [name for name, model in MODELS.items() if model.layer in layers]


def depends_on(name: str, upstream: str) -> bool:
    """Return whether a model depends on ``upstream``, directly or transitively."""
    return name in MODELS and any(
        dep == upstream or depends_on(dep, upstream) for dep in MODELS[name].inputs
    )

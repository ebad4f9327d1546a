"""The customer dimension and the company dimension derived from it."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tallydesk.domain import (
    AT_RISK_ESCALATIONS,
    DISTRESSED_STATUSES,
    IDLE_DAYS,
    NEEDS_ATTENTION_OPEN_THREADS,
)
from tallydesk.functions.dates import timestamp_literal
from tallydesk.functions.expressions import classify, named_columns, is_in
from tallydesk.functions.numbers import mean, mean_of_rounded, p90, percent
from tallydesk.operators.joins import join_dimension
from tallydesk.operators.masking import mark_personal
from tallydesk.plans import measures
from tallydesk.plans.measures import FRT, TTR

ACTIVE_CUSTOMERS = "count_if(is_active)"
CHURNED_CUSTOMERS = "count_if(is_churned)"
DISTRESSED_CUSTOMERS = f"count_if({is_in('health_status', DISTRESSED_STATUSES)})"
CUSTOMER_COUNTS = {
    "total_customers": "count(*)",
    "active_customers": ACTIVE_CUSTOMERS,
    "churned_customers": CHURNED_CUSTOMERS,
}
# The only thread columns read by dim_customer and dim_company.
THREAD_INPUT_COLUMNS = (
    "customer_id",
    "company_id",
    "is_resolved",
    "is_escalated",
    "is_high_priority",
    FRT,
    TTR,
    "created_at",
)

_THREAD_COUNTS = {
    "total_threads": measures.THREAD_COUNT,
    "open_threads": measures.OPEN_COUNT,
    "resolved_threads": measures.RESOLVED_COUNT,
    "escalated_threads": measures.ESCALATED_COUNT,
    "high_priority_threads": measures.HIGH_PRIORITY_COUNT,
}
_THREAD_METRICS = {
    **_THREAD_COUNTS,
    **{f"avg_{column}": mean(column) for column in (FRT, TTR)},
    **{f"p90_{column}": p90(column) for column in (FRT, TTR)},
    "last_thread_at": "max(created_at)",
    "first_thread_at": "min(created_at)",
}
_COMPANY_IDENTITY_COLUMNS = (
    "company_id",
    "company_name",
    "domain_name",
    "company_tier",
)
_COMPANY_PLAN_COLUMNS = ("is_enterprise", "is_paying", "mrr_usd")


def health_status_count_expr(status: str) -> str:
    """Return a SQL aggregate that counts customers with the given health status."""
    return f"count_if(health_status = '{status}')"


def health_status(run_time: datetime) -> str:
    """Return a SQL expression for the first matching health status. Customers with no threads are never idle."""
    idle_cutoff = timestamp_literal(run_time - timedelta(days=IDLE_DAYS))
    rules = {
        "churned": "is_churned",
        "at_risk": f"escalated_threads > {AT_RISK_ESCALATIONS}",
        "needs_attention": f"open_threads > {NEEDS_ATTENTION_OPEN_THREADS}",
        "idle": f"last_thread_at < {idle_cutoff}",
        "healthy": "is_active",
    }
    return classify(rules.items(), otherwise="new")


def dim_customer(
    customers: DataFrame,
    companies: DataFrame,
    tenants: DataFrame,
    threads: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """One row per customer, with company and tenant attributes, thread metrics and rule-based health status.

    Company and tenant columns, including their IDs, are null when there is no matching record.
    """
    thread_metrics = threads.groupBy("customer_id").agg(
        *named_columns(**_THREAD_METRICS)
    )
    enriched = customers.join(thread_metrics, "customer_id", "left").fillna(
        0, list(_THREAD_COUNTS)
    )
    company_fields = ", ".join(
        (
            *_COMPANY_IDENTITY_COLUMNS,
            *_COMPANY_PLAN_COLUMNS,
            "region",
            "is_active AS company_is_active",
        )
    )
    enriched = join_dimension(
        enriched,
        companies.selectExpr("company_id", f"struct({company_fields}) AS company"),
        "company_id",
    )
    enriched = join_dimension(
        enriched,
        tenants.selectExpr("tenant_id", "struct(tenant_id, tenant_name) AS tenant"),
        "tenant_id",
    )
    return mark_personal(enriched, "email").selectExpr(
        "customer_id",
        "full_name AS customer_name",
        "short_name",
        "email",
        "cohort_month",
        "company.*",
        "tenant.*",
        "status AS customer_status",
        "is_active",
        "is_churned",
        *_THREAD_METRICS,
        f"{health_status(run_time)} AS health_status",
        "created_at",
        "updated_at",
    )


def dim_company(
    companies: DataFrame,
    customers: DataFrame,
    tenants: DataFrame,
    threads: DataFrame,
    breaches: DataFrame,
) -> DataFrame:
    """One row per company, with customer health, response and resolution times, and tenant, thread and breach counts.

    Response and resolution times are unweighted means of per-customer metrics, so customers have equal weight.
    Threads are counted directly, including those of spam and unknown customers.
    """
    health_counts = {
        f"{status}_customers": health_status_count_expr(status)
        for status in ("healthy", "new", "idle", "needs_attention", "at_risk")
    }
    customer_metrics = {
        **CUSTOMER_COUNTS,
        "customer_churn_rate_pct": percent(CHURNED_CUSTOMERS, "count(*)"),
        **health_counts,
        "pct_customers_needing_attention": percent(DISTRESSED_CUSTOMERS, "count(*)"),
        **{
            f"{statistic}_{metric}_mins": mean_of_rounded(f"{statistic}_{column}")
            for metric, column in (("frt", FRT), ("ttr", TTR))
            for statistic in ("avg", "p90")
        },
    }
    thread_counts = {
        name: _THREAD_COUNTS[name]
        for name in ("total_threads", "open_threads", "high_priority_threads")
    }
    rollups = (
        (customers, customer_metrics),
        (tenants, {"tenant_count": "count(*)"}),
        (threads, thread_counts),
        (breaches, {"sla_breach_count": "count(*)"}),
    )
    # Aggregate each input by company first, so the joins are one-to-one and share a shuffle.
    accounts = companies.select(
        *_COMPANY_IDENTITY_COLUMNS,
        "region",
        "is_active",
        *_COMPANY_PLAN_COLUMNS,
        "created_at",
        "updated_at",
    )
    for df, aggregates in rollups:
        accounts = accounts.join(
            df.groupBy("company_id").agg(*named_columns(**aggregates)),
            "company_id",
            "left",
        )
    return accounts.fillna(
        0,
        [
            *CUSTOMER_COUNTS,
            *health_counts,
            "tenant_count",
            *thread_counts,
            "sla_breach_count",
        ],
    )

"""Denormalized marts that dashboards can query without joins."""

from pyspark.sql import DataFrame

from tallydesk.domain import RISK_FLAGS
from tallydesk.functions.dates import start_of
from tallydesk.functions.expressions import named_columns
from tallydesk.functions.numbers import mean, mean_of_rounded, percent, rounded_ratio
from tallydesk.plans import measures
from tallydesk.plans.accounts import (
    ACTIVE_CUSTOMERS,
    CHURNED_CUSTOMERS,
    DISTRESSED_CUSTOMERS,
    CUSTOMER_COUNTS,
    health_status_count_expr,
)
from tallydesk.plans.measures import FRT, RESOLVED_TTR


def mart_support_monthly(threads: DataFrame) -> DataFrame:
    """Monthly support volume, resolution rate, and mean response and resolution times per company."""
    month = named_columns(report_month=start_of("month", "created_date"))
    return threads.groupBy(
        *month, "company_id", "company_name", "company_tier", "region"
    ).agg(
        *named_columns(
            thread_volume=measures.THREAD_COUNT,
            threads_resolved=measures.RESOLVED_COUNT,
            threads_open_eod=measures.OPEN_COUNT,
            escalations=measures.ESCALATED_COUNT,
            high_priority_threads=measures.HIGH_PRIORITY_COUNT,
            resolution_rate_pct=measures.RESOLVED_PCT,
            frt_threads_with_response=f"count({FRT})",
            avg_frt_mins=mean(FRT),
            ttr_threads_resolved=f"count({RESOLVED_TTR})",
            avg_ttr_mins=mean(RESOLVED_TTR),
            avg_messages_per_thread=mean("message_count"),
        )
    )


def mart_revenue_monthly(revenue: DataFrame) -> DataFrame:
    """Monthly revenue waterfall by tier. Logo rates are relative to the beginning-of-period logo count."""
    bop_logos = "active_companies - new_companies + churned_companies"
    return revenue.selectExpr(
        "snapshot_month AS report_month",
        "company_tier",
        *(
            f"{movement}_companies AS {movement}_logos"
            for movement in ("active", "new", "churned")
        ),
        f"{bop_logos} AS bop_logos",
        f"{percent('new_companies', bop_logos)} AS new_logo_rate_pct",
        f"{percent('churned_companies', bop_logos)} AS logo_churn_rate_pct",
        "active_mrr",
        "active_arr",
        "new_mrr",
        "churned_mrr",
        "net_new_mrr",
        f"{rounded_ratio('active_mrr', 'active_companies', decimals=0)} AS avg_mrr_per_company",
    )


def mart_sla_monthly(performance: DataFrame) -> DataFrame:
    """Monthly breach concentration and severity by tier, for companies with at least one breach.

    For compliance across all companies, see ``fleet_sla_compliance``.
    """
    company_count = "count(DISTINCT company_id)"
    return performance.groupBy(
        *named_columns(report_month="breach_month"), "company_tier"
    ).agg(
        *named_columns(
            companies_with_breaches=company_count,
            total_breach_events="sum(breach_count)",
            threads_breached="sum(threads_breached)",
            **{
                f"{flag}_accounts": f"{company_count} FILTER (WHERE risk_flag = '{flag}')"
                for flag in RISK_FLAGS
            },
            avg_compliance_pct=mean_of_rounded("sla_compliance_pct"),
            worst_compliance_pct="min(sla_compliance_pct)",
            avg_breach_severity_mins=mean_of_rounded("avg_breach_by_mins"),
            worst_single_breach_mins="max(worst_breach_mins)",
        )
    )


def mart_customer_health(customers: DataFrame) -> DataFrame:
    """Current customer health by tier.

    ``intervention_queue`` includes customers with an idle ``customer_status``, so
    ``at_risk_pct_of_active`` can exceed 100.
    """
    status_columns = ("healthy", "idle", "needs_attention", "at_risk")
    return customers.groupBy("company_tier").agg(
        *named_columns(
            **CUSTOMER_COUNTS,
            **{status: health_status_count_expr(status) for status in status_columns},
            new_customers=health_status_count_expr("new"),
            health_churned=health_status_count_expr("churned"),
            intervention_queue=DISTRESSED_CUSTOMERS,
            churn_pct=percent(CHURNED_CUSTOMERS, "count(*)"),
            at_risk_pct_of_active=percent(DISTRESSED_CUSTOMERS, ACTIVE_CUSTOMERS),
            healthy_pct_of_active=percent(
                health_status_count_expr("healthy"), ACTIVE_CUSTOMERS
            ),
        )
    )

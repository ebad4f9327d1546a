"""Panel queries for a single company. Each function accepts the staged table or its serving copy.

On a serving table, the company filter skips row groups and the date bounds prune month partitions.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.dates import months_apart, start_of, timestamp_literal
from tallydesk.functions.expressions import named_columns
from tallydesk.functions.numbers import median, p90, percent, rounded_ratio
from tallydesk.plans import measures
from tallydesk.plans.measures import FRT, TTR
from tallydesk.plans.sla import BREACH_MEASURES
from tallydesk.settings import to_naive_utc

# Ratio metrics for the thread panel, as (numerator, denominator) expressions.
THREAD_RATIOS = {
    "avg_frt_mins": (f"sum({FRT})", f"count({FRT})"),
    "avg_ttr_mins": (f"sum({TTR})", f"count({TTR})"),
    "resolution_rate_pct": (f"100L * {measures.RESOLVED_COUNT}", measures.THREAD_COUNT),
}
BREACH_BREAKDOWNS = {
    **{
        f"{name}_breaches": f"count_if(channel = '{name}')"
        for name in ("slack", "email")
    },
    **{
        f"{name}_breaches": f"count_if(priority = '{name}')"
        for name in ("urgent", "high")
    },
}


class PanelRequestError(ValueError):
    """Raised when a request has no company ID, since serving it would expose other companies' data."""


def thread_metrics(
    threads: DataFrame,
    company_id: str,
    date_from: datetime | None = None,
    date_to: datetime | None = None,
    channel: str | None = None,
    priority: str | None = None,
) -> DataFrame:
    """Return a company's daily thread volume and timing metrics, newest first. Both timestamp bounds are inclusive."""
    company_threads = _filter_by_company(
        threads, company_id, channel=channel, priority=priority
    )
    panel = aggregate_daily_threads(
        _filter_by_range(company_threads, "created_at", date_from, date_to)
    )
    return panel.orderBy(F.desc("date"), "channel", "priority")


def sla_performance(
    breaches: DataFrame,
    company_id: str,
    date_from: datetime | None = None,
    sla_type: str | None = None,
) -> DataFrame:
    """Return a company's monthly SLA breach counts and severity, newest first."""
    company_breaches = _filter_by_company(breaches, company_id, sla_type=sla_type)
    return aggregate_monthly_breaches(
        _filter_by_range(company_breaches, "breached_at", date_from, None)
    ).orderBy(F.desc("breach_month"), "sla_type")


def customer_health(
    customers: DataFrame, company_id: str, requested_at: datetime
) -> DataFrame:
    """Return a company's customer counts by sign-up month and status, newest first."""
    cohort_age_expr = months_apart(
        "cohort_month", timestamp_literal(to_naive_utc(requested_at))
    )
    panel = aggregate_customer_cohorts(
        _filter_by_company(customers, company_id)
    ).select("*", *named_columns(months_since_acquisition=cohort_age_expr))
    return panel.orderBy(F.desc("cohort_month"), "company_tier")


def aggregate_daily_threads(threads: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate thread metrics by day, channel, priority and the ``per`` columns."""
    # Serving tables store flags as 0 or 1 and minutes as floats.
    column_types = {
        "is_resolved": "BOOLEAN",
        "is_escalated": "BOOLEAN",
        FRT: "INT",
        TTR: "INT",
    }
    typed_threads = threads.withColumns(
        {
            column: F.expr(f"CAST({column} AS {data_type})")
            for column, data_type in column_types.items()
        }
    )
    ratios = {
        name: rounded_ratio(*operands) for name, operands in THREAD_RATIOS.items()
    }
    return typed_threads.groupBy(
        *per, *named_columns(date=start_of("day", "created_at")), "channel", "priority"
    ).agg(
        *named_columns(
            **measures.VOLUME_COUNTS,
            avg_frt_mins=ratios["avg_frt_mins"],
            median_frt_mins=median(FRT),
            p90_frt_mins=p90(FRT),
            avg_ttr_mins=ratios["avg_ttr_mins"],
            resolution_rate_pct=ratios["resolution_rate_pct"],
        )
    )


def aggregate_monthly_breaches(
    breaches: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Aggregate breach metrics by month, SLA type and the ``per`` columns."""
    grouped = breaches.groupBy(
        *per, *named_columns(breach_month=start_of("month", "breached_at")), "sla_type"
    )
    return grouped.agg(*named_columns(**BREACH_MEASURES, **BREACH_BREAKDOWNS))


def aggregate_customer_cohorts(
    customers: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Aggregate customer metrics by cohort month, company tier and the ``per`` columns."""
    status_counts = {
        status: f"count_if(status = '{status}')"
        for status in ("active", "churned", "idle")
    }
    return customers.groupBy(*per, "cohort_month", "company_tier").agg(
        *named_columns(
            total_customers="count(*)",
            **{f"{status}_customers": count for status, count in status_counts.items()},
            retention_pct=percent(status_counts["active"], "count(*)"),
            churn_pct=percent(status_counts["churned"], "count(*)"),
        )
    )


def _filter_by_company(
    df: DataFrame, company_id: str, **optional_filters: str | None
) -> DataFrame:
    if company_id is None:
        raise PanelRequestError("company_id is required")
    for column, value in {"company_id": company_id, **optional_filters}.items():
        if value is not None:
            df = df.where(F.col(column) == value)
    return df


def _filter_by_range(
    df: DataFrame, column: str, start: datetime | None, end: datetime | None
) -> DataFrame:
    for comparison, bound in ((">=", start), ("<=", end)):
        if bound is not None:
            bound_literal = timestamp_literal(to_naive_utc(bound))
            df = df.where(f"{column} {comparison} {bound_literal}")
            if "month" in df.columns:
                df = df.where(f"month {comparison} {start_of('month', bound_literal)}")
    return df

"""Canonical metric definitions.

A metric is an additive measure or the ratio of two. Ratios are computed after aggregation, so every slice is
weighted correctly. Rates are fractions rather than percentages unless their description says otherwise.
Semi-additive metrics, such as active MRR, cannot be summed over time, so each period uses its last month's value.
"""

from dataclasses import dataclass

from tallydesk.functions.numbers import to_tenths
from tallydesk.plans import measures
from tallydesk.plans.accounts import DISTRESSED_CUSTOMERS
from tallydesk.plans.measures import FRT, RESOLVED_TTR, TTR

# Flags rows in a period's last recorded month. The same month is used for every slice.
IS_PERIOD_END = "is_last_month_of_period"


@dataclass(frozen=True)
class SemanticModel:
    """A warehouse model that metrics are computed from, with its time grain and dimensions."""

    model: str
    time_column: str
    finest_grain: str
    dimensions: tuple[str, ...]


@dataclass(frozen=True)
class Metric:
    """A metric definition. ``total`` and the optional denominator ``per`` are additive aggregate expressions."""

    subject: SemanticModel
    label: str
    description: str
    total: str
    per: str | None = None
    is_money: bool = False

    @property
    def is_level(self) -> bool:
        return IS_PERIOD_END in self.total

    @property
    def formula(self) -> str:
        return f"{self.total} / ({self.per})" if self.per else self.total


SUPPORT = SemanticModel(
    "fact_threads",
    "created_date",
    "day",
    ("channel", "priority", "company_tier", "region", "label"),
)
SLA = SemanticModel(
    "fact_sla_performance",
    "breach_month",
    "month",
    ("company_tier", "sla_type", "risk_flag"),
)
CUSTOMERS = SemanticModel(
    "dim_customer",
    "created_at",
    "day",
    ("company_tier", "health_status", "customer_status"),
)
REVENUE = SemanticModel(
    "fact_mrr_monthly", "snapshot_month", "month", ("company_tier",)
)

METRICS = {
    "thread_volume": Metric(
        SUPPORT, "Threads", "Threads created.", measures.THREAD_COUNT
    ),
    "threads_resolved": Metric(
        SUPPORT,
        "Threads done",
        "Threads created that are done by now.",
        measures.RESOLVED_COUNT,
    ),
    "resolution_rate": Metric(
        SUPPORT,
        "Share done",
        "Share of threads that are done.",
        measures.RESOLVED_COUNT,
        per=measures.THREAD_COUNT,
    ),
    "total_frt_mins": Metric(
        SUPPORT,
        "Waiting minutes",
        "Minutes spent waiting for first responses.",
        f"sum({FRT})",
    ),
    "first_response_volume": Metric(
        SUPPORT,
        "Threads answered",
        "Threads that have a first response time.",
        f"count({FRT})",
    ),
    "avg_first_response_time": Metric(
        SUPPORT,
        "Mean first response",
        "Mean minutes to a first response.",
        f"sum({FRT})",
        per=f"count({FRT})",
    ),
    "total_ttr_mins": Metric(
        SUPPORT,
        "Resolution minutes",
        "Minutes spent on resolutions, reopened threads included.",
        f"sum({TTR})",
    ),
    "resolutions_recorded": Metric(
        SUPPORT,
        "Timed resolutions",
        "Done threads that have a resolution time.",
        f"count({RESOLVED_TTR})",
    ),
    "avg_resolution_time": Metric(
        SUPPORT,
        "Mean resolution",
        "All resolution minutes per recorded resolution.",
        f"sum({TTR})",
        per=f"count({RESOLVED_TTR})",
    ),
    "sla_breach_count": Metric(
        SLA, "Breaches", "Breaches reported.", "sum(breach_count)"
    ),
    "sla_compliance_rate": Metric(
        SLA,
        "Mean compliance",
        "Unweighted mean compliance, in percent, of the company-months that had a breach.",
        f"sum({to_tenths('sla_compliance_pct')})",
        per="10 * count(sla_compliance_pct)",
    ),
    "at_risk_customers": Metric(
        CUSTOMERS,
        "Distressed customers",
        "Customers in distress today, by sign-up date.",
        DISTRESSED_CUSTOMERS,
    ),
    "new_customer_acquisitions": Metric(
        CUSTOMERS, "Sign-ups", "Customers who signed up.", "count(*)"
    ),
    "active_mrr": Metric(
        REVENUE,
        "Closing MRR",
        "MRR of the companies active in the period's last month.",
        f"sum(IF({IS_PERIOD_END}, active_mrr, 0))",
        is_money=True,
    ),
    "new_mrr": Metric(
        REVENUE,
        "MRR won",
        "MRR of companies that joined or returned.",
        "sum(new_mrr)",
        is_money=True,
    ),
    "churned_mrr": Metric(
        REVENUE,
        "MRR lost",
        "Last MRR of companies that left.",
        "sum(churned_mrr)",
        is_money=True,
    ),
    "net_new_mrr": Metric(
        REVENUE,
        "MRR won less lost",
        "New less churned MRR.",
        "sum(net_new_mrr)",
        is_money=True,
    ),
    "active_company_count": Metric(
        REVENUE,
        "Closing accounts",
        "Companies active in the period's last month.",
        f"sum(IF({IS_PERIOD_END}, active_companies, 0))",
    ),
    "new_logo_count": Metric(
        REVENUE,
        "Accounts won",
        "Companies that joined or returned.",
        "sum(new_companies)",
    ),
    "logo_churn_count": Metric(
        REVENUE, "Accounts lost", "Companies that left.", "sum(churned_companies)"
    ),
    "logo_churn_rate": Metric(
        REVENUE,
        "Monthly account churn",
        "Companies that left per company active at the end of a month.",
        "sum(churned_companies)",
        per="sum(active_companies)",
    ),
    "avg_mrr_per_company": Metric(
        REVENUE,
        "MRR per account",
        "MRR per active company.",
        "sum(active_mrr)",
        per="sum(active_companies)",
    ),
}

# Supporting measures that are not KPIs but can be queried alongside them.
SUPPORTING_TOTALS = {
    "threads_escalated": Metric(
        SUPPORT,
        "Escalations",
        "Threads created that were escalated.",
        measures.ESCALATED_COUNT,
    ),
    "threads_breached": Metric(
        SLA,
        "Threads breached",
        "Threads breached, once per month and SLA type.",
        "sum(threads_breached)",
    ),
}

_PERCENTILE_REASON = "percentiles do not add up; read fact_thread_measures at its own grain, or the percentile sketches"
_CURRENT_STATE_REASON = "the customer spine knows only today's status; use customer_status_monthly for past periods"

# Commonly requested metrics that would aggregate incorrectly, mapped to the reason and the recommended alternative.
NON_ADDITIVE_METRICS = {
    **dict.fromkeys(measures.DURATION_PERCENTILES, _PERCENTILE_REASON),
    **dict.fromkeys(("active_customers", "churned_customers"), _CURRENT_STATE_REASON),
}

"""Column descriptions and join relationships for the dwh and mart models."""

from typing import NamedTuple

from tallydesk import domain

_DURATION_LABELS = {"frt": "first response time", "ttr": "resolution time"}
_RESOLUTION_BUCKETS_TEXT = ", ".join(
    f"{bucket} up to {limit} minutes"
    for bucket, limit in domain.RESOLUTION_BUCKET_MINS.items()
)
_WORKLOAD_STATUSES_TEXT = ", ".join(
    f"{status} above {threshold}"
    for status, threshold in domain.WORKLOAD_OPEN_THREADS.items()
)
_RISK_FLAGS_TEXT = ", ".join(
    f"{flag} for {tier} above {threshold}"
    for tier, flag, threshold in domain.RISK_FLAG_BREACHES
)
_ROLLING_COLUMNS = ("threads_assigned", "threads_resolved", "sla_breaches")
_DURATION_TOTAL_DESCRIPTIONS = {
    "frt_response_count": "Threads that have a first response time.",
    "sum_frt_mins": "Their first response minutes in all; null without any.",
    "ttr_resolved_count": "Done threads that have a resolution time.",
    "sum_ttr_mins": "The resolution minutes of done threads in all; null without any.",
}

# Default column descriptions, overridden per model by _DESCRIPTIONS_BY_MODEL.
_COMMON_DESCRIPTIONS = {
    # Identifiers and attributes
    "thread_id": "Identifies the thread.",
    "customer_id": "Identifies the customer.",
    "company_id": "Identifies the company.",
    "tenant_id": "Identifies the workspace; null if there is none.",
    "agent_id": "Identifies the support agent.",
    "assigned_agent_id": "The agent who holds the thread now; null if nobody does.",
    "agent_name": "The agent's name on their most recently updated thread that gives one.",
    "customer_name": "The customer's full name; null if unknown.",
    "short_name": "The short form of the customer's name.",
    "email": "The customer's address as entered. Mask it before sharing.",
    "customer_email": "The address of the thread's customer; null for spam and unknown ones. Mask it before sharing.",
    "customer_status": "The status that the desk records, usually active, idle or churned.",
    "company_name": "The company's current name, which others may share; null if unknown.",
    "company_tier": "The plan recorded on the thread, which can differ from its company's.",
    "domain_name": "The company's internet domain.",
    "region": "The company's region; null if unknown.",
    "tenant_name": "The workspace's current name; null if unknown.",
    "mrr_usd": "The company's monthly recurring revenue at list price, in US dollars.",
    "is_enterprise": "Whether the company's tier is enterprise; null without a tier.",
    "is_paying": "Whether the company's tier is enterprise or pro; null without a tier.",
    "is_active": "Whether the company is a live account.",
    "company_is_active": "Whether the customer's company is a live account; null if it is unknown.",
    "is_churned": "Whether the customer's status is churned.",
    "health_status": (
        f"The first that applies: churned by status, at_risk with over {domain.AT_RISK_ESCALATIONS} escalated threads, "
        f"needs_attention with over {domain.NEEDS_ATTENTION_OPEN_THREADS} open ones, idle if the last thread is over "
        f"{domain.IDLE_DAYS} days old, healthy if the status is active, otherwise new."
    ),
    "channel": "How the thread came in, such as email or slack.",
    "priority": "How pressing the thread is, usually urgent, high, normal or low.",
    "label": "The thread's topic; null if nobody gave it one.",
    "is_resolved": "Whether the thread's status is done.",
    "is_escalated": "Whether the thread was escalated.",
    "is_high_priority": "Whether the priority is urgent or high.",
    "is_assigned": "Whether an agent holds the thread.",
    "first_response_time_mins": "Minutes until the first response, as the desk recorded them; null without one.",
    "resolution_time_mins": "Minutes until the resolution, as the desk recorded them. A reopened thread keeps them.",
    "message_count": "The number of messages in the thread.",
    "resolution_bucket": f"open if not done; else {_RESOLUTION_BUCKETS_TEXT}, and over_7d beyond that or without a time.",
    "age_hours_open": "Clock-hour boundaries from creation to the run time; null once done.",
    # Dates and timestamps
    "date_day": "A calendar day; every day of the span has a row.",
    "created_at": "When the record was created, in UTC.",
    "updated_at": "When the record last changed, in UTC.",
    "resolved_at": "When the thread was resolved, in UTC; null if that is not recorded.",
    "created_date": "The day of the thread's creation.",
    "resolved_date": "The day of resolved_at.",
    "first_thread_at": "When the customer's first thread was created; null without threads.",
    "last_thread_at": "When the customer's latest thread was created; null without threads.",
    "activity_date": "A day on which at least one of the agent's threads was created.",
    "activity_week": "The Monday of the week of activity_date.",
    "activity_month": "The first day of the month of activity_date.",
    "last_active_date": "The latest day on which one of the agent's threads was created.",
    "breach_month": "The first day of the month in which the deadlines were missed.",
    "cohort_month": "The first day of the sign-up month.",
    "period_month": "The first day of the month at whose end the cohort is observed.",
    "snapshot_month": "The first day of the month whose closing state this is.",
    "report_month": "The first day of the month reported on.",
    # Volume and duration metrics
    **dict.fromkeys(
        ("total_threads", "thread_volume", "threads_assigned"),
        "The number of threads, of any status.",
    ),
    **dict.fromkeys(
        ("resolved_threads", "threads_resolved"), "Threads whose status is done by now."
    ),
    **dict.fromkeys(
        ("open_threads", "threads_open_eod"),
        "Threads that are not done at the run time.",
    ),
    **dict.fromkeys(
        ("escalated_threads", "threads_escalated", "escalations"),
        "Threads that were escalated.",
    ),
    "high_priority_threads": "Threads whose priority is urgent or high.",
    **dict.fromkeys(
        ("open_high_priority", "high_priority_open_eod"),
        "Urgent and high threads that are not done.",
    ),
    **{
        f"{channel}_threads": f"Threads that came in by {channel}."
        for channel in ("slack", "email", "chat", "api")
    },
    "sum_messages": "The messages of all these threads.",
    "avg_messages_per_thread": "The mean number of messages in a thread.",
    "resolution_rate_pct": "The percentage of the threads that is done.",
    **_DURATION_TOTAL_DESCRIPTIONS,
    "frt_threads_with_response": _DURATION_TOTAL_DESCRIPTIONS["frt_response_count"],
    "ttr_threads_resolved": _DURATION_TOTAL_DESCRIPTIONS["ttr_resolved_count"],
    **dict.fromkeys(
        ("avg_frt_mins", "avg_first_response_time_mins"),
        "The threads' mean first response minutes.",
    ),
    "avg_ttr_mins": "The mean resolution minutes of done threads.",
    "avg_resolution_time_mins": "The threads' mean resolution minutes, whatever their status.",
    "p90_first_response_time_mins": "The interpolated 90th percentile of the threads' first response minutes.",
    "p90_resolution_time_mins": "The interpolated 90th percentile of the threads' resolution minutes.",
    **{
        f"{prefix}_{metric}_mins": f"The {statistic} of the {label} in minutes, over threads of any status. Never sum it."
        for prefix, statistic in (
            ("median", "median"),
            ("p90", "interpolated 90th percentile"),
        )
        for metric, label in _DURATION_LABELS.items()
    },
    **{
        f"rolling_7d_{column}": f"The sum of {column} over this and the agent's six previous active days."
        for column in (*_ROLLING_COLUMNS, *_DURATION_TOTAL_DESCRIPTIONS)
    },
    "rolling_7d_avg_frt_mins": "The mean first response minutes over this and the six previous active days.",
    "rolling_7d_avg_ttr_mins": "The mean resolution minutes of done threads over those seven active days.",
    "last_7d_threads": "The threads of the agent's last seven active days.",
    "last_7d_avg_frt_mins": "The mean first response minutes over the agent's last seven active days.",
    "workload_status": f"By open threads: {_WORKLOAD_STATUSES_TEXT}, otherwise light.",
    # Service levels
    **dict.fromkeys(
        ("breach_count", "sla_breach_count", "total_breach_events"),
        "Breach reports, repeats included.",
    ),
    "sla_breaches": "Reported breaches of the agent that fell on a day on which they were active.",
    "companies_breached": "Distinct companies among the agent's breaches of the day.",
    "companies_breached_on_sla": "The sum of the daily companies_breached, so a company can count on many days.",
    "threads_breached": "Threads with a breach, each once per company, tier, month and SLA type.",
    "sla_type": "Which promise was missed, such as first_response_time.",
    "agents_involved": "Distinct agents named on the breaches.",
    "avg_breach_by_mins": "The mean minutes by which targets were missed.",
    **dict.fromkeys(
        ("worst_breach_mins", "worst_single_breach_mins"),
        "The most minutes that a target was missed by.",
    ),
    "sla_compliance_pct": "100 less threads_breached as a percentage of total_threads; it can be negative.",
    "risk_flag": f"By breach_count: {_RISK_FLAGS_TEXT}, otherwise ok.",
    "companies_with_breaches": "Distinct companies that had a breach.",
    **{
        f"{flag}_accounts": f"Distinct companies flagged {flag} for some SLA type."
        for flag in domain.RISK_FLAGS
    },
    "avg_compliance_pct": "The unweighted mean of sla_compliance_pct. Companies without a breach take no part.",
    "worst_compliance_pct": "The lowest sla_compliance_pct.",
    "avg_breach_severity_mins": "The unweighted mean of avg_breach_by_mins over companies and SLA types.",
    # Customer health
    "total_customers": "The number of customers, without spam.",
    **{
        f"{status}_customers": f"Customers whose status is {status}."
        for status in ("active", "churned")
    },
    **{
        column: f"Customers whose health_status is {status}."
        for status in ("healthy", "new", "idle", "needs_attention", "at_risk")
        for column in (status, f"{status}_customers")
    },
    "health_churned": "Customers whose health_status is churned.",
    "intervention_queue": "Customers who are at_risk or needs_attention.",
    **dict.fromkeys(
        ("customer_churn_rate_pct", "churn_pct"),
        "The percentage of all customers that has churned.",
    ),
    "pct_customers_needing_attention": "The percentage of all customers that is at_risk or needs_attention.",
    "at_risk_pct_of_active": "intervention_queue as a percentage of the active customers; it can exceed 100.",
    "healthy_pct_of_active": "The percentage of the active customers that is healthy.",
    # Revenue
    **dict.fromkeys(
        ("active_companies", "active_logos"), "Companies active at the month's end."
    ),
    **dict.fromkeys(
        ("new_companies", "new_logos"),
        "Active companies that were not in their last billed month.",
    ),
    **dict.fromkeys(
        ("churned_companies", "churned_logos"),
        "Inactive companies active in their last billed month.",
    ),
    "bop_logos": "Companies at the month's beginning: the active, less the new, plus the churned.",
    "new_logo_rate_pct": "new_logos as a percentage of bop_logos.",
    "logo_churn_rate_pct": "churned_logos as a percentage of bop_logos.",
    **dict.fromkeys(
        ("active_mrr", "retained_mrr_usd"),
        "The monthly recurring revenue of the active companies.",
    ),
    "active_arr": "Annual recurring revenue: twelve times active_mrr.",
    "new_mrr": "The monthly recurring revenue of the new companies.",
    "churned_mrr": "What the churned companies paid in their last billed month before.",
    "net_new_mrr": "new_mrr less churned_mrr. Growth and decline of continuing accounts are not in it.",
    "avg_mrr_per_company": "active_mrr per active company, in whole dollars.",
    "months_into_cohort": "Calendar months from cohort_month to period_month, from 0.",
    "cohort_size": "The cohort's companies that have a snapshot in the period.",
    "period_mrr_usd": "The monthly recurring revenue in all those snapshots, active or not.",
    "churned_mrr_usd": "The monthly recurring revenue that the inactive snapshots still state.",
    "logo_retention_pct": "active_companies as a percentage of cohort_size.",
    "logo_churn_pct": "churned_companies as a percentage of cohort_size.",
    "mrr_retention_pct": "retained_mrr_usd as a percentage of period_mrr_usd.",
    "mrr_churn_rate_pct": "churned_mrr_usd as a percentage of period_mrr_usd.",
}

_CURRENT_TIER_DESCRIPTION = {
    "company_tier": "The company's current plan; null if unknown."
}
_BREACH_TIER_DESCRIPTION = {"company_tier": "The plan recorded on the breaches."}
_MONTH_END_TIER_DESCRIPTION = {
    "company_tier": "The plan at the month's end. Free and null plans are left out."
}
_DESCRIPTIONS_BY_MODEL = {
    "fact_sla_performance": {
        **_BREACH_TIER_DESCRIPTION,
        "total_threads": "The company's threads of a billed tier that were created in the month; null without any.",
    },
    "dim_customer": {
        **_CURRENT_TIER_DESCRIPTION,
        "company_id": "Identifies the customer's company; null if no such company is known.",
        "tenant_id": "Identifies the customer's workspace; null if no such workspace is known.",
        "is_active": "Whether the customer's status is active.",
    },
    "dim_company": {
        **_CURRENT_TIER_DESCRIPTION,
        **{
            f"{prefix}_{metric}_mins": f"The unweighted mean of the customers' own {statistic} {label}, in minutes."
            for prefix, statistic in (("avg", "mean"), ("p90", "90th percentile of"))
            for metric, label in _DURATION_LABELS.items()
        },
        "tenant_count": "The number of the company's workspaces.",
        "total_threads": "The company's threads, including those of spam and unknown customers.",
    },
    "fact_company_cohorts": {
        "company_tier": "The companies' current plan. Free and null plans are left out.",
        "churned_companies": "Companies inactive at the month's end, whenever they left.",
    },
    "fact_mrr_monthly": _MONTH_END_TIER_DESCRIPTION,
    "mart_revenue_monthly": _MONTH_END_TIER_DESCRIPTION,
    "mart_sla_monthly": _BREACH_TIER_DESCRIPTION,
    "mart_customer_health": _CURRENT_TIER_DESCRIPTION,
}


def get_column_description(model: str, column: str) -> str:
    """Return the description of a column in a dwh or mart model."""
    return (
        _DESCRIPTIONS_BY_MODEL.get(model, {}).get(column)
        or _COMMON_DESCRIPTIONS[column]
    )


class JoinGuide(NamedTuple):
    """A join where each ``model`` row matches at most one ``other`` row. ``on`` maps left join keys to right."""

    model: str
    other: str
    on: dict[str, str]
    purpose: str


_COMPANY_JOIN_KEYS = {"company_id": "company_id"}
_MONTH_TIER_JOIN_KEYS = {"report_month": "report_month", "company_tier": "company_tier"}
JOIN_GUIDES = (
    JoinGuide(
        "fact_threads",
        "dim_thread",
        {"thread_id": "thread_id"},
        "Resolution bucket, age and contact.",
    ),
    JoinGuide(
        "fact_threads",
        "dim_customer",
        {"customer_id": "customer_id"},
        "Threads by their customer's health.",
    ),
    JoinGuide(
        "fact_threads",
        "dim_company",
        _COMPANY_JOIN_KEYS,
        "Threads by their account's revenue or current tier.",
    ),
    JoinGuide(
        "fact_threads",
        "dim_agent_workload",
        {"assigned_agent_id": "agent_id"},
        "What overloaded agents hold.",
    ),
    JoinGuide(
        "fact_thread_measures",
        "time_spine",
        {"created_date": "date_day"},
        "Quiet days, by a right join.",
    ),
    JoinGuide(
        "fact_agent_daily",
        "dim_agent_workload",
        {"agent_id": "agent_id"},
        "A day beside the agent's totals.",
    ),
    JoinGuide(
        "dim_customer",
        "dim_company",
        _COMPANY_JOIN_KEYS,
        "A customer beside the rest of their account.",
    ),
    JoinGuide(
        "fact_sla_performance",
        "dim_company",
        _COMPANY_JOIN_KEYS,
        "The names and revenue of accounts with breaches.",
    ),
    JoinGuide(
        "fact_company_cohorts",
        "fact_mrr_monthly",
        {"period_month": "snapshot_month", "company_tier": "company_tier"},
        "A cohort's revenue beside its whole tier's.",
    ),
    JoinGuide(
        "mart_support_monthly",
        "dim_company",
        _COMPANY_JOIN_KEYS,
        "An account's monthly support beside its health.",
    ),
    JoinGuide(
        "mart_sla_monthly",
        "mart_revenue_monthly",
        _MONTH_TIER_JOIN_KEYS,
        "Breaches beside churn.",
    ),
)

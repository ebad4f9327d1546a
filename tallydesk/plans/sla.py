"""SLA targets and monthly SLA performance per company."""

from pyspark.sql import DataFrame

from tallydesk.domain import FIRST_RESPONSE_TARGET_MINS, IS_BILLED, RISK_FLAG_BREACHES
from tallydesk.functions.expressions import classify, case_when, named_columns
from tallydesk.functions.numbers import mean, percent

# A thread's first-response target in minutes; null for tiers without a target.
TARGET_MINUTES = case_when(
    (f"company_tier = '{tier}'", str(minutes))
    for tier, minutes in FIRST_RESPONSE_TARGET_MINS.items()
)

BREACH_MEASURES = {
    "breach_count": "count(*)",
    "threads_breached": "count(DISTINCT thread_id)",
    "avg_breach_by_mins": mean("breach_by_minutes"),
    "worst_breach_mins": "max(breach_by_minutes)",
}

MONTHLY_GRAIN = ("breach_month", "company_id", "company_tier", "sla_type")


def fact_sla_performance(breaches: DataFrame, threads: DataFrame) -> DataFrame:
    """Compute monthly breach metrics, compliance and a risk flag per company and SLA type.

    Only company-months with a breach are included. Compliance compares the threads breached in a month
    with those created in that month, so breaches of older threads can make it negative.
    """
    monthly_breaches = breaches.groupBy(*MONTHLY_GRAIN).agg(
        *named_columns(
            **BREACH_MEASURES, agents_involved="count(DISTINCT assigned_agent_id)"
        )
    )
    thread_counts = (
        threads.where(IS_BILLED)
        .groupBy("company_id", *named_columns(breach_month="created_month"))
        .agg(*named_columns(total_threads="count(*)"))
    )
    risk_rules = [
        (flag, f"company_tier = '{tier}' AND breach_count > {limit}")
        for tier, flag, limit in RISK_FLAG_BREACHES
    ]
    return monthly_breaches.join(
        thread_counts, ["company_id", "breach_month"], "left"
    ).selectExpr(
        *monthly_breaches.columns,
        "total_threads",
        f"{percent('total_threads - threads_breached', 'total_threads')} AS sla_compliance_pct",
        f"{classify(risk_rules, otherwise='ok')} AS risk_flag",
    )

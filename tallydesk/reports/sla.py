"""SLA reports and reconciliation of the breach feed."""

from pyspark.sql import DataFrame, SparkSession

from tallydesk.domain import IS_BILLED
from tallydesk.functions.dates import date_literal, start_of_day
from tallydesk.functions.expressions import classify, named_columns
from tallydesk.functions.numbers import safe_divide
from tallydesk.operators.ranking import with_rank
from tallydesk.plans.measures import FRT
from tallydesk.plans.sla import TARGET_MINUTES
from tallydesk.plans.warehouse import Warehouse

FIRST_RESPONSE_SLA_TYPE = "'first_response_time'"


def critical_sla_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return accounts at critical risk in the run month, ranked by descending breach count."""
    warehouse = Warehouse.open(spark, folder)
    month = date_literal(warehouse.run_time.replace(day=1))
    in_month = f"breached_at >= {start_of_day(month)} AND breached_at < {start_of_day(f'add_months({month}, 1)')}"
    warehouse.narrow("stg_sla_breaches", in_month)
    critical_accounts = (
        warehouse["fact_sla_performance"]
        .where(f"risk_flag = 'critical' AND breach_month = {month}")
        .select(
            "company_id",
            "sla_type",
            "company_tier",
            "breach_count",
            "sla_compliance_pct",
            "worst_breach_mins",
        )
    )
    return with_rank(critical_accounts, "breach_count", descending=True)


def sla_trend(
    spark: SparkSession, folder: str, company_id: str | None = None
) -> DataFrame:
    """Return compliance in months with a breach, for one or all companies; ``month_rank`` 1 is the latest such month."""
    trend = Warehouse.open(spark, folder)["fact_sla_performance"].selectExpr(
        "company_id",
        "breach_month",
        "company_tier",
        "sla_type",
        "sla_compliance_pct",
        "breach_count",
        "risk_flag",
        "CAST(dense_rank() OVER (PARTITION BY company_id ORDER BY breach_month DESC) AS BIGINT) AS month_rank",
    )
    return (
        trend
        if company_id is None
        else trend.where(trend.company_id == company_id).orderBy("month_rank")
    )


def derive_sla_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Derive first-response breaches by comparing each thread's response time with its tier's target.

    Breach IDs are deterministic across runs, so the result can be merged into a breach feed.
    """
    threads = Warehouse.open(spark, folder)["stg_threads"].select(
        "*", *named_columns(target_minutes=TARGET_MINUTES)
    )
    return threads.where(f"{FRT} > target_minutes").selectExpr(
        f"concat({FIRST_RESPONSE_SLA_TYPE}, ':', thread_id) AS breach_id",
        "thread_id",
        "customer_id",
        "company_id",
        "company_tier",
        f"{FIRST_RESPONSE_SLA_TYPE} AS sla_type",
        "target_minutes",
        f"{FRT} AS actual_minutes",
        f"{FRT} - target_minutes AS breach_by_minutes",
        "priority",
        "channel",
        "assigned_agent_id",
        "assigned_agent_name",
        "created_at AS breached_at",
    )


def fleet_sla_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Return SLA compliance across all billed threads and companies, by thread creation month and tier.

    The SLA mart only includes companies that had a breach, so it always understates compliance.
    """
    warehouse = Warehouse.open(spark, folder)
    breached_threads = (
        warehouse["stg_sla_breaches"]
        .select("thread_id")
        .distinct()
        .selectExpr("*", "true AS was_breached")
    )
    per_company = (
        warehouse["stg_threads"]
        .where(IS_BILLED)
        .join(breached_threads, "thread_id", "left")
        .groupBy(
            *named_columns(report_month="created_month"), "company_tier", "company_id"
        )
        .agg(*named_columns(threads="count(*)", breached="count(was_breached)"))
    )
    return per_company.groupBy("report_month", "company_tier").agg(
        *named_columns(
            companies="count(*)",
            companies_with_breaches="count_if(breached > 0)",
            total_threads="sum(threads)",
            threads_breached="sum(breached)",
            fleet_compliance_pct=safe_divide(
                "100 * sum(threads - breached)", "sum(threads)"
            ),
            avg_company_compliance_pct=f"avg({safe_divide('100 * (threads - breached)', 'threads')})",
        )
    )


def sla_feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile first-response breaches reported by the feed with those derived from response times, per thread."""
    warehouse = Warehouse.open(spark, folder)
    derived = warehouse["stg_threads"].select(
        "thread_id",
        *named_columns(
            is_known="true",
            derived_by_mins=f"IF({FRT} > {TARGET_MINUTES}, {FRT} - {TARGET_MINUTES}, NULL)",
        ),
    )
    reported = (
        warehouse["stg_sla_breaches"]
        .where(f"sla_type = {FIRST_RESPONSE_SLA_TYPE}")
        .groupBy("thread_id")
        .agg(
            *named_columns(
                reports="count(DISTINCT breach_id)",
                reported_by_mins="max(breach_by_minutes)",
            )
        )
    )
    outcome_conditions = {
        "unknown_thread": "is_known IS NULL",
        "unreported": "reports = 0",
        "not_derived": "derived_by_mins IS NULL",
        "matched": "derived_by_mins = reported_by_mins",
    }
    outcome = classify(outcome_conditions.items(), otherwise="differs")
    return (
        derived.join(reported, "thread_id", "full")
        .fillna(0, ["reports"])
        .where("reports > 0 OR derived_by_mins IS NOT NULL")
        .select(
            "thread_id",
            "derived_by_mins",
            "reports",
            "reported_by_mins",
            *named_columns(outcome=outcome),
        )
    )

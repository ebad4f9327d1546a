"""Reports on which customers and accounts need attention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.domain import DISTRESSED_STATUSES
from tallydesk.functions.expressions import named_columns, is_in
from tallydesk.operators.ranking import with_rank
from tallydesk.plans.warehouse import Warehouse

_COMPANY_COLUMNS = ("company_id", "company_name")
_CUSTOMER_COLUMNS = ("customer_id", "customer_name")


def customers_at_risk(
    spark: SparkSession, folder: str, company_id: str | None = None
) -> DataFrame:
    """Rank distressed customers within each account by escalations, highest first. Optionally filter to one account."""
    distressed_customers = (
        Warehouse.open(spark, folder)["dim_customer"]
        .where(
            F.isnotnull("company_id")
            if company_id is None
            else F.col("company_id") == company_id
        )
        .where(is_in("health_status", DISTRESSED_STATUSES))
        .select(
            *_COMPANY_COLUMNS,
            *_CUSTOMER_COLUMNS,
            "email",
            "health_status",
            "escalated_threads",
            "open_threads",
            "last_thread_at",
        )
    )
    return with_rank(
        distressed_customers,
        "escalated_threads",
        descending=True,
        within=["company_id"],
    )


def worst_p90_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank customers with at least one thread by p90 first response time, slowest first."""
    frt_columns = ("avg_first_response_time_mins", "p90_first_response_time_mins")
    customers_with_threads = (
        Warehouse.open(spark, folder)["dim_customer"]
        .where("total_threads > 0")
        .select(*_CUSTOMER_COLUMNS, "company_name", "company_tier", *frt_columns)
    )
    return with_rank(
        customers_with_threads, "p90_first_response_time_mins", descending=True
    )


def active_customers_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Return the canonical active customer count by current company tier."""
    active_customers = Warehouse.open(spark, folder)["dim_customer"].where("is_active")
    return active_customers.groupBy("company_tier").agg(
        *named_columns(active_customers="count(*)")
    )


def intervention_list(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all accounts by percentage of distressed customers, highest first."""
    accounts = Warehouse.open(spark, folder)["dim_company"].select(
        *_COMPANY_COLUMNS,
        "company_tier",
        "total_customers",
        "at_risk_customers",
        "needs_attention_customers",
        "pct_customers_needing_attention",
        "sla_breach_count",
    )
    return with_rank(accounts, "pct_customers_needing_attention", descending=True)


def account_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Count active accounts and their total and at-risk customers by tier."""
    return (
        Warehouse.open(spark, folder)["dim_company"]
        .where("is_active")
        .groupBy("company_tier")
        .agg(
            *named_columns(
                companies="count(*)",
                total_customers="sum(total_customers)",
                at_risk="sum(at_risk_customers)",
            )
        )
    )


def enterprise_support_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Rank enterprise accounts by p90 first response time, slowest first."""
    accounts = (
        Warehouse.open(spark, folder)["dim_company"]
        .where("is_enterprise")
        .select(
            *_COMPANY_COLUMNS,
            "avg_frt_mins",
            "p90_frt_mins",
            "avg_ttr_mins",
            "sla_breach_count",
        )
    )
    return with_rank(accounts, "p90_frt_mins", descending=True)

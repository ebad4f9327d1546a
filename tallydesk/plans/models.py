"""Entry points for running individual models. ``folder`` contains source tables or a built warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tallydesk.plans.accounts import THREAD_INPUT_COLUMNS
from tallydesk.plans.warehouse import Warehouse
from tallydesk.sources.scratch import resolve_target


def publish_model(
    spark: SparkSession, folder: str, model: str, target: str | None = None
) -> DataFrame:
    """Compute a model from the source tables, overwrite its table under ``target``, and return the stored data."""
    return (
        Warehouse.open(spark, folder)
        .from_sources()
        .publish(model, resolve_target(spark, target, "warehouse"))
    )


def stg_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each company."""
    return Warehouse.open(spark, folder)["stg_companies"]


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each customer, excluding spam."""
    return Warehouse.open(spark, folder)["stg_customers"]


def stg_tenants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each tenant."""
    return Warehouse.open(spark, folder)["stg_tenants"]


def stg_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each thread."""
    return Warehouse.open(spark, folder)["stg_threads"]


def stg_thread_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return all thread events, including duplicates."""
    return Warehouse.open(spark, folder)["stg_thread_events"]


def stg_sla_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Return all reported SLA breaches, including duplicates."""
    return Warehouse.open(spark, folder)["stg_sla_breaches"]


def stg_company_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-end company snapshots."""
    return Warehouse.open(spark, folder)["stg_company_snapshots"]


def fact_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Return threads enriched with company attributes."""
    return Warehouse.open(spark, folder)["fact_threads"]


def dim_thread(spark: SparkSession, folder: str) -> DataFrame:
    """Return threads with customer details, resolution bucket and open age."""
    return Warehouse.open(spark, folder)["dim_thread"]


def fact_thread_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily thread volume, response times and resolution times by channel, priority and tier."""
    return Warehouse.open(spark, folder)["fact_thread_measures"]


def fact_agent_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily thread volume, response times, resolution times and SLA breaches per agent."""
    return Warehouse.open(spark, folder)["fact_agent_daily"]


def dim_agent_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Return each agent's current workload."""
    return Warehouse.open(spark, folder)["dim_agent_workload"]


def fact_sla_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly SLA compliance and risk per company."""
    return Warehouse.open(spark, folder)["fact_sla_performance"]


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer dimension, with support metrics and health status."""
    return Warehouse.open(spark, folder)["dim_customer"]


def dim_company(spark: SparkSession, folder: str) -> DataFrame:
    """Return the company dimension, with customer health and support load."""
    warehouse = Warehouse.open(spark, folder)
    warehouse.stage_threads_once(*THREAD_INPUT_COLUMNS)
    return warehouse["dim_company"]


def fact_company_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly retention for each acquisition cohort."""
    return Warehouse.open(spark, folder)["fact_company_cohorts"]


def fact_mrr_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly recurring revenue and its movements by tier."""
    return Warehouse.open(spark, folder)["fact_mrr_monthly"]


def mart_support_monthly(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish monthly support metrics per company."""
    return publish_model(spark, folder, "mart_support_monthly", target)


def mart_revenue_monthly(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish the monthly revenue waterfall by tier."""
    return publish_model(spark, folder, "mart_revenue_monthly", target)


def mart_sla_monthly(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish monthly SLA breach metrics by tier."""
    return publish_model(spark, folder, "mart_sla_monthly", target)


def mart_customer_health(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish today's customer health by tier."""
    return publish_model(spark, folder, "mart_customer_health", target)

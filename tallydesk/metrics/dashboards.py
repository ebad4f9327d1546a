"""Metric queries for the standard dashboards. ``folder`` contains either the source data or a built warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tallydesk.domain import PAYING_TIERS
from tallydesk.metrics.definitions import METRICS, REVENUE, SUPPORT, SemanticModel
from tallydesk.metrics.requests import MetricRequest, query_all_slices, query_metrics
from tallydesk.plans.warehouse import Warehouse

SCORECARD = MetricRequest(tuple(METRICS), by=("company_tier",), grain="month")


def metric_query(
    spark: SparkSession, folder: str, request: MetricRequest = SCORECARD
) -> DataFrame:
    """Run a metric request. Defaults to all metrics by month and tier."""
    return query_metrics(Warehouse.open(spark, folder), request)


def metrics_support(spark: SparkSession, folder: str) -> DataFrame:
    """Return support metrics for the paying tiers by week, channel and region."""
    request = MetricRequest(
        _get_metric_names(SUPPORT),
        ["channel", "region"],
        "week",
        where={"company_tier": PAYING_TIERS},
    )
    return metric_query(spark, folder, request)


def metrics_support_all_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Return quarterly support KPIs, pre-aggregated for every combination of dashboard filters."""
    metrics = [
        "thread_volume",
        "resolution_rate",
        "avg_first_response_time",
        "avg_resolution_time",
    ]
    return query_all_slices(
        Warehouse.open(spark, folder),
        MetricRequest(metrics, SUPPORT.dimensions, "quarter"),
    )


def metrics_sla(spark: SparkSession, folder: str) -> DataFrame:
    """Return SLA breaches and compliance by quarter, tier and risk flag."""
    metrics = ["sla_breach_count", "threads_breached", "sla_compliance_rate"]
    return metric_query(
        spark, folder, MetricRequest(metrics, ["company_tier", "risk_flag"], "quarter")
    )


def metrics_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts of sign-ups and currently at-risk customers by sign-up month, tier and status."""
    metrics = ["new_customer_acquisitions", "at_risk_customers"]
    return metric_query(
        spark,
        folder,
        MetricRequest(metrics, ["company_tier", "customer_status"], "month"),
    )


def metrics_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue metrics by month, aggregated across all tiers."""
    return metric_query(
        spark, folder, MetricRequest(_get_metric_names(REVENUE), grain="month")
    )


def metrics_cross_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return support, SLA, customer and revenue KPIs in one table, by month and tier."""
    metrics = [
        "thread_volume",
        "resolution_rate",
        "sla_breach_count",
        "new_customer_acquisitions",
        "active_mrr",
        "logo_churn_rate",
    ]
    return metric_query(
        spark, folder, MetricRequest(metrics, ["company_tier"], "month")
    )


def _get_metric_names(semantic_model: SemanticModel) -> list[str]:
    return [
        name for name, metric in METRICS.items() if metric.subject == semantic_model
    ]

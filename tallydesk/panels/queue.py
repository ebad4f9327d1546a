"""Batch processing of pending panel requests.

Each company's rows are aggregated once, and all of its requests are served from those aggregates.
Rows are re-aggregated only for partial days or months at the boundaries of a request's date range.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallydesk.functions.dates import start_of_day, months_apart, start_of
from tallydesk.functions.expressions import case_when, named_columns, is_in
from tallydesk.operators.joins import fan_out_join, skew_aware_join
from tallydesk.panels.endpoints import (
    aggregate_customer_cohorts,
    aggregate_daily_threads,
    aggregate_monthly_breaches,
)
from tallydesk.panels.partial_periods import (
    aggregate_partial_breach_months,
    aggregate_partial_thread_days,
)
from tallydesk.plans.measures import FRT, TTR
from tallydesk.plans.warehouse import Warehouse
from tallydesk.session import run_concurrently
from tallydesk.sources.scratch import materialize
from tallydesk.sources.tables import StoredTable

log = logging.getLogger(__name__)


def thread_metrics_api(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily thread volume and response and resolution times for each request's company."""
    warehouse = Warehouse.open(spark, folder)
    filter_columns = ["channel", "priority"]
    requests = _get_valid_requests(
        warehouse, "thread_metrics", ["date_from", "date_to"], filter_columns
    )
    requests = requests.where(_build_optional_filter("date_from <= date_to"))
    join_keys = ["company_id", "created_month"]
    input_columns = [
        *join_keys,
        "created_at",
        *filter_columns,
        "is_resolved",
        "is_escalated",
        FRT,
        TTR,
    ]
    threads = _filter_requested_companies(
        warehouse["stg_threads"].select(*input_columns), requests
    )

    in_range = f"{start_of('month', 'date_from')} <= created_month AND created_month <= {start_of('day', 'date_to')}"
    request_months = skew_aware_join(
        requests, threads.select(*join_keys).distinct(), ["company_id"]
    )
    daily_metrics = aggregate_daily_threads(threads, join_keys)
    is_full_day = _build_optional_filter(
        f"date_from <= {start_of_day('date')} AND date < {start_of('day', 'date_to')}"
    )
    full_days = fan_out_join(
        request_months.where(_build_optional_filter(in_range)), daily_metrics, join_keys
    ).where(is_full_day)
    return _build_responses(
        full_days,
        aggregate_partial_thread_days(requests, threads),
        daily_metrics.drop("created_month"),
        filter_columns,
    )


def sla_performance_api(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly SLA breach counts and severity for each request's company."""
    warehouse = Warehouse.open(spark, folder)
    filter_columns = ["sla_type"]
    requests = _get_valid_requests(
        warehouse, "sla_performance", ["date_from"], filter_columns
    )
    input_columns = [
        "breach_month",
        "breached_at",
        *filter_columns,
        "thread_id",
        "breach_by_minutes",
        "channel",
        "priority",
    ]
    breaches = _filter_requested_companies(
        warehouse["stg_sla_breaches"].select("company_id", *input_columns), requests
    )
    monthly_metrics = aggregate_monthly_breaches(breaches, ["company_id"])
    is_full_month = _build_optional_filter(
        f"{start_of('month', 'date_from')} < breach_month"
    )
    full_months = fan_out_join(requests, monthly_metrics, ["company_id"]).where(
        is_full_month
    )
    return _build_responses(
        full_months,
        aggregate_partial_breach_months(requests, breaches),
        monthly_metrics,
        filter_columns,
    )


def customer_health_api(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer counts by sign-up month and status for each request's company."""
    warehouse = Warehouse.open(spark, folder)
    cohorts = aggregate_customer_cohorts(warehouse["stg_customers"], ["company_id"])
    cohort_age = named_columns(
        months_since_acquisition=months_apart("cohort_month", "requested_at")
    )
    responses = fan_out_join(
        _get_valid_requests(warehouse, "customer_health", ["requested_at"]),
        cohorts,
        ["company_id"],
    )
    return responses.select(
        "request_id", *cohorts.drop("company_id").columns, *cohort_age
    )


ENDPOINTS = {
    "thread_metrics": thread_metrics_api,
    "sla_performance": sla_performance_api,
    "customer_health": customer_health_api,
}


def refused_panel_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return requests rejected for an unknown endpoint or a missing ``company_id``, with the reason."""
    reason = case_when(
        [
            (f"NOT {is_in('endpoint', ENDPOINTS)}", "'unknown_endpoint'"),
            ("company_id IS NULL", "'missing_company_id'"),
        ]
    )
    requests = Warehouse.open(spark, folder)["panel_requests"]
    return requests.select(
        "request_id", "endpoint", "requested_at", *named_columns(reason=reason)
    ).where("reason IS NOT NULL")


def process_panel_requests(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Write per-endpoint responses and rejected requests under ``target``, and return the rejected requests."""

    def write_responses(endpoint: str) -> None:
        StoredTable(spark, f"{target}/{endpoint}").replace(
            ENDPOINTS[endpoint](spark, folder)
        )

    run_concurrently(spark, write_responses, ENDPOINTS)
    return StoredTable(spark, f"{target}/refused").replace(
        refused_panel_requests(spark, folder)
    )


def _get_valid_requests(
    warehouse: Warehouse,
    endpoint: str,
    time_columns: Sequence[str],
    filter_columns: Sequence[str] = (),
) -> DataFrame:
    """Return an endpoint's requests and their parameters, dropping those without a ``company_id``."""
    requests = warehouse["panel_requests"].where(f"endpoint = '{endpoint}'")
    if rejected_count := requests.where("company_id IS NULL").count():
        log.warning(
            "refused %d %s requests without company_id; see refused_panel_requests",
            rejected_count,
            endpoint,
        )
    filter_aliases = (f"{name} AS wanted_{name}" for name in filter_columns)
    return requests.where("company_id IS NOT NULL").selectExpr(
        "request_id", "company_id", *time_columns, *filter_aliases
    )


def _filter_requested_companies(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter to the requested companies and materialize the result so the source is read only once."""
    return materialize(
        skew_aware_join(
            df, requests.select("company_id").distinct(), ["company_id"], "semi"
        )
    )


def _build_responses(
    full_periods: DataFrame,
    partial_periods: DataFrame,
    aggregates: DataFrame,
    filter_columns: Sequence[str],
) -> DataFrame:
    """Union the full- and partial-period aggregates and apply each request's filters."""
    matches_filters = _build_optional_filter(
        " AND ".join(f"{name} = wanted_{name}" for name in filter_columns)
    )
    all_periods = full_periods.unionByName(partial_periods, allowMissingColumns=True)
    return all_periods.where(matches_filters).select(
        "request_id", *aggregates.drop("company_id").columns
    )


def _build_optional_filter(condition: str) -> str:
    """Build a predicate that treats a null condition as true, so omitted (null) parameters do not filter rows."""
    return f"({condition}) IS NOT FALSE"

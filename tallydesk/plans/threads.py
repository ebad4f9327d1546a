"""Thread-level models, their daily aggregates and the date spine used for reporting."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallydesk.domain import CALENDAR_SPAN, RESOLUTION_BUCKET_MINS
from tallydesk.functions.dates import (
    date_literal,
    hours_apart,
    start_of,
    timestamp_literal,
)
from tallydesk.functions.expressions import classify, named_columns
from tallydesk.operators.joins import join_dimension
from tallydesk.plans import measures
from tallydesk.plans.measures import FRT, TTR

DAILY_GRAIN = ("created_date", "channel", "priority", "company_tier")

_ACCOUNT_COLUMNS = ("company_name", "company_tier", "region")
_CATEGORY_COLUMNS = ("channel", "priority", "label")
_OUTCOME_COLUMNS = (
    "is_resolved",
    "is_escalated",
    "is_high_priority",
    "is_assigned",
    FRT,
    TTR,
    "message_count",
)
_DATE_KEYS = {
    "created_date": start_of("day", "created_at"),
    "resolved_date": start_of("day", "resolved_at"),
}
_TIMESTAMP_COLUMNS = ("created_at", "updated_at", "resolved_at")


def time_spine(spark: SparkSession) -> DataFrame:
    """Generate one row per calendar day so reports can include days with no activity."""
    start_date, end_date = map(date.fromisoformat, CALENDAR_SPAN)
    day_offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return day_offsets.selectExpr(
        f"date_add({date_literal(start_date)}, CAST(id AS INT)) AS date_day"
    )


def fact_threads(threads: DataFrame, companies: DataFrame) -> DataFrame:
    """Enrich threads with company name and region. The tier comes from the thread record."""
    threads_with_dates = threads.select("*", *named_columns(**_DATE_KEYS))
    id_columns = (
        "thread_id",
        "company_id",
        "customer_id",
        "assigned_agent_id",
        "tenant_id",
    )
    enriched_df = join_dimension(
        threads_with_dates,
        companies.select("company_id", "company_name", "region"),
        "company_id",
    )
    return enriched_df.selectExpr(
        *id_columns,
        *_ACCOUNT_COLUMNS,
        *_CATEGORY_COLUMNS,
        *_DATE_KEYS,
        *_OUTCOME_COLUMNS,
        *_TIMESTAMP_COLUMNS,
    )


def dim_thread(
    threads: DataFrame, customers: DataFrame, run_time: datetime
) -> DataFrame:
    """Enrich threads with customer details, a resolution bucket and, for open threads, age in hours."""
    contacts = customers.selectExpr(
        "customer_id", "full_name AS customer_name", "email AS customer_email"
    )
    bucket_rules = [
        (bucket, f"{TTR} <= {limit}")
        for bucket, limit in RESOLUTION_BUCKET_MINS.items()
    ]
    bucket = classify([("open", "NOT is_resolved"), *bucket_rules], otherwise="over_7d")
    age_hours = hours_apart("created_at", timestamp_literal(run_time))
    # Recompute the date keys from the timestamps to avoid carrying them through the company and customer joins.
    enriched_df = join_dimension(
        threads.drop(*_DATE_KEYS), contacts, "customer_id"
    ).select("*", *named_columns(**_DATE_KEYS))
    return enriched_df.selectExpr(
        "thread_id",
        *contacts.columns,
        "company_id",
        *_ACCOUNT_COLUMNS,
        "tenant_id",
        *_CATEGORY_COLUMNS,
        "assigned_agent_id",
        *_OUTCOME_COLUMNS,
        f"{bucket} AS resolution_bucket",
        f"IF(is_resolved, NULL, {age_hours}) AS age_hours_open",
        *_DATE_KEYS,
        *_TIMESTAMP_COLUMNS,
    )


def fact_thread_measures(threads: DataFrame) -> DataFrame:
    """Aggregate daily thread volume, response times and resolution times by channel, priority and tier."""
    return threads.groupBy(*DAILY_GRAIN).agg(
        *named_columns(
            **measures.VOLUME_COUNTS,
            high_priority_threads=measures.HIGH_PRIORITY_COUNT,
            **measures.DURATION_TOTALS,
            sum_messages="sum(message_count)",
            **measures.DURATION_PERCENTILES,
        )
    )

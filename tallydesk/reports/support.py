"""Reports on thread volume, response and resolution times, and topics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallydesk.functions.dates import date_literal, start_of
from tallydesk.functions.expressions import named_columns
from tallydesk.functions.numbers import median, percent
from tallydesk.operators.ranking import with_rank
from tallydesk.plans.measures import (
    ESCALATED_COUNT,
    FRT,
    RESOLVED_COUNT,
    RESOLVED_PCT,
    THREAD_COUNT,
)
from tallydesk.plans.warehouse import Warehouse
from tallydesk.sources.scratch import resolve_target


def time_spine_daily_volume(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish the time spine and return daily thread counts, zero-filling days with no threads."""
    warehouse = Warehouse.open(spark, folder)
    spine = warehouse.publish("time_spine", resolve_target(spark, target, "warehouse"))
    by_day = warehouse["fact_threads"].groupBy(*named_columns(date_day="created_date"))
    daily_volume = by_day.agg(
        *named_columns(thread_volume=THREAD_COUNT, threads_resolved=RESOLVED_COUNT)
    )
    return spine.join(daily_volume, "date_day", "left").fillna(0)


def topic_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly distribution of threads by label. Unlabelled threads form a separate group."""
    return (
        Warehouse.open(spark, folder)["fact_threads"]
        .groupBy(
            *named_columns(report_month=start_of("month", "created_date")), "label"
        )
        .agg(*named_columns(threads=THREAD_COUNT, escalated_threads=ESCALATED_COUNT))
        .select(
            "*",
            *named_columns(
                share_pct=percent(
                    "threads", "sum(threads) OVER (PARTITION BY report_month)"
                )
            ),
        )
    )


def resolution_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of all threads across the six resolution buckets."""
    return (
        Warehouse.open(spark, folder)["dim_thread"]
        .groupBy("resolution_bucket")
        .agg(*named_columns(threads=THREAD_COUNT))
        .select("*", *named_columns(pct=percent("threads", "sum(threads) OVER ()")))
    )


def open_high_priority_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Return all open urgent and high-priority threads, ranking the oldest first."""
    open_threads = (
        Warehouse.open(spark, folder)["dim_thread"]
        .where("is_high_priority AND NOT is_resolved")
        .select(
            "thread_id",
            "company_id",
            "company_name",
            "company_tier",
            "assigned_agent_id",
            "age_hours_open",
            FRT,
        )
    )
    return with_rank(open_threads, "age_hours_open", descending=True)


def weekly_frt_by_channel(
    spark: SparkSession, folder: str, days: int = 84
) -> DataFrame:
    """Compute median first response time by week and channel from recent threads, not from daily medians."""
    return (
        _get_recent_threads(Warehouse.open(spark, folder), days)
        .groupBy(
            *named_columns(created_week=start_of("week", "created_date")), "channel"
        )
        .agg(*named_columns(threads=THREAD_COUNT, median_frt_mins=median(FRT)))
    )


def resolution_by_tier(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Return the percentage of recent threads that are resolved, by tier."""
    recent_threads = _get_recent_threads(Warehouse.open(spark, folder), days)
    return recent_threads.groupBy("company_tier").agg(
        *named_columns(threads=THREAD_COUNT, resolution_rate=RESOLVED_PCT)
    )


def _get_recent_threads(warehouse: Warehouse, days: int) -> DataFrame:
    start_date = date_literal(warehouse.run_time - timedelta(days=days))
    return warehouse["fact_threads"].where(f"created_date >= {start_date}")

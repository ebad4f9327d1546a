"""Reports on support agent workload and performance."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallydesk.functions.dates import date_literal
from tallydesk.functions.expressions import named_columns
from tallydesk.functions.numbers import percent, rounded_ratio
from tallydesk.operators.ranking import with_rank
from tallydesk.plans.warehouse import Warehouse

_AGENT_COLUMNS = ("agent_id", "agent_name")


def overloaded_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Rank busy and overloaded agents by open thread count, highest first."""
    high_workload_agents = (
        Warehouse.open(spark, folder)["dim_agent_workload"]
        .where("workload_status IN ('overloaded', 'busy')")
        .select(
            *_AGENT_COLUMNS,
            "open_threads",
            "open_high_priority",
            "workload_status",
            "sla_breaches",
            "avg_ttr_mins",
        )
    )
    return with_rank(high_workload_agents, "open_threads", descending=True)


def agent_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all agents by all-time average first response time, fastest first."""
    agents = Warehouse.open(spark, folder)["dim_agent_workload"].select(
        *_AGENT_COLUMNS,
        "total_threads",
        "resolved_threads",
        "avg_frt_mins",
        "avg_ttr_mins",
        "sla_breaches",
    )
    return with_rank(agents, "avg_frt_mins", descending=False)


def agent_frt_trend(spark: SparkSession, folder: str, days: int = 56) -> DataFrame:
    """Return each agent's weekly volume and thread-weighted average first response time for the last ``days`` days."""
    warehouse = Warehouse.open(spark, folder)
    avg_frt = rounded_ratio("sum(sum_frt_mins)", "sum(frt_response_count)")
    return (
        warehouse["fact_agent_daily"]
        .where(
            f"activity_date >= {date_literal(warehouse.run_time - timedelta(days=days))}"
        )
        .groupBy(*_AGENT_COLUMNS, "activity_week")
        .agg(*named_columns(avg_frt_mins=avg_frt, volume="sum(threads_assigned)"))
    )


def agent_rolling_frt(spark: SparkSession, folder: str) -> DataFrame:
    """Rank agents active yesterday by average first response time over their last seven active days, slowest first."""
    warehouse = Warehouse.open(spark, folder)
    yesterday_df = (
        warehouse["fact_agent_daily"]
        .where(
            f"activity_date = {date_literal(warehouse.run_time - timedelta(days=1))}"
        )
        .select(*_AGENT_COLUMNS, "activity_date", "rolling_7d_avg_frt_mins")
    )
    return with_rank(yesterday_df, "rolling_7d_avg_frt_mins", descending=True)


def agent_rolling_calendar_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return metrics for the trailing seven calendar days and the prior seven, per agent and active day.

    Unlike the rolling columns in ``fact_agent_daily``, these windows also count days with no activity.
    """

    def build_window_metrics(prefix: str, frame_bounds: str) -> dict[str, str]:
        over_clause = f"OVER (PARTITION BY agent_id ORDER BY activity_date RANGE BETWEEN {frame_bounds})"
        return {
            f"{prefix}threads_7d": f"coalesce(sum(threads_assigned) {over_clause}, 0)",
            f"{prefix}avg_frt_mins_7d": rounded_ratio(
                f"sum(sum_frt_mins) {over_clause}",
                f"sum(frt_response_count) {over_clause}",
            ),
        }

    window_metrics = build_window_metrics(
        "", "6 PRECEDING AND CURRENT ROW"
    ) | build_window_metrics("prior_", "13 PRECEDING AND 7 PRECEDING")
    return Warehouse.open(spark, folder)["fact_agent_daily"].select(
        "agent_id", "activity_date", *named_columns(**window_metrics)
    )


def team_weekly_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of each week's assigned threads that are resolved."""
    return (
        Warehouse.open(spark, folder)["fact_agent_daily"]
        .groupBy("activity_week")
        .agg(
            *named_columns(
                threads_assigned="sum(threads_assigned)",
                threads_resolved="sum(threads_resolved)",
            )
        )
        .select(
            "*",
            *named_columns(
                resolution_rate=percent("threads_resolved", "threads_assigned")
            ),
        )
    )

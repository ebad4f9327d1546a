"""The daily agent activity fact and the agent workload dimension derived from it."""

from pyspark.sql import DataFrame

from tallydesk.domain import WORKLOAD_OPEN_THREADS
from tallydesk.functions.dates import start_of
from tallydesk.functions.expressions import classify, named_columns
from tallydesk.functions.numbers import rounded_ratio
from tallydesk.plans import measures

ROLLING_ACTIVE_DAYS = 7

_VOLUME_MEASURES = {
    "threads_assigned": measures.THREAD_COUNT,
    "threads_resolved": measures.RESOLVED_COUNT,
    "threads_open_eod": measures.OPEN_COUNT,
    "threads_escalated": measures.ESCALATED_COUNT,
    "high_priority_threads": measures.HIGH_PRIORITY_COUNT,
    "high_priority_open_eod": "count_if(is_high_priority AND NOT is_resolved)",
}
_CHANNEL_MIX = {
    f"{channel}_threads": f"count_if(channel = '{channel}')"
    for channel in ("slack", "email", "chat", "api")
}
_DAILY_MEASURES = {
    **_VOLUME_MEASURES,
    **measures.DURATION_TOTALS,
    **measures.DURATION_PERCENTILES,
    **_CHANNEL_MIX,
}
_BREACH_MEASURES = {
    "sla_breaches": "count(*)",
    "companies_breached": "count(DISTINCT company_id)",
}
_ROLLING_COLUMNS = (
    "threads_assigned",
    "threads_resolved",
    *measures.DURATION_TOTALS,
    "sla_breaches",
)


def fact_agent_daily(threads: DataFrame, breaches: DataFrame) -> DataFrame:
    """Daily thread volume, durations and SLA breaches per agent, with rolling sums over seven active days.

    An agent is active on the days their threads were created; breaches on other days are excluded.
    The ``_eod`` columns count currently open threads; ``open_backlog_daily`` reconstructs
    the actual end-of-day backlog. All of an agent's rows use their latest name.
    """
    latest_name = "max(struct(updated_at, assigned_agent_name AS name)) FILTER (WHERE assigned_agent_name IS NOT NULL)"
    daily_threads = _aggregate_by_agent_day(
        threads, "created_at", _named=latest_name, **_DAILY_MEASURES
    )
    daily_breaches = _aggregate_by_agent_day(
        breaches, "breached_at", **_BREACH_MEASURES
    )
    agent_days = daily_threads.join(
        daily_breaches, ["agent_id", "activity_date"], "left"
    ).fillna(0, list(_BREACH_MEASURES))
    # Each window partition has at most one row per calendar day, regardless of thread volume.
    rolling_window = f"PARTITION BY agent_id ORDER BY activity_date ROWS {ROLLING_ACTIVE_DAYS - 1} PRECEDING"
    return agent_days.selectExpr(
        "activity_date",
        f"{start_of('week', 'activity_date')} AS activity_week",
        f"{start_of('month', 'activity_date')} AS activity_month",
        "agent_id",
        "(max(_named) OVER (PARTITION BY agent_id)).name AS agent_name",
        *_DAILY_MEASURES,
        *_BREACH_MEASURES,
        *(
            f"sum({column}) OVER ({rolling_window}) AS rolling_7d_{column}"
            for column in _ROLLING_COLUMNS
        ),
    ).select(
        "*",
        *named_columns(
            rolling_7d_avg_frt_mins=rounded_ratio(
                "rolling_7d_sum_frt_mins", "rolling_7d_frt_response_count"
            ),
            rolling_7d_avg_ttr_mins=rounded_ratio(
                "rolling_7d_sum_ttr_mins", "rolling_7d_ttr_resolved_count"
            ),
        ),
    )


def dim_agent_workload(agent_days: DataFrame) -> DataFrame:
    """Totals, thread-weighted mean durations and workload status per agent, rolled up from the daily fact.

    ``companies_breached_on_sla`` sums daily distinct counts, so it overcounts; ``approx_distinct_rollup``
    estimates the overall distinct count.
    """
    open_threads = "sum(threads_open_eod)"
    workload_rules = [
        (status, f"{open_threads} > {threshold}")
        for status, threshold in WORKLOAD_OPEN_THREADS.items()
    ]
    return agent_days.groupBy("agent_id", "agent_name").agg(
        *named_columns(
            total_threads="sum(threads_assigned)",
            open_threads=open_threads,
            resolved_threads="sum(threads_resolved)",
            escalated_threads="sum(threads_escalated)",
            open_high_priority="sum(high_priority_open_eod)",
            avg_frt_mins=rounded_ratio("sum(sum_frt_mins)", "sum(frt_response_count)"),
            avg_ttr_mins=rounded_ratio("sum(sum_ttr_mins)", "sum(ttr_resolved_count)"),
            **{column: f"sum({column})" for column in (*_CHANNEL_MIX, "sla_breaches")},
            companies_breached_on_sla="sum(companies_breached)",
            last_7d_threads="max_by(rolling_7d_threads_assigned, activity_date)",
            last_7d_avg_frt_mins="max_by(rolling_7d_avg_frt_mins, activity_date)",
            workload_status=classify(workload_rules, otherwise="light"),
            last_active_date="max(activity_date)",
        )
    )


def _aggregate_by_agent_day(
    df: DataFrame, timestamp_column: str, **aggregates: str
) -> DataFrame:
    return (
        df.where("assigned_agent_id IS NOT NULL")
        .groupBy(
            *named_columns(
                agent_id="assigned_agent_id",
                activity_date=start_of("day", timestamp_column),
            )
        )
        .agg(*named_columns(**aggregates))
    )

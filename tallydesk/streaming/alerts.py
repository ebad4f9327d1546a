"""Alerts for threads that pass their first-response deadline without an agent's reply."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallydesk import settings
from tallydesk.domain import IS_AGENT_REPLY
from tallydesk.functions.dates import timestamp_literal
from tallydesk.functions.expressions import explode_records, named_columns
from tallydesk.plans.sla import TARGET_MINUTES
from tallydesk.sources.raw import stream_source
from tallydesk.sources.scratch import resolve_target
from tallydesk.sources.tables import StoredTable
from tallydesk.streaming.batches import (
    BATCH_TIMESTAMP_MS,
    add_up,
    start_stateful_foreach_batch,
    update_idempotently,
)

_MONITORED_COLUMNS = ("company_id", "company_tier", "assigned_agent_id", "deadline")


def start_sla_alerts(
    spark: SparkSession, source: str, target: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that tracks threads with no reply by their deadline in ``target``.

    The state holds each thread's versions and reply timestamps. Each micro-batch evaluates the affected threads
    with and without its new rows, retracts the previous result and emits the new one. A late-arriving reply or
    a thread correction can therefore cancel an alert, and a reply may arrive before its thread. Threads with
    a future deadline are stored too, so an alert becomes due without any further input.
    """
    alerts_table = _get_alerts_table(spark, target)
    threads = (
        stream_source(spark, source, "raw_threads")
        .select(
            "*",
            *named_columns(
                deadline=f"created_at + make_dt_interval(0, 0, {TARGET_MINUTES})"
            ),
        )
        .select(
            *named_columns(
                thread_id="id",
                version=f"struct(updated_at, synced_at, created_at, {', '.join(_MONITORED_COLUMNS)})",
            )
        )
    )
    replies = (
        stream_source(spark, source, "raw_thread_events")
        .where(IS_AGENT_REPLY)
        .select("thread_id", "occurred_at")
    )
    previous_state_expr = (
        f"filter(seen, sighting -> sighting.batch <> {BATCH_TIMESTAMP_MS})"
    )
    signed_states_expr = explode_records(
        [
            {"standing": "1L", "known": "seen"},
            {"standing": "-1L", "known": previous_state_expr},
        ]
    )
    alert_deltas = (
        threads.unionByName(replies, allowMissingColumns=True)
        .select("*", *named_columns(batch=BATCH_TIMESTAMP_MS))
        .groupBy("thread_id")
        .agg(*named_columns(seen="collect_set(struct(batch, version, occurred_at))"))
        .selectExpr("thread_id", signed_states_expr)
        .selectExpr("*", "inline(array(array_max(known.version)))")
        .select(
            "*",
            *named_columns(
                first_reply_at="array_min(filter(known.occurred_at, at -> at >= created_at))"
            ),
        )
        .select("thread_id", *_MONITORED_COLUMNS, "first_reply_at", "standing")
        .where(
            "deadline IS NOT NULL AND (first_reply_at IS NULL OR first_reply_at > deadline)"
        )
    )
    alerts_table.create(alert_deltas.schema)
    return start_stateful_foreach_batch(
        alert_deltas,
        target,
        lambda batch_df, batch_id: update_idempotently(
            alerts_table, alerts_table.fold(batch_df), batch_id
        ),
        every,
    )


def read_sla_alerts(spark: SparkSession, target: str, now: datetime) -> DataFrame:
    """Return the alerts that are active at ``now``."""
    is_overdue = f"deadline < {timestamp_literal(settings.to_naive_utc(now))}"
    return _get_alerts_table(spark, target).read().where(is_overdue).drop("standing")


def stream_sla_alerts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Process the available threads and events, and return the threads that missed their reply deadline."""
    target = resolve_target(spark, target, "sla-alerts")
    start_sla_alerts(spark, source, target).awaitTermination()
    return read_sla_alerts(spark, target, settings.run_time(spark))


def _get_alerts_table(spark: SparkSession, target: str) -> StoredTable:
    return StoredTable(
        spark, f"{target}/alerts", fold=partial(add_up, amounts=["standing"])
    )

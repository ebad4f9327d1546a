"""Aggregates maintained incrementally from deltas, without full recomputation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallydesk.functions.dates import floor_to_quarter_hour, start_of
from tallydesk.functions.expressions import explode_records, named_columns
from tallydesk.plans import measures
from tallydesk.plans.measures import FRT, TTR
from tallydesk.plans.staging import IS_RESOLVED
from tallydesk.plans.threads import DAILY_GRAIN
from tallydesk.sources.raw import stream_source
from tallydesk.sources.scratch import resolve_target
from tallydesk.sources.tables import StoredTable
from tallydesk.streaming.batches import (
    MONTH_COLUMN,
    BATCH_TIMESTAMP_MS,
    add_up,
    start_stateful_foreach_batch,
    get_affected_months,
    update_idempotently,
)

# Maps each counter to the SQL predicate for the events it counts.
EVENT_COUNTERS = {
    "events": "true",
    "messages_received": "event_type = 'message_received'",
    "messages_sent": "event_type = 'message_sent'",
    "escalations": "event_type = 'thread_escalated'",
}
THREAD_TOTALS = {
    **measures.VOLUME_COUNTS,
    **measures.DURATION_TOTALS,
    "sum_messages": "sum(message_count)",
}

_PERIOD_KEYS = ("company_id", "period_start")


def start_event_counts(
    spark: SparkSession, source: str, target: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains distinct event counts per company and 15-minute window in ``target``.

    The deduplication state tracks which counters each event has incremented. Each batch appends only its
    deltas, which the table sums on read and during compaction.
    """
    counts_table = _get_counts_table(spark, target)
    counter_exprs = ", ".join(
        f"IF({predicate}, '{name}', NULL)" for name, predicate in EVENT_COUNTERS.items()
    )
    derived_cols = named_columns(
        period_start=floor_to_quarter_hour("occurred_at"),
        counter=f"explode(array_compact(array({counter_exprs})))",
    )
    deduplicated_df = (
        stream_source(spark, source, "raw_thread_events")
        .select("id", "company_id", *derived_cols)
        .dropDuplicates()
    )

    def count_events(df: DataFrame) -> DataFrame:
        by_period = df.groupBy(
            *_PERIOD_KEYS, *named_columns(month=start_of("month", "period_start"))
        )
        return by_period.agg(
            *named_columns(
                **{name: f"count_if(counter = '{name}')" for name in EVENT_COUNTERS}
            )
        )

    counts_table.create(count_events(deduplicated_df).schema)
    return start_stateful_foreach_batch(
        deduplicated_df.drop("id"),
        target,
        lambda batch_df, batch_id: update_idempotently(
            counts_table, count_events(batch_df), batch_id
        ),
        every,
    )


def read_event_counts(spark: SparkSession, target: str) -> DataFrame:
    """Return the current event counts."""
    return _get_counts_table(spark, target).read().drop(MONTH_COLUMN)


def stream_event_counts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Process the available events and return the counts per company and 15-minute window."""
    target = resolve_target(spark, target, "event-counts")
    start_event_counts(spark, source, target).awaitTermination()
    return read_event_counts(spark, target)


def start_thread_measures(
    spark: SparkSession, source: str, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the additive daily thread measures in ``target``. A new version retracts the old one's contribution.

    The state holds a few values per thread version. Affected month partitions are rewritten; they
    hold one row per day, channel, priority and tier, regardless of the number of threads.
    """
    totals_table = _get_totals_table(spark, target)
    input_cols = ", ".join(
        (
            *DAILY_GRAIN,
            MONTH_COLUMN,
            "is_resolved",
            "is_escalated",
            FRT,
            TTR,
            "message_count",
        )
    )
    derived_cols = named_columns(
        created_date=start_of("day", "created_at"),
        month=start_of("month", "created_at"),
        is_resolved=IS_RESOLVED,
        batch=BATCH_TIMESTAMP_MS,
    )
    previous_state_expr = (
        f"filter(seen, sighting -> sighting.batch <> {BATCH_TIMESTAMP_MS})"
    )
    changes = (
        stream_source(spark, source, "raw_threads")
        .select("*", *derived_cols)
        .groupBy("id")
        .agg(
            *named_columns(
                seen=f"collect_set(struct(batch, struct(updated_at, synced_at, {input_cols}) AS version))"
            )
        )
        .select(
            *named_columns(
                current="array_max(seen.version)",
                displaced=f"array_max({previous_state_expr}.version)",
            )
        )
        .where("current IS DISTINCT FROM displaced")
        .selectExpr(
            explode_records(
                [
                    {"sign": "1", "version": "current"},
                    {"sign": "-1", "version": "displaced"},
                ]
            )
        )
        .where("version IS NOT NULL")
        .select("sign", "version.*")
    )

    def compute_deltas(df: DataFrame) -> DataFrame:
        signed_totals = {
            name: f"sign * {total}" for name, total in THREAD_TOTALS.items()
        }
        return (
            df.groupBy(*DAILY_GRAIN, MONTH_COLUMN, "sign")
            .agg(*named_columns(**signed_totals))
            .drop("sign")
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        months = get_affected_months(totals_table, batch_df)
        updated_totals = add_up(
            compute_deltas(batch_df).unionByName(totals_table.read(months)),
            list(THREAD_TOTALS),
        )
        update_idempotently(totals_table, updated_totals, batch_id, replacing=months)

    totals_table.create(compute_deltas(changes).schema)
    return start_stateful_foreach_batch(changes, target, merge_batch, every)


def read_thread_measures(spark: SparkSession, target: str) -> DataFrame:
    """Return the current thread measures. A sum whose values were all retracted is null, not zero."""
    count_col_by_sum = {
        "sum_frt_mins": "frt_response_count",
        "sum_ttr_mins": "ttr_resolved_count",
    }
    totals = _get_totals_table(spark, target).read().drop(MONTH_COLUMN)
    return totals.withColumns(
        {
            sum_col: F.expr(f"IF({count_col} > 0, {sum_col}, NULL)")
            for sum_col, count_col in count_col_by_sum.items()
        }
    )


def stream_thread_measures(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Process the available thread versions and return the daily measures."""
    target = resolve_target(spark, target, "thread-measures")
    start_thread_measures(spark, source, target).awaitTermination()
    return read_thread_measures(spark, target)


def _get_counts_table(spark: SparkSession, target: str) -> StoredTable:
    return StoredTable(
        spark,
        f"{target}/counts",
        MONTH_COLUMN,
        fold=partial(add_up, amounts=list(EVENT_COUNTERS)),
    )


def _get_totals_table(spark: SparkSession, target: str) -> StoredTable:
    return StoredTable(spark, f"{target}/totals", MONTH_COLUMN)

"""Per-thread timelines and response times derived from thread events."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.domain import IS_AGENT_REPLY
from tallydesk.functions.dates import elapsed_minutes, elapsed_seconds
from tallydesk.functions.expressions import named_columns
from tallydesk.operators.joins import skew_aware_join
from tallydesk.operators.sequences import (
    Sequences,
    first_before,
    last_before,
    total_before,
)
from tallydesk.operators.versions import first_per_key, build_multi_route_key_filter
from tallydesk.plans import staging
from tallydesk.plans.measures import FRT
from tallydesk.plans.warehouse import Warehouse

_EVENT_COLUMNS = ("event_id", "thread_id", "event_type", "actor_type", "occurred_at")
_EVENT_ORDER = ("occurred_at", "event_id")

# A lane is a non-negative hash of the thread id, used as a compact partition key. Different threads may collide.
_LANE = "abs(CAST(hash(thread_id) AS BIGINT))"
_BY_ID_BUCKET = -1
_EXCLUDED_BUCKET = -2

# Each task sorts its partition twice. With a quarter of the usual rows, both sorts use less memory than one full sort.
_TASKS_PER_PARTITION = 4


def thread_event_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Number each thread's events in order, with the time elapsed since the previous and first events."""
    events = Warehouse.open(spark, folder)["raw_thread_events"]
    return _apply_per_thread(events, _build_timeline)


def _build_timeline(events: DataFrame, threads: Sequences) -> DataFrame:
    timeline = threads.scan(
        events,
        _EVENT_ORDER,
        earlier_events=total_before("1"),
        previous_event_type=last_before("event_type"),
        previous_at=last_before("occurred_at"),
        first_at=first_before("occurred_at"),
    )
    return timeline.selectExpr(
        *_EVENT_COLUMNS,
        "earlier_events + 1 AS event_no",
        "previous_event_type",
        f"{elapsed_seconds('previous_at', 'occurred_at')} AS seconds_since_previous",
        f"coalesce({elapsed_seconds('first_at', 'occurred_at')}, 0) AS seconds_since_first",
    )


def next_response_waits(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each customer wait, from the first unanswered message to the next agent reply.

    A customer message starts a wait unless it follows another customer message. Only the first reply counts.
    """
    events = Warehouse.open(spark, folder)["raw_thread_events"]
    is_message = f"event_type = 'message_received' OR {IS_AGENT_REPLY}"
    return _apply_per_thread(events, _compute_reply_waits, keep=is_message)


def _compute_reply_waits(dialogue: DataFrame, threads: Sequences) -> DataFrame:
    messages = dialogue.select(
        *threads.keys, *_EVENT_ORDER, *named_columns(is_reply=IS_AGENT_REPLY)
    )
    wait_messages = (
        threads.scan(messages, _EVENT_ORDER, follows_reply=last_before("is_reply"))
        .selectExpr("*", "follows_reply IS FALSE AS follows_question")
        .where("follows_question OR NOT is_reply")
        .selectExpr(*messages.columns, "IF(follows_question, 0, 1) AS opens")
    )
    # Both scans use the same ordering, so they share a sort.
    waits = (
        threads.scan(wait_messages, _EVENT_ORDER, opened_before=total_before("opens"))
        .groupBy(*threads.keys, *named_columns(wait_no="opened_before + opens"))
        .agg(
            *named_columns(
                started_at="min(occurred_at)",
                questions="count_if(NOT is_reply)",
                replied_at="max(occurred_at) FILTER (WHERE is_reply)",
            )
        )
    )
    return waits.selectExpr(
        "thread_id",
        "wait_no",
        "started_at",
        "questions",
        "replied_at",
        f"{elapsed_minutes('started_at', 'replied_at')} AS wait_mins",
    )


def _with_first_reply(threads: DataFrame, replies: DataFrame) -> DataFrame:
    """Add ``first_reply_at``, the time of the earliest reply at or after the thread's creation."""
    # The join implies this filter. Making it explicit gives both uses of threads the same plan, so the shuffle is reused.
    threads = threads.where("thread_id IS NOT NULL")
    thread_replies = skew_aware_join(
        threads, replies.select("thread_id", "occurred_at"), ["thread_id"]
    )
    # Only an inner join can split a skewed thread's replies, so a union restores the threads without a match.
    candidates = thread_replies.where("occurred_at >= created_at").unionByName(
        threads, allowMissingColumns=True
    )
    return candidates.groupBy(*threads.columns).agg(
        *named_columns(first_reply_at="min(occurred_at)")
    )


def first_response_from_events(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each thread's event-derived first response time with the value the help desk recorded."""
    warehouse = Warehouse.open(spark, folder)
    threads = warehouse["stg_threads"].select(
        "thread_id", "company_id", "created_at", FRT
    )
    event_frt = elapsed_minutes("created_at", "first_reply_at")
    return _with_first_reply(
        threads, warehouse["stg_thread_events"].where(IS_AGENT_REPLY)
    ).select(
        "thread_id",
        "company_id",
        "first_reply_at",
        *named_columns(
            event_frt_mins=event_frt,
            recorded_frt_mins=FRT,
            difference_mins=f"{event_frt} - {FRT}",
        ),
    )


def _apply_per_thread(
    events: DataFrame,
    transform: Callable[[DataFrame, Sequences], DataFrame],
    keep: str = "true",
) -> DataFrame:
    """Deduplicate events to their first delivery, filter by ``keep``, and apply ``transform`` per thread.

    Deduplication and the transform share one shuffle by thread hash. Only two kinds of events are
    shuffled by id first: those in large threads, and those whose deliveries conflict on the thread hash
    or on ``keep``. If there are too many conflicting ids to list, all events are shuffled by id.
    """
    threads = Sequences.sized_on(events.where(keep), "thread_id")
    is_large = F.lit(False) if threads.large is None else threads.large
    is_included = F.expr(keep)
    thread_hash = F.expr(_LANE)
    has_conflict = build_multi_route_key_filter(
        events,
        "id",
        F.when(is_included & is_large, _BY_ID_BUCKET)
        .when(is_included, thread_hash)
        .otherwise(_EXCLUDED_BUCKET),
    )
    if has_conflict is None:
        return transform(_deduplicate_events(events).where(keep), threads)
    resolved_events = (
        events.where(~has_conflict)
        .unionByName(first_per_key(events.where(has_conflict), ["id"], "synced_at"))
        .where(keep)
    )
    partitioned_events = resolved_events.where(~is_large).repartition(
        _shuffle_partition_count(events), thread_hash
    )
    unskewed_result = transform(
        _deduplicate_events(partitioned_events, _LANE).withColumn("lane", thread_hash),
        Sequences(("lane", "thread_id")),
    )
    return unskewed_result.unionByName(
        transform(_deduplicate_events(resolved_events.where(is_large)), threads)
    )


def _shuffle_partition_count(events: DataFrame) -> int:
    """Cap the input partition count at the session's shuffle partitions, then scale by ``_TASKS_PER_PARTITION``."""
    max_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _TASKS_PER_PARTITION * min(
        events.rdd.getNumPartitions() or 1, max_partitions
    )


def _deduplicate_events(events: DataFrame, *within: str) -> DataFrame:
    """Keep the first delivery of each event. All of an event's deliveries must have the same ``within`` values."""
    return staging.thread_events(
        first_per_key(events, [*within, "id"], "synced_at")
    ).select(*_EVENT_COLUMNS)

"""Tests that every kind of redelivered event is deduplicated in the shuffle that groups events by thread.

All events are synthetic, including the deliberately conflicting and incomplete ones.
"""

import re

import pytest

from tallydesk import settings
from tallydesk.history import conversations
from tallydesk.jobs import JOBS
from tallydesk.operators import sequences, versions
from tests.records import make_event
from tests.results import (
    assert_results_equal,
    get_executed_plan,
    collect_rows,
    run_sql_spec,
)

PER_THREAD_JOBS = ["thread_event_timeline", "next_response_waits"]
LATER_DATE = "2025-03-04"


def make_customer_message(event_id: str | None, minute: int, **overrides) -> dict:
    return make_event(
        event_id,
        "message_received",
        f"2025-03-03 09:{minute:02}",
        **{"actor_type": "customer"} | overrides,
    )


def make_reply(event_id: str | None, minute: int, **overrides) -> dict:
    return make_event(
        event_id, "message_sent", f"2025-03-03 09:{minute:02}", **overrides
    )


def find_shuffles(df) -> list[str]:
    return re.findall(r"Exchange (.*)", get_executed_plan(df))


@pytest.fixture(
    params=[
        "own lanes",
        "one lane",
        "large thread and one lane",
        "crowded thread",
        "too many moved",
    ]
)
def any_route(request, configure, monkeypatch):
    """Parametrize over each execution path. The "large" and "crowded" cases trigger at five rows per thread."""
    if "one lane" in request.param:
        monkeypatch.setattr(conversations, "_LANE", "length(coalesce(thread_id, '--'))")
    if "large" in request.param:
        monkeypatch.setattr(sequences, "MIN_ROWS_PER_KEY", 4)
    if "crowded" in request.param:
        configure({settings.ROWS_PER_KEY_CONF: "4"})
    if "too many" in request.param:
        monkeypatch.setattr(versions, "MAX_LISTED_SPLIT_KEYS", 0)


@pytest.mark.parametrize("name", PER_THREAD_JOBS)
def test_events_with_unchanged_thread_id_are_shuffled_once(spark, desk, name):
    source = desk(
        raw_thread_events=[
            make_customer_message("a", 0),
            make_customer_message("a", 0),
            make_reply("b", 1),
            make_reply("b", 2, synced_at=LATER_DATE),
        ]
    )
    result_df = JOBS[name](spark, source)
    assert len(find_shuffles(result_df)) == 1
    assert_results_equal(result_df, run_sql_spec(source, name))


@pytest.mark.usefixtures("any_route")
@pytest.mark.parametrize("name", PER_THREAD_JOBS)
def test_deduplication_keeps_first_delivery(spark, desk, name):
    first_deliveries = [
        make_customer_message("copied", 0),
        make_reply("retimed", 1),
        make_customer_message("leaves", 2),
        make_reply("becomes automatic", 3),
        make_customer_message("waits", 4),
        make_reply("was automatic", 5, actor_type="machine"),
        make_customer_message("joins", 6, thread_id="t2"),
        make_reply("passes by", 7, thread_id="t2"),
        make_customer_message(None, 8, thread_id="t3"),
    ]
    redeliveries = [
        make_customer_message("copied", 0),
        make_reply("retimed", 9, synced_at=LATER_DATE),
        make_customer_message("leaves", 2, thread_id="t2", synced_at=LATER_DATE),
        make_reply("becomes automatic", 3, actor_type="machine", synced_at=LATER_DATE),
        make_reply("was automatic", 5, synced_at=LATER_DATE),
        make_customer_message("joins", 6, synced_at=LATER_DATE),
        make_reply("passes by", 9, thread_id="t3", synced_at=LATER_DATE),
        make_customer_message(None, 8, thread_id="t4", synced_at=LATER_DATE),
    ]
    other_events = [
        make_customer_message(f"other {i}", 0, thread_id=f"{i:02}") for i in range(100)
    ]
    desk(raw_thread_events=redeliveries)
    source = desk(raw_thread_events=first_deliveries + other_events)
    assert_results_equal(JOBS[name](spark, source), run_sql_spec(source, name))


@pytest.mark.usefixtures("any_route")
def test_timeline_keeps_events_with_null_thread_type_or_timestamp(spark, desk):
    incomplete_events = [
        make_event("timeless", occurred_at=None, thread_id=None),
        make_event(
            "typeless", None, "2025-03-03 09:00", thread_id=None, actor_type=None
        ),
        make_customer_message("", 1, thread_id=None),
    ]
    source = desk(
        raw_thread_events=[
            *incomplete_events,
            incomplete_events[1],
            make_reply("timeless", 5),
        ]
    )
    timeline_df = conversations.thread_event_timeline(spark, source)
    assert collect_rows(
        timeline_df,
        "event_no",
        "event_id",
        "thread_id",
        "previous_event_type",
        "seconds_since_previous",
    ) == [
        (1, "timeless", None, None, None),
        (2, "typeless", None, "message_sent", None),
        (3, "", None, "message_sent", 60),
    ]


def test_response_waits_push_down_event_type_filter(spark, desk, whole_plan):
    source = desk(
        raw_thread_events=[
            make_customer_message("a", 0),
            make_event("b", "note_created"),
            make_reply("c", 1),
        ]
    )
    plan = whole_plan(conversations.next_response_waits(spark, source))
    assert "EqualTo(event_type,message_received)" in plan


@pytest.mark.usefixtures("any_route")
def test_response_waits_keep_messages_with_null_thread_or_timestamp(spark, desk):
    incomplete_events = [
        make_event("timeless", "message_received", None, thread_id=None),
        make_reply("ends it", 1, thread_id=None),
        make_reply("surplus", 2, thread_id=None),
        make_customer_message("", 3, thread_id=None, actor_type=None),
        make_reply("anonymous", 4, thread_id=None, actor_type=None),
        make_event("typeless", None, "2025-03-03 09:00"),
    ]
    source = desk(
        raw_thread_events=[*incomplete_events, make_customer_message("typeless", 5)]
    )
    waits_df = conversations.next_response_waits(spark, source)
    assert collect_rows(waits_df, "thread_id", "wait_no", "questions", "wait_mins") == [
        (None, 1, 1, 0),
        (None, 2, 1, None),
    ]


@pytest.mark.parametrize("name", PER_THREAD_JOBS)
def test_heavily_duplicated_event_is_deduplicated_before_shuffle(
    spark, desk, monkeypatch, name
):
    monkeypatch.setattr(sequences, "MIN_ROWS_PER_KEY", 4)
    other_events = [
        make_customer_message(str(i), 0, thread_id=str(i)) for i in range(100)
    ]
    result_df = JOBS[name](
        spark,
        desk(raw_thread_events=[make_customer_message("copied", 0)] * 5 + other_events),
    )
    assert "row_number(), 1, Partial" in get_executed_plan(result_df)
    assert result_df.count() == 101


def test_timeline_partition_count_scales_with_input_size(spark, desk):
    partition_counts = []
    for i in range(3):
        source = desk(raw_thread_events=[make_customer_message(str(i), 0)])
        partition_counts.append(
            conversations.thread_event_timeline(spark, source).rdd.getNumPartitions()
        )
    assert partition_counts[0] < partition_counts[1] < partition_counts[2]

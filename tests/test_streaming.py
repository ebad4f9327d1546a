"""Streaming tables match their batch SQL spec regardless of batching, arrival order and failures."""

import os
import shutil
from datetime import datetime, timedelta
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallydesk import settings
from tallydesk.jobs import JOBS
from tallydesk.operators import joins
from tallydesk.sources import tables
from tallydesk.sources.schemas import SYNCED_TABLES
from tallydesk.sources.tables import StoredTable
from tallydesk.streaming import alerts, counters, ingest, serving
from tests.records import make_customer, make_event, list_table_files, make_thread
from tests.results import (
    assert_results_equal,
    run_duckdb_query,
    collect_rows,
    run_sql_spec,
)
from tests.unruly import generate_fuzz_tables

STREAMING_JOBS = [
    "serving_sync_threads",
    "serving_sync_customers",
    "serving_sync_sla_breaches",
    "stream_event_counts",
    "stream_thread_measures",
    "stream_sla_alerts",
]


def make_shuffled_batches(num_batches: int) -> list[dict[str, list[dict]]]:
    synced = {
        name: records
        for name, records in generate_fuzz_tables().items()
        if name in SYNCED_TABLES
    }
    for records in synced.values():
        Random(num_batches).shuffle(records)
    return [
        {name: records[i::num_batches] for name, records in synced.items()}
        for i in range(num_batches)
    ]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_exactly_once_on_failure_before_or_after_commit(
    spark, desk, target, monkeypatch, name
):
    first_batch, *later_batches = make_shuffled_batches(3)
    source = desk(**first_batch)
    assert_results_equal(JOBS[name](spark, source, target), run_sql_spec(source, name))

    original_commit = StoredTable._commit
    for should_commit, batch in zip((False, True), later_batches, strict=True):

        def failing_commit(table, version, should_commit=should_commit):
            if should_commit:
                original_commit(table, version)
            raise InterruptedError

        desk(**batch)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(StoredTable, "_commit", failing_commit)
            JOBS[name](spark, source, target)
        assert_results_equal(
            JOBS[name](spark, source, target), run_sql_spec(source, name)
        )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_processes_backlog_in_micro_batches_when_keys_exceed_broadcast_limit(
    spark, desk, target, configure, monkeypatch, name
):
    configure(
        {
            settings.BYTES_PER_BATCH_CONF: "1000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEY_BYTES", 0)
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_PARTITION", 2)
    for batch in make_shuffled_batches(4):
        source = desk(**batch)
    assert_results_equal(JOBS[name](spark, source, target), run_sql_spec(source, name))
    assert Path(target, "checkpoint/commits/3").exists()


def test_raw_layer_ingests_exactly_once_and_feeds_downstream_streams(
    spark, desk, target, tmp_path
):
    for batch in [*make_shuffled_batches(2), {}]:
        source = desk(**batch)
        assert_results_equal(
            ingest.raw_append_ingest(spark, source, target),
            run_sql_spec(source, "raw_append_ingest"),
        )
        serving_df = serving.serving_sync_threads(
            spark, target, str(tmp_path / "served")
        )
        assert_results_equal(serving_df, run_sql_spec(source, "serving_sync_threads"))
    for table in SYNCED_TABLES:
        assert_results_equal(
            spark.read.parquet(f"{target}/{table}.parquet"),
            run_duckdb_query(source, f"FROM {table}"),
        )


def test_serving_files_are_partitioned_by_month_and_sorted_by_company_and_time(
    spark, unruly, target, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    serving.serving_sync_threads(spark, unruly, target)
    files_per_month: dict[str, list[list[tuple]]] = {}
    for path in serving.THREADS.stored(spark, target).read().inputFiles():
        rows = pq.ParquetFile(urlparse(path).path).read().to_pylist()
        (month,) = {f"{row['created_at']:%Y-%m}-01" for row in rows}
        assert f"month={month}" in path
        files_per_month.setdefault(month, []).append(
            [(r["company_id"], r["created_at"], r["id"]) for r in rows]
        )
    assert len(files_per_month["2025-03-01"]) > 1
    for files in files_per_month.values():
        sort_keys = [row for file in sorted(files) for row in file]
        assert sort_keys == sorted(sort_keys)


def test_batch_rewrites_only_affected_month_partitions(spark, desk, target):
    table = serving.THREADS.stored(spark, target)
    unchanged = make_thread("untouched", created_at="2025-01-10")
    original = make_thread("moving", created_at="2025-02-10")
    serving.serving_sync_threads(spark, desk(raw_threads=[unchanged, original]), target)
    before = table.version().folders
    updated = make_thread("moving", created_at="2025-03-10")
    serving.serving_sync_threads(spark, desk(raw_threads=[unchanged, updated]), target)
    after = table.version().folders
    assert sorted(after) == ["2025-01-01", "2025-03-01"]
    assert after["2025-01-01"] == before["2025-01-01"]


@pytest.mark.parametrize(
    ("name", "read", "written"),
    [
        ("serving_sync_threads", 0, 1),
        ("serving_sync_customers", 0, 1),
        ("stream_event_counts", 0, 1),
        ("stream_thread_measures", 1, 1),
        ("stream_sla_alerts", 0, 2),
    ],
)
def test_io_scales_with_batch_size_not_table_size(
    spark, desk, target, monkeypatch, name, read, written
):
    def make_batch(keys) -> dict:
        return {
            "raw_threads": [make_thread(f"t{key}") for key in keys],
            "raw_customers": [make_customer(f"c{key}") for key in keys],
            "raw_thread_events": [
                make_event(f"e{key}", company_id=f"c{key}", thread_id=f"t{key - 500}")
                for key in keys
            ],
        }

    JOBS[name](spark, desk(**make_batch(range(500))), target)
    old_files = set(Path(target).rglob("*.parquet"))
    scans = []
    original_scan = StoredTable._scan
    monkeypatch.setattr(
        StoredTable,
        "_scan",
        lambda *args: scans.append(original_scan(*args)) or scans[-1],
    )
    JOBS[name](spark, desk(**make_batch([499, 500])), target)
    *batch_scans, _result_scan = scans
    assert sum(df.count() for df in batch_scans) == read
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in set(Path(target).rglob("*.parquet")) - old_files
        )
        == written
    )
    assert list(Path(target, "checkpoint/state").rglob("2.changelog"))


def test_only_newer_version_restores_spam_customer(spark, desk, target):
    for day, is_spam, expected_count in [
        (11, False, 1),
        (13, True, 0),
        (12, False, 0),
        (14, False, 1),
    ]:
        source = desk(
            raw_customers=[make_customer(updated_at=f"2025-03-{day}", is_spam=is_spam)]
        )
        assert (
            serving.serving_sync_customers(spark, source, target).count()
            == expected_count
        )


def test_update_retracts_previous_version_from_aggregates(spark, desk, target):
    versions = [
        ({"first_response_time_mins": 30}, ("email", 1, 30)),
        ({"first_response_time_mins": None}, ("email", 1, None)),
        ({"first_response_time_mins": 0, "channel": "chat"}, ("chat", 1, 0)),
    ]
    for day, (overrides, expected) in enumerate(versions, start=10):
        source = desk(
            raw_threads=[make_thread(updated_at=f"2025-03-{day}", **overrides)]
        )
        measures_df = counters.stream_thread_measures(spark, source, target)
        assert collect_rows(
            measures_df, "channel", "total_threads", "sum_frt_mins"
        ) == [expected]


def test_alerts_fire_after_deadline_and_are_retracted_by_late_data(spark, desk, target):
    def ingest_and_get_alerts(**batch) -> list[str]:
        return [
            key
            for (key,) in collect_rows(
                alerts.stream_sla_alerts(spark, desk(**batch), target), "thread_id"
            )
        ]

    assert (
        ingest_and_get_alerts(
            raw_thread_events=[make_event(thread_id="reply came first")]
        )
        == []
    )
    past_due = [
        make_thread(key)
        for key in ("reply came first", "reply is delayed", "turns out free", "ignored")
    ]
    not_due = make_thread("not due yet", created_at="2025-03-27 23:00")
    assert ingest_and_get_alerts(raw_threads=[*past_due, not_due]) == [
        "ignored",
        "reply is delayed",
        "turns out free",
    ]
    assert ingest_and_get_alerts(
        raw_thread_events=[
            make_event(
                "e2", thread_id="reply is delayed", occurred_at="2025-03-03 13:00"
            )
        ],
        raw_threads=[
            make_thread("turns out free", company_tier="free", updated_at="2025-03-04")
        ],
    ) == ["ignored"]
    next_day_df = alerts.read_sla_alerts(spark, target, datetime(2025, 3, 29))
    assert collect_rows(next_day_df, "thread_id") == [("ignored",), ("not due yet",)]


def test_alert_uses_earliest_reply_for_thread_with_many_replies(spark, desk, target):
    first_reply_at = datetime(2025, 3, 4)
    replies = [
        make_event(str(i), occurred_at=first_reply_at + timedelta(seconds=i))
        for i in range(60_000)
    ]
    source = desk(raw_threads=[make_thread()], raw_thread_events=replies)
    assert collect_rows(
        alerts.stream_sla_alerts(spark, source, target), "first_reply_at"
    ) == [(first_reply_at,)]


def test_ingests_file_with_old_modification_time(spark, desk, target):
    serving.serving_sync_threads(
        spark, desk(raw_threads=[make_thread("recent")]), target
    )
    source = desk(raw_threads=[make_thread("restored")])
    os.utime(max(list_table_files(source, "raw_threads")), (0, 0))
    assert serving.serving_sync_threads(spark, source, target).count() == 2


def test_scheduled_sync_stays_active_and_prunes_title_column(
    spark, desk, target, capsys
):
    query = serving.THREADS.start_sync(spark, desk(), target, every="1 second")
    try:
        desk(raw_threads=[make_thread()])
        query.processAllAvailable()
        assert query.isActive
        assert serving.THREADS.stored(spark, target).read().count() == 1
        query.explain()
        plan = capsys.readouterr().out
        assert "FileScan" in plan and "title#" not in plan
    finally:
        query.stop()


def test_missing_checkpoint_raises_instead_of_skipping_batches(
    spark, desk, target, tmp_path
):
    serving.serving_sync_threads(spark, desk(raw_threads=[make_thread("a")]), target)
    target_copy = shutil.copytree(
        target, tmp_path / "copy", ignore=shutil.ignore_patterns("checkpoint")
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        serving.serving_sync_threads(
            spark, desk(raw_threads=[make_thread("b")]), str(target_copy)
        )

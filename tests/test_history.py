"""Tests for company SCD2 history and timelines rebuilt from versions and events. Email addresses are synthetic."""

from datetime import date, datetime

import pytest

from tallydesk import settings
from tallydesk.history import assignments, companies, conversations, customers
from tallydesk.sources.tables import StoredTable
from tests.records import company, make_customer, make_event, make_thread
from tests.results import assert_results_equal, collect_dict, collect_rows, run_sql_spec
from tests.unruly import generate_fuzz_tables


def january(day: int) -> datetime:
    return datetime(2025, 1, day)


def test_scd2_tracks_updates_deletes_and_reinserts(spark, desk):
    extracts_by_day = {
        10: company(tier="starter", updated_at=january(1)),
        11: company(tier="changed without a new time", updated_at=january(1)),
        12: company(tier="pro", updated_at=january(5)),
        13: company(tier="older", updated_at=january(3)),
        14: company("someone else"),
        15: company(tier="returned", updated_at=january(5)),
    }
    source = desk(
        company_extracts=[
            row | {"extracted_at": january(day)} for day, row in extracts_by_day.items()
        ]
        * 2
    )
    history_df = companies.company_snapshot(spark, source).where("company_id = 'acme'")
    assert collect_rows(
        history_df, "opened_by_run", "company_tier", "valid_from", "valid_to"
    ) == [
        (january(10), "starter", january(1), january(5)),
        (january(12), "pro", january(5), january(14)),
        (january(15), "returned", january(5), None),
    ]


def test_incremental_merge_matches_full_refresh(spark, desk, target, unruly):
    extracts = generate_fuzz_tables()["company_extracts"]
    runs = sorted({row["extracted_at"] for row in extracts})
    table = StoredTable(spark, f"{target}/company_snapshot")
    closed_files = set()
    for batch in ([], runs[:1], runs[1:2], runs[2:5], runs[5:]):
        source = desk(
            company_extracts=[row for row in extracts if row["extracted_at"] in batch]
        )
        assert_results_equal(
            companies.company_snapshot(spark, source, target),
            run_sql_spec(source, "company_snapshot"),
        )
        previous_closed_files = closed_files
        closed_files = set(table.read(["closed"]).inputFiles())
        assert previous_closed_files <= closed_files

    committed_version = table.version()
    assert_results_equal(
        companies.company_snapshot(spark, source, target),
        run_sql_spec(unruly, "company_snapshot"),
    )
    assert table.version() == committed_version


def test_late_arriving_rows_for_merged_extract_raise_error(spark, desk, target):
    def append_to_extract(company_id: str) -> str:
        return desk(company_extracts=[company(company_id, extracted_at=january(10))])

    companies.company_snapshot(spark, append_to_extract("first"), target)
    assert (
        companies.company_snapshot(spark, append_to_extract("first"), target).count()
        == 1
    )
    with pytest.raises(companies.IncompleteExtractError, match="gained 1 companies"):
        companies.company_snapshot(spark, append_to_extract("late"), target)


def test_catalog_table_and_change_feed_reflect_each_run(spark, desk, target):
    assert companies.company_history_changes(spark, desk(), target, "live_").isEmpty()
    runs = [
        (company(updated_at=january(1)), 1),
        (company(name="Only renamed", updated_at=january(2)), 2),
        (company(mrr_usd=None, updated_at=january(3)), 3),
        (company("other"), 4),
        (company(tier="free", updated_at=january(3)), 5),
    ]
    for day, (row, expected_count) in enumerate(runs, start=10):
        companies.company_snapshot(
            spark, desk(company_extracts=[row | {"extracted_at": january(day)}]), target
        )
        assert spark.table("live_snapshots.company_snapshot").count() == expected_count
    changes_df = companies.company_history_changes(
        spark, desk(), target, "live_"
    ).where("company_id = 'acme'")
    assert collect_rows(changes_df.drop("company_id")) == [
        (january(10), "added", january(1), None, "pro", None, True, None, 100),
        (january(12), "changed", january(3), "pro", "pro", True, True, 100, None),
        (january(12), "deleted", january(13), "pro", None, True, None, None, None),
        (january(14), "returned", january(3), None, "free", None, True, None, 100),
    ]


def test_scheduled_snapshots_of_staged_companies_build_history(
    spark, desk, target, configure
):
    for day, tier in ((5, "starter"), (12, "pro"), (12, "pro")):
        configure({settings.RUN_TIME_CONF: january(day + 1).isoformat()})
        source = desk(raw_companies=[company(tier=tier, updated_at=january(day))])
        history_df = companies.snapshot_current_companies(spark, source, target)
    assert collect_rows(history_df, "opened_by_run", "company_tier", "valid_to") == [
        (january(6), "starter", january(12)),
        (january(13), "pro", None),
    ]


def test_cohorts_from_history_match_cohorts_from_month_end_snapshots(
    spark, unruly, desk
):
    month_ends = run_sql_spec(unruly, "scd2_to_monthly").to_pylist()
    source = desk(
        raw_companies=generate_fuzz_tables()["raw_companies"],
        raw_company_snapshots=month_ends,
    )
    assert_results_equal(
        companies.cohorts_from_snapshot_history(spark, unruly),
        run_sql_spec(source, "fact_company_cohorts"),
    )


def test_as_of_join_uses_company_version_at_thread_creation(spark, desk):
    source = desk(
        raw_companies=[
            company(tier="starter", updated_at=january(5)),
            company(tier=None, updated_at=january(9)),
        ],
        raw_threads=[
            make_thread(str(day), created_at=january(day)) for day in (4, 5, 8, 9)
        ],
    )
    threads_df = companies.threads_with_company_as_of(spark, source)
    assert collect_rows(threads_df, "thread_id", "company_version_at", "tier_then") == [
        ("4", None, None),
        ("5", january(5), "starter"),
        ("8", january(5), "starter"),
        ("9", january(9), None),
    ]


def test_only_human_agent_reply_ends_response_wait(spark, desk):
    question = ("message_received", "customer")
    reply = ("message_sent", "user")
    auto_reply = ("message_sent", "machine")
    messages = [reply, question, auto_reply, question, reply, reply, question]
    source = desk(
        raw_thread_events=[
            make_event(
                str(minute),
                event_type,
                f"2025-03-03 09:0{minute}",
                actor_type=actor_type,
            )
            for minute, (event_type, actor_type) in enumerate(messages)
        ]
    )
    waits_df = conversations.next_response_waits(spark, source)
    assert collect_rows(waits_df, "wait_no", "questions", "wait_mins") == [
        (1, 2, 3),
        (2, 1, None),
    ]


def test_assignments_and_backlog_track_reassigned_and_reopened_threads(spark, desk):
    states_by_day = {
        21: (None, "todo"),
        22: ("ana", "todo"),
        24: ("ben", "todo"),
        25: ("ana", "done"),
        27: ("ana", "todo"),
    }
    source = desk(
        raw_threads=[
            make_thread(
                updated_at=f"2025-03-{day} 12:00",
                assigned_agent_id=agent,
                status=status,
            )
            for day, (agent, status) in states_by_day.items()
        ]
    )
    assignees = collect_dict(
        assignments.thread_assignment_history(spark, source),
        "assignment_no",
        "agent_id",
    )
    assert assignees == {1: None, 2: "ana", 3: "ben", 4: "ana"}
    backlog = collect_dict(
        assignments.open_backlog_daily(spark, source), "backlog_date", "agent_id"
    )
    expected = {21: None, 22: "ana", 23: "ana", 24: "ben", 27: "ana"}
    assert backlog == {date(2025, 3, day): agent for day, agent in expected.items()}


def test_identity_resolution_links_historical_emails_and_ignores_blanks(spark, desk):
    emails_by_customer = {
        "a": ["one@mail.example"],
        "b": [" ONE@mail.example ", "two@mail.example"],
        "c": ["two@mail.example", ""],
        "d": [" ", None, "Öl@mail.example"],
        "e": ["öl@mail.example"],
    }
    source = desk(
        raw_customers=[
            make_customer(customer_id, email=email, updated_at=january(day))
            for customer_id, emails in emails_by_customer.items()
            for day, email in enumerate(emails, start=1)
        ]
    )
    groups_df = customers.customer_identity_groups(spark, source)
    assert collect_rows(groups_df) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]

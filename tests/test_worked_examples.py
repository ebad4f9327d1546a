"""Test reports and metrics against hand-calculated results covering ties, nulls, date boundaries and half rounding."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tallydesk.jobs import JOBS
from tests.records import (
    make_breach,
    company,
    make_customer,
    make_request,
    make_snapshot,
    make_thread,
)
from tests.results import collect_rows

JAN, FEB, MAR = (date(2025, month, 1) for month in (1, 2, 3))
FIRST = "first_response_time"
RESOLUTION = "resolution_time"


@pytest.fixture
def expect(spark):
    """Return a helper that runs the named jobs on a source and checks their sorted output against expected rows."""

    def assert_job_results(source: str, **expected: list[tuple]) -> None:
        with ThreadPoolExecutor(4) as pool:
            results = pool.map(
                lambda name: collect_rows(JOBS[name](spark, source)), expected
            )
            for (name, expected_rows), actual_rows in zip(
                expected.items(), results, strict=True
            ):
                assert actual_rows == expected_rows, name

    return assert_job_results


def make_threads_with_frt(
    name: str, responses: list[int | None], **overrides
) -> list[dict]:
    """Build one thread for each first response time (FRT) in ``responses``."""
    return [
        make_thread(f"{name}{i}", first_response_time_mins=minutes, **overrides)
        for i, minutes in enumerate(responses)
    ]


def test_accounts(desk, expect):
    source = desk(
        raw_companies=[
            company("a", name="Twin", tier="enterprise"),
            company("b", name="Twin", tier="enterprise", is_active=False),
            company("c", tier="enterprise"),
            company("d", tier=None),
        ],
        raw_customers=[
            make_customer("ada", company_id="a"),
            make_customer("abe", company_id="a", status="churned"),
            make_customer("bea", company_id="b"),
            make_customer("bo", company_id="b"),
            make_customer("dee", company_id="d", created_at="2025-02-28 23:59"),
            make_customer("spam", company_id="d", is_spam=True),
        ],
        raw_threads=[
            *make_threads_with_frt(
                "ada", [10, 10, 10, 11], customer_id="ada", is_escalated=True
            ),
            *make_threads_with_frt(
                "abe",
                [2, 2, 2],
                customer_id="abe",
                is_escalated=True,
                resolution_time_mins=30,
            ),
            *make_threads_with_frt(
                "bea", [8, 11, None, None, None, None], customer_id="bea"
            ),
            *make_threads_with_frt("dee", [None], customer_id="dee"),
            *make_threads_with_frt("spam", [999], customer_id="spam"),
        ],
        raw_sla_breaches=[make_breach(company_id="b")] * 2,
    )
    expect(
        source,
        worst_p90_customers=[
            ("abe", "Abe", "Twin", "enterprise", 2.0, 2.0, 3),
            ("ada", "Ada", "Twin", "enterprise", 10.3, 10.7, 1),
            ("bea", "Bea", "Twin", "enterprise", 9.5, 10.7, 1),
            ("dee", "Dee", "D", None, None, None, 4),
        ],
        intervention_list=[
            ("a", "Twin", "enterprise", 2, 1, 0, 50.0, 0, 1),
            ("b", "Twin", "enterprise", 2, 0, 1, 50.0, 2, 1),
            ("c", "C", "enterprise", 0, 0, 0, None, 0, 4),
            ("d", "D", None, 1, 0, 0, 0.0, 0, 3),
        ],
        enterprise_support_speed=[
            ("a", "Twin", 6.2, 6.4, 30.0, 0, 2),
            ("b", "Twin", 9.5, 10.7, None, 2, 1),
            ("c", "C", None, None, None, 0, 3),
        ],
        account_overview=[("enterprise", 2, 2, 1), (None, 1, 1, 0)],
        cohort_at_risk_revenue=[(MAR, "enterprise", 3, 1, 100)],
        metrics_customers=[
            (FEB, None, "active", 1, 0),
            (MAR, "enterprise", "active", 3, 2),
            (MAR, "enterprise", "churned", 1, 0),
        ],
    )


def test_support(spark, desk, expect):
    source = desk(
        raw_companies=[company()],
        raw_threads=[
            *make_threads_with_frt(
                "too early",
                [500],
                created_at="2025-01-02 23:59",
                label="bug",
                is_escalated=True,
            ),
            *make_threads_with_frt("friday", [1, 2, 3], created_at="2025-01-03"),
            *make_threads_with_frt(
                "sunday", [100, *[None] * 11], created_at="2025-01-05 23:59"
            ),
            make_thread(
                "old", created_at="2025-02-25 23:59", status="done", priority="urgent"
            ),
            make_thread("edge", created_at="2025-02-26", status="done"),
            make_thread(
                "x", created_at="2025-03-27 22:00", priority="high", status="Done"
            ),
            make_thread(
                "y",
                created_at="2025-03-27 22:59",
                priority="urgent",
                company_id="gone",
                company_tier=None,
            ),
            make_thread(
                "z",
                created_at="2025-03-27 23:00",
                priority="high",
                first_response_time_mins=5,
            ),
        ],
    )
    expect(
        source,
        weekly_frt_by_channel=[
            (date(2024, 12, 30), "email", 15, 2.5),
            (date(2025, 2, 24), "email", 2, None),
            (date(2025, 3, 24), "email", 3, 5.0),
        ],
        resolution_by_tier=[("pro", 3, 33.3), (None, 1, 0.0)],
        topic_distribution=[
            (JAN, "bug", 1, 1, 6.3),
            (JAN, None, 15, 0, 93.8),
            (FEB, None, 2, 0, 100.0),
            (MAR, None, 3, 0, 100.0),
        ],
        open_high_priority_threads=[
            ("x", "acme", "Acme", "pro", "ana", 2, None, 1),
            ("y", "gone", None, None, "ana", 2, None, 1),
            ("z", "acme", "Acme", "pro", "ana", 1, 5, 3),
        ],
    )
    spine = collect_rows(JOBS["time_spine_daily_volume"](spark, source))
    assert (len(spine), spine[0], spine[-1]) == (
        4_018,
        (date(2020, 1, 1), 0, 0),
        (date(2030, 12, 31), 0, 0),
    )
    assert {
        (date(2025, 1, 4), 0, 0),
        (date(2025, 1, 5), 12, 0),
        (date(2025, 2, 25), 1, 1),
    } <= set(spine)


def test_agent_queues(desk, expect):
    source = desk(
        raw_threads=[
            *make_threads_with_frt(
                "a", [1, 1, 1, 2, *[None] * 17], assigned_agent_id="a", priority="high"
            ),
            *make_threads_with_frt("b", [1, 1, 2, *[None] * 10], assigned_agent_id="b"),
            *make_threads_with_frt("c", [None] * 13, assigned_agent_id="c"),
            *make_threads_with_frt("d", [7] * 12, assigned_agent_id="d"),
            *make_threads_with_frt(
                "done",
                [None] * 21,
                assigned_agent_id="c",
                status="done",
                resolution_time_mins=9,
            ),
            *make_threads_with_frt("nobody's", [1] * 30, assigned_agent_id=None),
        ],
        raw_sla_breaches=[make_breach(assigned_agent_id="b")],
    )
    expect(
        source,
        overloaded_agents=[
            ("a", None, 21, 21, "overloaded", 0, None, 1),
            ("b", None, 13, 0, "busy", 1, None, 2),
            ("c", None, 13, 0, "busy", 0, 9.0, 2),
        ],
        agent_comparison=[
            ("a", None, 21, 0, 1.3, None, 0, 1),
            ("b", None, 13, 0, 1.3, None, 1, 1),
            ("c", None, 34, 21, None, 9.0, 0, 4),
            ("d", None, 12, 0, 7.0, None, 0, 3),
        ],
        team_weekly_resolution=[(date(2025, 3, 3), 80, 21, 26.3)],
    )


def test_agent_time_windows(desk, expect):
    frt_by_day = {
        "01-30": 900,
        "01-31": 10,
        "03-13": 20,
        "03-14": 30,
        "03-20": 40,
        "03-21": 50,
        "03-26": 60,
        "03-27": 71,
    }
    source = desk(
        raw_threads=[
            *(
                make_thread(day, created_at=f"2025-{day}", first_response_time_mins=frt)
                for day, frt in frt_by_day.items()
            ),
            make_thread(
                "names the agent", created_at="2025-01-30", assigned_agent_name="Ana"
            ),
            make_thread(
                "unanswered", created_at="2025-03-27 23:59", assigned_agent_id="ben"
            ),
        ]
    )
    expect(
        source,
        agent_frt_trend=[
            ("ana", "Ana", date(2025, 1, 27), 10.0, 1),
            ("ana", "Ana", date(2025, 3, 10), 25.0, 2),
            ("ana", "Ana", date(2025, 3, 17), 45.0, 2),
            ("ana", "Ana", date(2025, 3, 24), 65.5, 2),
            ("ben", None, date(2025, 3, 24), None, 1),
        ],
        agent_rolling_frt=[
            ("ana", "Ana", date(2025, 3, 27), 40.1, 1),
            ("ben", None, date(2025, 3, 27), None, 2),
        ],
        agent_rolling_calendar_week=[
            ("ana", date(2025, 1, 30), 2, 900.0, 0, None),
            ("ana", date(2025, 1, 31), 3, 455.0, 0, None),
            ("ana", date(2025, 3, 13), 1, 20.0, 0, None),
            ("ana", date(2025, 3, 14), 2, 25.0, 0, None),
            ("ana", date(2025, 3, 20), 2, 35.0, 1, 20.0),
            ("ana", date(2025, 3, 21), 2, 45.0, 2, 25.0),
            ("ana", date(2025, 3, 26), 3, 50.0, 2, 25.0),
            ("ana", date(2025, 3, 27), 3, 60.3, 2, 35.0),
            ("ben", date(2025, 3, 27), 1, None, 0, None),
        ],
    )


def test_cohorts(desk, expect):
    sep, oct_, dec = (date(2024, month, 1) for month in (9, 10, 12))
    tiers = {"a": "pro", "b": "pro", "c": "starter", "f": "free"}
    source = desk(
        raw_companies=[
            *(
                company(key, tier=tier, created_at="2024-09-30 23:59")
                for key, tier in tiers.items()
            ),
            company("young", created_at="2025-02-01"),
        ],
        raw_customers=[make_customer(company_id="a")],
        raw_threads=make_threads_with_frt("upset", [None] * 3, is_escalated=True),
        raw_company_snapshots=[
            make_snapshot("2024-08", company_id="a"),
            *(make_snapshot("2024-09", 80, company_id=key) for key in "abf"),
            make_snapshot("2024-10", 170, company_id="a"),
            make_snapshot("2024-10", 0, company_id="b", is_active=False),
            make_snapshot("2024-10", None, company_id="c", company_tier="free"),
            make_snapshot("2024-12", 10, company_id="b"),
            make_snapshot("2025-03", 150, company_id="a"),
            make_snapshot("2025-03", 10, company_id="b", is_active=False),
            make_snapshot("2025-03", 0, company_id="c", is_active=False),
            make_snapshot("2025-03", 5, company_id="young"),
        ],
    )
    expect(
        source,
        retention_triangle=[
            (sep, 0, "pro", 100.0, 100.0),
            (sep, 1, "pro", 50.0, 100.0),
            (sep, 1, "starter", 100.0, None),
            (sep, 3, "pro", 100.0, 100.0),
            (sep, 6, "pro", 50.0, 93.8),
            (sep, 6, "starter", 0.0, None),
            (FEB, 1, "pro", 100.0, 100.0),
        ],
        cohort_dropoff=[
            (sep, "pro", 50.0, 100.0, 1),
            (sep, "starter", 100.0, None, 2),
            (FEB, "pro", 100.0, None, 2),
        ],
        cohort_month6=[(sep, "pro", 150, 10, 93.8, 1), (sep, "starter", 0, 0, None, 2)],
        cohort_board=[
            (sep, "pro", 2, 50.0, 93.8, 6),
            (sep, "starter", 1, 0.0, None, 6),
            (FEB, "pro", 1, 100, 100, 1),
        ],
        cohort_net_revenue_retention=[
            (sep, sep, "pro", 160, 160, 100.0),
            (sep, oct_, "pro", 170, 160, 106.3),
            (sep, oct_, "starter", 0, None, None),
            (sep, dec, "pro", 10, 160, 6.3),
            (sep, MAR, "pro", 150, 160, 93.8),
            (sep, MAR, "starter", 0, None, None),
            (FEB, MAR, "pro", 5, None, None),
        ],
        worst_mrr_churn_cohorts=[
            (sep, "pro", 6.3, 10, 100, 1),
            (sep, "starter", None, 0, 0, 2),
        ],
    )


def test_revenue(desk, expect):
    source = desk(
        raw_company_snapshots=[
            *(
                make_snapshot("2025-01", 100, company_id=key)
                for key in ("grows", "shrinks", "leaves")
            ),
            make_snapshot("2025-02", 70, company_id="shrinks"),
            make_snapshot(
                "2025-03", 130, company_id="grows", company_tier="enterprise"
            ),
            make_snapshot("2025-03", 0, company_id="leaves", is_active=False),
            make_snapshot("2025-04", 0, company_id="shrinks", company_tier="free"),
        ],
        raw_threads=[
            make_thread(status="done"),
            make_thread("no tier", company_tier=None),
        ],
        raw_sla_breaches=[make_breach(company_tier=None)],
        raw_customers=[make_customer()],
    )
    expect(
        source,
        current_arr=[("enterprise", 1_560, 1), ("pro", 0, 0)],
        net_new_mrr_total=[(JAN, 300), (FEB, 0), (MAR, -100)],
        mrr_expansion_contraction=[
            (JAN, "pro", 0, 0, 300, 0, 0, 0, 300),
            (FEB, "pro", 0, 1, 0, 0, 30, 0, -30),
            (MAR, "enterprise", 1, 0, 0, 30, 0, 0, 30),
            (MAR, "pro", 0, 0, 0, 0, 0, 100, -100),
        ],
        metrics_revenue=[
            (JAN, 300, 300, 0, 300, 3, 3, 0, 0.0, 100.0),
            (FEB, 70, 0, 0, 0, 1, 0, 0, 0.0, 70.0),
            (MAR, 130, 0, 100, -100, 1, 0, 1, 1.0, 130.0),
        ],
        metrics_cross_model=[
            (JAN, "pro", None, None, None, None, 300, 0.0),
            (FEB, "pro", None, None, None, None, 70, 0.0),
            (MAR, "enterprise", None, None, None, None, 130, 0.0),
            (MAR, "pro", 1, 1.0, None, None, 0, None),
            (MAR, None, 1, 0.0, 1, 1, None, None),
        ],
    )


def test_support_metrics(spark, desk, expect):
    source = desk(
        raw_companies=[company()],
        raw_threads=[
            make_thread(
                "done",
                status="done",
                first_response_time_mins=10,
                resolution_time_mins=100,
            ),
            make_thread(
                "reopened",
                first_response_time_mins=15,
                resolution_time_mins=50,
                label="bug",
            ),
            make_thread("sunday", created_at="2025-03-02 23:59", company_id="gone"),
            make_thread(
                "not paying", company_tier="starter", first_response_time_mins=35
            ),
        ],
    )
    expected_weeks = [
        (date(2025, 2, 24), "email", None, 1, 0, 0.0, None, 0, None, None, 0, None),
        (date(2025, 3, 3), "email", "eu-west", 2, 1, 0.5, 25, 2, 12.5, 150, 1, 150.0),
    ]
    expect(source, metrics_support=expected_weeks)
    slices = collect_rows(JOBS["metrics_support_all_slices"](spark, source))
    assert len({row[1] for row in slices}) == 32
    assert [row for row in slices if row[1] in ("", "region,label")] == [
        (JAN, "", None, None, None, None, None, 4, 0.25, 20.0, 150.0),
        (JAN, "region,label", None, None, None, "eu-west", "bug", 1, 0.0, 15.0, None),
        (JAN, "region,label", None, None, None, "eu-west", None, 2, 0.5, 22.5, 100.0),
        (JAN, "region,label", None, None, None, None, None, 1, 0.0, None, None),
    ]


def test_service_levels(desk, expect):
    enterprise = {"company_tier": "enterprise"}
    source = desk(
        raw_companies=[company(tier="enterprise"), company("quiet", tier=None)],
        raw_threads=[
            *make_threads_with_frt("t", [61, 60, None], **enterprise),
            *make_threads_with_frt(
                "elsewhere",
                [20],
                company_id="gone",
                status="done",
                resolution_time_mins=8,
                **enterprise,
            ),
            *make_threads_with_frt(
                "free", [9_999], company_id="gone", company_tier="free"
            ),
        ],
        raw_sla_breaches=[
            make_breach("feb", "2025-02-28 23:59", **enterprise),
            make_breach(
                "one", "2025-03-01", breach_by_minutes=10, channel="slack", **enterprise
            ),
            make_breach(
                "two",
                "2025-03-31 23:59",
                breach_by_minutes=11,
                priority="urgent",
                **enterprise,
            ),
            make_breach(
                "other type", sla_type=RESOLUTION, breach_by_minutes=10, **enterprise
            ),
            *[make_breach("repeated", company_id="quiet", **enterprise)] * 2,
        ],
        panel_requests=[
            make_request(
                1,
                "sla_performance",
                date_from="2025-03-01",
                sla_type=FIRST,
                date_to="2025-01-01",
            ),
            make_request(2, "sla_performance", date_from="2025-03-03 09:00:01"),
        ],
    )
    breach = (
        "first_response_time:t0",
        "t0",
        "kim",
        "acme",
        "enterprise",
        FIRST,
        60,
        61,
        1,
        "normal",
        "email",
        "ana",
    )
    expect(
        source,
        critical_sla_accounts=[
            ("acme", FIRST, "enterprise", 2, 66.7, 11, 1),
            ("quiet", FIRST, "enterprise", 2, None, None, 1),
        ],
        sla_trend=[
            ("acme", FEB, "enterprise", FIRST, None, 1, "warning", 2),
            ("acme", MAR, "enterprise", FIRST, 66.7, 2, "critical", 1),
            ("acme", MAR, "enterprise", RESOLUTION, 66.7, 1, "warning", 1),
            ("quiet", MAR, "enterprise", FIRST, None, 2, "critical", 1),
        ],
        mart_sla_monthly=[
            (FEB, "enterprise", 1, 1, 1, 0, 1, 0, None, None, None, None),
            (MAR, "enterprise", 2, 5, 3, 2, 1, 0, 66.7, 66.7, 10.3, 11),
        ],
        metrics_sla=[
            (JAN, "enterprise", "critical", 4, 2, 66.7),
            (JAN, "enterprise", "warning", 2, 2, 66.7),
        ],
        derive_sla_breaches=[(*breach, None, datetime(2025, 3, 3, 9))],
        sla_performance_api=[
            (1, MAR, FIRST, 2, 1, 10.5, 11, 1, 1, 1, 0),
            (2, MAR, FIRST, 1, 1, 11.0, 11, 0, 1, 1, 0),
        ],
        account_review=[
            (
                "acme",
                FEB,
                "Acme",
                "enterprise",
                0,
                None,
                None,
                None,
                None,
                None,
                None,
                1,
                None,
                "warning",
            ),
            (
                "acme",
                MAR,
                "Acme",
                "enterprise",
                3,
                0.0,
                60.5,
                None,
                25.0,
                47.0,
                8.0,
                3,
                66.7,
                "critical",
            ),
            (
                "quiet",
                MAR,
                "Quiet",
                None,
                0,
                None,
                None,
                None,
                None,
                None,
                None,
                2,
                None,
                "critical",
            ),
        ],
    )


def test_monthly_company_and_customer_history(desk, expect):
    signed_up = {"created_at": "2025-01-31 23:59"}
    extracts = {
        "2025-02-03": [
            company(**signed_up),
            company("deleted", mrr_usd=7, **signed_up),
        ],
        "2025-03-03": [company(is_active=False, updated_at="2025-03-01", **signed_up)],
    }
    source = desk(
        company_extracts=[
            row | {"extracted_at": run_date}
            for run_date, rows in extracts.items()
            for row in rows
        ],
        raw_companies=[
            company(**signed_up),
            company("future", created_at="2025-04-01"),
        ],
        raw_company_snapshots=[make_snapshot("2024-12"), make_snapshot("2025-02")],
        raw_customers=[
            *(make_customer(key, **signed_up) for key in ("stays", "leaves", "spam")),
            make_customer("odd", status="Active", **signed_up),
            make_customer(
                "leaves", status="churned", updated_at="2025-03-01", **signed_up
            ),
            make_customer(
                "spam", is_spam=True, updated_at="2025-02-28 23:59", **signed_up
            ),
        ],
        panel_requests=[
            make_request(
                1, "customer_health", requested_at="2025-03-01", channel="ignored"
            )
        ],
    )
    expect(
        source,
        revenue_from_snapshot_history=[
            (JAN, "pro", 2, 107, 1_284, 2, 107, 0, 0, 107),
            (FEB, "pro", 2, 107, 1_284, 0, 0, 0, 0, 0),
            (MAR, "pro", 0, 0, 0, 0, 0, 1, 100, -100),
        ],
        monthly_spine=[
            ("acme", JAN, 0, False),
            ("acme", FEB, 1, True),
            ("acme", MAR, 2, False),
        ],
        customer_status_monthly=[
            (JAN, "pro", 4, 3, 0, 0),
            (FEB, "pro", 3, 2, 0, 0),
            (MAR, "pro", 3, 1, 0, 1),
        ],
        customer_health_api=[(1, JAN, "pro", 3, 1, 1, 0, 33.3, 33.3, 2)],
    )

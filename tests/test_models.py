"""Tests for the warehouse models' business rules, using minimal input data."""

import re
from datetime import date, datetime

from tallydesk import settings
from tallydesk.plans import models
from tallydesk.plans.warehouse import Warehouse
from tests.records import (
    make_breach,
    company,
    make_customer,
    make_snapshot,
    make_tenant,
    make_thread,
)
from tests.results import collect_dict, collect_rows


def make_threads(prefix: str, count: int, **overrides) -> list[dict]:
    return [make_thread(f"{prefix}-{i}", **overrides) for i in range(count)]


def test_deduplication_keeps_latest_by_updated_at_then_synced_at(spark, desk):
    source = desk(
        raw_companies=[
            company(
                name="old but late", updated_at="2025-01-01", synced_at="2025-03-01"
            ),
            company(name=None, updated_at="2025-02-01", synced_at="2025-02-02"),
            company(name="first try", updated_at="2025-02-01", synced_at="2025-02-01"),
        ]
    )
    assert collect_rows(
        models.stg_companies(spark, source), "company_id", "company_name"
    ) == [("acme", None)]


def test_spam_filter_uses_only_latest_record(spark, desk):
    spam_histories = {
        "caught": (False, True),
        "unsure": (False, None),
        "cleared": (True, False),
    }
    source = desk(
        raw_customers=[
            make_customer(key, is_spam=is_spam, updated_at=f"2025-03-1{day}")
            for key, history in spam_histories.items()
            for day, is_spam in enumerate(history)
        ]
    )
    assert collect_rows(models.stg_customers(spark, source), "customer_id") == [
        ("cleared",)
    ]


def test_resolution_bucket_upper_bounds_are_inclusive(spark, desk):
    expected = {
        60: "within_1h",
        61: "within_8h",
        1440: "within_24h",
        10080: "within_7d",
        10081: "over_7d",
    }
    expected |= {None: "over_7d"}
    resolved_threads = [
        make_thread(str(minutes), status="done", resolution_time_mins=minutes)
        for minutes in expected
    ]
    source = desk(
        raw_threads=[*resolved_threads, make_thread("reopened", resolution_time_mins=5)]
    )
    buckets = collect_dict(
        models.dim_thread(spark, source), "resolution_time_mins", "resolution_bucket"
    )
    assert buckets == expected | {5: "open"}


def test_open_age_counts_hour_boundaries_until_run_time(spark, desk, configure):
    source = desk(
        raw_threads=[
            make_thread("open", created_at="2025-03-27 23:59"),
            make_thread("done", status="done"),
        ]
    )
    assert collect_dict(
        models.dim_thread(spark, source), "thread_id", "age_hours_open"
    ) == {"open": 1, "done": None}
    configure({settings.RUN_TIME_CONF: "2025-03-28T12:30:00+02:00"})
    assert (
        collect_dict(models.dim_thread(spark, source), "thread_id", "age_hours_open")[
            "open"
        ]
        == 11
    )
    later_run_df = Warehouse(spark, source, run_time=datetime(2025, 3, 29))[
        "dim_thread"
    ]
    assert collect_dict(later_run_df, "thread_id", "age_hours_open")["open"] == 25


def test_dim_thread_does_not_shuffle_derived_date_columns(
    spark, desk, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    models.dim_thread(spark, desk(raw_threads=[make_thread()])).explain("formatted")
    shuffle_inputs = " ".join(
        re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    )
    assert "resolved_at" in shuffle_inputs
    assert (
        "created_date" not in shuffle_inputs and "resolved_date" not in shuffle_inputs
    )


def test_dim_thread_derives_dates_from_latest_record_and_keeps_unmatched_threads(
    spark, desk
):
    updated_thread = make_thread(
        created_at="2025-03-01 23:59",
        updated_at="2025-03-10",
        resolved_at="2025-03-09 02:30",
    )
    # Synthetic record with deliberately missing fields.
    incomplete_thread = make_thread(
        "bare", customer_id=None, company_id=None, created_at=None
    )
    source = desk(
        raw_threads=[
            make_thread(),
            updated_thread,
            updated_thread,
            incomplete_thread,
            make_thread("stranger", customer_id="x", company_id="y"),
        ],
        raw_customers=[make_customer(), make_customer()],
        raw_companies=[company()],
    )
    columns = (
        "thread_id",
        "customer_name",
        "company_name",
        "created_date",
        "resolved_date",
    )
    assert collect_rows(models.dim_thread(spark, source), *columns) == [
        ("bare", None, None, None, None),
        ("stranger", None, None, date(2025, 3, 3), None),
        ("t1", "Kim", "Acme", date(2025, 3, 1), date(2025, 3, 9)),
    ]


def test_reopened_thread_counts_in_percentiles_but_not_as_resolved(spark, desk):
    source = desk(
        raw_threads=[
            make_thread("a", status="done", resolution_time_mins=10),
            make_thread(resolution_time_mins=30),
        ]
    )
    measures_df = models.fact_thread_measures(spark, source)
    columns = ("ttr_resolved_count", "sum_ttr_mins", "median_ttr_mins", "sum_frt_mins")
    assert collect_rows(measures_df, *columns) == [(1, 10, 20, None)]


def test_rolling_sums_span_seven_active_days_regardless_of_gaps(spark, desk):
    source = desk(
        raw_threads=[
            make_thread(str(month), created_at=f"2024-0{month}-01")
            for month in range(1, 10)
        ]
    )
    rolling_sums = collect_rows(
        models.fact_agent_daily(spark, source),
        "activity_date",
        "rolling_7d_threads_assigned",
    )
    assert [total for _, total in rolling_sums] == [1, 2, 3, 4, 5, 6, 7, 7, 7]


def test_workload_deduplicates_renamed_agent_and_counts_only_active_day_breaches(
    spark, desk
):
    source = desk(
        raw_threads=[
            make_thread("a", assigned_agent_name="Old Name", updated_at="2025-03-04"),
            make_thread("b", assigned_agent_name="New Name", updated_at="2025-03-05"),
            make_thread("c", assigned_agent_name=None, updated_at="2025-03-06"),
            make_thread("d", assigned_agent_id=None),
        ],
        raw_sla_breaches=[
            make_breach(assigned_agent_id="ana"),
            make_breach("b2", "2025-03-20", assigned_agent_id="ana"),
        ],
    )
    workload_df = models.dim_agent_workload(spark, source)
    assert collect_rows(workload_df, "agent_name", "total_threads", "sla_breaches") == [
        ("New Name", 3, 1)
    ]


def test_workload_status_changes_above_each_threshold(spark, desk):
    expected = {
        5: "light",
        6: "normal",
        12: "normal",
        13: "busy",
        20: "busy",
        21: "overloaded",
    }
    threads = [
        row
        for count in expected
        for row in make_threads(str(count), count, assigned_agent_id=str(count))
    ]
    workload_df = models.dim_agent_workload(spark, desk(raw_threads=threads))
    assert collect_dict(workload_df, "open_threads", "workload_status") == expected


def test_risk_flags_depend_on_tier_and_breach_count(spark, desk):
    expected = [
        ("enterprise", 1, "warning"),
        ("enterprise", 2, "critical"),
        ("pro", 3, "ok"),
        ("pro", 4, "warning"),
    ]
    expected += [("starter", 9, "ok"), (None, 9, "ok")]
    breaches = [
        make_breach(company_id=f"{tier}{n}", company_tier=tier)
        for tier, n, _ in expected
        for _ in range(n)
    ]
    performance_df = models.fact_sla_performance(spark, desk(raw_sla_breaches=breaches))
    assert (
        collect_rows(performance_df, "company_tier", "breach_count", "risk_flag")
        == expected
    )


def test_compliance_can_be_negative_and_is_null_without_billed_threads(spark, desk):
    source = desk(
        raw_threads=[
            make_thread(),
            make_thread("free", company_tier="free", created_at="2025-02-01"),
        ],
        raw_sla_breaches=[
            *(make_breach(thread_id=key) for key in "abc"),
            make_breach(breached_at="2025-02-10"),
        ],
    )
    compliance = collect_dict(
        models.fact_sla_performance(spark, source), "breach_month", "sla_compliance_pct"
    )
    assert compliance == {date(2025, 2, 1): None, date(2025, 3, 1): -200}


def test_health_status_uses_first_matching_rule(spark, desk):
    cases = {
        "left despite escalations": (
            "churned",
            {"count": 5, "is_escalated": True},
            "churned",
        ),
        "escalated and waiting": (
            "active",
            {"count": 6, "is_escalated": True},
            "at_risk",
        ),
        "two escalations": ("active", {"count": 2, "is_escalated": True}, "healthy"),
        "waiting for long": (
            "active",
            {"count": 6, "created_at": "2024-01-01"},
            "needs_attention",
        ),
        "five open": ("active", {"count": 5}, "healthy"),
        "silent for over 60 days": (
            "active",
            {"count": 1, "created_at": "2025-01-26 23:59:59"},
            "idle",
        ),
        "silent for exactly 60 days": (
            "active",
            {"count": 1, "created_at": "2025-01-27"},
            "healthy",
        ),
        "never wrote": ("active", {"count": 0}, "healthy"),
        "idle status but wrote lately": ("idle", {"count": 1}, "new"),
    }
    source = desk(
        raw_customers=[
            make_customer(key, status=status) for key, (status, _, _) in cases.items()
        ],
        raw_threads=[
            row
            for key, (_, kwargs, _) in cases.items()
            for row in make_threads(key, customer_id=key, **kwargs)
        ],
    )
    health_statuses = collect_dict(
        models.dim_customer(spark, source), "customer_id", "health_status"
    )
    assert health_statuses == {key: expected for key, (_, _, expected) in cases.items()}


def test_orphaned_customer_is_kept_with_null_foreign_keys(spark, desk):
    source = desk(
        raw_companies=[company(tier="enterprise")],
        raw_tenants=[make_tenant()],
        raw_customers=[
            make_customer(),
            make_customer("orphan", company_id="gone", tenant_id="gone"),
        ],
    )
    assert collect_rows(
        models.dim_customer(spark, source),
        "customer_id",
        "company_id",
        "company_tier",
        "tenant_id",
    ) == [
        ("kim", "acme", "enterprise", "main"),
        ("orphan", None, None, None),
    ]


def test_dim_company_averages_response_time_over_customers_and_counts_spam_threads(
    spark, desk
):
    source = desk(
        raw_companies=[company(), company("empty")],
        raw_customers=[
            make_customer("kim"),
            make_customer("lee"),
            make_customer("bot", is_spam=True),
        ],
        raw_threads=[
            *make_threads("k", 3, first_response_time_mins=10),
            make_thread("l", customer_id="lee", first_response_time_mins=50),
            make_thread("b", customer_id="bot", first_response_time_mins=999),
        ],
    )
    columns = (
        "company_id",
        "total_customers",
        "total_threads",
        "avg_frt_mins",
        "customer_churn_rate_pct",
    )
    assert collect_rows(models.dim_company(spark, source), *columns) == [
        ("acme", 2, 5, 30, 0),
        ("empty", 0, 0, None, None),
    ]


def test_mrr_movements_compare_to_previous_billed_month(spark, desk):
    cases = [
        (make_snapshot("2024-01", 0, company_tier="free"), None),
        (make_snapshot("2024-02", 100), (100, 0)),
        (make_snapshot("2024-04", 150), (0, 0)),
        (make_snapshot("2024-05", 0, is_active=False), (0, 150)),
        (make_snapshot("2024-06", 0, is_active=False), (0, 0)),
        (make_snapshot("2024-07", 80), (80, 0)),
    ]
    movements_df = models.fact_mrr_monthly(
        spark, desk(raw_company_snapshots=[snapshot for snapshot, _ in cases])
    )
    monthly_rows = collect_rows(
        movements_df, "snapshot_month", "new_mrr", "churned_mrr"
    )
    assert [row[1:] for row in monthly_rows] == [
        expected for _, expected in cases if expected
    ]


def test_logo_churn_rate_uses_beginning_of_month_count(spark, desk):
    january = [make_snapshot("2025-01", company_id=key) for key in "abc"]
    february = [
        make_snapshot("2025-02", company_id=key, is_active=key != "a")
        for key in "abcde"
    ]
    mart_df = models.mart_revenue_monthly(
        spark, desk(raw_company_snapshots=january + february)
    )
    assert collect_rows(
        mart_df, "bop_logos", "logo_churn_rate_pct", "new_logo_rate_pct"
    ) == [(0, None, None), (3, 33.3, 66.7)]


def test_cohorts_use_current_tier_and_exclude_snapshots_before_signup(spark, desk):
    source = desk(
        raw_companies=[
            company(tier="enterprise", created_at="2025-01-31"),
            company("unseen", created_at="2025-01-05"),
        ],
        raw_company_snapshots=[
            make_snapshot("2024-12"),
            make_snapshot("2025-02", 0, company_tier="free", is_active=False),
        ],
    )
    columns = (
        "company_tier",
        "months_into_cohort",
        "cohort_size",
        "logo_churn_pct",
        "mrr_retention_pct",
    )
    assert collect_rows(models.fact_company_cohorts(spark, source), *columns) == [
        ("enterprise", 1, 1, 100, None)
    ]


def test_at_risk_pct_of_active_can_exceed_100(spark, desk):
    source = desk(
        raw_customers=[make_customer("kim"), make_customer("lee", status="idle")],
        raw_threads=make_threads("k", 6) + make_threads("l", 6, customer_id="lee"),
    )
    assert collect_rows(
        models.mart_customer_health(spark, source),
        "company_tier",
        "at_risk_pct_of_active",
    ) == [(None, 200)]

"""Tests for report behavior not covered by the SQL spec comparison: sort order, query plans and edge cases."""

import re
from collections import Counter

import pytest

from tallydesk.jobs import JOBS, JOBS_BY_AREA
from tallydesk.reports import cohorts, revenue, sla
from tests.records import make_breach, company, make_customer, make_thread
from tests.results import get_executed_plan, collect_dict, collect_rows, run_sql_spec


@pytest.mark.parametrize(
    ("report", "order"),
    [
        (
            cohorts.retention_triangle,
            lambda row: (row.cohort_month, row.months_into_cohort),
        ),
        (
            cohorts.cohort_board,
            lambda row: (-row.cohort_month.toordinal(), row.company_tier),
        ),
        (
            revenue.mrr_trend,
            lambda row: (-row.snapshot_month.toordinal(), row.list_rank),
        ),
    ],
)
def test_presentation_reports_are_sorted(spark, sample, report, order):
    rows = report(spark, sample).collect()
    assert rows == sorted(rows, key=order)


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("active_customers_by_tier", {"raw_customers", "raw_companies"}),
        ("account_overview", {"raw_customers", "raw_companies", "raw_threads"}),
        ("resolution_distribution", {"raw_threads"}),
        ("team_weekly_resolution", {"raw_threads"}),
    ],
)
def test_report_plan_prunes_unused_tables_and_columns(spark, sample, name, tables):
    plan = get_executed_plan(JOBS[name](spark, sample))
    assert set(re.findall(r"raw_\w+", plan)) == tables
    assert "percentile" not in plan
    assert "title" not in plan


@pytest.mark.parametrize(
    "name",
    [*JOBS_BY_AREA["Metrics"], "thread_metrics_api", "threads_with_company_as_of"],
)
def test_plan_has_no_forced_broadcast_cartesian_product_or_python_udf(
    spark, sample, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = JOBS[name](spark, sample)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Broadcast|Cartesian|Python", plan)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("first_response_from_events", "raw_threads"),
        ("thread_metrics_api", "raw_threads"),
        ("check_references", "raw_threads"),
        ("metric_query", "raw_threads"),
        ("dim_company", "raw_threads"),
        ("account_review", "raw_threads"),
        ("sla_performance_api", "raw_sla_breaches"),
    ],
)
def test_reused_large_source_is_scanned_once(spark, sample, whole_plan, name, table):
    assert whole_plan(JOBS[name](spark, sample)).count(f"{table}.parquet") == 1


def test_current_month_filter_is_pushed_down_to_breach_scan(spark, sample, whole_plan):
    assert "GreaterThanOrEqual(breached_at,2025-03-01" in whole_plan(
        sla.critical_sla_accounts(spark, sample)
    )


@pytest.mark.parametrize("name", ["sla_trend", "account_review"])
def test_company_filter_returns_matching_rows_newest_first(spark, sample, name):
    all_rows = collect_rows(run_sql_spec(sample, name))
    ((top_company_id, _),) = Counter(row[0] for row in all_rows).most_common(1)
    result = JOBS[name](spark, sample, company_id=top_company_id).toArrow()
    assert collect_rows(result) == [
        pytest.approx(row) for row in all_rows if row[0] == top_company_id
    ]
    assert result[1].to_pylist() == sorted(result[1].to_pylist(), reverse=True)


def test_account_is_at_risk_only_above_thirty_percent_threshold(spark, desk):
    at_risk_counts = {"pro": 3, "starter": 4}
    customers = [
        (tier, f"{tier}{i}", i < at_risk_counts[tier])
        for tier in at_risk_counts
        for i in range(10)
    ]
    source = desk(
        raw_companies=[company(tier, tier=tier) for tier in at_risk_counts],
        raw_customers=[
            make_customer(key, company_id=tier) for tier, key, _ in customers
        ],
        raw_threads=[
            make_thread(f"{key}-{i}", customer_id=key, is_escalated=is_at_risk)
            for _, key, is_at_risk in customers
            for i in range(3)
        ],
    )
    assert collect_rows(revenue.revenue_at_risk(spark, source)) == [
        ("pro", 0, 0),
        ("starter", 1, 100),
    ]


def test_fleet_compliance_includes_companies_without_breaches(spark, desk):
    source = desk(
        raw_threads=[
            make_thread("late"),
            *(make_thread(key, company_id="spotless") for key in "abc"),
        ],
        raw_sla_breaches=[make_breach(thread_id="late")] * 2,
    )
    compliance_df = sla.fleet_sla_compliance(spark, source)
    assert collect_rows(
        compliance_df, "companies", "fleet_compliance_pct", "avg_company_compliance_pct"
    ) == [(2, 75, 50)]


def test_reconciliation_classifies_each_mismatch_type(spark, desk):
    response_times = {
        "matched": 250,
        "differs": 260,
        "unreported": 241,
        "not_derived": 240,
        "in time": 240,
    }
    reported_ids = ("matched", "differs", "not_derived", "unknown_thread")
    source = desk(
        raw_threads=[
            make_thread(key, first_response_time_mins=minutes)
            for key, minutes in response_times.items()
        ],
        raw_sla_breaches=[
            make_breach(key, thread_id=key, breach_by_minutes=10)
            for key in reported_ids
        ],
    )
    outcomes = collect_dict(
        sla.sla_feed_reconciliation(spark, source), "thread_id", "outcome"
    )
    assert outcomes == {key: key for key in (*reported_ids, "unreported")}

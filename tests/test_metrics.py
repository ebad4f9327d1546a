"""Tests for metric request filters, time grains, consistency and validation."""

from datetime import date

import pytest

from tallydesk.metrics.definitions import METRICS
from tallydesk.metrics.requests import (
    MetricRequest,
    MetricRequestError,
    query_all_slices,
    query_metrics,
)
from tallydesk.plans.warehouse import Warehouse
from tests.records import make_snapshot, make_thread
from tests.results import assert_results_equal, collect_rows


@pytest.fixture
def warehouse(spark, desk) -> Warehouse:
    fast_threads = [
        make_thread(
            key, created_at="2025-01-31 23:59", first_response_time_mins=10, label="bug"
        )
        for key in "abc"
    ]
    slow_thread = make_thread(
        "d",
        created_at="2025-02-01",
        first_response_time_mins=50,
        channel="chat",
        status="done",
    )
    return Warehouse(spark, desk(raw_threads=[*fast_threads, slow_thread]))


def test_twenty_two_metrics_are_defined():
    assert len(METRICS) == 22


def test_ratio_metrics_are_computed_from_totals(warehouse):
    metrics = ["avg_first_response_time", "resolution_rate", "avg_resolution_time"]
    assert collect_rows(query_metrics(warehouse, MetricRequest(metrics))) == [
        (20, 0.25, None)
    ]
    assert collect_rows(
        query_metrics(warehouse, MetricRequest(metrics, grain="year"))
    ) == [(date(2025, 1, 1), 20, 0.25, None)]


@pytest.mark.parametrize(
    ("selection", "volume"),
    [
        ({"where": {"channel": "chat"}}, 1),
        ({"where": {"channel": ["chat", "email"], "label": "bug"}}, 3),
        ({"where": {"label": None}}, 1),
        ({"where": {"label": ["bug", None]}}, 4),
        ({"where": {"label": "' OR '1' = '1"}}, 0),
        ({"condition": "channel <> 'email' OR label LIKE 'feature%'"}, 1),
        ({"since": date(2025, 2, 1)}, 1),
        ({"through": date(2025, 1, 31)}, 3),
    ],
)
def test_filters_apply_before_aggregation(warehouse, selection, volume):
    assert collect_rows(
        query_metrics(warehouse, MetricRequest(["thread_volume"], **selection))
    ) == [(volume,)]


@pytest.mark.parametrize(
    "condition", ["first_response_time_mins < 60", "channel =", "length(channel)"]
)
def test_condition_must_be_predicate_on_dimensions(warehouse, condition):
    with pytest.raises(MetricRequestError, match="is not a condition on channel"):
        query_metrics(warehouse, MetricRequest(["thread_volume"], condition=condition))


def test_slices_distinguish_null_values_from_rolled_up_dimensions(warehouse):
    slices_df = query_all_slices(
        warehouse, MetricRequest(["thread_volume"], by=["label"])
    )
    assert collect_rows(slices_df) == [
        ("", None, 4),
        ("label", "bug", 3),
        ("label", None, 1),
    ]


@pytest.mark.parametrize(
    ("asked", "expected"),
    [
        ({}, [(30, 1, 17, 13.5)]),
        (
            {"grain": "year"},
            [(date(2024, 1, 1), 10, 1, 10, 10), (date(2025, 1, 1), 30, 1, 7, 44 / 3)],
        ),
        (
            {"grain": "quarter", "since": date(2025, 1, 1)},
            [(date(2025, 1, 1), 30, 1, 7, 44 / 3)],
        ),
        ({"through": date(2025, 1, 31)}, [(14, 2, 17, 8)]),
        (
            {"by": ["company_tier"]},
            [("pro", 30, 1, 10, 47 / 3), ("starter", 0, 0, 7, 7)],
        ),
        ({"where": {"company_tier": "starter"}}, [(0, 0, 7, 7)]),
    ],
)
def test_semi_additive_metrics_use_last_month_and_others_span_period(
    spark, desk, asked, expected
):
    january_only_snapshot = make_snapshot(
        "2025-01", 7, company_id="gone by February", company_tier="starter"
    )
    snapshots = [
        make_snapshot("2024-12", 10),
        make_snapshot("2025-01", 7),
        make_snapshot("2025-02", 30),
        january_only_snapshot,
    ]
    request = MetricRequest(
        ["active_mrr", "active_company_count", "new_mrr", "avg_mrr_per_company"],
        **asked
    )
    assert (
        collect_rows(
            query_metrics(
                Warehouse(spark, desk(raw_company_snapshots=snapshots)), request
            )
        )
        == expected
    )


def test_cross_model_query_matches_single_metric_queries(spark, unruly):
    warehouse = Warehouse(spark, unruly)
    metrics = [
        "resolution_rate",
        "sla_compliance_rate",
        "at_risk_customers",
        "avg_mrr_per_company",
    ]
    combined_df = query_metrics(
        warehouse, MetricRequest(metrics, ["company_tier"], "quarter")
    )
    for metric in metrics:
        single_df = query_metrics(
            warehouse, MetricRequest([metric], ["company_tier"], "quarter")
        )
        assert_results_equal(
            combined_df.select(single_df.columns).dropna(subset=metric),
            single_df.dropna(subset=metric),
        )


@pytest.mark.parametrize(
    ("request_fields", "reason"),
    [
        ({"metrics": []}, "at least one"),
        ({"metrics": ["happiness"]}, "unknown metric"),
        ({"metrics": ["p90_frt_mins"]}, "do not add up"),
        ({"metrics": ["active_customers"]}, "only today's status"),
        ({"metrics": ["thread_volume", "thread_volume"]}, "only once"),
        (
            {"metrics": ["thread_volume", "active_mrr"], "by": ["channel"]},
            "active_mrr has no dimension",
        ),
        ({"metrics": ["thread_volume"], "where": {"title": "x"}}, "no dimension"),
        ({"metrics": ["active_mrr"], "grain": "week"}, "recorded by month"),
        (
            {
                "metrics": ["thread_volume", "sla_breach_count"],
                "since": date(2025, 3, 2),
            },
            "recorded by month",
        ),
        (
            {
                "metrics": ["new_mrr"],
                "since": date(2025, 3, 1),
                "through": date(2025, 3, 1),
            },
            "recorded by month",
        ),
        ({"metrics": ["new_mrr"], "through": date(2024, 2, 28)}, "recorded by month"),
        ({"metrics": ["thread_volume"], "grain": "decade"}, "unknown time grain"),
    ],
)
def test_invalid_requests_are_rejected(request_fields, reason):
    with pytest.raises(MetricRequestError, match=reason):
        MetricRequest(**request_fields)

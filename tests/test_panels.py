"""Tests for single panel requests on serving tables and batch processing of the request queue."""

from datetime import datetime, timedelta
from itertools import combinations_with_replacement

import pytest

from tallydesk.panels import endpoints
from tallydesk.panels.partial_periods import join_covering_blocks
from tallydesk.panels.queue import process_panel_requests, thread_metrics_api
from tallydesk.plans.warehouse import Warehouse
from tallydesk.sources.tables import StoredTable
from tallydesk.streaming import serving
from tests.records import make_request, make_thread
from tests.results import (
    assert_results_equal,
    get_executed_plan,
    collect_dict,
    run_duckdb_query,
    collect_rows,
    run_sql_spec,
)

PANELS = {
    "thread_metrics": (
        serving.THREADS,
        "stg_threads",
        ("date_from", "date_to", "channel", "priority"),
    ),
    "sla_performance": (
        serving.SLA_BREACHES,
        "stg_sla_breaches",
        ("date_from", "sla_type"),
    ),
    "customer_health": (serving.CUSTOMERS, "stg_customers", ("requested_at",)),
}


@pytest.mark.parametrize("endpoint", PANELS)
def test_single_request_matches_sql_spec_on_serving_and_staging(
    spark, sample, target, endpoint
):
    serving_table, staging_model, parameters = PANELS[endpoint]
    serving_table.sync(spark, sample, target)
    expected_rows = collect_rows(run_sql_spec(sample, f"{endpoint}_api"))
    ids_with_results = {row[0] for row in expected_rows}
    request_by_null_pattern = {
        tuple(request[name] is None for name in parameters): request
        for request in run_duckdb_query(sample, "FROM panel_requests").to_pylist()
        if request["request_id"] in ids_with_results
    }
    for source_df in (
        serving_table.stored(spark, target).read(),
        Warehouse(spark, sample)[staging_model],
    ):
        for request in request_by_null_pattern.values():
            panel_df = getattr(endpoints, endpoint)(
                source_df, *(request[name] for name in ("company_id", *parameters))
            )
            assert collect_rows(panel_df) == [
                row[1:] for row in expected_rows if row[0] == request["request_id"]
            ]


def test_serving_query_prunes_month_partitions_and_pushes_down_company_filter(
    spark, desk, target, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    serving.THREADS.sync(spark, desk(raw_threads=[make_thread()]), target)
    serving_df = serving.THREADS.stored(spark, target).read()
    plan = get_executed_plan(
        endpoints.thread_metrics(serving_df, "acme", date_from=datetime(2025, 3, 2))
    )
    partition_filters, pushed_filters = plan.split("PartitionFilters:")[1].split(
        "PushedFilters:"
    )
    assert ">= 2025-03-01" in partition_filters
    assert "EqualTo(company_id,acme)" in pushed_filters


@pytest.mark.parametrize("endpoint", PANELS)
def test_single_request_without_company_id_is_rejected(spark, desk, endpoint):
    with pytest.raises(endpoints.PanelRequestError):
        getattr(endpoints, endpoint)(
            Warehouse(spark, desk())[PANELS[endpoint][1]], None, datetime(2025, 3, 1)
        )


def test_queue_applies_date_bounds_and_reports_rejected_requests(
    spark, desk, target, caplog
):
    source = desk(
        raw_threads=[
            *(
                make_thread(hour, created_at=f"2025-03-03 {hour}:00")
                for hour in ("00", "09", "17")
            ),
            make_thread("of another company", company_id="other"),
        ],
        panel_requests=[
            make_request(1, "thread_metrics"),
            make_request(2, "thread_metrics", date_to="2025-03-03"),
            make_request(
                3,
                "thread_metrics",
                date_from="2025-03-03 09:00",
                date_to="2025-03-03 17:00",
            ),
            make_request(
                4, "thread_metrics", date_from="2025-03-03", date_to="2025-03-01"
            ),
            make_request(5, "thread_metrics", company_id=None),
            make_request(6, "billing"),
        ],
    )
    rejected_df = process_panel_requests(spark, source, target)
    assert collect_dict(rejected_df, "request_id", "reason") == {
        5: "missing_company_id",
        6: "unknown_endpoint",
    }
    assert "refused 1 thread_metrics requests" in caplog.text
    responses_df = StoredTable(spark, f"{target}/thread_metrics").read()
    assert collect_dict(responses_df, "request_id", "total_threads") == {
        1: 3,
        2: 1,
        3: 2,
    }


def test_time_ranges_at_or_near_block_boundaries_match_sql_spec(spark, desk):
    boundaries = [
        datetime(2025, 3, 3) + timedelta(seconds=offset)
        for offset in (0, 3_600, 3_660, 3_661, 7_200, 86_400)
    ]
    timestamps = [
        boundary + timedelta(microseconds=offset)
        for boundary in boundaries
        for offset in (-1, 0, 1)
    ]
    source = desk(
        raw_threads=[
            make_thread(
                str(i), created_at=timestamp, first_response_time_mins=i**2 % 7 or None
            )
            for i, timestamp in enumerate(timestamps * 3)
        ],
        panel_requests=[
            make_request(i, "thread_metrics", date_from=start, date_to=end)
            for i, (start, end) in enumerate(
                combinations_with_replacement([None, *timestamps, None], 2)
            )
        ],
    )
    assert_results_equal(
        thread_metrics_api(spark, source), run_sql_spec(source, "thread_metrics_api")
    )


def test_join_covering_blocks_row_count_grows_subquadratically(spark):
    def count_joined_rows(scale: int) -> int:
        threads_df = spark.range(5_000 * scale).selectExpr(
            *(
                f"'{value}' AS {name}"
                for name, value in {
                    "company_id": "a",
                    "channel": "b",
                    "priority": "c",
                }.items()
            ),
            "TIMESTAMP_NTZ '2025-03-03' + make_dt_interval(0, 0, 0, pmod(hash(id), 86400000) / 1000) AS created_at",
            *(
                f"int(id % 240) AS {measure}_time_mins"
                for measure in ("first_response", "resolution")
            ),
            *(f"true AS is_{flag}" for flag in ("resolved", "escalated")),
        )
        start_expr = "pmod(xxhash64(id), 43200000000)"
        spans_df = spark.range(10 * scale).selectExpr(
            "'a' AS company_id",
            "DATE '2025-03-03' AS date",
            f"{start_expr} AS span_start",
            "86400000000 AS span_end",
        )
        return join_covering_blocks(spans_df, threads_df).count()

    assert count_joined_rows(10) < 25 * count_joined_rows(1)

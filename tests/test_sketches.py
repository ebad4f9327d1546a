"""Tests that sketch estimates stay within their error bounds, including for groups that exceed sketch capacity."""

import math
from random import Random

import pytest

from tallydesk import sql_specs
from tallydesk.sketches import distinct, percentiles
from tallydesk.sources.tables import StoredTable
from tests.records import make_breach, deliver, make_thread
from tests.results import run_duckdb_query, collect_rows


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    rng = Random(5)
    days = [rng.choice([1, 1, rng.randrange(1, 29)]) for _ in range(60_000)]
    threads, breaches = [], []
    for i, day in enumerate(days):
        timestamp = f"2025-03-{day:02}"
        minutes = int(rng.lognormvariate(6, 2)) * day
        threads.append(
            make_thread(
                str(i),
                created_at=timestamp,
                first_response_time_mins=minutes,
                resolution_time_mins=minutes,
            )
        )
        breaches.append(
            make_breach(breached_at=timestamp, company_id=str(rng.randrange(30_000)))
        )
    return deliver(
        tmp_path_factory.mktemp("crowded"),
        raw_threads=threads,
        raw_sla_breaches=breaches,
    )


@pytest.fixture(params=["sample", "unruly", "crowded"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def get_sorted_values(source: str, keys: str, column: str) -> list[tuple]:
    values_expr = f"coalesce(list({column} ORDER BY {column}) FILTER ({column} IS NOT NULL), []) AS minutes"
    return collect_rows(
        run_duckdb_query(
            source,
            f"SELECT {keys}, {values_expr} FROM ({sql_specs.statement('stg_threads')}) GROUP BY ALL",
        )
    )


def assert_ranks_within(
    estimated_rows: list[tuple], exact_rows: list[tuple], error: float
) -> None:
    for (*keys, count, median, p90), (*expected_keys, values) in zip(
        estimated_rows, exact_rows, strict=True
    ):
        assert (keys, count) == (expected_keys, len(values))
        if not values:
            assert (median, p90) == (None, None)
            continue
        assert median <= p90
        for quantile, estimate in ((0.5, median), (0.9, p90)):
            lower_index = max(math.floor((quantile - error) * count) - 1, 0)
            upper_index = min(math.ceil((quantile + error) * count), count - 1)
            assert values[lower_index] <= estimate <= values[upper_index]


def test_monthly_company_percentiles(spark, source):
    exact_rows = get_sorted_values(
        source, "company_id, created_month, count(*)", "first_response_time_mins"
    )
    assert_ranks_within(
        collect_rows(percentiles.approx_company_percentiles(spark, source)),
        exact_rows,
        error=0.01,
    )


def test_daily_percentile_sketches_roll_up_to_quarters(spark, source, target):
    exact_rows = get_sorted_values(
        source,
        "date_trunc('quarter', created_at)::DATE, company_tier",
        "resolution_time_mins",
    )
    assert_ranks_within(
        collect_rows(percentiles.approx_percentile_rollup(spark, source, target)),
        exact_rows,
        error=0.02,
    )
    assert (
        StoredTable(spark, target).read().where("length(ttr_sketch) > 20000").isEmpty()
    )


def test_daily_company_sketches_roll_up_to_all_time(spark, source, target):
    exact_counts = run_duckdb_query(
        source,
        """SELECT assigned_agent_id, count(DISTINCT day), count(DISTINCT (day, company_id)), count(DISTINCT company_id)
        FROM (SELECT *, breached_at::DATE AS day FROM raw_sla_breaches) GROUP BY ALL""",
    )
    for estimated, exact in zip(
        collect_rows(distinct.approx_distinct_rollup(spark, source, target)),
        collect_rows(exact_counts),
        strict=True,
    ):
        assert estimated[:3] == exact[:3]
        assert estimated[3] == pytest.approx(exact[3], rel=0.05)
    assert (
        StoredTable(spark, target)
        .read()
        .where("length(company_sketch) > 17000")
        .isEmpty()
    )

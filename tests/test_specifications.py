"""Tests that jobs run on sample, dirty and empty datasets and match their SQL specs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallydesk import settings, sql_specs
from tallydesk.jobs import JOBS
from tests.records import deliver
from tests.results import assert_results_equal, run_sql_spec

JOBS_WITH_SQL_SPECS = [name for name in JOBS if name in sql_specs.names()]
PER_KEY_WINDOW_JOBS = [
    "thread_event_timeline",
    "next_response_waits",
    "thread_assignment_history",
    "threads_with_company_as_of",
    "sla_performance_api",
]


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> str:
    return deliver(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample", "unruly", "empty"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def started(spark, source, request):
    """Yield a future per selected job. Jobs run concurrently because one small job leaves most cores idle."""
    job_names = (
        item.callspec.params["name"]
        for item in request.session.items
        if "started" in item.fixturenames
    )

    def run_job(name: str):
        return JOBS[name](spark, source).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_job, name) for name in dict.fromkeys(job_names)}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in JOBS
        if name not in (*JOBS_WITH_SQL_SPECS, "publish_data_dictionary")
    ],
)
def test_jobs_without_sql_spec_handle_empty_input(spark, empty, name):
    result_df = JOBS[name](spark, empty)
    assert (
        result_df.where("NOT passed") if "passed" in result_df.columns else result_df
    ).isEmpty()


@pytest.mark.parametrize("name", PER_KEY_WINDOW_JOBS)
def test_results_match_sql_spec_when_hot_keys_are_sliced(
    spark, unruly, configure, name
):
    configure(
        {
            settings.ROWS_PER_KEY_CONF: "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert_results_equal(JOBS[name](spark, unruly), run_sql_spec(unruly, name))

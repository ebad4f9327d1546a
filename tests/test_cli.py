"""CLI tests, run in the shared test Spark session."""

from datetime import date
from pathlib import Path

import pytest

from tallydesk import settings
from tallydesk.cli import main
from tallydesk.jobs import JOBS, parse_options
from tallydesk.metrics.definitions import METRICS
from tallydesk.plans.catalog import MODELS
from tallydesk.sources.tables import StoredTable
from tests.records import company, make_customer, make_thread
from tests.results import collect_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_every_job_is_listed(capsys):
    assert main(["list"]) == 0
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_end_to_end_ingest_snapshot_build_query_and_validate(
    spark, desk, target, tmp_path, capsys
):
    landing_dir = desk(
        raw_companies=[company()], raw_customers=[make_customer(status="dormant")]
    )
    source = str(tmp_path / "raw")
    history_dir = str(tmp_path / "history")
    assert main(["run", "raw_append_ingest", landing_dir, "--target", source]) == 0
    assert (
        main(["run", "snapshot_current_companies", source, "--target", history_dir])
        == 0
    )
    assert main(["month-ends", history_dir, landing_dir]) == 2
    assert main(["month-ends", history_dir, source]) == 0
    assert main(["build", source, target, "--prefix", "cli_"]) == 0
    assert collect_rows(spark.table("cli_mart.mart_revenue_monthly"), "active_arr") == [
        (1200,)
    ]

    capsys.readouterr()
    assert (
        main(
            [
                "sql",
                target,
                "SELECT company_name FROM cli_dwh.dim_company",
                "--prefix",
                "cli_",
            ]
        )
        == 0
    )
    assert "Acme" in capsys.readouterr().out
    assert main(["test", target]) == 1
    assert "dim_customer.customer_status accepted_values: 1" in capsys.readouterr().err


def test_result_is_written_as_of_given_run_time(spark, desk, target, configure):
    configure({settings.RUN_TIME_CONF: settings.DEFAULT_RUN_TIME})
    source = desk(raw_threads=[make_thread(created_at="2025-03-03 09:00")])
    assert (
        main(
            [
                "run",
                "dim_thread",
                source,
                "--run-time",
                "2025-03-03T12:00",
                "--output",
                target,
            ]
        )
        == 0
    )
    assert collect_rows(spark.read.parquet(target), "age_hours_open") == [(3,)]


def test_options_are_passed_to_job(spark, desk, target):
    source = desk(
        raw_companies=[company(key) for key in ("acme", "other")],
        raw_customers=[make_customer(key, company_id=key) for key in ("acme", "other")],
        raw_threads=[
            make_thread(f"{key}{i}", customer_id=key)
            for key in ("acme", "other")
            for i in range(6)
        ],
    )
    assert (
        main(
            [
                "run",
                "customers_at_risk",
                source,
                "--option",
                "company_id=other",
                "--output",
                target,
            ]
        )
        == 0
    )
    assert collect_rows(spark.read.parquet(target), "company_id", "list_rank") == [
        ("other", 1)
    ]


def test_options_are_parsed_to_declared_types():
    assert parse_options("resolution_by_tier", {"days": "7"}) == {"days": 7}
    assert parse_options("sla_breach_risk", {"held_out_from": "2025-02-01"}) == {
        "held_out_from": date(2025, 2, 1)
    }


@pytest.mark.parametrize(
    "option", [["--target", "somewhere"], ["--option", "days=soon"]]
)
def test_invalid_job_option_is_usage_error(target, option):
    with pytest.raises(SystemExit, match="2"):
        main(["run", "resolution_by_tier", target, *option])


def test_panel_query_reads_synced_table(desk, target, capsys):
    source = desk(
        raw_threads=[
            make_thread(channel="chat"),
            make_thread("other", company_id="other", channel="slack"),
        ]
    )
    assert (
        main(["run", "serving_sync_threads", source, "--target", target, "--show", "0"])
        == 0
    )
    assert main(["panel", "thread_metrics", target, "acme"]) == 0
    stdout = capsys.readouterr().out
    assert "chat" in stdout and "slack" not in stdout


def test_metric_filters_accumulate(spark, desk, target):
    source = desk(
        raw_threads=[
            make_thread(channel, channel=channel)
            for channel in ("chat", "slack", "email")
        ]
    )
    filters = ["--where", "channel=chat", "--where", "channel=slack"]
    assert main(["metrics", source, "thread_volume", *filters, "--output", target]) == 0
    assert collect_rows(spark.read.parquet(target)) == [(2,)]


@pytest.mark.parametrize(
    ("metric", "message"),
    [("median_frt_mins", "do not add up"), ("thread_volume", "no table")],
)
def test_invalid_metric_request_prints_error(target, capsys, metric, message):
    assert main(["metrics", target, metric]) == 2
    assert message in capsys.readouterr().err


def test_superseded_directories_are_listed_but_not_deleted(spark, target, capsys):
    table = StoredTable(spark, target)
    table.replace(spark.range(1))
    table.replace(spark.range(2))
    assert main(["superseded", target]) == 0
    assert spark.read.parquet(*capsys.readouterr().out.splitlines()).count() == 1


def test_data_dictionary_is_complete_and_published_copy_is_current(desk, capsys):
    assert main(["docs", desk()]) == 0
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in (*JOBS, *MODELS, *METRICS))
    assert stdout == (Path(__file__).parents[1] / "docs/dictionary.md").read_text(
        encoding="utf-8"
    )
    assert "| `email` | string | personal data |" in stdout

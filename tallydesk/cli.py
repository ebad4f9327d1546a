"""Support, customer-health and revenue analytics on Spark."""

import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallydesk import settings
from tallydesk.dictionary import render_data_dictionary
from tallydesk.functions.dates import GRAINS
from tallydesk.history.companies import attach_history, publish_month_ends
from tallydesk.jobs import JOBS, JOBS_BY_AREA, parse_options, summary
from tallydesk.learning import account_churn, breach_risk, customer_churn, topics
from tallydesk.metrics.requests import (
    MetricRequest,
    MetricRequestError,
    query_all_slices,
    query_metrics,
)
from tallydesk.panels import endpoints
from tallydesk.panels.queue import ENDPOINTS, process_panel_requests
from tallydesk.plans.build import build_warehouse
from tallydesk.plans.namespaces import attach_warehouse
from tallydesk.plans.warehouse import Warehouse
from tallydesk.quality.warehouse_tests import (
    DataTestsFailed,
    raise_on_failures,
    run_data_tests,
)
from tallydesk.session import start_session
from tallydesk.sources.tables import StoredTable
from tallydesk.streaming import alerts, counters, ingest, serving
from tallydesk.streaming.batches import SYNC_INTERVAL

STREAMS = {
    "raw": ingest.start_raw_ingest,
    "threads": serving.THREADS.start_sync,
    "customers": serving.CUSTOMERS.start_sync,
    "sla_breaches": serving.SLA_BREACHES.start_sync,
    "event_counts": counters.start_event_counts,
    "thread_measures": counters.start_thread_measures,
    "sla_alerts": alerts.start_sla_alerts,
}
RESCORE_FUNCTIONS = {
    "customer_health_score": customer_churn.rescore,
    "company_churn_score": account_churn.rescore,
    "sla_breach_risk": breach_risk.rescore,
    "thread_topic_prediction": topics.rescore,
}
FOLDER_HELP = "a folder of source tables, or a built warehouse"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The result is 0 on success, 1 if data tests failed and 2 for a bad request."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(_format_job_list())
        return 0
    if args.command == "run":
        try:
            args.options = parse_options(
                args.job,
                dict(args.option) | ({"target": args.target} if args.target else {}),
            )
        except ValueError as exc:
            parser.error(str(exc))
    spark = SparkSession.getActiveSession() or start_session(
        args.master, dict(args.conf)
    )
    if args.run_time:
        spark.conf.set(settings.RUN_TIME_CONF, args.run_time.isoformat())
    try:
        result = args.action(spark, args)
    except (
        DataTestsFailed,
        MetricRequestError,
        FileNotFoundError,
        FileExistsError,
    ) as exc:
        print(exc, file=sys.stderr)
        return 1 if isinstance(exc, DataTestsFailed) else 2
    _output_result(result, args)
    return 0


def _cmd_run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a job or report by name."""
    return JOBS[args.job](spark, args.folder, **args.options)


def _cmd_build(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build and publish the whole warehouse."""
    return build_warehouse(spark, args.source, args.target, prefix=args.prefix)


def _cmd_test(spark: SparkSession, args: Namespace) -> str:
    """Run the data tests and exit with an error if any fail."""
    raise_on_failures(run_data_tests(spark, args.folder))
    return "all data tests passed"


def _cmd_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query a built warehouse, and optionally the company history, in Spark SQL."""
    attach_warehouse(spark, args.warehouse, args.prefix)
    if args.history:
        attach_history(spark, args.history, args.prefix)
    return spark.sql(args.statement)


def _cmd_docs(spark: SparkSession, args: Namespace) -> str:
    """Print the data dictionary as Markdown."""
    summaries = {
        area: {name: summary(name) for name in jobs}
        for area, jobs in JOBS_BY_AREA.items()
    }
    return render_data_dictionary(Warehouse.open(spark, args.folder), summaries)


def _cmd_metrics(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query metrics by dimension and time grain, with optional filters."""
    filters: dict[str, list[str]] = {}
    for dimension, value in args.where:
        filters.setdefault(dimension, []).append(value)
    request = MetricRequest(
        args.metrics,
        args.by,
        args.grain,
        filters,
        args.since,
        args.through,
        args.condition,
    )
    metrics_df = (query_all_slices if args.all_slices else query_metrics)(
        Warehouse.open(spark, args.folder), request
    )
    return metrics_df.orderBy(*metrics_df.columns)


def _cmd_panel(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query a serving table for one company's panel data."""
    if args.endpoint == "thread_metrics":
        df = serving.THREADS.stored(spark, args.served).read()
        return endpoints.thread_metrics(
            df, args.company, args.date_from, args.date_to, args.channel, args.priority
        )
    if args.endpoint == "sla_performance":
        df = serving.SLA_BREACHES.stored(spark, args.served).read()
        return endpoints.sla_performance(
            df, args.company, args.date_from, args.sla_type
        )
    df = serving.CUSTOMERS.stored(spark, args.served).read()
    return endpoints.customer_health(df, args.company, settings.run_time(spark))


def _cmd_answer(spark: SparkSession, args: Namespace) -> DataFrame:
    """Process all pending panel requests and list the rejected ones."""
    return process_panel_requests(spark, args.folder, args.target)


def _cmd_follow(spark: SparkSession, args: Namespace) -> str:
    """Sync a table from its change stream until stopped."""
    STREAMS[args.stream](spark, args.source, args.target, args.every)
    spark.streams.awaitAnyTermination()
    return "stopped"


def _cmd_month_ends(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write monthly snapshots from the company history to a source folder."""
    return publish_month_ends(spark, args.history, args.source)


def _cmd_rescore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score current data with a model saved by a training job."""
    return RESCORE_FUNCTIONS[args.job](spark, args.folder, args.saved)


def _cmd_superseded(spark: SparkSession, args: Namespace) -> str:
    """List unreferenced table folders for a retention job, without deleting them."""
    return "\n".join(
        folder
        for table in args.tables
        for folder in StoredTable(spark, table).superseded()
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallydesk", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs and reports.")

    def add_command(
        name: str,
        action: Callable,
        *,
        returns_df: bool = True,
        **positionals: str | dict,
    ) -> ArgumentParser:
        sub = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(action=action)
        for arg_name, spec in positionals.items():
            sub.add_argument(
                arg_name, **({"help": spec} if isinstance(spec, str) else spec)
            )
        sub.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        sub.add_argument(
            "--conf",
            type=_parse_key_value,
            action="append",
            default=[],
            metavar="SETTING=VALUE",
        )
        sub.add_argument(
            "--run-time",
            type=_parse_timestamp,
            help=f"an ISO time or 'now' (default {settings.DEFAULT_RUN_TIME})",
        )
        if returns_df:
            sub.add_argument(
                "--order-by", nargs="+", metavar="COLUMN", help="such as list_rank"
            )
            sub.add_argument(
                "--output", help="write the whole result to this new Parquet folder"
            )
            sub.add_argument(
                "--show",
                type=int,
                default=40,
                metavar="ROWS",
                help="how many rows to print otherwise",
            )
        return sub

    source_help = "a folder of source tables"
    target_help = "the folder to keep the tables in"
    job_spec = {
        "choices": JOBS,
        "metavar": "job",
        "help": "a name from 'tallydesk list'",
    }
    run = add_command("run", _cmd_run, job=job_spec, folder=FOLDER_HELP)
    run.add_argument("--target", help=target_help)
    run.add_argument(
        "--option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as days=7",
    )
    build = add_command("build", _cmd_build, source=source_help, target=target_help)
    sql = add_command(
        "sql",
        _cmd_sql,
        warehouse="the target of a build",
        statement="such as 'FROM mart.mart_sla_monthly'",
    )
    sql.add_argument(
        "--history",
        help="the target of a company snapshot job, to query as snapshots.company_snapshot",
    )
    for sub in (build, sql):
        sub.add_argument(
            "--prefix",
            default="",
            help="put before the names of the namespaces, such as dwh and mart",
        )
    add_command("test", _cmd_test, returns_df=False, folder=FOLDER_HELP)
    add_command("docs", _cmd_docs, returns_df=False, folder=FOLDER_HELP)

    metrics = add_command(
        "metrics", _cmd_metrics, folder=FOLDER_HELP, metrics={"nargs": "+"}
    )
    metrics.add_argument("--by", nargs="+", default=[], metavar="DIMENSION")
    metrics.add_argument("--grain", choices=GRAINS)
    metrics.add_argument(
        "--where",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="DIMENSION=VALUE",
    )
    metrics.add_argument("--condition", help="a SQL predicate on the dimensions")
    metrics.add_argument("--since", type=date.fromisoformat)
    metrics.add_argument("--through", type=date.fromisoformat)
    metrics.add_argument(
        "--all-slices",
        action="store_true",
        help="answer for every subset of the dimensions",
    )

    panel = add_command(
        "panel",
        _cmd_panel,
        endpoint={"choices": ENDPOINTS},
        served="a serving table",
        company="its id",
    )
    panel.add_argument("--date-from", type=_parse_timestamp)
    panel.add_argument("--date-to", type=_parse_timestamp)
    for option in ("--channel", "--priority", "--sla-type"):
        panel.add_argument(option)
    add_command("answer", _cmd_answer, folder=FOLDER_HELP, target=target_help)

    follow = add_command(
        "follow",
        _cmd_follow,
        returns_df=False,
        stream={"choices": STREAMS},
        source=source_help,
        target=target_help,
    )
    follow.add_argument("--every", default=SYNC_INTERVAL)
    add_command(
        "month-ends",
        _cmd_month_ends,
        history="the target of a company snapshot job",
        source=source_help,
    )
    add_command(
        "rescore",
        _cmd_rescore,
        job={"choices": RESCORE_FUNCTIONS},
        folder=FOLDER_HELP,
        saved="the target of that job",
    )
    add_command(
        "superseded",
        _cmd_superseded,
        returns_df=False,
        tables={"nargs": "+", "help": "such as WAREHOUSE/dwh/*"},
    )
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_timestamp(text: str) -> datetime:
    try:
        return datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    except ValueError:
        raise ArgumentTypeError(
            f"expected an ISO date or time, or 'now', got {text!r}"
        ) from None


def _format_job_list() -> str:
    lines = []
    for area, jobs in JOBS_BY_AREA.items():
        lines += [area, *(f"  {name:31}{summary(name)}" for name in jobs)]
    return "\n".join(lines)


def _output_result(result: DataFrame | str, args: Namespace) -> None:
    if isinstance(result, str):
        print(result)
        return
    df = result.orderBy(*args.order_by) if args.order_by else result
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)

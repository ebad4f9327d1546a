"""SCD Type 2 company history built from scheduled extracts, with monthly snapshots and point-in-time lookups."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallydesk import settings
from tallydesk.functions.dates import months_apart, timestamp_literal
from tallydesk.functions.expressions import explode_records, case_when, named_columns
from tallydesk.operators.periods import explode_periods
from tallydesk.operators.sequences import Sequences, as_of_join
from tallydesk.operators.slowly_changing import apply_scd2_extracts
from tallydesk.operators.versions import first_per_key
from tallydesk.plans import growth, staging
from tallydesk.plans.namespaces import Namespaces
from tallydesk.plans.warehouse import Warehouse
from tallydesk.sources.files import SharedPath
from tallydesk.sources.raw import read_source
from tallydesk.sources.scratch import resolve_target
from tallydesk.sources.tables import StoredTable

TRACKED_COLUMNS = (
    "company_id",
    "company_name",
    "company_tier",
    "region",
    "is_active",
    "is_paying",
    "mrr_usd",
    "updated_at",
)
HISTORY_COLUMNS = (
    *TRACKED_COLUMNS,
    "scd_id",
    "valid_from",
    "valid_to",
    "opened_by_run",
)
# Attributes reported in the change log, keyed by the prefix of their before and after columns.
CHANGE_COLUMNS = {"tier": "company_tier", "active": "is_active", "mrr": "mrr_usd"}


class IncompleteExtractError(RuntimeError):
    """Raised when late-arriving companies are found in an extract that was already merged."""


def company_snapshot(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge scheduled company extracts into the history in ``target`` and return the updated history."""
    extracts = read_source(spark, source, "company_extracts").selectExpr(
        *staging.companies.columns, "extracted_at"
    )
    return merge_extracts(extracts, resolve_target(spark, target, "history"))


def snapshot_current_companies(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Merge company state as of the run time into the history, for sources without scheduled extracts."""
    warehouse = Warehouse.open(spark, folder)
    extract = warehouse["stg_companies"].select(
        "*", *named_columns(extracted_at=timestamp_literal(warehouse.run_time))
    )
    return merge_extracts(extract, resolve_target(spark, target, "history"))


def merge_extracts(extracts: DataFrame, target: str) -> DataFrame:
    """Incrementally merge staged company extracts into the SCD2 history and return the updated history.

    Only open versions are read and rewritten; closed versions are appended to a separate partition.
    The last applied run is committed with the data, making the merge idempotent. Each extract must be
    complete, since missing companies are treated as deleted. If the last merged extract has since
    gained companies, the job fails rather than propagating those false deletions.
    """
    history = _history_table(extracts.sparkSession, target)
    table_version = history.version()
    last_run = datetime.fromisoformat(
        table_version.note.get("last_run") or datetime.min.isoformat()
    )
    recent_extracts = extracts.where(f"extracted_at >= {timestamp_literal(last_run)}")
    company_counts = dict(
        recent_extracts.groupBy("extracted_at")
        .agg(*named_columns(companies="count(DISTINCT company_id)"))
        .collect()
    )
    if (
        late_count := company_counts.pop(last_run, 0)
        - table_version.note.get("companies", 0)
    ) > 0:
        raise IncompleteExtractError(
            f"the extract of {last_run} gained {late_count} companies after it was merged; rebuild the history in a new target"
        )
    new_runs = sorted(company_counts)
    if new_runs or not table_version.number:
        new_extracts = extracts.where(f"extracted_at > {timestamp_literal(last_run)}")
        incoming_df = new_extracts.selectExpr(
            *TRACKED_COLUMNS, "extracted_at AS opened_by_run"
        )
        open_versions = (
            history.read(["open"]) if table_version.number else incoming_df.limit(0)
        )
        versions = apply_scd2_extracts(
            open_versions, incoming_df, new_runs, "company_id"
        )
        history.update(
            versions.selectExpr(
                *HISTORY_COLUMNS, "IF(valid_to IS NULL, 'open', 'closed') AS state"
            ),
            replacing=["open"],
            last_run=new_runs[-1].isoformat() if new_runs else None,
            companies=company_counts[new_runs[-1]] if new_runs else 0,
        )
    return history.read().drop("state")


def company_history_changes(
    spark: SparkSession, source: str, target: str | None = None, prefix: str = ""
) -> DataFrame:
    """Publish the history as ``snapshots.company_snapshot``, and list its arrivals, changes, deletions and returns.

    The name follows every later merge. A company's steps from ``mrr_before`` to ``mrr_after`` add up to
    its present MRR. It has at most one version per run, which bounds the window.
    """
    target = resolve_target(spark, target, "history")
    company_snapshot(spark, source, target)
    window = "OVER (PARTITION BY company_id ORDER BY opened_by_run)"
    state = f"struct({', '.join(f'{column} AS {alias}' for alias, column in CHANGE_COLUMNS.items())})"
    versions = spark.table(attach_history(spark, target, prefix)).select(
        "*",
        *named_columns(
            own=state,
            previous=f"lag({state}) {window}",
            continues=f"valid_from <=> lag(valid_to) {window}",
            is_continued=f"valid_to <=> lead(valid_from) {window}",
        ),
    )
    start_cases = [
        ("previous IS NULL", "'added'"),
        ("NOT continues", "'returned'"),
        ("own <> previous", "'changed'"),
    ]
    deletion_expr = "IF(valid_to IS NOT NULL AND NOT is_continued, 'deleted', NULL)"
    fields = ("change_type", "changed_at", "before", "after")
    events = [
        (case_when(start_cases), "valid_from", "IF(continues, previous, NULL)", "own"),
        (deletion_expr, "valid_to", "own", "NULL"),
    ]
    before_after_columns = (
        f"{side}.{alias} AS {alias}_{side}"
        for alias in CHANGE_COLUMNS
        for side in ("before", "after")
    )
    return (
        versions.selectExpr(
            "company_id",
            "opened_by_run",
            explode_records(dict(zip(fields, event, strict=True)) for event in events),
        )
        .where("change_type IS NOT NULL")
        .selectExpr(
            "company_id",
            "opened_by_run",
            "change_type",
            "changed_at",
            *before_after_columns,
        )
    )


def attach_history(spark: SparkSession, target: str, prefix: str = "") -> str:
    """Register the history in ``target`` as a SQL view and return its qualified name."""
    history = _history_table(spark, target)
    if not history.version().number:
        raise FileNotFoundError(f"no company history is kept in {target}")
    view_name = f"{Namespaces(spark, target, prefix).create_layer('snapshots')}.company_snapshot"
    history.name_in_sql(view_name, as_view=True)
    return view_name


def get_month_end_states(history: DataFrame, through: date) -> DataFrame:
    """Return each company's state at every month end in its history, using the staged snapshot schema.

    Versions can overlap if a company was deleted and reinserted; the most recently opened version is used.
    """
    monthly_versions = explode_periods(
        history,
        "month",
        "snapshot_month",
        start="valid_from",
        stop="valid_to",
        through=through,
    )
    return staging.company_snapshots(
        first_per_key(
            monthly_versions, ["company_id", "snapshot_month"], "opened_by_run DESC"
        )
    )


def publish_month_ends(spark: SparkSession, history: str, source: str) -> DataFrame:
    """Write month-end snapshots from the history to a source folder that has no snapshot feed."""
    if SharedPath(spark, f"{source}/raw_company_snapshots.parquet").exists():
        raise FileExistsError(
            f"{source} has a snapshot feed of its own, which jobs would go on reading"
        )
    snapshots = get_month_end_states(
        _history_table(spark, history).read(), settings.run_time(spark)
    )
    return StoredTable(spark, f"{source}/raw_company_snapshots").replace(snapshots)


def scd2_to_monthly(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update the history and return its month-end snapshots through the month of the run."""
    return get_month_end_states(
        company_snapshot(spark, source, target), settings.run_time(spark)
    )


def revenue_from_snapshot_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish MRR movements from the history, for sources without a monthly snapshot feed."""
    target = resolve_target(spark, target, "history")
    movements = growth.fact_mrr_monthly(scd2_to_monthly(spark, source, target))
    return StoredTable(spark, f"{target}/fact_mrr_monthly").replace(movements)


def cohorts_from_snapshot_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish cohort retention from the history, for the months that it covers."""
    target = resolve_target(spark, target, "history")
    companies = Warehouse(spark, source)["stg_companies"]
    cohorts = growth.fact_company_cohorts(
        companies, scd2_to_monthly(spark, source, target)
    )
    return StoredTable(spark, f"{target}/fact_company_cohorts").replace(cohorts)


def monthly_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Build a monthly spine per company from sign-up to the run time, flagging months that have a snapshot."""
    warehouse = Warehouse.open(spark, folder)
    spine = explode_periods(
        warehouse["stg_companies"],
        "month",
        "spine_month",
        start="created_at",
        through=warehouse.run_time,
    )
    snapshot_months = warehouse["stg_company_snapshots"].selectExpr(
        "company_id", "snapshot_month AS spine_month", "true AS is_covered"
    )
    return spine.join(
        snapshot_months, ["company_id", "spine_month"], "left"
    ).selectExpr(
        "company_id",
        "spine_month",
        f"{months_apart('created_at', 'spine_month')} AS months_since_creation",
        "is_covered IS NOT NULL AS has_snapshot",
    )


def threads_with_company_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each thread to its company's tier, active status and MRR as of the thread's creation time."""
    warehouse = Warehouse.open(spark, folder)
    companies = warehouse["raw_companies"]
    versions = first_per_key(
        companies, ["id", "updated_at"], "synced_at DESC"
    ).selectExpr(
        "id AS company_id",
        "updated_at AS company_version_at",
        *(f"{column} AS {column}_then" for column in ("tier", "is_active", "mrr_usd")),
    )
    threads = warehouse["stg_threads"].selectExpr(
        "thread_id", "company_id", "created_at", "company_tier AS thread_tier"
    )
    join_keys = (
        warehouse["raw_threads"].select("company_id").union(companies.select("id"))
    )
    sequences = Sequences.sized_on(join_keys, "company_id")
    return as_of_join(
        threads,
        versions,
        sequences,
        fact_id="thread_id",
        at="created_at",
        valid_from="company_version_at",
    )


def _history_table(spark: SparkSession, target: str) -> StoredTable:
    return StoredTable(spark, f"{target}/company_snapshot", partition_by="state")

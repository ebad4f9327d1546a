"""Serving tables for the per-company dashboard panels.

Each is partitioned by month and sorted by company, then time, so a single-company query reads only a few
row groups. A batch appends its rows and rewrites only the month partitions affected by updates or deletes.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallydesk.functions.dates import start_of
from tallydesk.functions.expressions import named_columns
from tallydesk.operators.joins import distinct_join_keys
from tallydesk.plans import staging
from tallydesk.plans.measures import FRT, TTR
from tallydesk.sources.raw import stream_source
from tallydesk.sources.schemas import SCHEMAS
from tallydesk.sources.scratch import resolve_target
from tallydesk.sources.tables import StoredTable
from tallydesk.streaming.batches import (
    MONTH_COLUMN,
    BATCH_TIMESTAMP_MS,
    start_foreach_batch,
    start_stateful_foreach_batch,
    get_affected_months,
    update_idempotently,
)


@dataclass(frozen=True)
class ServingTable:
    """A table serving selected ``columns`` of a staged source. Versioned sources are upserted; others are appended."""

    source_table: str
    stage: staging.StagingModel
    key: str
    time_column: str
    columns: tuple[str, ...]

    def stored(self, spark: SparkSession, target: str) -> StoredTable:
        """Return the underlying stored table, which also includes the ``month`` partition column."""
        return StoredTable(
            spark,
            f"{target}/rows",
            MONTH_COLUMN,
            ("company_id", self.time_column, self.key),
        )

    def start_sync(
        self, spark: SparkSession, source: str, target: str, every: str | None = None
    ) -> StreamingQuery:
        """Start a query that syncs source changes to the table in ``target``."""
        table = self.stored(spark, target)
        internal_cols = [
            column for column in ("id", "synced_at", "is_kept") if column != self.key
        ]
        # Project on the stream, because column pruning inside a micro-batch does not reach the source scan.
        stream = (
            stream_source(spark, source, self.source_table)
            .selectExpr(
                *self.stage.columns, "id", "synced_at", f"{self.stage.keep} AS is_kept"
            )
            .selectExpr(
                self.key,
                *self.columns,
                f"{start_of('month', self.time_column)} AS {MONTH_COLUMN}",
                *internal_cols,
            )
        )

        def select_serving_rows(df: DataFrame) -> DataFrame:
            return df.where("is_kept").drop(*internal_cols)

        def append(batch_df: DataFrame, batch_id: int) -> None:
            update_idempotently(table, select_serving_rows(batch_df), batch_id)

        def upsert(batch_df: DataFrame, batch_id: int) -> None:
            output_df = select_serving_rows(batch_df.select("current.*"))
            updated_keys = batch_df.selectExpr(
                f"current.{self.key}", f"explode(former_months) AS {MONTH_COLUMN}"
            )
            if months := get_affected_months(table, updated_keys):
                output_df = output_df.unionByName(
                    table.read(months).join(
                        distinct_join_keys(updated_keys, self.key), self.key, "anti"
                    )
                )
            update_idempotently(table, output_df, batch_id, replacing=months)

        table.create(select_serving_rows(stream).schema)
        if self.stage.versioned:
            return start_stateful_foreach_batch(
                _track_latest_versions(stream), target, upsert, every
            )
        return start_foreach_batch(stream, target, append, every)

    def sync(self, spark: SparkSession, source: str, target: str | None) -> DataFrame:
        """Process all available data and return the serving table's rows."""
        target = resolve_target(spark, target, "serving")
        self.start_sync(spark, source, target).awaitTermination()
        return self.stored(spark, target).read().drop(MONTH_COLUMN)


def _track_latest_versions(stream: DataFrame) -> DataFrame:
    """Emit the ``current`` row of each record changed by a batch, plus ``former_months`` for existing records.

    The state holds each record's latest row and every month it has appeared in. Ties go to the earliest batch,
    so duplicates are ignored, and a late-arriving older version cannot restore a removed record.
    """
    latest_version_expr = f"max(struct(updated_at, synced_at, -batch AS precedence, struct({', '.join(stream.columns)}) AS current))"
    return (
        stream.select("*", *named_columns(batch=BATCH_TIMESTAMP_MS))
        .groupBy("id")
        .agg(
            *named_columns(
                newest=latest_version_expr,
                former_months=f"IF(min(batch) < max(batch), collect_set({MONTH_COLUMN}), NULL)",
            )
        )
        .where(f"newest.precedence = -{BATCH_TIMESTAMP_MS}")
        .select("newest.current", "former_months")
    )


def _cast_exprs(kind: str, *columns: str) -> list[str]:
    return [f"CAST({column} AS {kind}) AS {column}" for column in columns]


THREADS = ServingTable(
    "raw_threads",
    staging.threads,
    key="id",
    time_column="created_at",
    columns=(
        "company_id",
        "customer_id",
        "tenant_id",
        "company_tier",
        "channel",
        "priority",
        "status",
        "label",
        "assigned_agent_id",
        "assigned_agent_name",
        *_cast_exprs("INT", "is_resolved", "is_escalated", "is_high_priority"),
        *_cast_exprs("FLOAT", FRT, TTR),
        "message_count",
        "created_at",
        "updated_at",
    ),
)
CUSTOMERS = ServingTable(
    "raw_customers",
    staging.customers,
    key="customer_id",
    time_column="created_at",
    columns=(
        "full_name",
        "short_name",
        "email",
        "company_id",
        "tenant_id",
        "company_tier",
        "status",
        *_cast_exprs("INT", "is_active", "is_churned"),
        "cohort_month",
        "created_at",
        "updated_at",
    ),
)
SLA_BREACHES = ServingTable(
    "raw_sla_breaches",
    staging.sla_breaches,
    key="id",
    time_column="breached_at",
    columns=tuple(
        column
        for column in SCHEMAS["raw_sla_breaches"].names
        if column not in ("id", "synced_at")
    ),
)


def serving_sync_threads(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Sync the threads serving table. A corrected creation time can move a thread to another month partition."""
    return THREADS.sync(spark, source, target)


def serving_sync_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Sync the customers serving table, removing customers later marked as spam."""
    return CUSTOMERS.sync(spark, source, target)


def serving_sync_sla_breaches(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append new SLA breaches to their serving table."""
    return SLA_BREACHES.sync(spark, source, target)

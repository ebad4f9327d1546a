"""The append-only raw layer, which permanently retains every row received from the sources."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallydesk.functions.dates import start_of
from tallydesk.functions.expressions import named_columns, quoted
from tallydesk.sources.raw import read_source, stream_source
from tallydesk.sources.schemas import SYNCED_TABLES
from tallydesk.sources.scratch import resolve_target
from tallydesk.streaming.batches import build_stream_writer

# Event-time column for the tables that do not use ``updated_at``.
EVENT_TIME_COLUMNS = {
    "raw_thread_events": "occurred_at",
    "raw_sla_breaches": "breached_at",
}


def start_raw_ingest(
    spark: SparkSession, source: str, target: str, every: str | None = None
) -> list[StreamingQuery]:
    """Append every incoming row, unchanged, to its table in ``target``, which can itself be used as a source.

    The file sink's metadata log excludes files from failed attempts, so each row is stored exactly once.
    """
    streams = {table: stream_source(spark, source, table) for table in SYNCED_TABLES}
    return [
        build_stream_writer(stream_df, f"{target}/checkpoint/{table}", every).start(
            f"{target}/{table}.parquet", "parquet"
        )
        for table, stream_df in streams.items()
    ]


def _compute_daily_ingest_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count, distinct ID count and event-time range per sync date for each table in ``folder``."""
    source_dfs = (
        read_source(spark, folder, table).select(
            "id",
            *named_columns(
                source_table=quoted(table),
                sync_date=start_of("day", "synced_at"),
                changed_at=EVENT_TIME_COLUMNS.get(table, "updated_at"),
            ),
        )
        for table in SYNCED_TABLES
    )
    by_table_and_date = reduce(DataFrame.unionByName, source_dfs).groupBy(
        "source_table", "sync_date"
    )
    return by_table_and_date.agg(
        *named_columns(
            row_count="count(*)",
            distinct_ids="count(DISTINCT id)",
            oldest_change="min(changed_at)",
            newest_change="max(changed_at)",
        )
    )


def raw_append_ingest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append all available data to the raw layer and return the layer's daily ingestion statistics."""
    target = resolve_target(spark, target, "raw")
    for query in start_raw_ingest(spark, source, target):
        query.awaitTermination()
    return _compute_daily_ingest_stats(spark, target)

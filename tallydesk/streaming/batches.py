"""Exactly-once micro-batch writes to stored tables.

Per-record state is kept in Spark's RocksDB state store, so a batch reads state only for
the keys it contains. Late data is always accepted, so there is no watermark and
the state never expires. Each table records its last committed batch ID and skips that batch if it is
replayed.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallydesk.functions.expressions import named_columns
from tallydesk.sources.scratch import materialized
from tallydesk.sources.tables import StoredTable

SYNC_INTERVAL = "15 minutes"
MONTH_COLUMN = "month"
# In a stream this is the micro-batch planning time, which is stable across replays. Tagging state with it
# distinguishes the current batch's rows from earlier ones. No result depends on the value itself.
BATCH_TIMESTAMP_MS = "unix_millis(current_timestamp())"
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def build_stream_writer(
    stream_df: DataFrame, checkpoint_dir: str, every: str | None
) -> DataStreamWriter:
    """Build a writer with a processing-time trigger, or an ``availableNow`` trigger if no interval is given."""
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    target: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its batch ID."""
    return (
        build_stream_writer(stream_df, f"{target}/checkpoint", every)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )


def start_stateful_foreach_batch(
    stream_df: DataFrame,
    target: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Like ``start_foreach_batch``, for a stateful stream: each batch holds the records whose state it updated.

    The batch is materialized first, so state is updated exactly once however often ``process_batch`` reads it.
    ``STATE_STORE_CONFIG`` is applied to the session without overriding existing settings.
    """
    conf = stream_df.sparkSession.conf
    for name, value in STATE_STORE_CONFIG.items():
        conf.set(name, conf.get(name, value))

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df) as materialized_df:
            process_batch(materialized_df, batch_id)

    with _use_local_state_partitions(stream_df.sparkSession):
        return start_foreach_batch(stream_df, target, materialize_and_process, every)


@contextmanager
def _use_local_state_partitions(spark: SparkSession) -> Iterator[None]:
    """In local mode, use one state partition per core instead of Spark's 200, unless shuffle partitions are set."""
    conf_key = "spark.sql.shuffle.partitions"
    sc = spark.sparkContext
    with ExitStack() as stack:
        if sc.master.partition("[")[0] == "local" and not spark.conf.get(
            conf_key, None
        ):
            spark.conf.set(conf_key, sc.defaultParallelism)
            stack.callback(spark.conf.unset, conf_key)
        yield


def update_idempotently(
    table: StoredTable, df: DataFrame, batch_id: int, replacing: Collection[str] = ()
) -> None:
    """Update a table unless this batch is already committed. Batch IDs are not comparable across checkpoints."""
    query_id = table.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    last_commit = table.version().note
    if last_commit.get("stream", query_id) != query_id:
        raise RuntimeError(
            f"{table.folder} was written under another checkpoint; restore that or use a new target"
        )
    if batch_id > last_commit.get("batch", -1):
        table.update(df, replacing=replacing, stream=query_id, batch=batch_id)


def get_affected_months(table: StoredTable, df: DataFrame) -> list[str]:
    """Return the table's month partitions affected by ``df``. The list stays small regardless of row count."""
    if not table.version().folders:
        return []
    return [
        row[MONTH_COLUMN].isoformat()
        for row in df.select(MONTH_COLUMN).distinct().collect()
    ]


def add_up(changes: DataFrame, amounts: Sequence[str]) -> DataFrame:
    """Sum the signed ``amounts`` grouped by all other columns, dropping groups with no nonzero total."""
    totals = changes.groupBy(*changes.drop(*amounts).columns).agg(
        *named_columns(**{name: f"sum({name})" for name in amounts})
    )
    return totals.where(" OR ".join(f"{name} <> 0" for name in amounts))

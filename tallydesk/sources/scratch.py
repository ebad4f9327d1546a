"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallydesk.sources.files import ManagedFolder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without one."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tallydesk-"))
    return context.getCheckpointDir()


def resolve_target(spark: SparkSession, target: str | None, purpose: str) -> str:
    """Return the job's output path: ``target`` if given, otherwise a new path under the shared folder."""
    return target or ManagedFolder(spark, get_shared_folder(spark), purpose).path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage. The files are deleted when the application exits.

    Unlike a checkpoint, Parquet supports column pruning and gives the optimizer accurate size statistics.
    """
    folder = ManagedFolder(
        rows.sparkSession, get_shared_folder(rows.sparkSession), "rows"
    )
    materialized_rows = _write_and_read(rows, folder)
    folder.remove_at_exit()
    return materialized_rows


@contextmanager
def materialized(
    rows: DataFrame, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the context exits. Intended for long-running jobs."""
    folder = ManagedFolder(
        rows.sparkSession, get_shared_folder(rows.sparkSession), "rows"
    )
    try:
        yield _write_and_read(rows, folder, partition_by)
    finally:
        folder.remove()


def _write_and_read(
    rows: DataFrame, folder: ManagedFolder, partition_by: str | None = None
) -> DataFrame:
    rows.write.parquet(folder.path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)

"""Helpers for running Python functions on text batches in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import tallydesk
from tallydesk.llm.arrays import rebatch_by_bytes
from tallydesk.llm.worker_memory import turn_to
from tallydesk.sources.files import ManagedFolder, SharedPath
from tallydesk.sources.scratch import get_shared_folder

BATCH_BYTES = 2**20
# The JVM buffers in-flight batches off-heap and retains much of that memory. Spark's default limit is 64 MiB.
ARROW_BATCH_LIMIT = ("spark.sql.execution.arrow.maxBytesPerBatch", "512k")
_shipped_app_ids: set[str] = set()


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.LargeStringArray], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF.

    Input is rebatched by byte size, so memory use is independent of the row count and of Spark's
    batching. Nulls are replaced with empty strings and invalid bytes with U+FFFD.
    """
    prepare_python_workers(spark)

    @F.arrow_udf(return_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        turn_to(func.__module__)
        return map(func, rebatch_by_bytes(batches, batch_bytes))

    return text_udf(F.expr("coalesce(make_valid_utf8(text), '')"))


def prepare_python_workers(spark: SparkSession) -> None:
    """Set the Arrow batch size limit, unless already configured, and ship this package to the executors."""
    spark.conf.set(ARROW_BATCH_LIMIT[0], spark.conf.get(*ARROW_BATCH_LIMIT))
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not have to be installed on them."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(tallydesk.__file__).parent
    # If the package is not a directory, it was imported from an archive that Spark has already distributed.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = ManagedFolder(spark, get_shared_folder(spark), "library")
        zip_path = SharedPath(spark, f"{folder.path}/{Path(folder.path).name}.zip")
        zip_path.create(buffer.getvalue())
        folder.remove_at_exit()
        sc.addPyFile(zip_path.qualified())
    _shipped_app_ids.add(sc.applicationId)

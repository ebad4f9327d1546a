"""Job settings, read from the Spark session so they can be set with ``--conf``."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

RUN_TIME_CONF = "spark.tallydesk.runTime"
ROWS_PER_KEY_CONF = "spark.tallydesk.rowsPerKey"
BYTES_PER_BATCH_CONF = "spark.tallydesk.bytesPerBatch"
MASKING_SECRET_CONF = "spark.tallydesk.maskingSecret"

DEFAULT_RUN_TIME = "2025-03-28 00:00:00"
DEFAULT_BYTES_PER_BATCH = 2**40


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert a timestamp to timezone-naive UTC, the convention used by all tables."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def run_time(spark: SparkSession) -> datetime:
    """Return the logical run time. Jobs never read the system clock, so runs are reproducible."""
    return to_naive_utc(
        datetime.fromisoformat(spark.conf.get(RUN_TIME_CONF, DEFAULT_RUN_TIME))
    )


def rows_per_key(spark: SparkSession) -> int | None:
    """Return the maximum rows per key that one task may sort, or None to derive it from the cluster size."""
    return int(spark.conf.get(ROWS_PER_KEY_CONF, "0")) or None


def get_bytes_per_batch(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch, which bounds the work lost on failure."""
    return int(spark.conf.get(BYTES_PER_BATCH_CONF, str(DEFAULT_BYTES_PER_BATCH)))


def get_masking_secret(spark: SparkSession) -> str:
    """Return the secret mixed into masked values to prevent dictionary attacks on email addresses."""
    return spark.conf.get(MASKING_SECRET_CONF, "")

"""Read raw source tables without filtering, renaming or casting."""

from pyspark.sql import DataFrame, SparkSession

from tallydesk import settings
from tallydesk.sources.files import SharedPath
from tallydesk.sources.schemas import SCHEMAS
from tallydesk.sources.tables import StoredTable

# By default, a file stream ignores files over a week older than its newest file, which would skip restored backups.
MAX_FILE_AGE = "36500d"


def find_stored_source(
    spark: SparkSession, source: str, table: str
) -> StoredTable | None:
    """Return the stored table in ``source``, or None if a plain ``<table>.parquet`` file or folder exists."""
    if SharedPath(spark, f"{source}/{table}.parquet").exists():
        return None
    stored_table = StoredTable(spark, f"{source}/{table}")
    if not stored_table.version().number:
        raise FileNotFoundError(f"{source} holds no table {table}")
    return stored_table


def resolve_source_path(spark: SparkSession, source: str, table: str) -> str:
    """Return the path to a source table's current data."""
    stored_table = find_stored_source(spark, source, table)
    return stored_table.location() if stored_table else f"{source}/{table}.parquet"


def read_source(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(
        resolve_source_path(spark, source, table)
    )


def stream_source(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a source table as a file stream."""
    path = resolve_source_path(spark, source, table)
    if SharedPath(spark, path).is_file():
        # The file stream source requires a directory or glob, so express a single file as a glob.
        path = f"{source}/{{{table}.parquet}}"
    reader = spark.readStream.options(
        maxBytesPerTrigger=settings.get_bytes_per_batch(spark), maxFileAge=MAX_FILE_AGE
    )
    return reader.schema(SCHEMAS[table]).parquet(path)

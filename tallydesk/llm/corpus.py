"""Helpers for reading corpus tables and for keying, filtering and sampling documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.sources.files import SharedPath

TABLE_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "benchmark": "item_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
}

# Identifies a document and sorts in corpus order, even if ids are null or duplicated.
DOC_KEY = "struct(doc_id IS NULL AS unnamed, doc_id AS id, xxhash64(text) AS digest)"

BROADCAST_ROWS_CONF = "spark.tallydesk.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000
SMALL_FILE_BYTES = range(4 * 2**20, 128 * 2**20)
SAMPLING_BUCKETS = 2**52


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a corpus table with its declared schema.

    A single small documents file is repartitioned across all cores, because Spark would read it in one task.
    """
    path = SharedPath(spark, f"{folder}/{table}.parquet")
    df = spark.read.schema(TABLE_SCHEMAS[table]).parquet(path.qualified())
    if table == "documents" and path.is_file() and path.size() in SMALL_FILE_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def wrap_with_doc_key(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``document`` struct alongside its ``doc`` key to avoid column name collisions."""
    return docs.selectExpr("struct(*) AS document", f"{DOC_KEY} AS doc")


def broadcast_if_small(df: DataFrame, count_expr: str = "count(*)") -> DataFrame:
    """Add a broadcast hint if the count of fixed-width entries is within the limit; larger tables are shuffled."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS))
    )
    return (
        F.broadcast(df) if (df.selectExpr(count_expr).first()[0] or 0) <= limit else df
    )


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in the ``doc`` column of ``excluded_df``."""
    return (
        wrap_with_doc_key(docs)
        .join(broadcast_if_small(excluded_df.select("doc")), "doc", "anti")
        .select("document.*")
    )


def deterministic_uniform(seed: str, column: str = "doc_id") -> str:
    """Return a SQL expression that hashes a column to [0, 1), so retried tasks draw the same sample."""
    return (
        f"(pmod(xxhash64('{seed}', {column}), {SAMPLING_BUCKETS}) / {SAMPLING_BUCKETS})"
    )

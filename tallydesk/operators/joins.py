"""Joins for heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.expressions import named_columns

MAX_BROADCAST_KEY_BYTES = 128 * 2**20
BYTES_PER_HASH_ENTRY = 48
REQUESTS_PER_SALT_BUCKET = 64
MAX_SALT_BUCKETS = 2_048


def skew_aware_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split hot keys across tasks.

    Spark splits a skewed partition only if both sides are shuffled for the join itself and the next
    operator does not reuse that partitioning. An upstream aggregation or deduplication on the join key,
    or a downstream aggregation on it, silently disables the split. Joining on the key and its hash
    matches the same rows but prevents the partitioning from being reused. Whether to broadcast a side
    is left to Spark's own size check.
    """
    hash_expr = f"hash({', '.join(keys)}) AS _route"
    joined = left.selectExpr("*", hash_expr).join(
        right.selectExpr("*", hash_expr), [*keys, "_route"], how
    )
    return joined.drop("_route")


def join_dimension(facts: DataFrame, dimension: DataFrame, *keys: str) -> DataFrame:
    """Left-join facts to a deduplicated dimension; dimension columns are null for unmatched keys.

    No fact is dropped or duplicated. Because the plan guarantees a unique join key, Catalyst eliminates
    the join and the dimension scan from queries that use none of the added columns.
    """
    return skew_aware_join(facts, dimension.dropDuplicates(list(keys)), keys, "left")


def distinct_join_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct keys of ``df`` for a semi or anti join against a much larger table.

    Their size is estimated first. Small key sets are broadcast to avoid shuffling the large table;
    otherwise both sides are shuffled.
    """
    entry_size_expr = (
        f"octet_length(concat_ws('', {', '.join(keys)})) + {BYTES_PER_HASH_ENTRY}"
    )
    estimated_bytes = df.selectExpr(f"coalesce(sum({entry_size_expr}), 0)").first()[0]
    distinct_keys = df.select(*keys).distinct()
    return (
        F.broadcast(distinct_keys)
        if estimated_bytes <= MAX_BROADCAST_KEY_BYTES
        else distinct_keys
    )


def fan_out_join(requests: DataFrame, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join requests to ``df`` on salted keys, for joins whose output is much larger than their inputs.

    AQE detects skew from input sizes, so it would leave a frequently requested key in one task. Instead,
    its requests are hashed into salt buckets and its rows are replicated once per bucket. Keys with few
    requests use a single bucket, and rows with no matching request are filtered out early.
    """
    bucket_counts = requests.groupBy(*keys).agg(
        *named_columns(
            _lanes=f"least(ceil(count(*) / {REQUESTS_PER_SALT_BUCKET}), {MAX_SALT_BUCKETS})"
        )
    )
    salted_requests = skew_aware_join(requests, bucket_counts, keys).selectExpr(
        *requests.columns,
        f"pmod(xxhash64({', '.join(requests.columns)}), _lanes) AS _lane",
    )
    replicated = skew_aware_join(df, bucket_counts, keys).selectExpr(
        *df.columns, "explode(sequence(0L, _lanes - 1)) AS _lane"
    )
    return salted_requests.join(replicated, [*keys, "_lane"]).drop("_lane")

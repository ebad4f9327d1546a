"""Deduplicate the record versions and repeated rows delivered by a sync."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEWEST_FIRST = "updated_at DESC, synced_at DESC"
MAX_LISTED_SPLIT_KEYS = 10_000


def position(keys: Sequence[str], order: str) -> str:
    """Return a 1-based ``row_number`` expression partitioned by ``keys`` and sorted by ``order``."""
    return f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"


def first_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark applies the window group limit both before and after the shuffle, so each key shuffles at most
    one row per input partition regardless of how many duplicates it has.
    """
    return (
        df.selectExpr("*", f"{position(keys, order)} AS _place")
        .where("_place = 1")
        .drop("_place")
    )


def build_multi_route_key_filter(
    df: DataFrame, key: str, route: Column
) -> Column | None:
    """Return a predicate matching keys with multiple ``route`` values, or None if there are too many to list.

    ``route`` must be non-null. All other keys can be deduplicated within their route. Keys are grouped by
    hash, which is cheaper to shuffle. A collision only causes an extra key to match.
    """
    key_hash = F.xxhash64(key)
    route_flags = df.groupBy(key_hash).agg(
        (F.min(route) != F.max(route)).alias("is_split")
    )
    multi_route_hashes = [
        value
        for value, _ in route_flags.where("is_split").take(MAX_LISTED_SPLIT_KEYS + 1)
    ]
    return (
        key_hash.isin(multi_route_hashes)
        if len(multi_route_hashes) <= MAX_LISTED_SPLIT_KEYS
        else None
    )


def current_versions(df: DataFrame, key: str = "id") -> DataFrame:
    """Return the latest version of each record by ``updated_at``, breaking ties by latest ``synced_at``."""
    return first_per_key(df, [key], NEWEST_FIRST)

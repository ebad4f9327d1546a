"""Pack indivisible document groups into fixed-capacity shards using best-fit-decreasing bin packing."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.expressions import named_columns
from tallydesk.llm import best_fit
from tallydesk.llm.ordering import with_row_index
from tallydesk.operators.joins import skew_aware_join
from tallydesk.sources.scratch import materialize

DOC_SIZE_EXPR = "coalesce(octet_length(text), 0) + 1L"
GROUPS_PER_PAGE = 256


def assign_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group_col: str = "text",
) -> DataFrame:
    """Return each document's ``size``, ``text_crc32``, ``shard`` and ``slot`` (0-based index in the shard, by id).

    Documents with the same ``group_col`` value go to the same shard. A document's size is its UTF-8 byte length
    plus one. Pass either the shard ``capacity`` or the number of ``shards``; the latter uses the smallest
    capacity that fits, which keeps the shards balanced. A group that exceeds the capacity gets its own shard.

    Null text counts as zero bytes, and null and empty values form one group. Every row gets a unique slot,
    including duplicates; null ids sort last. Ties between equal-sized groups are broken by digest, and ties
    between best-fit shards go to the first. Other columns are ignored. Empty input returns no rows.
    """
    stat_cols = named_columns(
        size=DOC_SIZE_EXPR, text_crc32="crc32(coalesce(text, ''))"
    )
    sized_df = materialize(docs.select("doc_id", *stat_cols, _group_key(group_col)))
    assigned_df = skew_aware_join(
        sized_df, _assign_groups_to_shards(sized_df, capacity, shards), ["group"]
    )
    indexed_df = with_row_index(
        assigned_df,
        ["shard", "doc_id IS NULL", "doc_id", "group", "text_crc32"],
        "number",
    )
    shard_offsets_df = indexed_df.groupBy("shard").agg(
        *named_columns(first="min(number)")
    )
    return skew_aware_join(indexed_df, shard_offsets_df, ["shard"]).selectExpr(
        "doc_id", "size", "text_crc32", "shard", "number - first AS slot"
    )


def write_shards(
    docs: DataFrame,
    folder: str,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group_col: str = "text",
) -> None:
    """Write the shards from ``assign_shards`` to a new folder as ``shard=N`` Parquet partitions, sorted by id.

    All input columns are preserved in the ``document`` struct. Large shards are written by multiple tasks.
    """
    sized_df = docs.select(
        *named_columns(document="struct(*)", size=DOC_SIZE_EXPR), _group_key(group_col)
    )
    assigned_df = skew_aware_join(
        sized_df, _assign_groups_to_shards(sized_df, capacity, shards), ["group"]
    ).select("shard", "document")
    assigned_df.orderBy("shard", F.asc_nulls_last("document.doc_id")).write.parquet(
        folder, partitionBy="shard"
    )


def _group_key(group_col: str) -> Column:
    return F.unhex(F.md5(F.coalesce(F.col(group_col).cast("string"), F.lit("")))).alias(
        "group"
    )


def _assign_groups_to_shards(
    sized_df: DataFrame, capacity: int | None, shards: int | None
) -> DataFrame:
    """Return the ``shard`` assigned to each ``group``.

    Groups are aggregated, sorted and indexed in Spark. Only the size histogram is collected to the driver: for n
    total bytes there are fewer than sqrt(2n) distinct sizes. The packing plan is joined back as index ranges.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    groups_df = with_row_index(
        sized_df.groupBy("group").agg(*named_columns(size="sum(size)")),
        ["-size", "group"],
        "number",
    )
    size_counts = (
        groups_df.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    )
    histogram = list(
        zip(
            size_counts["size"].to_pylist(),
            size_counts["count"].to_pylist(),
            strict=True,
        )
    )
    plan = best_fit.pack(
        histogram, capacity or best_fit.find_min_capacity(histogram, shards)
    )

    range_type = pa.struct(
        {"first": pa.int64(), "end": pa.int64(), "shard": pa.int32()}
    )
    ranges_df = sized_df.sparkSession.createDataFrame(
        pa.Table.from_struct_array(pa.array(plan, range_type))
    )
    # Bucketing by page turns the range join into an equi-join, so each group is compared only with nearby ranges.
    pages_expr = f"explode(sequence(first DIV {GROUPS_PER_PAGE}, (end - 1) DIV {GROUPS_PER_PAGE})) AS page"
    return (
        groups_df.selectExpr("group", "number", f"number DIV {GROUPS_PER_PAGE} AS page")
        .join(ranges_df.selectExpr("*", pages_expr), "page")
        .where("number >= first AND number < end")
        .select("group", "shard")
    )

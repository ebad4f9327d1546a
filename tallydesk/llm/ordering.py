"""Row numbering, prefix comparison and span merging without moving a table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.expressions import named_columns
from tallydesk.sources.scratch import materialize


def with_increasing_ids(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add non-consecutive ids that increase with ``order_by``, materialized so task retries cannot change them."""
    sorted_df = df.orderBy(*map(F.expr, order_by))
    return materialize(
        sorted_df.selectExpr("*", f"monotonically_increasing_id() AS {output_col}")
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a consecutive zero-based index ordered by ``order_by``. Only per-partition counts go through a single task."""
    # monotonically_increasing_id() stores the row number in the low 33 bits and the partition id in the upper bits.
    indexed_df = with_increasing_ids(df, order_by, "_id").selectExpr(
        "*", "shiftright(_id, 33) AS _partition"
    )
    offsets = (
        indexed_df.groupBy("_partition")
        .agg(*named_columns(_rows="count(*)", _first="min(_id)"))
        .selectExpr(
            "_partition",
            "sum(_rows) OVER (ORDER BY _partition) - _rows - _first AS _shift",
        )
    )
    return indexed_df.join(F.broadcast(offsets), "_partition").selectExpr(
        *df.columns, f"_id + _shift AS {output_col}"
    )


def common_prefix_length(left: str, right: str) -> str:
    """Return a SQL expression for the length of the common prefix of two arrays."""
    matches = f"zip_with({left}, {right}, (mine, theirs) -> (mine = theirs) IS TRUE)"
    return f"CAST(array_position(array_append({matches}, false), false) - 1 AS INT)"


def merge_spans(spans: DataFrame, **extra_aggs: str) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` spans for each ``doc``.

    Returns one row per document with its sorted, merged ``spans``, the number of positions ``covered``,
    and any named aggregates in ``extra_aggs``.
    """
    window_spec = "PARTITION BY doc ORDER BY start, end"
    prev_max_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_new_span = "reached IS NULL OR reached < start"
    return (
        spans.selectExpr("*", f"{prev_max_end} AS reached")
        .groupBy("doc")
        .agg(
            *named_columns(
                start=f"array_sort(collect_list(start) FILTER (WHERE {is_new_span}))",
                end=f"array_sort(array_append(collect_list(reached) FILTER (WHERE {is_new_span}), max(end)))",
                covered="sum(greatest(end - greatest(start, reached), 0))",
                **extra_aggs,
            )
        )
        .selectExpr("doc", "arrays_zip(start, end) AS spans", "covered", *extra_aggs)
    )

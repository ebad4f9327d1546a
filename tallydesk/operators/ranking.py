"""Rank rows across a whole table. Ties share a rank, and nulls rank last."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallydesk.functions.expressions import named_columns
from tallydesk.operators.joins import skew_aware_join
from tallydesk.sources.scratch import materialize

# The signed log1p of a finite double lies within 710 of zero, so there are fewer than 46,000 buckets.
BUCKETS_PER_LOG_UNIT = 32


def with_rank(
    df: DataFrame, by: str, *, descending: bool, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``list_rank`` by a numeric column, without sorting the table or a group in a single task.

    Rows are counted per distinct value, and values are assigned to logarithmic buckets. A rank is one plus
    the rows in earlier buckets plus the preceding rows in the same bucket. Only bucket totals are shuffled
    to a single partition. Groups defined by the ``within`` columns, which must be non-null, are ranked separately.
    """
    sort_key = (
        f"coalesce({'-' if descending else ''}CAST({by} AS DOUBLE), double('infinity'))"
    )
    with_sort_key = materialize(df).selectExpr("*", f"{sort_key} AS _value")
    bucket_expr = f"floor(signum(_value) * log1p(abs(_value)) * {BUCKETS_PER_LOG_UNIT})"
    value_counts = with_sort_key.groupBy(*within, "_value").agg(
        *named_columns(_rows="count(*)", _band=bucket_expr)
    )
    bucket_offsets = (
        value_counts.groupBy(*within, "_band")
        .agg(*named_columns(_rows="sum(_rows)"))
        .selectExpr(
            *within,
            "_band",
            f"{_preceding_row_count_expr(within, '_band')} AS _before_band",
        )
    )
    ranks = (
        value_counts.selectExpr(
            "*",
            f"{_preceding_row_count_expr([*within, '_band'], '_value')} AS _within_band",
        )
        .join(bucket_offsets, [*within, "_band"])
        .selectExpr(*within, "_value", "1 + _before_band + _within_band AS list_rank")
    )
    return skew_aware_join(
        with_sort_key, ranks, [*within, "_value"], "left"
    ).selectExpr(*df.columns, "list_rank")


def summary_rank_expr(by: str, *, descending: bool, within: Sequence[str] = ()) -> str:
    """Return the window expression equivalent of ``with_rank``, for small summaries with one row per period and tier."""
    order_by = f"{by} {'DESC' if descending else 'ASC'} NULLS LAST"
    return f"CAST(rank() OVER ({_window_spec(within, order_by)}) AS BIGINT)"


def filter_latest_period(summary: DataFrame, period_column: str) -> DataFrame:
    """Filter a period-and-tier summary to its latest period."""
    ranked = summary.selectExpr(
        "*", f"rank() OVER (ORDER BY {period_column} DESC) AS _age"
    )
    return ranked.where("_age = 1").drop("_age")


def _preceding_row_count_expr(partition_by: Sequence[str], order_by: str) -> str:
    return f"sum(_rows) OVER ({_window_spec(partition_by, order_by)}) - _rows"


def _window_spec(partition_by: Sequence[str], order_by: str) -> str:
    return (
        f"PARTITION BY {', '.join(partition_by)} ORDER BY {order_by}"
        if partition_by
        else f"ORDER BY {order_by}"
    )

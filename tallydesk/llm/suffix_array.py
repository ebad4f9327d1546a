"""A generalized suffix array over integer sequences, and its LCP intervals, built with DataFrame operations.

The input has one row per element: the sequence key (``doc``, ``segment``), the ``position``, and a
non-negative ``symbol``. Each row represents the suffix starting at that position.
"""

from pyspark.sql import DataFrame

from tallydesk.functions.expressions import named_columns
from tallydesk.llm.ordering import (
    with_increasing_ids,
    common_prefix_length,
    with_row_index,
)
from tallydesk.operators.joins import skew_aware_join
from tallydesk.sources.scratch import materialize

SEQUENCE_WINDOW = "PARTITION BY doc, segment ORDER BY position"
END_SENTINEL = -1


def build_suffix_array(elements_df: DataFrame, depth: int) -> DataFrame:
    """Sort suffixes by at least their first ``depth`` symbols using prefix doubling (Manber and Myers, 1993).

    Adds each suffix's array index ``slot``, the ``previous`` suffix in the array, and their longest common prefix
    length ``lcp``, capped at ``depth``. Set ``depth`` to the length of the longest sequence for a full sort.
    Ties are broken by corpus order.

    Each pass ranks the pairs (prefix rank, rank one prefix length ahead). Only distinct pairs are sorted,
    so frequent pairs do not skew the sort.
    """
    columns = elements_df.columns

    def with_rank_pairs(df: DataFrame, rank_col: str, offset: int) -> DataFrame:
        next_rank_expr = (
            f"lead({rank_col}, {offset}, {END_SENTINEL}) OVER ({SEQUENCE_WINDOW})"
        )
        return df.selectExpr(
            *columns, f"{rank_col} AS rank", f"{next_rank_expr} AS rank_ahead"
        )

    pair_cols = ["rank", "rank_ahead"]
    suffixes_df = with_rank_pairs(elements_df, "symbol", 1)
    prefix_len = 2
    while prefix_len < depth:
        suffixes_df = materialize(suffixes_df)
        ranks_df = with_increasing_ids(
            suffixes_df.select(*pair_cols).distinct(), pair_cols, "doubled"
        )
        suffixes_df = with_rank_pairs(
            skew_aware_join(suffixes_df, ranks_df, pair_cols), "doubled", prefix_len
        )
        prefix_len = 2 * prefix_len

    prefix_expr = f"collect_list(symbol) OVER ({SEQUENCE_WINDOW} ROWS BETWEEN CURRENT ROW AND {depth - 1} FOLLOWING)"
    indexed_df = with_row_index(
        suffixes_df.selectExpr("*", f"{prefix_expr} AS head"),
        [*pair_cols, "doc", "position"],
        "slot",
    )
    previous_df = indexed_df.selectExpr(
        "slot + 1 AS slot", "struct(doc, position) AS previous", "head AS previous_head"
    )
    lcp_expr = f"coalesce({common_prefix_length('head', 'previous_head')}, 0)"
    return indexed_df.join(previous_df, "slot", "left").selectExpr(
        *columns, "slot", "previous", f"{lcp_expr} AS lcp"
    )


def find_duplicate_spans(suffixes_df: DataFrame) -> DataFrame:
    """Return the ``doc``, ``start`` and ``end`` of every occurrence except the first in each LCP interval.

    ``suffixes_df`` holds suffix array rows, each with a ``depth`` no greater than its ``lcp``. Consecutive slots
    with the same depth form an interval containing all occurrences of one substring. Intervals are keyed by
    slot minus row number (gaps and islands) and are only aggregated, so they can be arbitrarily large.
    """
    suffix_expr = "struct(doc, position)"
    pairs_df = suffixes_df.selectExpr(
        "depth", "slot", "previous", f"{suffix_expr} AS suffix"
    )
    members_df = with_row_index(pairs_df, ["depth", "slot"], "number").selectExpr(
        "*", "slot - number AS run"
    )
    intervals_df = members_df.groupBy("depth", "run").agg(
        *named_columns(first="min(least(previous, suffix))", opening="min(slot)")
    )
    return (
        skew_aware_join(members_df, intervals_df, ["depth", "run"])
        .selectExpr(
            "depth",
            "first",
            "explode(IF(slot = opening, array(previous, suffix), array(suffix))) AS copy",
        )
        .where("copy <> first")
        .selectExpr(
            "copy.doc", "copy.position AS start", "copy.position + depth AS end"
        )
    )

"""Exact similarity join for candidates left unresolved after comparison with their hub.

A bucket can be huge because its documents share a passage, or because it holds a few outliers among many
duplicates, so enumerating all pairs is infeasible. Instead, with shingles ordered from rare to common, two
similar sets must share one of their first few shingles (prefix and positional filtering; Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", WWW 2008), and a common passage is never in that
prefix. The filter is applied to size-bounded blocks rather than individual sets. Each task compares the full
sets of two blocks and returns only a spanning forest of the resulting edges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallydesk.functions.expressions import named_columns
from tallydesk.llm.corpus import broadcast_if_small
from tallydesk.llm.minhash import Similarity
from tallydesk.operators.joins import skew_aware_join
from tallydesk.sources.scratch import materialize

BLOCK_SETS = 512
BLOCK_SHINGLES = 2**18
COLUMNS_PER_PASS = 4_096


def find_remaining_edges(
    nodes: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return enough edges to complete the connected components of ``nodes``, given the existing hub edges.

    Each ``node`` has a ``hub``, a ``linked`` flag for an edge to that hub, and the ``size`` of its ``shingles``
    in ``shingle_sets``.
    """
    block_assignments = materialize(_assign_blocks(nodes))
    members = materialize(
        shingle_sets.select("node", "shingles").join(
            broadcast_if_small(block_assignments), "node"
        )
    )
    block_pairs = materialize(_find_candidate_block_pairs(members, similarity.percent))
    pairs_by_block = block_pairs.selectExpr(
        "first", "second", "explode(array_distinct(array(first, second))) AS block"
    )
    collect_template = "collect_list(struct(node, shingles)) FILTER (WHERE block = {})"
    paired_members = (
        skew_aware_join(members, broadcast_if_small(pairs_by_block), ["block"])
        .groupBy("first", "second")
        .agg(
            *named_columns(
                left=collect_template.format("first"),
                right=collect_template.format("second"),
            )
        )
    )

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = zip(batch["left"], batch["right"], strict=True)
            forests = [
                _build_spanning_forest(left.values, right.values, similarity)
                for left, right in blocks
            ]
            yield pa.record_batch(list(np.hstack(forests)), ["node", "neighbour"])

    return paired_members.select("left", "right").mapInArrow(
        compare_blocks, "node BIGINT, neighbour BIGINT"
    )


def _assign_blocks(nodes: DataFrame) -> DataFrame:
    """Hash-partition each hub's nodes into blocks, keeping linked and unlinked nodes separate."""
    group_keys = ["hub", "linked"]
    required_blocks = f"greatest(count(*) / {BLOCK_SETS}, sum(size) / {BLOCK_SHINGLES})"
    block_counts = nodes.groupBy(*group_keys).agg(
        *named_columns(lanes=f"ceil({required_blocks})")
    )
    return skew_aware_join(nodes, block_counts, group_keys).selectExpr(
        "node",
        "size",
        "struct(hub, linked, pmod(xxhash64(node), lanes) AS lane) AS block",
    )


def _find_candidate_block_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Return the (``first``, ``second``) block pairs, including self-pairs, that may contain a new edge.

    The overlap of two sets is limited to their rarest shared shingle and the more frequent ones. This bound gives
    ``reach``, the size of the largest set that can still meet the threshold. The smaller set of a matching pair,
    the ``host``, has a reach of at least its own size.
    """
    shingles = members.selectExpr(
        "node", "block", "size", "explode(shingles) AS shingle"
    )
    shared_shingles = shingles.groupBy("shingle").count().where("count > 1")
    postings = materialize(
        skew_aware_join(shingles, shared_shingles, ["shingle"])
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY node ORDER BY count DESC, shingle) AS at_most",
        )
        .where(f"100L * at_most >= {percent} * size")
        .selectExpr("*", f"({100 + percent}L * at_most) DIV {percent} - size AS reach")
        .groupBy("shingle", "block")
        .agg(
            *named_columns(
                reach="max(reach)", host_size="min(size) FILTER (WHERE reach >= size)"
            )
        )
    )
    # Blocks linked to the same hub form one group (``clan``), so they are pruned together rather than pairwise.
    group_key = (
        "struct(block.hub, block.linked, IF(block.linked, 0, block.lane) AS lane)"
    )
    host_postings = postings.where("host_size IS NOT NULL").selectExpr(
        "shingle", f"{group_key} AS clan", "block AS host", "host_size"
    )
    group_min_sizes = host_postings.groupBy("shingle", "clan").agg(
        *named_columns(smallest="min(host_size)")
    )
    candidates = skew_aware_join(
        postings.drop("host_size"), group_min_sizes, ["shingle"]
    ).where(f"reach >= smallest AND NOT (block.linked AND clan = {group_key})")
    return (
        skew_aware_join(candidates, host_postings, ["shingle", "clan"])
        .where("reach >= host_size")
        .selectExpr("least(block, host) AS first", "greatest(block, host) AS second")
        .distinct()
    )


def _build_spanning_forest(
    left: pa.StructArray, right: pa.StructArray, similarity: Similarity
) -> np.ndarray:
    """Match two blocks and return a 2 x n array of edges from each non-root node to its component's smallest node."""
    shingle_sets = [block.field("shingles") for block in (left, right)]
    left_sizes, right_sizes = (
        block.value_lengths().to_numpy().astype(np.int64) for block in shingle_sets
    )
    rows, columns = np.nonzero(
        similarity.links(
            _count_intersections(*shingle_sets), left_sizes[:, None], right_sizes
        )
    )
    nodes, node_indices = np.unique(
        np.concatenate([left.field("node"), right.field("node")]), return_inverse=True
    )
    edges = np.array([node_indices[rows], node_indices[len(left) + columns]])
    roots = np.arange(len(nodes))
    while not np.array_equal(*roots[edges]):
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return np.array([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def _count_intersections(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Count the shingles shared by each pair of left and right sets by multiplying indicator matrices."""
    dict_encoded = pa.concat_arrays(
        [left.flatten(), right.flatten()]
    ).dictionary_encode()
    codes = dict_encoded.indices.to_numpy()
    set_ids = np.repeat(
        np.arange(len(left) + len(right)),
        np.concatenate([left.value_lengths(), right.value_lengths()]),
    )
    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(dict_encoded.dictionary), COLUMNS_PER_PASS):
        width = min(COLUMNS_PER_PASS, len(dict_encoded.dictionary) - start)
        in_chunk = (codes >= start) & (codes < start + width)
        indicators = np.zeros((len(left) + len(right), width), np.float32)
        indicators[set_ids[in_chunk], codes[in_chunk] - start] = 1
        intersection_sizes += (
            indicators[: len(left)] @ indicators[len(left) :].T
        ).astype(np.int64)
    return intersection_sizes

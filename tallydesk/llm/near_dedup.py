"""Cluster near-duplicates using circulant MinHash, LSH banding, exact Jaccard verification and connected components.

Documents with identical shingle sets are first collapsed into one node. Each node that shares a bucket is
compared only with its hub: the most central node in any of its buckets. This resolves a duplicate cluster of
any size with one comparison per member. Nodes that share a bucket but are not connected through a hub fall
back to an exact search, so no candidate is dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.expressions import named_columns
from tallydesk.llm.corpus import (
    DOC_KEY,
    broadcast_if_small,
    wrap_with_doc_key,
    exclude_documents,
)
from tallydesk.llm.minhash import SKETCH_SCHEMA, Similarity
from tallydesk.llm.remaining_links import find_remaining_edges
from tallydesk.llm.tasks import apply_text_udf
from tallydesk.operators.components import connected_components
from tallydesk.operators.joins import skew_aware_join
from tallydesk.sources.scratch import materialize

DEFAULT_SIMILARITY = Similarity()


def group_near_duplicates(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` and ``kept`` (whether the component id is its own).

    The component id is the smallest document id in the connected component. Every edge is verified on the full
    sets of 64-bit shingle hashes. The similarity threshold is inclusive.

    Null texts and texts without words have empty shingle sets and match nothing. Duplicate rows get identical
    results. A component id is null only if all ids in the component are null. Other columns are ignored, and
    empty input returns no rows.
    """
    return _assign_canonical_docs(docs, similarity).selectExpr(
        "doc.id AS doc_id",
        "n_shingles",
        "keeper.id AS component_id",
        "doc.id <=> keeper.id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep one unchanged row per ``group_near_duplicates`` component: the one with the smallest id, even if duplicated."""
    duplicates = materialize(
        _assign_canonical_docs(docs, similarity)
        .groupBy("doc", *named_columns(kept="doc = keeper"))
        .count()
        .where("count > 1 OR NOT kept")
    )
    unique_docs = exclude_documents(docs, duplicates)
    repeated_keys = duplicates.where("kept").select("doc")
    if repeated_keys.isEmpty():
        return unique_docs
    deduped = (
        wrap_with_doc_key(docs)
        .join(broadcast_if_small(repeated_keys), "doc", "semi")
        .dropDuplicates(["doc"])
    )
    return unique_docs.union(deduped.select("document.*"))


def _assign_canonical_docs(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's ``doc`` key, ``n_shingles`` and ``keeper``, the key of the first document in its component."""
    texts = docs.selectExpr(f"{DOC_KEY} AS doc", "text")
    sketch_col = apply_text_udf(docs.sparkSession, similarity.sketch, SKETCH_SCHEMA)
    sketches = materialize(
        texts.select("doc", sketch_col.alias("sketch")).select("doc", "sketch.*")
    )
    nodes = materialize(
        sketches.where("n_shingles > 0")
        .groupBy("set_key")
        .agg(*named_columns(doc="min(doc)", buckets="any_value(buckets)"))
        .selectExpr("*", "monotonically_increasing_id() AS node")
    )
    components = connected_components(_find_verified_edges(texts, nodes, similarity))
    node_roots = nodes.join(components, "node", "left").selectExpr(
        "set_key", "doc", "coalesce(root, node) AS root"
    )
    canonical_docs = skew_aware_join(
        node_roots.drop("doc"),
        node_roots.groupBy("root").agg(*named_columns(keeper="min(doc)")),
        ["root"],
    )
    return skew_aware_join(sketches, canonical_docs, ["set_key"], "left").selectExpr(
        "doc", "n_shingles", "coalesce(keeper, doc) AS keeper"
    )


def _find_verified_edges(
    texts: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Find enough verified edges to preserve the connected components. Only candidates' shingle sets are materialized."""
    members = materialize(_find_candidate_buckets(nodes))
    bucket_leaders = members.groupBy("bucket").agg(
        *named_columns(leader="max(struct(centrality, node))")
    )
    hubs = (
        skew_aware_join(members, bucket_leaders, ["bucket"])
        .groupBy("node")
        .agg(*named_columns(hub="max(leader).node"))
    )
    candidates = materialize(hubs.join(nodes.select("node", "doc"), "node"))

    shingles_col = apply_text_udf(
        texts.sparkSession, similarity.shingles, "ARRAY<BIGINT>"
    ).alias("shingles")
    candidate_shingles = texts.join(broadcast_if_small(candidates), "doc").select(
        "node", "hub", shingles_col
    )
    shingle_sets = materialize(candidate_shingles.dropDuplicates(["node"]))
    comparisons = materialize(_compare_with_hubs(shingle_sets, similarity))
    unresolved = materialize(_find_unresolved_nodes(members, comparisons))
    return (
        comparisons.where("linked")
        .select("node", "hub")
        .union(find_remaining_edges(unresolved, shingle_sets, similarity))
    )


def _compare_with_hubs(shingle_sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each node's shingle set ``size`` and whether it is a near-duplicate of its hub (``linked``)."""
    hubs = broadcast_if_small(shingle_sets.selectExpr("hub AS node").distinct())
    hub_sets = skew_aware_join(shingle_sets, hubs, ["node"], "semi").selectExpr(
        "node AS hub", "shingles AS theirs"
    )
    intersection_size, size, hub_size = (
        F.expr(f"bigint(size({shingles}))")
        for shingles in ("array_intersect(shingles, theirs)", "shingles", "theirs")
    )
    is_match = similarity.links(intersection_size, size, hub_size)
    return skew_aware_join(shingle_sets, hub_sets, ["hub"]).select(
        "node", "hub", size.alias("size"), is_match.alias("linked")
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple nodes. A node's centrality is the total size of its shared buckets."""
    members = nodes.selectExpr("node", "explode(buckets) AS bucket")
    shared_buckets = materialize(members.groupBy("bucket").count().where("count > 1"))
    return skew_aware_join(
        members, broadcast_if_small(shared_buckets), ["bucket"]
    ).selectExpr("node", "bucket", "sum(count) OVER (PARTITION BY node) AS centrality")


def _find_unresolved_nodes(members: DataFrame, comparisons: DataFrame) -> DataFrame:
    """Return the hub comparisons for nodes in buckets that may still contain undiscovered edges.

    A bucket is resolved if all its members match the same hub, or if it contains only a node and its hub.
    """
    member_anchors = members.join(comparisons, "node").selectExpr(
        "*", "IF(linked, hub, node) AS anchor"
    )
    is_hub_pair = "count(*) = 2 AND (min_by(hub, node) = max(node) OR max_by(hub, node) = min(node))"
    buckets = member_anchors.groupBy("bucket").agg(
        *named_columns(settled=f"min(anchor) = max(anchor) OR {is_hub_pair}")
    )
    unresolved = skew_aware_join(
        member_anchors, buckets.where("NOT settled"), ["bucket"], "semi"
    )
    return unresolved.select(comparisons.columns).distinct()

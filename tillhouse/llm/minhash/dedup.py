"""Near-duplicate document clustering and deduplication with MinHash LSH.

Documents with identical shingle sets are collapsed into one graph node, and tensored LSH assigns
similar nodes to the same buckets. Each node is first compared with a single pivot, which connects
even a very large cluster with one comparison per member. Any remaining pairs in a bucket that
could still merge two clusters are then compared. Every edge is verified on the full shingle sets.

Texts with no words, including null and empty texts, never match. IDs are not used for matching,
so they may be duplicated or null; a cluster's ID is null only if all of its document IDs are null.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    first_row_per_key,
    to_keyed_rows,
    to_keyed_texts,
    inner_join_annotations,
    row_tiebreaker,
)
from tillhouse.llm.minhash.banding import (
    BandingConfig,
    find_bucket_members,
    find_pivot_pairs,
    compute_sketches,
)
from tillhouse.llm.minhash.remainder import find_remaining_pairs, find_unresolved_nodes
from tillhouse.llm.minhash.shingles import SimilarityConfig, verify_pairs
from tillhouse.llm.workspace import Workspace, materialize_for_session, workspace
from tillhouse.operators.components import connected_components
from tillhouse.operators.sieve import split_by_bloom_filter
from tillhouse.operators.skew import lookup


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    banding: BandingConfig = BandingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    ``component_id`` is the smallest ID in the connected component; that document is the one kept.
    """
    clustered = _cluster_documents(docs, similarity, banding)
    return clustered.select("document.doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    banding: BandingConfig = BandingConfig(),
) -> DataFrame:
    """Drop near-duplicates and repeated rows, returning one row per kept document."""
    doc_counts = (
        _cluster_documents(docs, similarity, banding)
        .groupBy("document", "kept")
        .count()
    )
    duplicates = materialize_for_session(doc_counts.filter("count > 1 OR NOT kept"))
    candidate_rows, unaffected_rows = split_by_bloom_filter(
        to_keyed_rows(docs), duplicates, "document"
    )
    deduplicated = first_row_per_key(candidate_rows, "document", row_tiebreaker())
    retained_rows = deduplicated.join(
        duplicates.filter("NOT kept"), "document", "left_anti"
    )
    return unaffected_rows.unionByName(retained_rows).select("row.*")


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, banding: BandingConfig
) -> DataFrame:
    texts = to_keyed_texts(docs)
    with workspace(docs.sparkSession) as work:
        sketches = work.store(compute_sketches(texts, similarity, banding))
        id_order = F.asc_nulls_last("document.doc_id"), "document.text_hash"
        distinct_sketches = first_row_per_key(
            sketches.filter("n_shingles > 0"), "set_digest", *id_order
        )
        nodes = work.store(
            distinct_sketches.withColumn("node", F.monotonically_increasing_id())
        )
        component_ids = _assign_component_ids(
            nodes, _find_components(nodes, texts, similarity, banding, work), work
        )
        return materialize_for_session(
            lookup(sketches.drop("halves"), component_ids, "set_digest")
            .withColumn("component_id", F.coalesce("component_id", "document.doc_id"))
            .withColumn("kept", F.expr("document.doc_id <=> component_id"))
            .drop("set_digest")
        )


def _find_components(
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    banding: BandingConfig,
    work: Workspace,
) -> DataFrame:
    members = find_bucket_members(nodes, banding, work)
    candidate_nodes = work.store(
        nodes.select("node", "document").join(members.select("node").distinct(), "node")
    )
    texts = work.store(
        first_row_per_key(
            inner_join_annotations(texts, candidate_nodes), "document", "node"
        ).drop("document")
    )

    pivot_edges = work.store(
        verify_pairs(work.store(find_pivot_pairs(members)), texts, similarity)
    )
    unresolved_nodes = find_unresolved_nodes(
        members, connected_components(pivot_edges), work
    )
    texts = work.store(texts.join(unresolved_nodes, "node"))
    remaining_pairs = work.store(find_remaining_pairs(texts, similarity, work))
    return connected_components(
        pivot_edges.union(work.store(verify_pairs(remaining_pairs, texts, similarity)))
    )


def _assign_component_ids(
    nodes: DataFrame, components: DataFrame, work: Workspace
) -> DataFrame:
    """Map each ``set_digest`` to its ``component_id``, the smallest ``doc_id`` in its component."""
    node_components = work.store(
        nodes.join(components, "node", "left").select(
            "set_digest",
            "document.doc_id",
            F.coalesce("component", "node").alias("component"),
        )
    )
    min_ids = work.store(
        node_components.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    return work.store(
        lookup(node_components, min_ids, "component").select(
            "set_digest", "component_id"
        )
    )

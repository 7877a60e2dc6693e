"""Cluster candidate buckets into groups of similar documents without enumerating the pairs in each bucket.

Two documents share an edge if the Jaccard similarity of their feature sets meets a threshold, and each group is a
connected component. Overlapping buckets are assigned to a common hub, so a document's feature set is shuffled roughly
once regardless of how many buckets contain it. Within a hub, a task computes all intersection sizes by matrix
multiplication and returns only a spanning forest of the edges.

A hub that is too large for one task is split into blocks. The first block is compared with all the others, which
connects a dense cluster of near-duplicates in linear time. Only documents left outside the hub's largest group are
then compared with every block.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from nextread.llm.arrays import Ragged, list_values, factorize, stable_argsort
from nextread.llm.corpus import store, materialize_step
from nextread.llm.repeats import find_repeated_positions
from nextread.operators.joins import join_lookup
from nextread.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate block size in documents or features, whichever limit is reached first. Each task holds two blocks.
BLOCK_DOCUMENTS = 1_500
BLOCK_FEATURES = 600_000
FEATURES_PER_PRODUCT = 2_048
# Prevents floating-point rounding from rejecting a similarity that equals the threshold.
TOLERANCE = 1e-9


def filter_shared_buckets(memberships: DataFrame) -> DataFrame:
    """Keep the (``bucket``, ``doc_id``) rows of multi-document buckets, adding each bucket's minimum ID as ``head``."""
    id_bounds = memberships.groupBy("bucket").agg(
        F.min("doc_id").alias("head"), F.max("doc_id").alias("tail")
    )
    return join_lookup(
        memberships, id_bounds.where("head < tail").drop("tail"), "bucket", "inner"
    )


def prune_unmatchable_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Filter materialised sets (``doc_id``, ``features``) to those with enough shared features to reach ``threshold``.

    This prevents documents from becoming candidates for each other just because they quote the same passage.
    """
    n_features = sets.agg(F.sum(size("features"))).first()[0] or 0
    shared_counts = find_repeated_positions(sets, list_values, n_features).select(
        "doc_id", size("places").alias("n_shared")
    )
    can_match = col("n_shared") >= (threshold - TOLERANCE) * size("features")
    # Materialising the counts frees their shuffle files. They grow with the corpus, so they are never broadcast.
    return (
        sets.join(store(shared_counts, "shared-features").hint("merge"), "doc_id")
        .where(can_match)
        .drop("n_shared")
    )


def find_similar_groups(
    candidates: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Map each matched ``doc_id`` to ``group_id``, the minimum ID in its group, omitting that document's own row.

    ``candidates`` is the materialised output of ``filter_shared_buckets``. ``sets`` has ``doc_id`` and its distinct
    ``features``; candidates without a set are ignored. Similar documents that share a bucket are always grouped.
    """
    members = store(
        _assign_hubs(candidates.join(sets, "doc_id", "left_semi")).join(sets, "doc_id"),
        "hub-members",
    )
    hub_sizes = store(_count_blocks(members), "hub-sizes")
    block_members = join_lookup(members, hub_sizes, "hub", "inner").withColumn(
        "block", _block_number("n_blocks")
    )
    is_first_block = col("block") == 0
    tile_ids = when(is_first_block, sequence(lit(0), col("n_blocks") - 1)).otherwise(
        array("block")
    )
    first_pass = block_members.select(
        "hub",
        explode(tile_ids).alias("tile"),
        is_first_block.alias("is_probe"),
        "doc_id",
        "features",
    )
    groups = find_connected_components(_compare_tiles(first_pass, threshold))
    if hub_sizes.where("n_blocks > 1").isEmpty():
        return groups
    second_pass = _build_unmatched_tiles(block_members.where("block > 0"), groups)
    return find_connected_components(
        groups.unionByName(_compare_tiles(second_pass, threshold))
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given edges from ``doc_id`` to a smaller ``group_id``, map each ``doc_id`` to its component's minimum ID.

    Each round of large-star and small-star steps (Kiveris et al., 2014) shortens every path by a constant factor.
    """
    edges = store(edges.distinct(), "links")
    while not _is_star_forest(edges):
        symmetric_edges = edges.unionByName(
            edges.selectExpr("group_id AS doc_id", "doc_id AS group_id")
        )
        larger_neighbours = _with_min_neighbour(symmetric_edges).where(
            "group_id > doc_id"
        )
        large_star = larger_neighbours.selectExpr(
            "group_id AS doc_id", "least(doc_id, neighbour) AS group_id"
        )
        small_star = _with_min_neighbour(large_star).selectExpr(
            "explode(array(doc_id, group_id)) AS doc_id", "neighbour AS group_id"
        )
        edges = store(small_star.where("doc_id != group_id").distinct(), "links")
    return edges


def assign_group_ids(
    texts: DataFrame, exact_duplicates: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return ``doc_id`` and ``group_id`` for every document. Exact duplicates inherit the group of their original."""
    originals = texts.select("doc_id").join(exact_duplicates, "doc_id", "left")
    originals = originals.withColumn("original_id", coalesce("original_id", "doc_id"))
    labelled = join_lookup(
        originals, groups.withColumnRenamed("doc_id", "original_id"), "original_id"
    )
    return labelled.select(
        "doc_id", coalesce("group_id", "original_id").alias("group_id")
    )


def _assign_hubs(candidates: DataFrame) -> DataFrame:
    """Assign each bucket to a single hub: the minimum ID that shares a bucket with any of its documents."""

    def build_assignments() -> DataFrame:
        min_neighbours = candidates.groupBy("doc_id").agg(
            F.min("head").alias("nearest")
        )
        with_neighbours = store(candidates.join(min_neighbours, "doc_id"), "reaching")
        hubs = with_neighbours.groupBy("bucket").agg(F.min("nearest").alias("hub"))
        return (
            join_lookup(with_neighbours, hubs, "bucket", "inner")
            .select("hub", "doc_id")
            .distinct()
        )

    return materialize_step(candidates.sparkSession, build_assignments, "hubs")


def _count_blocks(members: DataFrame) -> DataFrame:
    blocks_needed = greatest(
        count("*") / BLOCK_DOCUMENTS, F.sum(size("features")) / BLOCK_FEATURES
    )
    return members.groupBy("hub").agg(ceil(blocks_needed).alias("n_blocks"))


def _block_number(n_blocks_col: str) -> Column:
    return pmod(xxhash64("doc_id", lit(n_blocks_col)), col(n_blocks_col))


def _build_unmatched_tiles(block_members: DataFrame, groups: DataFrame) -> DataFrame:
    """Build tiles that pair each block of documents outside their hub's largest group with each block of that hub."""
    labelled = block_members.join(groups, "doc_id", "left").withColumn(
        "group_id", coalesce("group_id", "doc_id")
    )
    largest_groups = (
        labelled.groupBy("hub", "group_id")
        .count()
        .groupBy("hub")
        .agg(max_by("group_id", "count").alias("crowd"))
    )
    unmatched = store(
        join_lookup(labelled, largest_groups, "hub", "inner").where(
            "group_id != crowd"
        ),
        "strays",
    )
    unmatched_sizes = _count_blocks(unmatched).withColumnRenamed(
        "n_blocks", "n_stray_blocks"
    )

    def explode_tiles(
        members: DataFrame, tile_ids: Column, is_probe: bool
    ) -> DataFrame:
        tile = explode(tile_ids).alias("tile")
        return join_lookup(members, unmatched_sizes, "hub", "inner").select(
            "hub", tile, lit(is_probe).alias("is_probe"), "doc_id", "features"
        )

    row_start = _block_number("n_stray_blocks") * col("n_blocks")
    row_tiles = sequence(row_start + 1, row_start + col("n_blocks") - 1)
    column_tiles = expr("sequence(block, n_stray_blocks * n_blocks - 1, n_blocks)")
    return explode_tiles(unmatched, row_tiles, True).unionByName(
        explode_tiles(block_members, column_tiles, False)
    )


def _compare_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        doc_ids = tile["doc_id"].to_numpy()
        sets = list_values(tile["features"])
        is_probe = tile["is_probe"].to_numpy()
        # Jaccard(A, B) >= t is equivalent to |A & B| >= (|A| + |B|) * t / (1 + t).
        min_overlap_terms = sets.lengths * (threshold / (1 + threshold) - TOLERANCE)
        roots = _find_component_roots(
            _count_shared_features(sets, is_probe)
            >= min_overlap_terms[is_probe, None] + min_overlap_terms
        )
        is_non_root = doc_ids[roots] != doc_ids
        return pa.table(
            {"doc_id": doc_ids[is_non_root], "group_id": doc_ids[roots[is_non_root]]}
        )

    return tiles.groupBy("hub", "tile").applyInArrow(
        compare_tile, "doc_id bigint, group_id bigint"
    )


def _count_shared_features(sets: Ragged, is_probe: np.ndarray) -> np.ndarray:
    """Return the intersection size of each probe set (row) with each set (column)."""
    feature_ids, _ = factorize(sets.values)
    is_shared = np.bincount(feature_ids) > 1
    shared_mask = is_shared[feature_ids]
    row_ids = sets.owners[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[feature_ids[shared_mask]]
    order = stable_argsort(columns)
    probe_rows = np.cumsum(is_probe) - 1
    overlaps = np.zeros((is_probe.sum(), len(is_probe)), np.int32)
    splits = np.searchsorted(
        columns[order],
        np.arange(FEATURES_PER_PRODUCT, is_shared.sum(), FEATURES_PER_PRODUCT),
    )
    for chunk in np.split(order, splits):
        in_chunk = np.bincount(row_ids[chunk], minlength=len(is_probe)) > 0
        chunk_rows = np.flatnonzero(in_chunk)
        chunk_columns = columns[chunk] % FEATURES_PER_PRODUCT
        incidence = np.zeros(
            (len(chunk_rows), chunk_columns.max(initial=0) + 1), np.float32
        )
        incidence[(np.cumsum(in_chunk) - 1)[row_ids[chunk]], chunk_columns] = 1
        probe_mask = is_probe[chunk_rows]
        overlaps[np.ix_(probe_rows[chunk_rows[probe_mask]], chunk_rows)] += (
            incidence[probe_mask] @ incidence.T
        ).astype(np.int32)
    overlaps[np.arange(len(overlaps)), np.flatnonzero(is_probe)] = sets.lengths[
        is_probe
    ]
    return overlaps


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """For each column of a probe-by-document adjacency matrix, return the lowest column index in its component."""
    n_nodes = adjacency.shape[1]
    roots = np.arange(n_nodes, dtype=np.int32)
    while True:
        probe_roots = np.where(adjacency, roots, n_nodes).min(axis=1)
        new_roots = np.minimum(
            roots,
            np.where(adjacency, probe_roots[:, None], n_nodes).min(
                axis=0, initial=n_nodes
            ),
        )
        if np.array_equal(new_roots, roots):
            return roots
        np.minimum.at(new_roots, roots, new_roots)
        roots = new_roots[new_roots]


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return join_lookup(
        edges,
        edges.groupBy("doc_id").agg(F.min("group_id").alias("neighbour")),
        "doc_id",
        "inner",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every document has at most one outgoing edge, pointing to a document that has none."""
    endpoints = edges.selectExpr("stack(2, doc_id, 1, group_id, 0) AS (id, leaves)")
    degrees = endpoints.groupBy("id").agg(
        F.sum("leaves").alias("n_leaving"), count("*").alias("n")
    )
    return degrees.where("n_leaving > 0 AND n > 1").count() == 0

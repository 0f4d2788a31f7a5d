"""Self-join documents on the Jaccard similarity of their word n-gram sets.

1. Reduce each text to a digest of its n-gram set and its MinHash band hashes. Texts with identical
   sets are deduplicated into one *node*, so any number of them costs no more than one document.
2. Shuffle nodes by band hash. Nodes that share an LSH bucket are candidates.
3. Partition candidates into *cells* of bounded size, co-locating similar ones. A *tile* is a pair
   of cells and contains all their nodes that share a bucket across the pair. Each candidate pair
   is therefore compared in exactly one tile, however many bands it shares, and a skewed bucket is
   split across many tiles.
4. Compare the full sets within each tile in one task, returning one row per node, not per pair.
5. Compute the similarity classes as the connected components of the links.

Bucket size is not capped. To avoid quadratic cost on a large group of near-duplicates, each of its
cells is first compared with one central text, the *pivot*. This yields the group's *core*, whose
nodes need no further comparison with each other. When links are counted, the core is the nodes
within half the maximum distance of the pivot: Jaccard distance is a metric, so every pair of them
is linked by the triangle inequality. When only the classes are needed, the core is all nodes
connected to the pivot within their cell.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetlake.llm.frames import content_hash, materialize_join_keys
from fleetlake.llm.ngram_sets import (
    clique_finder,
    component_finder,
    encode_sets,
    sketch_sets,
    make_tile_verifier,
)
from fleetlake.llm.texts import map_texts
from fleetlake.operators.best_rows import top_n_per_key
from fleetlake.operators.graphs import connected_components
from fleetlake.operators.joins import lookup_join
from fleetlake.plans.scratch import materialize

_SKETCH_SCHEMA = "struct<digest binary, size bigint, buckets array<bigint>>"
_NGRAM_SET_SCHEMA = "struct<digest binary, ngrams binary>"


@dataclass(frozen=True)
class JoinSettings:
    words_per_ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    """Minimum probability that a pair at the threshold is compared; higher for closer pairs."""
    max_hashes: int = 192
    cell_nodes: int = 256
    cell_ngrams: int = 500_000
    """A cell is expected to stay within both limits, and a task holds two cells at a time."""

    def banding(self) -> tuple[int, int]:
        """Return the LSH ``(bands, rows)`` that meet the recall with the fewest false positives.

        Longer bands are more selective but more of them are needed, so this picks the longest
        that fit within ``max_hashes``.
        """
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def similarity_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for each row of ``docs``.

    Two rows are linked if the Jaccard similarity of their full texts' n-gram sets is at least the
    threshold. ``n_links`` counts the other rows linked to a row, including duplicates. A class is
    a connected component of linked rows. Its id is their minimum ``doc_id``, and is null only if
    all their ids are null.

    Texts are lowercased and split into words on non-alphanumeric ASCII characters. Each n-gram is
    represented by its 64-bit hash. A text with fewer than n words forms a single n-gram, and a
    text with no words matches only identical text, with null treated as empty. Duplicate rows are
    handled like any other duplicate texts.
    """
    classes = _cluster_documents(docs, settings, count_links=True)
    return classes.selectExpr("doc_id", "leader.doc_id AS class_id", "n_links")


def keep_one_per_class(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the lowest ``doc_id`` in each class of ``similarity_classes``.

    Null ids sort last. Ties are broken by content hash.
    """
    duplicates = materialize(
        _cluster_documents(docs, settings, count_links=False)
        .where("n_links > 0")
        .groupBy("doc_id", "text_hash", (_row_key() == col("leader")).alias("leads"))
        .count()
        .where("NOT leads OR count > 1")
    )
    unique_docs = _filter_by_keys(
        docs, materialize_join_keys(duplicates.select("doc_id", "text_hash")), "anti"
    )
    tied_leader_keys = duplicates.where("leads").select("doc_id", "text_hash")
    if tied_leader_keys.isEmpty():
        return unique_docs
    tied_docs = _filter_by_keys(docs, materialize_join_keys(tied_leader_keys), "semi")
    return unique_docs.unionByName(
        top_n_per_key(tied_docs, ["doc_id", "text"], [content_hash(docs)])
    )


def _row_key() -> Column:
    """Build the key that identifies a row within its class. The lowest key is the class leader."""
    return struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")


def _cluster_documents(
    docs: DataFrame, settings: JoinSettings, count_links: bool
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_links`` and the class ``leader`` for each row.

    Without ``count_links``, ``n_links`` only indicates whether a row is alone in its class (0).
    """
    sketcher = partial(sketch_sets, settings.words_per_ngram, *settings.banding())
    sketched = docs.select(
        "doc_id", "text", map_texts(sketcher, _SKETCH_SCHEMA, "text").alias("sketch")
    )
    sketches = materialize(
        sketched.selectExpr("doc_id", "xxhash64(text) AS text_hash", "sketch.*")
    )
    nodes = materialize(
        sketches.groupBy("digest", "size", "buckets")
        .agg(count("*").alias("copies"), F.min(_row_key()).alias("leader"))
        .withColumn("node", monotonically_increasing_id())
    )
    links = materialize(_find_verified_links(docs, nodes, settings, count_links))
    linked_nodes = materialize(_summarize_linked_nodes(links, nodes))
    node_classes = lookup_join(nodes, linked_nodes, ["node"]).select(
        "digest",
        coalesce("class_leader", "leader").alias("leader"),
        (col("copies") - 1 + coalesce("n_links", lit(0))).alias("n_links"),
    )
    return lookup_join(
        sketches.select("doc_id", "text_hash", "digest"), node_classes, ["digest"]
    )


def _find_verified_links(
    docs: DataFrame, nodes: DataFrame, settings: JoinSettings, count_links: bool
) -> DataFrame:
    """Return the linked row count and one connected node for each linked node in each tile."""
    node_buckets = nodes.select("node", "size", explode("buckets").alias("bucket"))
    shared_buckets = (
        node_buckets.groupBy("bucket").agg(count("*").alias("crowd")).where("crowd > 1")
    )
    members = materialize(
        lookup_join(node_buckets, materialize(shared_buckets), ["bucket"], "inner")
    )
    node_areas = materialize(_assign_areas(members, nodes))
    candidates = materialize(
        _assign_cells(node_areas.withColumn("in_core", lit(False)), settings)
    )
    dense_nodes = candidates.where("is_dense AND cells > 1")
    if dense_nodes.isEmpty():
        return _compute_tile_links(docs, members, candidates, settings)

    make_finder = clique_finder if count_links else component_finder
    cores = materialize(
        _find_cores(docs, dense_nodes, make_finder(settings.threshold), settings)
    )
    flagged_nodes = lookup_join(node_areas, cores, ["node"]).withColumn(
        "in_core", col("linked_to").isNotNull()
    )
    tile_links = _compute_tile_links(
        docs, members, materialize(_assign_cells(flagged_nodes, settings)), settings
    )
    return tile_links.unionByName(_count_core_links(cores, nodes))


def _find_cores(
    docs: DataFrame, dense_nodes: DataFrame, find_core: Callable, settings: JoinSettings
) -> DataFrame:
    """Return each ``node`` in the core of a dense area, with the area's pivot as ``linked_to``.

    The pivot is the node with the most bucket collisions. It is replicated to every cell of the
    area.
    """
    pivots = dense_nodes.groupBy("area").agg(
        F.max(struct("mates", "digest", "node")).alias("pivot")
    )
    cell_pivots = lookup_join(
        dense_nodes.select("area", "cell").distinct(), pivots, ["area"]
    )
    pivot_replicas = cell_pivots.selectExpr(
        "cell", "pivot.node", "pivot.digest", "true AS is_guest"
    )
    cell_nodes = dense_nodes.selectExpr(
        "cell", "node", "digest", "false AS is_guest"
    ).union(pivot_replicas)
    cells = lookup_join(
        cell_nodes, _build_ngram_sets(docs, dense_nodes, settings), ["digest"], "inner"
    ).groupBy("cell")
    return cells.applyInArrow(find_core, "node bigint, linked_to bigint")


def _count_core_links(cores: DataFrame, nodes: DataFrame) -> DataFrame:
    """Count each core node as linked to the rows of all other nodes in its core."""
    core_nodes = cores.join(nodes.select("node", "copies"), "node")
    core_sizes = core_nodes.groupBy("linked_to").agg(F.sum("copies").alias("core_rows"))
    return lookup_join(core_nodes, core_sizes, ["linked_to"]).selectExpr(
        "node", "core_rows - copies AS n_links", "linked_to"
    )


def _compute_tile_links(
    docs: DataFrame, members: DataFrame, candidates: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Assign candidates to tiles and compare their full n-gram sets within each tile."""
    assignments = _seats(members, candidates, settings.threshold)
    tile_nodes = candidates.select("node", "cell", "copies", "digest").join(
        assignments, "node"
    )
    tiles = tile_nodes.join(
        _build_ngram_sets(docs, candidates, settings), "digest"
    ).select(
        least("cell", "other_cell").alias("low_cell"),
        greatest("cell", "other_cell").alias("high_cell"),
        "cell",
        "node",
        "copies",
        "ngrams",
    )
    return tiles.groupBy("low_cell", "high_cell").applyInArrow(
        make_tile_verifier(settings.threshold),
        "node bigint, n_links bigint, linked_to bigint",
    )


def _assign_areas(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the candidate nodes with their ``area`` and bucket size statistics.

    ``area`` is the minimum bucket id of the node and all nodes that share a bucket with it, which
    keeps most groups of near-duplicates together. ``crowd`` is the size of the node's largest
    bucket, and ``mates`` is the total size of its buckets.
    """
    min_area = F.min("area").alias("area")
    initial_areas = members.groupBy("node").agg(F.min("bucket").alias("area"))
    bucket_areas = (
        lookup_join(members, initial_areas, ["node"]).groupBy("bucket").agg(min_area)
    )
    return (
        lookup_join(members, bucket_areas, ["bucket"])
        .groupBy("node")
        .agg(min_area, F.max("crowd").alias("crowd"), F.sum("crowd").alias("mates"))
        .join(nodes.drop("buckets"), "node")
    )


def _assign_cells(node_areas: DataFrame, settings: JoinSettings) -> DataFrame:
    """Hash-partition each area into cells. This affects the tile count, but not correctness.

    Adds each node's ``cell`` and ``cells``, the number of the area's cells, from the first, that
    it may be compared with. Nodes flagged ``in_core`` get dedicated cells at the end and need no
    comparison with those. An area ``is_dense`` if it has a core, or if most nodes have enough
    bucket collisions to be compared with most cells.
    """

    def count_cells(condition: Column) -> Column:
        by_ngrams = F.sum(when(condition, col("size"))) / settings.cell_ngrams
        return ceil(greatest(count_if(condition) / settings.cell_nodes, by_ngrams))

    in_core = col("in_core")
    n_outer = col("outer_cells")
    n_core = col("core_cells")
    is_dense = bool_or(in_core) | (
        percentile_approx("crowd", 0.5) >= count_cells(~in_core)
    )
    area_stats = node_areas.groupBy("area").agg(
        count_cells(~in_core).alias("outer_cells"),
        count_cells(in_core).alias("core_cells"),
        is_dense.alias("is_dense"),
    )
    node_hash = xxhash64("digest")
    cell_index = when(in_core, n_outer + pmod(node_hash, n_core)).otherwise(
        pmod(node_hash, n_outer)
    )
    n_cells = when(in_core, n_outer).otherwise(n_outer + n_core)
    return lookup_join(node_areas, area_stats, ["area"]).withColumns(
        {"cell": xxhash64("area", cell_index), "cells": n_cells}
    )


def _seats(members: DataFrame, candidates: DataFrame, threshold: float) -> DataFrame:
    """Pair each ``node`` with every ``other_cell`` it must be compared with.

    A node is compared with the ``cells`` of its local group (``home``): its area if that is dense,
    otherwise its own cell. Only the few buckets that span multiple groups are searched for further
    cells with a colliding node of compatible set size. This avoids expanding a group of
    near-duplicates once per band.
    """
    cell_indices = sequence(lit(0).cast("bigint"), col("cells") - 1)
    area_cells = transform(cell_indices, lambda index: xxhash64("area", index))
    local_cells = when(col("is_dense"), area_cells).otherwise(array("cell"))
    active_nodes = candidates.where("cells > 0")
    local_pairs = active_nodes.select("node", explode(local_cells).alias("other_cell"))

    node_groups = candidates.selectExpr(
        "node", "cell", "if(is_dense, area, cell) AS home"
    )
    members = materialize(lookup_join(members, node_groups, ["node"]))
    bucket_flags = members.groupBy("bucket").agg(
        expr("min(home) != max(home) AS spans")
    )
    bucket_cells = materialize(
        lookup_join(members, bucket_flags.where("spans"), ["bucket"], "semi")
        .groupBy(
            "bucket", col("cell").alias("other_cell"), col("home").alias("other_home")
        )
        .agg(F.min("size").alias("smallest"), F.max("size").alias("largest"))
    )
    # Pair up groups first, to avoid joining a large group's nodes to its own cells.
    bucket_groups = bucket_cells.select(
        "bucket", col("other_home").alias("home")
    ).distinct()
    cross_group_cells = lookup_join(
        bucket_cells, bucket_groups, ["bucket"], "inner"
    ).where("home != other_home")
    size = col("size")
    min_size = col("smallest")
    max_size = col("largest")
    cross_group_pairs = lookup_join(
        members, cross_group_cells, ["bucket", "home"], "inner"
    ).where(
        (floor(size * threshold) <= max_size) & (floor(min_size * threshold) <= size)
    )
    return local_pairs.union(cross_group_pairs.select("node", "other_cell").distinct())


def _build_ngram_sets(
    docs: DataFrame, candidates: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Recompute the candidates' n-gram sets. They are larger than the texts, so are not stored."""
    candidate_keys = materialize_join_keys(
        candidates.select("leader.doc_id", "leader.text_hash")
    )
    texts = _filter_by_keys(docs.select("doc_id", "text"), candidate_keys, "semi")
    ngram_set = map_texts(
        partial(encode_sets, settings.words_per_ngram), _NGRAM_SET_SCHEMA, "text"
    )
    # The generator keeps the join's null check on digest from being pushed down to all documents.
    return texts.select(inline(array(ngram_set))).distinct()


def _filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join ``docs`` to ``keys`` on ``doc_id`` and ``text_hash``."""
    condition = expr(
        "docs.doc_id <=> keys.doc_id AND xxhash64(docs.text) = keys.text_hash"
    )
    return docs.alias("docs").join(keys.alias("keys"), condition, how)


def _summarize_linked_nodes(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``class_leader`` for each node that is linked to another."""
    components = connected_components(links.selectExpr("node AS a", "linked_to AS b"))
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labelled = (
        lookup_join(link_counts, components, ["node"])
        .withColumn("component", coalesce("component", "node"))
        .join(nodes.select("node", "leader"), "node")
    )
    leaders = labelled.groupBy("component").agg(F.min("leader").alias("class_leader"))
    return lookup_join(labelled, leaders, ["component"]).select(
        "node", "n_links", "class_leader"
    )

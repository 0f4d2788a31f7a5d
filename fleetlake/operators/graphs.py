"""Hierarchy traversal and connected components using iterative joins.

The number of passes is logarithmic in the length of the longest path and is not capped. Each pass
is materialized to the shared directory, and convergence metrics are collected during that write.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from fleetlake.operators.joins import lookup_join
from fleetlake.plans.scratch import materialize, materialize_with_metrics

# The jumps in a pass reuse one shuffle of the edges and together quadruple the distance covered.
_JUMPS_PER_PASS = 3


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Find each node's root by pointer jumping along ``node`` -> ``parent`` edges.

    A root is a node with a null parent, or a parent not listed as a node. Returns ``node``,
    ``root``, ``depth`` and ``cyclic``; root and depth are null if the path leads into a cycle.
    """
    has_parent = col("parent").isNotNull()
    is_unresolved = col("climbing")
    state = edges.select(
        "node",
        coalesce("parent", "node").alias("top"),
        has_parent.cast("bigint").alias("depth"),
        has_parent.alias("climbing"),
    )
    prev_unresolved_count = None
    while True:
        state, metrics = materialize_with_metrics(state, open=count_if(is_unresolved))
        # Depths are contiguous, so once a pass resolves no node, all remaining paths are cyclic.
        if metrics["open"] in (0, prev_unresolved_count):
            break
        prev_unresolved_count = metrics["open"]
        advanced = state.where(is_unresolved)
        for _ in range(_JUMPS_PER_PASS):
            advanced = _jump_pointers(advanced, state)
        state = (
            state.where(~is_unresolved).unionByName(advanced).hint("rebalance", "node")
        )
    return state.select(
        "node",
        when(~is_unresolved, col("top")).alias("root"),
        when(~is_unresolved, col("depth")).alias("depth"),
        is_unresolved.alias("cyclic"),
    )


def _jump_pointers(paths: DataFrame, state: DataFrame) -> DataFrame:
    """Extend each path by the path of its ``top`` ancestor; resolved paths are unchanged."""
    ancestors = state.selectExpr("node AS top", "struct(top, depth, climbing) AS above")
    return lookup_join(paths, ancestors, ["top"]).selectExpr(
        "node",
        "coalesce(above.top, top) AS top",
        "depth + coalesce(above.depth, 0) AS depth",
        "coalesce(above.climbing, false) AS climbing",
    )


def compute_subtree_totals(nodes: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Sum ``weight_cols`` over each node and all of its descendants.

    Every ``parent`` must itself be a ``node``. The result has ``node``, the summed weights and the
    struct ``own`` with the node's original weights.

    The transitive closure is never built, as it is quadratic in path length. Instead, after pass k
    a node holds the total of its subtree fewer than 2^k edges below it, and propagates that to the
    ancestor 2^k edges above. This would double-count weights for nodes on a cycle, so a final step
    assigns them the total of everything that leads into the cycle.
    """
    state = materialize(
        nodes.select(
            "node",
            col("parent").alias("jump"),
            col("node").alias("least"),
            struct(*weight_cols).alias("own"),
            *weight_cols,
        )
    )
    prev_reached_count = None
    while True:
        state, metrics = materialize_with_metrics(
            _pointer_doubling_step(state, weight_cols),
            jumping=count("jump"),
            reached=count_if("reached"),
            relabelled=count_if(col("reached") & col("relabelled")),
        )
        # The set of jump targets shrinks with each pass until only nodes on cycles remain.
        only_cycles = (
            metrics["reached"] == prev_reached_count and not metrics["relabelled"]
        )
        if only_cycles or not metrics["jumping"]:
            return _with_cycle_totals(state, weight_cols)
        prev_reached_count = metrics["reached"]


def _pointer_doubling_step(state: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Run one pass of ``compute_subtree_totals``; ``least`` is the minimum node id along a jump."""
    descendant_totals = state.groupBy(col("jump").alias("node")).agg(
        struct(*[F.sum(name).alias(name) for name in weight_cols]).alias("below")
    )
    ancestors = state.select(
        col("node").alias("jump"), struct("jump", "least").alias("above")
    )
    return lookup_join(
        lookup_join(state, descendant_totals, ["node"]), ancestors, ["jump"]
    ).select(
        "node",
        col("above.jump").alias("jump"),
        least("least", "above.least").alias("least"),
        "own",
        *[
            (col(name) + coalesce(f"below.{name}", lit(0))).alias(name)
            for name in weight_cols
        ],
        col("below").isNotNull().alias("reached"),
        (col("above.least") < col("least")).alias("relabelled"),
    )


def _with_cycle_totals(state: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    on_cycle = col("reached") & col("jump").isNotNull()
    cycles = state.where(on_cycle).select(col("node").alias("jump"), "least")
    cycle_totals = (
        lookup_join(state.select("jump", "own.*"), cycles, ["jump"], how="inner")
        .groupBy("least")
        .agg(*[F.sum(name).alias(name) for name in weight_cols])
    )
    cycle_nodes = lookup_join(
        state.where(on_cycle).drop(*weight_cols), cycle_totals, ["least"]
    )
    return (
        state.where(~on_cycle)
        .unionByName(cycle_nodes)
        .select("node", "own", *weight_cols)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of the undirected edges ``a`` - ``b`` with their component's minimum node.

    Returns ``node`` and ``component`` for every node except that minimum node itself. This is
    the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows and no adjacency lists are collected.
    """
    state = (
        edges.where(col("a") != col("b"))
        .select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
        .withColumn("moved", lit(True))
    )
    while True:
        distinct_edges = state.groupBy("high", "low").agg(F.max("moved").alias("moved"))
        state, metrics = materialize_with_metrics(
            distinct_edges, moved=count_if("moved")
        )
        if not metrics["moved"]:
            return state.select(
                col("high").alias("node"), col("low").alias("component")
            )
        state = _small_star(_large_star(state))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Repeatedly replace each edge's lower endpoint with that endpoint's minimum neighbour.

    If the last jump changes no edge, no lower endpoint has a smaller neighbour left.
    """
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    for _ in range(_JUMPS_PER_PASS):
        edges = lookup_join(edges, min_neighbours, ["low"]).selectExpr(
            "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
        )
    return edges


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to the node's minimum neighbour."""
    needs_relink = col("low") != col("least")
    return lookup_join(edges, _min_neighbours(edges), ["high"]).select(
        when(needs_relink, col("low")).otherwise(col("high")).alias("high"),
        col("least").alias("low"),
        (col("moved") | needs_relink).alias("moved"),
    )

"""Connected components and shortest paths on an undirected ``src``/``dst`` edge DataFrame.

Both algorithms iterate to convergence. Each pass advances several hops in one plan and then
materializes its result, which truncates lineage and limits the cost of executor loss to one pass.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.operators.joins import (
    fits_broadcast,
    find_hot_keys,
    lookup,
    salted_join,
)
from tellerlake.sources.scratch import (
    discard_materialized,
    materialize,
    materialize_and_discard,
)

STEPS_PER_PASS = 5
PASSES_WITHOUT_SHORTCUTS = 5


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    """Return distinct edges in both directions with ``length`` 1, plus zero-length self-loops."""
    edge_exprs = ["src, dst, 1", "dst, src, 1", "src, src, 0", "dst, dst, 0"]
    non_loop_df = edges_df.filter("src != dst")
    return materialize(
        non_loop_df.selectExpr(
            f"stack(4, {', '.join(edge_exprs)}) AS (src, dst, length)"
        ).distinct()
    )


def _make_label_propagation(
    adjacency_df: DataFrame, message: Column
) -> Callable[[DataFrame], DataFrame]:
    """Build a propagation pass in which each ``node`` keeps the minimum ``label`` it receives."""
    salt_counts = (
        {} if fits_broadcast(adjacency_df) else find_hot_keys(adjacency_df, ["src"])
    )

    def propagate(labels_df: DataFrame) -> DataFrame:
        for _ in range(STEPS_PER_PASS):
            senders_df = labels_df.selectExpr("node AS src", "label")
            messages_df = salted_join(
                adjacency_df, senders_df, ["src"], "inner", "dst", salt_counts
            )
            labels_df = (
                messages_df.groupBy("dst").agg(F.min(message)).toDF("node", "label")
            )
        return labels_df

    return propagate


def _relabel_nodes(
    df: DataFrame, node_col: str, leaders_df: DataFrame, spread_by: str
) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, if it has one."""
    joined_df = lookup(
        df, leaders_df.toDF(node_col, "_leader"), [node_col], spread_by=spread_by
    )
    return joined_df.withColumn(node_col, F.coalesce("_leader", node_col)).select(
        df.columns
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-isolated ``node``, its ``component`` (minimum node id) and component ``size``.

    Each pass contracts every node into the nearby node with the lowest hash. This shrinks a
    component by a constant factor regardless of the ids, so the number of passes is logarithmic in
    its size. The result is materialized.
    """
    adjacency_df = _symmetrize_edges(edges_df)
    contractions = []
    while not contractions or not adjacency_df.isEmpty():
        label = F.struct(
            F.xxhash64("src", F.lit(len(contractions))).alias("rank"), "src"
        )
        nodes_df = (
            adjacency_df.filter("length = 0").select("src", label).toDF("node", "label")
        )
        labels_df = _make_label_propagation(adjacency_df, F.col("label"))(nodes_df)
        leaders_df = materialize(labels_df.selectExpr("node", "label.src AS leader"))
        contractions.append(leaders_df)
        src_relabelled_df = _relabel_nodes(
            adjacency_df.filter("src < dst"), "src", leaders_df, "dst"
        )
        previous_df = adjacency_df
        adjacency_df = _symmetrize_edges(
            _relabel_nodes(src_relabelled_df, "dst", leaders_df, "src")
        )
        discard_materialized(previous_df)

    members_df = contractions[-1]
    for contraction_df in reversed(contractions[:-1]):
        members_df = _relabel_nodes(contraction_df, "leader", members_df, "node")
    stats_df = members_df.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    components_df = lookup(members_df, stats_df, ["leader"], spread_by="node").drop(
        "leader"
    )
    return materialize_and_discard([adjacency_df, *contractions], components_df)


def _add_shortcut_edges(adjacency_df: DataFrame) -> DataFrame:
    """Add shortcut edges of 2, 4, 8, ... hops along chains of degree-2 nodes.

    The result replaces the materialized ``adjacency_df``, which is discarded.
    """
    edges_df = adjacency_df.filter("length = 1")
    chain_nodes_df = materialize(
        edges_df.groupBy("src").count().filter("count = 2").select("src")
    )
    shortcuts_df = edges_df.selectExpr(
        "src", "dst", "length", "dst AS after_src", "src AS before_dst"
    )
    intermediates = [adjacency_df, chain_nodes_df]
    for _ in range(chain_nodes_df.count().bit_length()):
        incoming_df = lookup(
            shortcuts_df,
            chain_nodes_df.toDF("dst"),
            ["dst"],
            "left_semi",
            spread_by="src",
        )
        outgoing_df = lookup(
            shortcuts_df, chain_nodes_df, ["src"], "left_semi", spread_by="dst"
        )
        join_condition = F.expr("a.dst = b.src AND a.before_dst != b.after_src")
        doubled_df = incoming_df.alias("a").join(outgoing_df.alias("b"), join_condition)
        shortcuts_df = materialize(
            doubled_df.selectExpr(
                "a.src",
                "b.dst",
                "a.length + b.length AS length",
                "a.after_src",
                "b.before_dst",
            )
        )
        intermediates.append(shortcuts_df)
        if shortcuts_df.isEmpty():
            break
        adjacency_df = adjacency_df.union(shortcuts_df.select(adjacency_df.columns))
    return materialize_and_discard(intermediates, adjacency_df)


def nearest_sources(edges_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for each reachable ``node``.

    ``sources_df`` has one column. Isolated sources are ignored, and ties go to the smallest source.
    Only nodes updated in the previous pass send messages, and long searches add shortcut edges.
    """
    adjacency_df = _symmetrize_edges(edges_df)
    message = F.expr("struct(label.hops + length AS hops, label.source AS source)")
    propagate = _make_label_propagation(adjacency_df, message)
    seeds_df = adjacency_df.filter("length = 0").join(
        sources_df.toDF("src"), "src", "left_semi"
    )
    distances_df = seeds_df.selectExpr(
        "src AS node", "struct(0 AS hops, src AS source) AS label", "true AS improved"
    )
    distances_df = materialize(distances_df)
    for num_passes in count():
        frontier_df = distances_df.filter("improved")
        if frontier_df.isEmpty():
            break
        if num_passes == PASSES_WITHOUT_SHORTCUTS:
            adjacency_df = _add_shortcut_edges(adjacency_df)
            propagate = _make_label_propagation(adjacency_df, message)
        updates_df = propagate(frontier_df).withColumn("improved", F.lit(True))
        candidates_df = distances_df.withColumn("improved", F.lit(False)).union(
            updates_df
        )
        min_label = F.min(F.struct("label", "improved")).alias("winner")
        distances_df = materialize_and_discard(
            [distances_df],
            candidates_df.groupBy("node").agg(min_label).select("node", "winner.*"),
        )
    discard_materialized(adjacency_df)
    return distances_df.select("node", "label.*")

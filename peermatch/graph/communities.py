"""Community detection using the Louvain method (Blondel et al., 2008) with synchronous moves.

In each pass, every node finds the neighboring community with the largest modularity gain for its
test. The best move into or out of a community, with ties going to the larger id, determines whether that
community gains or loses nodes in the pass, which prevents swaps. Passes continue while modularity
increases. If a pass fails to improve it, only the moves ranked first in both their source and target
communities are kept; these share no community, so they are guaranteed to improve it. The connected
components of the communities then become the nodes of the next level, until a level merges nothing. At
that point no merge improves modularity, so no node with an edge is a singleton. The local and
distributed implementations make the same moves.
"""

from __future__ import annotations

from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peermatch.graph.clusters import (
    connected_components_distributed,
    find_component_roots,
)
from peermatch.graph.solver import (
    PLACEHOLDER_USER,
    GraphAlgorithm,
    LocalGraph,
    stage_edges_by_dst,
    join_on_src,
    run_graph_algorithm,
    join_on_dst,
)
from peermatch.operators.attempts import PERSON_KEY, TEST_KEY
from peermatch.operators.joins import join_lookup
from peermatch.storage.scratch import (
    IterationScopes,
    StagedTable,
    stage_with_metrics,
    stage,
)

Values = TypeVar("Values", np.ndarray, Column)


def detect_communities(pairs: DataFrame) -> DataFrame:
    """Return each paired person's community, identified by its smallest id, and their intra-community edge count."""
    columns = {
        "community_id": PLACEHOLDER_USER,
        "community_size": "bigint",
        "n_inside": "bigint",
    }
    return run_graph_algorithm(
        pairs, GraphAlgorithm(columns, _communities_local, _communities_distributed)
    ).select(*PERSON_KEY, *columns, "n_similar")


def _modularity_gain(
    n_edges: Values, volume: Values, others_volume: Values, test_volume: Values
) -> Values:
    """Return a node's observed minus expected edge count to a community, scaled to an integer.

    A volume is a sum of degrees. Summed over a test's nodes in their own communities, this increases with modularity.
    """
    return n_edges * test_volume - volume * others_volume


def _communities_local(graph: LocalGraph) -> dict[str, np.ndarray]:
    community = np.arange(graph.n)
    while True:
        nodes, node = np.unique(community, return_inverse=True)
        src = np.append(node[graph.src], node)
        dst = np.append(node[graph.dst], node)
        src, dst, weight = _sum_edge_weights(src, dst, src != dst)
        label = _move_nodes_local(
            src, dst, weight, np.bincount(node, graph.degree), graph.test[nodes]
        )
        is_internal = (label[src] == label[dst]) & (src != dst)
        if not is_internal.any():
            break
        community = nodes[
            find_component_roots(len(nodes), src[is_internal], dst[is_internal])
        ][node]
    n_inside = np.bincount(
        graph.src[community[graph.src] == community[graph.dst]], minlength=graph.n
    )
    return {
        "community_id": community,
        "community_size": np.bincount(community)[community],
        "n_inside": n_inside,
    }


def _sum_edge_weights(
    src: np.ndarray, dst: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, ...]:
    n = dst.max() + 1
    edge_keys, inverse = np.unique(src * n + dst, return_inverse=True)
    return edge_keys // n, edge_keys % n, np.bincount(inverse, weight)


def _move_nodes_local(
    src: np.ndarray,
    dst: np.ndarray,
    weight: np.ndarray,
    volume: np.ndarray,
    test: np.ndarray,
) -> np.ndarray:
    """Return each node's label after one level. A zero-weight self-loop makes its current community a candidate."""
    n = len(volume)
    test_volume = np.bincount(test, volume)[test]
    label = np.arange(n)
    fallback = np.arange(n)
    prev_quality = -np.inf
    while len(src):
        node, candidate, n_edges = _sum_edge_weights(src, label[dst], weight)
        is_current = candidate == label[node]
        score = _modularity_gain(
            n_edges,
            volume[node],
            np.bincount(label, volume)[candidate] - is_current * volume[node],
            test_volume[node],
        )
        best = np.lexsort((-candidate, is_current, score, node))[
            np.flatnonzero(np.diff(node, append=n))
        ]
        node = node[best]
        current = candidate[is_current]
        candidate = candidate[best]
        gain = score[best] - score[is_current]
        quality = np.bincount(test[node], score[is_current], test.max() + 1)
        improved = quality > prev_quality
        prev_quality = quality
        priority = np.where(
            improved[test[node]] & (gain > 0), np.argsort(np.lexsort((node, gain))), -1
        )
        max_incoming, max_outgoing = np.full((2, n), -1)
        np.maximum.at(max_incoming, candidate, priority)
        np.maximum.at(max_outgoing, current, priority)
        should_move = (
            (priority >= 0)
            & (max_incoming[candidate] > max_outgoing[candidate])
            & (max_outgoing[current] > max_incoming[current])
        )
        is_top_move = (
            should_move
            & (priority == max_incoming[candidate])
            & (priority == max_outgoing[current])
        )
        label[node] = np.where(
            improved[test[node]],
            np.where(should_move, candidate, current),
            fallback[node],
        )
        fallback[node] = np.where(is_top_move, candidate, current)
        is_active = np.isin(test[src], test[node[should_move]])
        src = src[is_active]
        dst = dst[is_active]
        weight = weight[is_active]
    return label


def _communities_distributed(people: StagedTable, links: DataFrame) -> DataFrame:
    tests = people.frame.groupBy(*TEST_KEY).agg(
        F.min("id").alias("test"), F.expr("double(sum(n_similar)) AS test_volume")
    )
    people_with_test = join_lookup(people.frame, tests, TEST_KEY, ["id"])
    members = stage_with_metrics(
        people_with_test.selectExpr(
            "id", "id AS node", "n_similar", "test", "test_volume"
        )
    )
    levels = IterationScopes()
    while True:
        labeled_edges = _join_endpoint_attribute(links, members, "node")
        with levels.step():
            contracted_edges = labeled_edges.select("a", "b").union(
                members.frame.select("node", "node")
            )
            weights = (
                contracted_edges.groupBy("a", "b")
                .agg(F.expr("count_if(a != b)"))
                .toDF("src", "dst", "weight")
            )
            weights = stage_edges_by_dst(weights)
            nodes = members.frame.groupBy(
                F.col("node").alias("id"), "test", "test_volume"
            )
            labels = _move_nodes_distributed(
                nodes.agg(F.expr("double(sum(n_similar)) AS volume")), weights
            )
            internal_edges = stage_with_metrics(
                _join_endpoint_attribute(weights, labels, "label")
                .filter("a = b AND src != dst")
                .select("src", "dst")
            )
            if not internal_edges.n_rows:
                return stage(_summarize_communities(labeled_edges))
            roots = connected_components_distributed(
                internal_edges.frame
            ).withColumnRenamed("id", "node")
            merged = join_lookup(members.frame, roots, ["node"], ["id"], "left")
            members = stage_with_metrics(
                merged.withColumn("node", F.coalesce("root", "node")).drop("root")
            )


def _join_endpoint_attribute(
    links: DataFrame, nodes: StagedTable, column: str
) -> DataFrame:
    """Join a node attribute onto each edge, as `a` for the source and `b` for the destination."""
    return join_on_dst(
        join_on_src(links, nodes.select("id", f"{column} AS a")),
        nodes.select("id", f"{column} AS b"),
    )


def _summarize_communities(labeled_edges: DataFrame) -> DataFrame:
    """Compute each node's community, its size and `n_inside` from edges with endpoint communities `a` and `b`."""
    members = stage(
        labeled_edges.groupBy("src", "a")
        .agg(F.expr("count_if(a = b)"))
        .toDF("id", "community_id", "n_inside")
    )
    sizes = members.groupBy("community_id").agg(F.count("*").alias("community_size"))
    return join_lookup(
        members, sizes, ["community_id"], ["id"], key_size="community_size"
    )


def _move_nodes_distributed(nodes: DataFrame, links: DataFrame) -> StagedTable:
    """Return each node's `id` and `label` after one level; the distributed version of `_move_nodes_local`."""
    initial_exprs = ["id AS label", "id AS fallback", "double('-inf') AS last_quality"]
    state = stage_with_metrics(nodes.selectExpr("*", *initial_exprs))
    passes = IterationScopes()
    is_current = F.col("option") == F.col("label")
    volume = F.col("volume")
    others_volume = F.col("option_volume") - F.when(is_current, volume).otherwise(0)
    score = _modularity_gain(
        F.col("n_links"), volume, others_volume, F.col("test_volume")
    )
    while True:
        with passes.step():
            volumes = state.frame.groupBy("label").agg(
                F.sum("volume").alias("option_volume"), F.count("*").alias("n")
            )
            messages = join_lookup(
                state.frame, volumes, ["label"], ["id"], key_size="n"
            )
            candidates = (
                join_on_src(
                    links,
                    state.view(
                        messages.selectExpr("id", "label AS option", "option_volume")
                    ),
                )
                .groupBy(F.col("dst").alias("id"), "option", "option_volume")
                .agg(F.sum("weight").alias("n_links"))
            )
            best_moves = stage(
                join_lookup(candidates, state, ["id"], ["option"])
                .groupBy(*state.frame.columns)
                .agg(
                    F.max_by(
                        "option", F.struct(score, is_current, -F.col("option"))
                    ).alias("best"),
                    F.max(F.when(is_current, score)).alias("own_fit"),
                    F.max(score).alias("best_fit"),
                )
                .withColumn(
                    "priority",
                    F.expr(
                        "if(best_fit > own_fit, struct(best_fit - own_fit AS gain, id), NULL)"
                    ),
                )
            )
            state = stage_with_metrics(
                _apply_moves(best_moves, nodes.columns), n_moves=F.count_if("moves")
            )
        if not state.figures["n_moves"]:
            return state
        state = state.view(state.frame.drop("moves"))


def _apply_moves(best_moves: DataFrame, node_columns: list[str]) -> DataFrame:
    """Compute the state after a pass from each node's `best` candidate community and move `priority`."""
    qualities = best_moves.groupBy("test").agg(F.sum("own_fit").alias("quality"))
    community_moves = best_moves.filter("priority IS NOT NULL").selectExpr(
        "priority", "stack(2, best, true, label, false) AS (community, takes)"
    )
    top_moves = stage_with_metrics(
        community_moves.groupBy("community").agg(
            F.max(F.struct("priority", "takes")).alias("leader")
        )
    )
    joined = join_lookup(best_moves, qualities, ["test"], ["id"])
    for join_key, alias in (("best", "target"), ("label", "source")):
        joined = join_lookup(
            joined,
            top_moves.select(f"community AS {join_key}", f"leader AS {alias}"),
            [join_key],
            ["id"],
            "left",
        )
    decisions = joined.selectExpr(
        "*",
        "quality > last_quality AS rose",
        "rose AND priority IS NOT NULL AND target.takes AND NOT source.takes AS moves",
        "moves AND priority = target.priority AND priority = source.priority AS leads",
        "if(rose, label, fallback) AS settled",
    )
    # A test that reverts to its fallback labels is done with this level: an infinite last_quality blocks further moves.
    return decisions.selectExpr(
        *node_columns,
        "if(moves, best, settled) AS label",
        "if(leads, best, settled) AS fallback",
        "if(rose, quality, double('inf')) AS last_quality",
        "moves",
    )

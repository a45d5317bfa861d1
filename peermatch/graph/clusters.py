"""Connected components: clusters of people transitively connected by matching pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peermatch.graph.solver import (
    PLACEHOLDER_USER,
    GraphAlgorithm,
    LocalGraph,
    join_on_src,
    run_graph_algorithm,
)
from peermatch.operators.attempts import PERSON_KEY, TEST_KEY
from peermatch.operators.blocks import find_component_roots
from peermatch.operators.joins import join_lookup
from peermatch.operators.summaries import deduplicate_partners, count_matches_per_tile
from peermatch.rules import DEFAULT_RULES, Rules
from peermatch.storage.scratch import (
    IterationScopes,
    StagedTable,
    stage_with_metrics,
    stage,
)


def find_clusters(pairs: DataFrame) -> DataFrame:
    """Return each paired person's `cluster_id` (the smallest id in their component) and `cluster_size`."""
    algorithm = GraphAlgorithm(
        {"cluster_id": PLACEHOLDER_USER, "cluster_size": "bigint"},
        _clusters_local,
        _clusters_distributed,
    )
    return run_graph_algorithm(pairs, algorithm).select(
        *PERSON_KEY, "cluster_id", "cluster_size", "n_similar"
    )


def cluster_similar_people(
    qualified: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cluster similar people from qualified attempts by running `find_clusters` on the tiles' spanning forests."""
    tile_counts = stage(count_matches_per_tile(qualified, rules))
    endpoints = (
        "least(user_id, connected_to) AS user_a",
        "greatest(user_id, connected_to) AS user_b",
    )
    forest = (
        tile_counts.filter("user_id != connected_to")
        .selectExpr(*TEST_KEY, *endpoints, "1D AS similarity")
        .distinct()
    )
    counts = (
        deduplicate_partners(tile_counts)
        .groupBy(*PERSON_KEY)
        .agg(F.sum("n_similar").alias("n_similar"))
    )
    return find_clusters(forest).drop("n_similar").join(counts, PERSON_KEY)


def connected_components_distributed(links: DataFrame) -> DataFrame:
    """Return the `id` of every node with an edge and its `root`, the smallest id in its component.

    This alternates the large-star and small-star steps of Kiveris et al. (2014), so even a long
    path converges in few iterations, and the edge count never grows.
    """
    src_id = F.col("src").alias("id")
    iterations = IterationScopes()
    while True:
        with iterations.step():
            stars = links.groupBy(src_id).agg(
                F.expr("min(least(src, dst)) AS root"), F.expr("count(*) AS n")
            )
            roots = stage_with_metrics(
                stars, n_unsettled=F.expr("count_if(root < id AND n > 1)")
            )
            if not roots.figures["n_unsettled"]:
                return roots.frame.select("id", "root")
            larger_neighbors = join_on_src(links.filter("dst > src"), roots)
            large_star = stage(
                larger_neighbors.selectExpr("dst AS src", "root AS dst").distinct()
            )
            roots = stage_with_metrics(
                large_star.groupBy(src_id).agg(F.min("dst").alias("root"))
            )
            small_star = (
                join_on_src(large_star, roots)
                .selectExpr("if(dst = root, src, dst) AS leaf", "root")
                .distinct()
            )
            links = stage(
                small_star.selectExpr("stack(2, leaf, root, root, leaf) AS (src, dst)")
            )


def _clusters_local(graph: LocalGraph) -> dict[str, np.ndarray]:
    root = find_component_roots(graph.n, graph.src, graph.dst)
    return {"cluster_id": root, "cluster_size": np.bincount(root)[root]}


def _clusters_distributed(people: StagedTable, links: DataFrame) -> DataFrame:
    members = connected_components_distributed(links).withColumnRenamed(
        "root", "cluster_id"
    )
    sizes = members.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    return join_lookup(members, sizes, ["cluster_id"], ["id"])

"""Multi-source breadth-first search from hired people, to find others similar to them."""

from __future__ import annotations

from functools import reduce
from itertools import count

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
from peermatch.operators.attempts import PERSON_KEY
from peermatch.storage.scratch import StagedTable, stage_with_metrics


def get_hired_people(attempts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the distinct people with at least one test attempt labeled as hired."""
    return (
        attempts.join(labels.filter("hired"), "row_key", "left_semi")
        .select(*PERSON_KEY)
        .distinct()
    )


def compute_hops_to_hires(pairs: DataFrame, hires: DataFrame) -> DataFrame:
    """Return each paired person's `nearest_hire` (smallest id on ties) and distance in `hops`; null if unreachable."""
    algorithm = GraphAlgorithm(
        {"hops": "int", "nearest_hire": PLACEHOLDER_USER}, _bfs_local, _bfs_distributed
    )
    result = run_graph_algorithm(
        pairs, algorithm, hires.withColumn("merit", F.lit(1.0))
    )
    return result.filter("n_similar > 0").select(*PERSON_KEY, "hops", "nearest_hire")


def _bfs_local(graph: LocalGraph) -> dict[str, np.ndarray]:
    hops = np.full(graph.n, -1)
    nearest = np.full(graph.n, graph.n)
    frontier = np.flatnonzero(~np.isnan(graph.merit))
    nearest[frontier] = frontier
    for distance in count():
        if not len(frontier):
            break
        hops[frontier] = distance
        edges = graph.links_of(frontier)
        edges = edges[hops[graph.dst[edges]] < 0]
        np.minimum.at(nearest, graph.dst[edges], nearest[graph.src[edges]])
        frontier = np.unique(graph.dst[edges])
    return {
        "hops": np.ma.masked_where(hops < 0, hops),
        "nearest_hire": np.ma.masked_where(hops < 0, nearest),
    }


def _bfs_distributed(people: StagedTable, links: DataFrame) -> DataFrame:
    """Run BFS level by level. Edges are undirected, so visited neighbors can only be in the last two levels."""
    levels = [
        stage_with_metrics(
            people.frame.filter("merit IS NOT NULL").selectExpr(
                "id", "0 AS hops", "id AS nearest_hire"
            )
        )
    ]
    while levels[-1].n_rows:
        neighbors = (
            join_on_src(links, levels[-1])
            .groupBy(F.col("dst").alias("id"))
            .agg(
                F.lit(len(levels)).alias("hops"),
                F.min("nearest_hire").alias("nearest_hire"),
            )
        )
        recently_visited = reduce(
            DataFrame.union, (level.frame for level in levels[-2:])
        )
        levels.append(
            stage_with_metrics(neighbors.join(recently_visited, "id", "left_anti"))
        )
    return reduce(DataFrame.union, (level.frame for level in levels))

"""K-core decomposition, which distinguishes dense groups of similar people from sparse chains."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peermatch.graph.solver import (
    GraphAlgorithm,
    LocalGraph,
    join_on_src,
    run_graph_algorithm,
    join_on_dst,
)
from peermatch.operators.attempts import PERSON_KEY
from peermatch.storage.scratch import IterationScopes, StagedTable, stage_with_metrics

# Thresholds to probe, given as decrements from and fractions of the current estimate.
PROBE_DECREMENTS = (0, 1, 2, 3, 5, 8, 12)
PROBE_FRACTIONS = (0.95, 0.9, 0.8, 0.7, 0.5, 0.25, 0.05)


def compute_core_numbers(pairs: DataFrame) -> DataFrame:
    """Compute each paired person's `core_number`: the largest k such that they are in a subgraph of min degree k."""
    algorithm = GraphAlgorithm(
        {"core_number": "int"}, _core_numbers_local, _core_numbers_distributed
    )
    return run_graph_algorithm(pairs, algorithm).select(
        *PERSON_KEY, "n_similar", "core_number"
    )


def _core_numbers_local(graph: LocalGraph) -> dict[str, np.ndarray]:
    """Compute core numbers by iteratively peeling the nodes with the lowest remaining degree."""
    degree = graph.degree.copy()
    core = np.full(graph.n, -1)
    remaining = np.arange(graph.n)
    while len(remaining):
        k = degree[remaining].min()
        frontier = remaining[degree[remaining] == k]
        while len(frontier):
            core[frontier] = k
            neighbors, n_removed = np.unique(
                graph.dst[graph.links_of(frontier)], return_counts=True
            )
            degree[neighbors] -= n_removed
            frontier = neighbors[(core[neighbors] < 0) & (degree[neighbors] <= k)]
        remaining = remaining[core[remaining] < 0]
    return {"core_number": core}


def _core_numbers_distributed(people: StagedTable, links: DataFrame) -> DataFrame:
    """Lower each estimate towards the h-index of its neighbors' estimates until convergence (Montresor et al., 2013).

    For any threshold, the h-index is either below it or at most the number of neighbors that reach it, so a
    few counters per node replace a sorted list. Because the estimate itself is one of the thresholds,
    it stops decreasing only when it is exact.
    """
    thresholds = [
        *(f"own - {decrement}" for decrement in PROBE_DECREMENTS),
        *(f"int(own * {fraction}D)" for fraction in PROBE_FRACTIONS),
    ]
    bounds = ", ".join(
        f"greatest({threshold} - 1, sum(int(core_number >= {threshold})))"
        for threshold in thresholds
    )
    state = people.select("id", "int(n_similar) AS core_number")
    prev_total = None
    iterations = IterationScopes()
    while True:
        with iterations.step():
            messages = join_on_dst(
                join_on_src(links, state), state.select("id", "core_number AS own")
            )
            updated = messages.groupBy("dst", "own").agg(
                F.expr(f"int(least(own, {bounds})) AS core_number")
            )
            state = stage_with_metrics(
                updated.selectExpr("dst AS id", "core_number"),
                total=F.sum("core_number"),
            )
        if state.figures["total"] == prev_total:
            return state.frame
        prev_total = state.figures["total"]

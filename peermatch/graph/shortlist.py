"""Shortlist each test's top scorers as a greedy independent set of the similarity graph."""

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
    join_on_dst,
)
from peermatch.operators.attempts import PERSON_KEY
from peermatch.storage.scratch import IterationScopes, StagedTable, stage_with_metrics


def build_shortlist(pairs: DataFrame, qualified: DataFrame) -> DataFrame:
    """Select people per test by descending `best_mean`, skipping anyone with a selected neighbor.

    For skipped people, `represented_by` is their highest-ranked selected neighbor.
    """
    best_scores = qualified.groupBy(*PERSON_KEY).agg(F.max("mean_score").alias("merit"))
    result = run_graph_algorithm(
        pairs,
        GraphAlgorithm(
            {"represented_by": PLACEHOLDER_USER},
            _shortlist_local,
            _shortlist_distributed,
        ),
        best_scores,
    )
    return result.selectExpr(
        *PERSON_KEY,
        "merit AS best_mean",
        "represented_by = user_id AS is_chosen",
        "represented_by",
    )


def _shortlist_local(graph: LocalGraph) -> dict[str, np.ndarray]:
    """In each round, select every remaining vertex with no undecided higher-ranked neighbor.

    This gives the same result as the sequential greedy algorithm (Blelloch et al., 2012).
    """
    representative = np.arange(graph.n)
    n_pending = np.bincount(graph.src[graph.dst < graph.src], minlength=graph.n)
    selected = np.flatnonzero(n_pending == 0)
    while len(selected):
        selected_edges = graph.links_of(selected)
        neighbors = graph.dst[selected_edges]
        excluded = np.unique(neighbors[representative[neighbors] == neighbors])
        np.minimum.at(representative, neighbors, graph.src[selected_edges])
        excluded_edges = graph.links_of(excluded)
        successors = graph.dst[
            excluded_edges[graph.dst[excluded_edges] > graph.src[excluded_edges]]
        ]
        np.subtract.at(n_pending, successors, 1)
        selected = np.unique(
            successors[
                (n_pending[successors] == 0)
                & (representative[successors] == successors)
            ]
        )
    return {"represented_by": representative}


def _shortlist_distributed(people: StagedTable, links: DataFrame) -> DataFrame:
    """Run the rounds of `_shortlist_local` as joins over the edges between undecided vertices."""
    candidates = people.select("id")
    active_edges = stage_with_metrics(links.filter("src < dst").select("src", "dst"))
    iterations = IterationScopes()
    while active_edges.n_rows:
        with iterations.step():
            endpoints = active_edges.frame.selectExpr(
                "stack(2, src, false, dst, true) AS (id, waits)"
            )
            selected = stage_with_metrics(
                endpoints.groupBy("id")
                .agg(F.bool_or("waits").alias("waits"))
                .filter("NOT waits")
            )
            excluded = stage_with_metrics(
                join_on_src(active_edges.frame, selected, "left_semi")
                .selectExpr("dst AS id")
                .distinct()
            )
            candidates = stage_with_metrics(
                candidates.frame.join(excluded.frame, "id", "left_anti")
            )
            active_edges = stage_with_metrics(
                join_on_src(
                    join_on_dst(active_edges.frame, excluded, "left_anti"),
                    excluded,
                    "left_anti",
                )
            )
    selected_edges = (
        join_on_src(links, candidates)
        .select("src", "dst")
        .union(candidates.frame.select("id", "id"))
    )
    return selected_edges.groupBy(F.col("dst").alias("id")).agg(
        F.min("src").alias("represented_by")
    )

"""Similarity-weighted PageRank, which identifies the most representative of a test's high scorers.

The graph is undirected, so the iteration matrix has real eigenvalues and Chebyshev acceleration applies;
it needs less than a third of the steps of plain power iteration. Scores are kept at a mean of 1
and divided by the test's node count only at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peermatch.graph.solver import (
    GraphAlgorithm,
    LocalGraph,
    join_on_src,
    run_graph_algorithm,
)
from peermatch.operators.attempts import PERSON_KEY, TEST_KEY
from peermatch.operators.joins import join_lookup
from peermatch.storage.scratch import IterationScopes, StagedTable, stage_with_metrics

DAMPING = 0.85
# Convergence threshold on every node's residual, relative to its score.
TOLERANCE = 1e-10


def centrality(pairs: DataFrame) -> DataFrame:
    """Compute each paired person's `strength` (sum of similarities) and `centrality` (sums to 1 per test)."""
    algorithm = GraphAlgorithm(
        {"strength": "double", "centrality": "double"},
        _centrality_local,
        _centrality_distributed,
    )
    return run_graph_algorithm(pairs, algorithm).select(
        *PERSON_KEY, "strength", "centrality"
    )


def _step_sizes() -> Iterator[float]:
    yield 1.0
    step_size = 2.0
    while True:
        step_size = 1 / (1 - DAMPING**2 * step_size / 4)
        yield step_size


def _centrality_local(graph: LocalGraph) -> dict[str, np.ndarray]:
    strength = np.bincount(graph.src, graph.weight, graph.n)
    transition_weight = DAMPING * graph.weight / strength[graph.src]
    prev_score = score = np.ones(graph.n)
    for step_size in _step_sizes():
        target = (
            1
            - DAMPING
            + np.bincount(graph.dst, score[graph.src] * transition_weight, graph.n)
        )
        if (np.abs(target - score) <= TOLERANCE * score).all():
            break
        prev_score, score = score, prev_score + step_size * (target - prev_score)
    return {
        "strength": strength,
        "centrality": score / np.bincount(graph.test)[graph.test],
    }


def _centrality_distributed(people: StagedTable, links: DataFrame) -> DataFrame:
    state = people.select("id", "strength", "1D AS score", "1D AS before")
    iterations = IterationScopes()
    for step_size in _step_sizes():
        with iterations.step():
            contributions = join_on_src(
                links, state.select("id", "score / strength AS share")
            )
            targets = contributions.groupBy(F.col("dst").alias("id")).agg(
                (1 - DAMPING + DAMPING * F.sum(F.col("share") * F.col("weight"))).alias(
                    "target"
                )
            )
            updated = state.frame.join(targets, "id").selectExpr(
                "id",
                "strength",
                f"before + {step_size!r}D * (target - before) AS score",
                "score AS before",
                f"abs(target - score) <= {TOLERANCE!r}D * score AS was_settled",
            )
            state = stage_with_metrics(updated, is_settled=F.bool_and("was_settled"))
        if state.figures["is_settled"]:
            break
    test_sizes = join_lookup(
        people.frame.select("id", *TEST_KEY),
        people.frame.groupBy(*TEST_KEY).count(),
        TEST_KEY,
        ["id"],
    )
    return state.frame.join(test_sizes, "id").selectExpr(
        "id", "strength", "score / count AS centrality"
    )

"""Run a graph algorithm on each test's similarity graph.

Nearly all tests have few pairs. These are shuffled once by test key, and each task processes a
batch of them as one in-memory graph. Tests too large for a single task use iterative joins
instead, staging each iteration. A `GraphAlgorithm` therefore provides both implementations.

In both, the people in a test get consecutive vertex ids, ordered by `merit` descending (nulls
last) and then by user id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peermatch.functions.numbers import RANK_DECIMALS, round_for_ranking
from peermatch.operators.attempts import PERSON_KEY, TEST_KEY
from peermatch.operators.blocks import dense_ranks, map_blocks, ranges
from peermatch.operators.joins import join_lookup
from peermatch.operators.ordering import with_global_rank
from peermatch.operators.pairs import PERSON_PAIR_KEY, mirror_pairs
from peermatch.session import GRAPH_BLOCK_PAIRS, parallelism, estimate_task_count
from peermatch.storage.scratch import StagedTable, stage_with_metrics, stage

# Placeholder type for result columns that hold vertex ids, which are mapped back to user ids on output.
PLACEHOLDER_USER = "somebody"


class LocalGraph:
    """An array-backed graph of complete tests. Edges are stored in both directions, sorted by `src` and `dst`."""

    def __init__(
        self,
        test: np.ndarray,
        merit: np.ndarray,
        a: np.ndarray,
        b: np.ndarray,
        weight: np.ndarray,
    ) -> None:
        self.n = len(test)
        self.test = test
        self.merit = merit
        src = np.concatenate((a, b))
        dst = np.concatenate((b, a))
        order = np.argsort(src * self.n + dst)
        self.src = src[order]
        self.dst = dst[order]
        self.weight = np.tile(weight, 2)[order]
        self.degree = np.bincount(self.src, minlength=self.n)
        self.first_link = np.concatenate(([0], np.cumsum(self.degree)))

    def links_of(self, vertices: np.ndarray) -> np.ndarray:
        return ranges(self.first_link[vertices], self.degree[vertices])


@dataclass(frozen=True)
class GraphAlgorithm:
    """A per-vertex computation with local and distributed implementations.

    Attributes:
        columns: Result column names and their SQL types.
        in_task: Local implementation. Returns one array per column, with missing values masked.
        by_joins: Distributed implementation. Takes vertices (test key, `id`, `merit`, `n_similar`,
            `strength`) and edges in both directions (`src`, `dst`, `weight`). Returns `id` and the
            result columns for vertices that have a result.
    """

    columns: dict[str, str]
    in_task: Callable[[LocalGraph], dict[str, np.ndarray]]
    by_joins: Callable[[StagedTable, DataFrame], DataFrame]


def run_graph_algorithm(
    pairs: DataFrame, algorithm: GraphAlgorithm, merits: DataFrame | None = None
) -> DataFrame:
    """Return `merit`, `n_similar` and the algorithm's result columns for each person in `pairs` or `merits`."""
    edges = pairs.selectExpr(*PERSON_PAIR_KEY, "similarity AS weight")
    if merits is not None:
        # Encode each person's merit as the weight of a self-loop.
        edges = edges.unionByName(
            merits.selectExpr(
                *TEST_KEY, "user_id AS user_a", "user_id AS user_b", "merit AS weight"
            )
        )
    staged = stage_with_metrics(edges)
    max_pairs = GRAPH_BLOCK_PAIRS.of(pairs.sparkSession)
    edges, n_tasks = staged.frame, estimate_task_count(
        pairs.sparkSession, staged.n_bytes
    )
    large_tests = (
        stage_with_metrics(
            edges.groupBy(*TEST_KEY).count().filter(F.col("count") > max_pairs)
        )
        if staged.n_rows > max_pairs
        else None
    )
    if large_tests is None or not large_tests.n_rows:
        return _solve_local(edges, algorithm, n_tasks)
    small_test_edges, large_test_edges = (
        join_lookup(edges, large_tests, TEST_KEY, PERSON_PAIR_KEY, how, reused=True)
        for how in ("left_anti", "left_semi")
    )
    return _solve_local(small_test_edges, algorithm, n_tasks).unionByName(
        _solve_distributed(large_test_edges, algorithm)
    )


def stage_edges_by_dst(edges: DataFrame) -> DataFrame:
    """Stage edges sorted by `dst` so that messages to the same vertex are combined before a shuffle."""
    partitioned = edges.repartitionByRange(
        parallelism(edges.sparkSession), "dst", "src"
    )
    return stage(partitioned.sortWithinPartitions("dst", "src"))


def join_on_src(
    edges: DataFrame, vertices: StagedTable, how: str = "inner"
) -> DataFrame:
    """Join edges to their source vertices on `src` = `id`."""
    return join_lookup(
        edges,
        vertices.view(vertices.frame.withColumnRenamed("id", "src")),
        ["src"],
        ["dst"],
        how,
    )


def join_on_dst(
    edges: DataFrame, vertices: StagedTable, how: str = "inner"
) -> DataFrame:
    """Join edges to their destination vertices on `dst` = `id`."""
    return join_lookup(
        edges,
        vertices.view(vertices.frame.withColumnRenamed("id", "dst")),
        ["dst"],
        ["src"],
        how,
    )


def _solve_local(
    edges: DataFrame, algorithm: GraphAlgorithm, n_tasks: int
) -> DataFrame:
    columns = algorithm.columns
    run_local = algorithm.in_task

    def solve_batch(pairs: pa.Table, test_offsets: np.ndarray) -> Iterator[dict]:
        graph, user_ids = _build_local_graph(pairs, test_offsets)
        results = {name: pa.array(values) for name, values in run_local(graph).items()}
        user_columns = {
            name: user_ids.take(results[name])
            for name, sql_type in columns.items()
            if sql_type == PLACEHOLDER_USER
        }
        yield {
            **{name: pairs[name].take(test_offsets[graph.test]) for name in TEST_KEY},
            "user_id": user_ids,
            "merit": pa.array(graph.merit, mask=np.isnan(graph.merit)),
            "n_similar": graph.degree,
            **(results | user_columns),
        }

    column_types = {
        **dict.fromkeys(PERSON_KEY, "string"),
        "merit": "double",
        "n_similar": "bigint",
        **columns,
    }
    schema = ", ".join(
        f"{name} {'string' if sql_type == PLACEHOLDER_USER else sql_type}"
        for name, sql_type in column_types.items()
    )
    return map_blocks(edges, TEST_KEY, solve_batch, schema, n_tasks=n_tasks)


def _build_local_graph(
    pairs: pa.Table, test_offsets: np.ndarray
) -> tuple[LocalGraph, pa.ChunkedArray]:
    """Return the graph for a batch of complete tests and the user id of each vertex."""
    endpoints = pa.chunked_array([*pairs["user_a"].chunks, *pairs["user_b"].chunks])
    test_idx = np.tile(
        np.repeat(np.arange(len(test_offsets) - 1), np.diff(test_offsets)), 2
    )
    _, first_idx, person_idx = np.unique(
        test_idx * len(endpoints) + dense_ranks(endpoints),
        return_index=True,
        return_inverse=True,
    )
    (a, b), weight = person_idx.reshape(2, -1), pairs["weight"].to_numpy()
    merit = np.full(len(first_idx), np.nan)
    merit[a[a == b]] = weight[a == b]
    order = np.lexsort((-merit.round(RANK_DECIMALS), test_idx[first_idx]))
    vertex_ids = np.argsort(order)
    graph = LocalGraph(
        test_idx[first_idx[order]],
        merit[order],
        vertex_ids[a[a != b]],
        vertex_ids[b[a != b]],
        weight[a != b],
    )
    return graph, endpoints.take(first_idx[order])


def _solve_distributed(pairs: DataFrame, algorithm: GraphAlgorithm) -> DataFrame:
    is_neighbor = F.col("user_id") != F.col("similar_user_id")
    mirrored = mirror_pairs(pairs)
    vertex_stats = mirrored.groupBy(*PERSON_KEY).agg(
        F.max(F.when(~is_neighbor, F.col("weight"))).alias("merit"),
        F.count_if(is_neighbor).alias("n_similar"),
        F.sum(F.when(is_neighbor, F.col("weight"))).alias("strength"),
    )
    ranked, _ = with_global_rank(
        stage(vertex_stats),
        [*TEST_KEY, round_for_ranking("merit").desc_nulls_last(), "user_id"],
    )
    vertices = stage_with_metrics(ranked.withColumnRenamed("rank", "id"))

    edges = pairs.filter("user_a != user_b")
    for side in "ab":
        vertex_ids = vertices.select(
            *TEST_KEY, f"user_id AS user_{side}", f"id AS {side}"
        )
        edges = join_lookup(
            edges, vertex_ids, [*TEST_KEY, f"user_{side}"], PERSON_PAIR_KEY, reused=True
        )
    edges = edges.selectExpr("stack(2, a, b, b, a) AS (src, dst)", "weight")
    results = stage(algorithm.by_joins(vertices, stage_edges_by_dst(edges)))

    for name in (
        name
        for name, sql_type in algorithm.columns.items()
        if sql_type == PLACEHOLDER_USER
    ):
        with_user_ids = join_lookup(
            results,
            vertices.select(f"id AS {name}", "user_id"),
            [name],
            ["id"],
            reused=True,
        )
        results = with_user_ids.drop(name).withColumnRenamed("user_id", name)
    all_vertices = vertices.frame.select("id", *PERSON_KEY, "merit", "n_similar")
    return all_vertices.join(
        results.select("id", *algorithm.columns), "id", "left"
    ).drop("id")

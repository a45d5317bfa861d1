"""Exact top-k inner product search using the threshold algorithm of Fagin, Lotem and Naor (2003).

Candidates are partitioned into shards and queries into blocks, both of bounded size, and each
(block, shard) pair is processed by one task, which sorts the shard once per dimension. A query scans
each list in descending order for a positive component and ascending order for a negative one, fully
scoring every row it visits. The inner product with the values at the current depth is an upper bound
on the score of any unseen row, so the query stops as soon as that bound is below its k-th best score.
The per-shard results are then merged.

Early termination is effective for low dimensionality, sparse queries or unequal norms. For dense,
high-dimensional unit vectors nearly every row is visited, and the cost is that of one matrix product.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peermatch.llm.arrays import flatten_lists, list_lengths
from peermatch.operators.joins import hash_slice_id
from peermatch.operators.ordering import top_k_per_key
from peermatch.storage.scratch import StagedTable, stage_with_metrics

# Number of queries that scan the sorted lists together, so that visited rows are scored in one matrix product.
QUERY_BATCH_SIZE = 128


def quantize(vector: Column, scale: float) -> Column:
    """Return floor(scale * x) per component, or null if the vector is null or has a null or non-finite component."""
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return F.when(
        is_finite,
        F.transform(vector, lambda x: F.floor(x.cast("double") * float(scale))),
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Return each query's top `k` candidates, excluding itself, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and an integer `vector`. Ties go to the smaller id, and a query with fewer
    than `k` candidates gets them all. Rows with a null id, vector or component are dropped, duplicate
    ids keep only their greatest vector, and shorter vectors are zero-padded. Scores are clamped to
    the int64 range. Empty inputs produce no rows.
    """
    if k < 1 or block_rows < 1:
        raise ValueError("k and block_rows must be positive")
    query_table = _prepare_vectors(queries)
    candidate_table = _prepare_vectors(candidates)
    n_blocks, n_shards = (
        max(1, math.ceil(table.n_rows / block_rows))
        for table in (query_table, candidate_table)
    )

    def partition_by_cell(
        table: StagedTable,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        df = table.frame.withColumn(
            bucket_col, hash_slice_id(["vec_id"], F.lit(n_buckets))
        )
        df = df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        cells = df.select(
            "vec_id",
            "vector",
            (F.col("block") * n_shards + F.col("shard")).alias("cell"),
        )
        return cells.repartitionById(n_blocks * n_shards, "cell")

    blocks = partition_by_cell(
        query_table, "block", n_blocks, "shard", n_shards
    ).groupBy("cell")
    shards = partition_by_cell(
        candidate_table, "shard", n_shards, "block", n_blocks
    ).groupBy("cell")
    shard_results = blocks.cogroup(shards).applyInArrow(
        lambda block, shard: _search_cell(block, shard, k),
        "query_id long, vec_id long, score long",
    )
    top_k = top_k_per_key(shard_results, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


class SortedLists:
    """Index of one shard's vectors, sorted per dimension in both directions with ties broken by row index."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self.falling, self.rising = (
            np.argsort(values, axis=0, kind="stable") for values in (-vectors, vectors)
        )
        self.n_scored = 0

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of each query's top `k` rows, unordered. Ties go to the lower index."""
        n = len(self.vectors)
        k = min(k, n)
        # Encode the score and the row tie-breaker in a single sort key: score * n - row.
        top_keys = np.full((len(queries), k), -np.inf, self.vectors.dtype)
        seen = np.zeros(n, bool)
        active, depth = np.arange(len(queries)), 0
        while len(active):
            next_depth = min(n, max(k, 2 * depth))
            active_queries = queries[active]
            candidate_rows = (
                np.arange(n)
                if next_depth == n
                else self._rows_between(active_queries, depth, next_depth)
            )
            candidate_rows = candidate_rows[~seen[candidate_rows]]
            seen[candidate_rows] = True
            self.n_scored += len(candidate_rows) * len(active)
            keys = (
                _clip_to_int64(active_queries @ self.vectors[candidate_rows].T) * n
                - candidate_rows
            )
            top_keys[active] = np.partition(
                np.hstack([top_keys[active], keys]), -k, axis=1
            )[:, -k:]
            if seen.all():
                break
            depth = next_depth
            active = active[
                self._best_unseen_key(active_queries, depth)
                > top_keys[active].min(axis=1)
            ]
        rows = -top_keys % n
        return rows.astype(np.int64), ((top_keys + rows) // n).astype(np.int64)

    def _rows_between(self, queries: np.ndarray, start: int, stop: int) -> np.ndarray:
        descending_rows = self.falling[start:stop, (queries > 0).any(axis=0)]
        ascending_rows = self.rising[start:stop, (queries < 0).any(axis=0)]
        return np.flatnonzero(
            np.bincount(np.hstack([descending_rows, ascending_rows]).ravel())
        )

    def _best_unseen_key(self, queries: np.ndarray, depth: int) -> np.ndarray:
        frontier = np.where(queries > 0, self.falling[depth], self.rising[depth])
        bound = (queries * self.vectors[frontier, np.arange(queries.shape[1])]).sum(
            axis=1
        )
        # A row that attains the bound ties with the frontier row in every list, so its index is no lower than theirs.
        min_row = np.where(
            (queries != 0) & (abs(bound) < 2**63 - 1)[:, None], frontier, 0
        ).max(axis=1)
        return _clip_to_int64(bound) * len(self.vectors) - min_row


def _prepare_vectors(df: DataFrame) -> StagedTable:
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    valid = typed.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return stage_with_metrics(
        valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )


def _search_cell(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if block.num_rows and shard.num_rows:
        shard = shard.sort_by("vec_id")
        query_ids = block["vec_id"].to_numpy()
        candidate_ids = shard["vec_id"].to_numpy()
        queries, vectors = _exact_matrices(block["vector"], shard["vector"])
        index = SortedLists(vectors)
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = slice(start, start + QUERY_BATCH_SIZE)
            # Fetch k + 1 results because one of them may be a self-match.
            rows, scores = index.search(queries[batch], k + 1)
            hits = np.stack(
                np.broadcast_arrays(query_ids[batch, None], candidate_ids[rows], scores)
            ).reshape(3, -1)
            results.append(hits[:, hits[0] != hits[1]])
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _exact_matrices(
    queries: pa.ChunkedArray, candidates: pa.ChunkedArray
) -> list[np.ndarray]:
    """Convert both inputs to equal-width matrices: float64 if every sort key fits exactly, else Python integers."""
    width = max(
        1, *(int(list_lengths(vectors).max()) for vectors in (queries, candidates))
    )
    matrices = []
    for vectors in (queries, candidates):
        matrix = np.zeros((len(vectors), width), np.int64)
        matrix[np.arange(width) < list_lengths(vectors)[:, None]] = flatten_lists(
            vectors
        )
        matrices.append(matrix)
    max_abs_score = width * math.prod(
        max(int(matrix.max()), -int(matrix.min())) for matrix in matrices
    )
    dtype = np.float64 if (max_abs_score + 1) * len(candidates) < 2**53 else object
    return [matrix.astype(dtype) for matrix in matrices]


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, -(2**63), 2**63 - 1) if scores.dtype == object else scores

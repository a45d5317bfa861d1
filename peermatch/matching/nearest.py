"""Euclidean k-nearest-neighbour search for every attempt within its pool.

A pool that fits in one tile is searched in a single task. Larger pools are partitioned into `regions`.
Each attempt first searches its own region to get an upper bound on its neighbours' distance, then
probes only the regions within that bound. A task returns `k` rows per attempt, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peermatch.functions.numbers import RANK_DECIMALS, round_for_ranking
from peermatch.matching import regions
from peermatch.operators.blocks import Vectors, dense_ranks, map_blocks, ranges
from peermatch.operators.comparison import (
    BRUTE_FORCE_THRESHOLD,
    RowPairs,
    compute_pair_metrics,
)
from peermatch.operators.joins import join_lookup
from peermatch.operators.ordering import top_k_per_key
from peermatch.operators.tiles import HOST, MEMBER, VISITOR, Tiles, tile
from peermatch.session import TILE_ROWS
from peermatch.storage.scratch import stage_with_metrics, stage

# Distance is spread across all dimensions, so a neighbour rarely lies further past a region boundary
# than this many dimensions' share of it. The approximate search limits its radius accordingly.
DIMENSIONS_IN_REACH = 3.0
DISTANCES_PER_STEP = 1 << 17


def find_nearest_neighbours(
    attempts: DataFrame,
    pool_keys: Sequence[str],
    id_col: str,
    k: int,
    exact: bool = True,
) -> DataFrame:
    """Find the `k` nearest neighbours of each `row_key` among other people's attempts.

    Args:
        attempts: Must contain `row_key`, `user_id` and `scores`. Scanned several times.
        pool_keys: Non-null columns that neighbours must share and that determine the length of `scores`.
        id_col: ``row_key`` to find attempts, or ``user_id`` to find people by their nearest attempt.
        exact: If false, a few neighbours in large pools are replaced by slightly farther ones.

    Returns:
        `row_key`, ``near_<id_col>``, `distance`, and the 1-based rank `place`; ties go to the smaller id.
    """
    pool_keys = list(pool_keys)
    df = attempts.select(*pool_keys, "row_key", "user_id", "scores")
    large_pools = stage_with_metrics(
        df.groupBy(*pool_keys)
        .count()
        .filter(F.col("count") > TILE_ROWS.of(df.sparkSession))
    )
    small_pool_rows = (
        join_lookup(df, large_pools, pool_keys, ["row_key"], "left_anti")
        if large_pools.n_rows
        else df
    )
    neighbours = _search_within_tiles(
        Tiles(small_pool_rows.withColumn("role", F.lit(MEMBER)), pool_keys), id_col, k
    )
    if large_pools.n_rows:
        large_pool_rows = join_lookup(
            df, large_pools, pool_keys, ["row_key"], "left_semi", reused=True
        )
        neighbours = neighbours.unionByName(
            _search_regions(large_pool_rows, pool_keys, id_col, k, exact)
        )
    return neighbours.withColumnRenamed("near", f"near_{id_col}")


def _search_regions(
    queries: DataFrame, pool_keys: list[str], id_col: str, k: int, exact: bool
) -> DataFrame:
    candidates, tree_levels = regions.partition_into_regions(
        _prune_duplicate_vectors(queries, pool_keys, id_col, k), pool_keys
    )

    def search(routed_queries: DataFrame) -> DataFrame:
        combined = routed_queries.withColumn("role", F.lit(VISITOR)).unionByName(
            candidates.withColumn("role", F.lit(HOST))
        )
        return _search_within_tiles(
            tile(combined, [*pool_keys, "region"], ["row_key"], owner="user_id"),
            id_col,
            k,
        )

    local_queries = regions.replicate_to_regions(
        queries.withColumn("reach", F.lit(0.0)), pool_keys, tree_levels
    )
    local_neighbours = stage(search(local_queries))

    bounds = (
        local_neighbours.filter(F.col("place") == k)
        .groupBy("row_key")
        .agg(F.min("distance").alias("bound"))
    )
    radius_factor = (
        F.lit(1.0)
        if exact
        else F.sqrt(F.least(F.lit(1.0), DIMENSIONS_IN_REACH / F.size("scores")))
    )
    radius = F.coalesce("bound", F.lit(np.inf)) * radius_factor + regions.ROUNDING_SLACK
    bounded_queries = (
        local_queries.withColumnRenamed("region", "home")
        .join(bounds, "row_key", "left")
        .withColumn("reach", radius)
    )
    cross_region_queries = (
        regions.replicate_to_regions(
            bounded_queries.drop("bound"), pool_keys, tree_levels
        )
        .filter("region != home")
        .drop("home")
    )

    neighbours = (
        local_neighbours.unionByName(search(cross_region_queries))
        .groupBy("row_key", "near")
        .agg(F.min("distance").alias("distance"))
    )
    return top_k_per_key(
        neighbours, ["row_key"], [round_for_ranking("distance"), "near"], k
    )


def _prune_duplicate_vectors(
    df: DataFrame, pool_keys: list[str], id_col: str, k: int
) -> DataFrame:
    """Drop attempts with duplicate score vectors that can never win the tie-break.

    Enough duplicates are kept that `k` remain after excluding the querying person's own attempts.
    """
    max_per_person = 1 if id_col == "user_id" else k
    top_per_person = top_k_per_key(
        df, [*pool_keys, "scores", "user_id"], ["row_key"], max_per_person
    ).drop("place")
    return top_k_per_key(
        top_per_person, [*pool_keys, "scores"], [id_col], k + max_per_person
    ).drop("place")


def _search_within_tiles(tiles: Tiles, id_col: str, k: int) -> DataFrame:
    def search_tiles(table: pa.Table, boundaries: np.ndarray) -> Iterator[dict]:
        vectors = Vectors(table["scores"])
        roles = table["role"].to_numpy()
        users = dense_ranks(table["user_id"])
        ids = dense_ranks(table[id_col])
        for query_idx, candidate_idx in _generate_candidate_pairs(
            vectors, users, ids, roles, boundaries, k
        ):
            query_idx, candidate_idx = (
                side[users[query_idx] != users[candidate_idx]]
                for side in (query_idx, candidate_idx)
            )
            distances = compute_pair_metrics(vectors, query_idx, candidate_idx, np.inf)[
                "distance"
            ]
            top_idx, ranks = _top_k_distinct_ids(
                query_idx, ids[candidate_idx], distances, k
            )
            id_columns = {
                "row_key": table["row_key"].take(query_idx[top_idx]),
                "near": table[id_col].take(candidate_idx[top_idx]),
            }
            yield id_columns | {"distance": distances[top_idx], "place": ranks}

    df = tiles.rows.select(*tiles.keys, "role", "row_key", "user_id", "scores")
    schema = "row_key string, near string, distance double, place int"
    return map_blocks(
        df, tiles.keys, search_tiles, schema, order=[id_col], n_tasks=tiles.n_tasks
    )


def _generate_candidate_pairs(
    vectors: Vectors,
    users: np.ndarray,
    ids: np.ndarray,
    roles: np.ndarray,
    boundaries: np.ndarray,
    k: int,
) -> Iterator[RowPairs]:
    """Yield (query, candidate) row indices. All pairs from small tiles are emitted in a single batch."""
    sizes = np.diff(boundaries)
    n_candidates = np.repeat(
        np.where(sizes <= BRUTE_FORCE_THRESHOLD, sizes, 0), sizes
    ) * (roles != HOST)
    query_idx = np.repeat(np.arange(len(roles)), n_candidates)
    candidate_idx = ranges(np.repeat(boundaries[:-1], sizes), n_candidates)
    yield query_idx[roles[candidate_idx] != VISITOR], candidate_idx[
        roles[candidate_idx] != VISITOR
    ]
    for tile_idx in np.flatnonzero(sizes > BRUTE_FORCE_THRESHOLD):
        tile_rows = np.arange(boundaries[tile_idx], boundaries[tile_idx + 1])
        query_rows = tile_rows[roles[tile_rows] != HOST]
        candidate_rows = tile_rows[roles[tile_rows] != VISITOR]
        if len(query_rows) and len(candidate_rows):
            yield from _tile_candidate_pairs(
                vectors, users, ids, query_rows, candidate_rows, k
            )


def _tile_candidate_pairs(
    vectors: Vectors,
    users: np.ndarray,
    ids: np.ndarray,
    query_rows: np.ndarray,
    candidate_rows: np.ndarray,
    k: int,
) -> Iterator[RowPairs]:
    """Shortlist candidates using a matrix product, allowing for its rounding error. Candidates must be sorted by id."""
    candidate_matrix = vectors.matrix(candidate_rows)
    id_starts = np.flatnonzero(np.diff(ids[candidate_rows], prepend=-1))
    kth = min(k, len(id_starts)) - 1
    for batch in np.array_split(
        query_rows,
        min(
            len(query_rows),
            len(query_rows) * len(candidate_rows) // DISTANCES_PER_STEP + 1,
        ),
    ):
        query_matrix = vectors.matrix(batch)
        is_same_user = users[batch, None] == users[candidate_rows]
        with np.errstate(over="ignore", invalid="ignore"):
            squared_norms = np.square(query_matrix).sum(axis=1)
            partial_sq_dist = (
                np.square(candidate_matrix).sum(axis=1)
                - 2 * query_matrix @ candidate_matrix.T
            )
            partial_sq_dist[is_same_user] = np.inf
            min_per_id = (
                partial_sq_dist
                if len(id_starts) == len(candidate_rows)
                else np.minimum.reduceat(partial_sq_dist, id_starts, axis=1)
            )
            threshold = np.partition(min_per_id, kth, axis=1)[:, kth]
            threshold += 1e-8 * (1 + squared_norms + np.abs(threshold))
            row, column = np.nonzero(
                ~((partial_sq_dist > threshold[:, None]) | is_same_user)
            )
        yield batch[row], candidate_rows[column]


def _top_k_distinct_ids(
    query_idx: np.ndarray, neighbour_ids: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pair indices and ranks of the `k` nearest distinct ids for each query."""
    with np.errstate(over="ignore"):
        order = np.lexsort(
            (distances, neighbour_ids, distances.round(RANK_DECIMALS), query_idx)
        )
    _, first_occurrences = np.unique(
        query_idx[order] * (neighbour_ids.max(initial=0) + 1) + neighbour_ids[order],
        return_index=True,
    )
    order = order[np.sort(first_occurrences)]
    ranks = (
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) + 1
    )
    return order[ranks <= k], ranks[ranks <= k].astype(np.int32)

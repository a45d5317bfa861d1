"""Score profile clustering: fit one k-means model per questionnaire, for all questionnaires at once.

Each score matrix is reduced to a small weighted coreset, sampled by squared distance so that rare
outliers stay represented, and the coresets are merged by tree aggregation (Ailon et al., 2009).
k-means++ restarts on the final coreset produce candidate initial centroids, and the candidate with
the lowest cost over all attempts is selected. Lloyd's algorithm then runs over all attempts until
each questionnaire converges. Each iteration takes one pass and does not shuffle the scores.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peermatch.learning.matrices import (
    MODEL,
    apply_numpy_udf,
    sum_per_model,
    join_models,
)
from peermatch.learning.questionnaires import Questionnaires
from peermatch.session import parallelism
from peermatch.storage.scratch import StagedTable, stage_with_metrics

N_RESTARTS = 6
# Maximum points per coreset, and the fan-in of the tree aggregation.
SUMMARY_POINTS, SUMMARIES_MERGED = 64, 64


class ProfileTypes:
    """Cluster each questionnaire's attempts into at most `n_types` profile types.

    A model converges when the fraction of attempts that would change cluster is at most `tolerance`.
    The questionnaires must be built with `one_unit=True`.
    """

    def __init__(
        self, questionnaires: Questionnaires, n_types: int = 6, tolerance: float = 0.02
    ) -> None:
        self._matrices = matrices = questionnaires.matrices
        models = _lloyd_step(matrices, _init_centroids(matrices, n_types))
        converged_dfs = []
        while models.n_rows or not converged_dfs:
            updated = _lloyd_step(matrices, models)
            has_converged = F.col("n_moved") <= tolerance * F.col("n_seen")
            converged_dfs.append(
                models.frame.join(
                    updated.frame.filter(has_converged), MODEL, "left_semi"
                )
            )
            models = stage_with_metrics(updated.frame.filter(~has_converged))
        # Attempts are assigned to the nearest of `centres`; `means` holds the exact means of those clusters.
        metadata = questionnaires.models.frame.selectExpr(
            MODEL, "dimensions", "units[0] AS unit"
        )
        self._models = stage_with_metrics(
            reduce(DataFrame.union, converged_dfs).join(metadata, MODEL)
        )

    def assignments(self) -> DataFrame:
        """Return each attempt's `type_id` and its `distance` from the cluster mean."""

        def assign_clusters(
            scores: np.ndarray, n_dims: int, centres: np.ndarray, means: np.ndarray
        ) -> dict:
            points = scores.reshape(-1, n_dims)
            labels = _nearest_centroid(points, centres.reshape(-1, n_dims))
            return {
                "types": labels,
                "distances": np.linalg.norm(
                    points - means.reshape(-1, n_dims)[labels], axis=1
                ),
            }

        return_type = "struct<types: array<bigint>, distances: array<double>>"
        return (
            join_models(self._matrices, self._models)
            .withColumn(
                "fit",
                apply_numpy_udf(
                    assign_clusters, return_type, "scores", "n_dims", "centres", "means"
                ),
            )
            .select(
                MODEL,
                "unit",
                F.inline_outer(F.arrays_zip("row_keys", "fit.types", "fit.distances")),
            )
            .selectExpr("row_keys", MODEL, "int(types)", "distances * unit")
            .toDF("row_key", "questionnaire_id", "type_id", "distance")
        )

    def profiles(self) -> DataFrame:
        """Return the size and per-dimension mean score of each non-empty cluster."""
        return (
            self._models.frame.select("*", F.posexplode("means"))
            .selectExpr(
                f"{MODEL} AS questionnaire_id",
                "int(pos DIV n_dims) AS type_id",
                "bigint(sizes[int(pos DIV n_dims)]) AS n_members",
                "dimensions[int(pos % n_dims)] AS qualifier",
                "col * unit AS mean_score",
            )
            .filter("n_members > 0")
        )


def _init_centroids(matrices: DataFrame, n_types: int) -> StagedTable:
    """Return each questionnaire's initial centroids as both `centres` and `means`."""
    n_partitions = parallelism(matrices.sparkSession)
    weights = "array_repeat(1D, size(row_keys)) AS weights"
    slices = matrices.selectExpr(
        MODEL, "slice", "size(scores) DIV size(row_keys) AS n_dims", "scores", weights
    )
    slices = join_models(
        slices, matrices.groupBy(MODEL).agg(F.max("slice").alias("last_slice"))
    )
    return_type = "struct<scores: array<double>, weights: array<double>>"
    coreset = apply_numpy_udf(
        _build_coreset,
        return_type,
        "scores",
        "weights",
        "n_dims",
        F.col("last_slice") == 0,
    )
    merged = F.sort_array(F.collect_list(F.struct("slice", "summary.*")))
    while True:
        parent_keys = (
            F.expr(f"{name} DIV {SUMMARIES_MERGED} AS {name}_above")
            for name in ("slice", "last_slice")
        )
        level = stage_with_metrics(
            slices.withColumn("summary", coreset)
            .groupBy(MODEL, "n_dims", *parent_keys)
            .agg(F.flatten(merged["scores"]), F.flatten(merged["weights"]))
            .toDF(MODEL, "n_dims", "slice", "last_slice", "scores", "weights"),
            last_slice=F.max("slice"),
        )
        slices = level.frame
        if not level.figures["last_slice"]:
            break

    candidates_col = apply_numpy_udf(
        _candidate_centroids,
        "array<double>",
        "scores",
        "weights",
        "n_dims",
        F.lit(n_types),
    )
    candidates = stage_with_metrics(
        slices.repartition(n_partitions, MODEL).select(
            MODEL, "n_dims", candidates_col.alias("proposals")
        )
    )
    partial_costs = apply_numpy_udf(
        _restart_costs, "array<double>", "scores", "n_dims", "proposals"
    )
    costs = sum_per_model(join_models(matrices, candidates), partial_costs, "costs")
    width_expr = f"int(size(proposals) DIV {N_RESTARTS})"
    best_expr = f"slice(proposals, 1 + {width_expr} * int(array_position(costs, array_min(costs)) - 1), {width_expr})"
    best_candidates = costs.join(candidates.frame, MODEL).selectExpr(
        MODEL, "n_dims", f"{best_expr} AS centres"
    )
    distinct_centres = apply_numpy_udf(
        _deduplicate_centroids, "array<double>", "centres", "n_dims"
    )
    return stage_with_metrics(
        best_candidates.select(
            MODEL,
            "n_dims",
            distinct_centres.alias("centres"),
            distinct_centres.alias("means"),
        )
    )


def _lloyd_step(matrices: DataFrame, models: StagedTable) -> StagedTable:
    """Run one Lloyd iteration: use `means` as the centroids, recompute the means and count reassigned attempts."""

    def compute_cluster_stats(
        scores: np.ndarray, n_dims: int, centres: np.ndarray, means: np.ndarray
    ) -> np.ndarray:
        points, centres, means = (
            values.reshape(-1, n_dims) for values in (scores, centres, means)
        )
        labels = _nearest_centroid(points, means)
        membership = labels == np.arange(len(means))[:, None]
        n_reassigned = np.count_nonzero(labels != _nearest_centroid(points, centres))
        return np.concatenate(
            (
                [n_reassigned, len(points)],
                membership.sum(axis=1),
                (membership @ points).ravel(),
            )
        )

    partial_stats = apply_numpy_udf(
        compute_cluster_stats, "array<double>", "scores", "n_dims", "centres", "means"
    )
    cluster_stats = sum_per_model(join_models(matrices, models), partial_stats, "tally")
    updated = (
        join_models(
            cluster_stats.withColumn("slice", F.lit(0)),
            models.select(MODEL, "n_dims", "means AS centres"),
        )
        .withColumn("sizes", F.expr("slice(tally, 3, int(size(centres) DIV n_dims))"))
        .selectExpr(
            MODEL,
            "n_dims",
            "centres",
            "sizes",
            """transform(centres, (centre, i) ->
                nvl(try_divide(tally[2 + size(sizes) + i], sizes[int(i DIV n_dims)]), centre)) AS means""",
            "tally[0] AS n_moved",
            "tally[1] AS n_seen",
        )
    )
    return stage_with_metrics(updated)


def _build_coreset(
    scores: np.ndarray, weights: np.ndarray, n_dims: int, is_whole: bool
) -> dict:
    """Reduce a slice to weighted cluster means around k-means++ seeds, unless it is the questionnaire's only slice."""
    if not is_whole:
        points = scores.reshape(-1, n_dims)
        centres = _kmeans_plus_plus(
            points, weights, SUMMARY_POINTS, np.random.default_rng(0)
        )
        scores, weights = _weighted_cluster_means(
            points, weights, _nearest_centroid(points, centres)
        )
    return {"scores": scores.ravel(), "weights": weights}


def _candidate_centroids(
    scores: np.ndarray, weights: np.ndarray, n_dims: int, n_types: int
) -> np.ndarray:
    """Return the concatenated centroids of all restarts, padding each restart to `n_types` by repetition."""
    points = scores.reshape(-1, n_dims)
    rng = np.random.default_rng(0)
    restarts = (
        _run_lloyd(points, weights, _kmeans_plus_plus(points, weights, n_types, rng))
        for _ in range(N_RESTARTS)
    )
    return np.concatenate(
        [np.resize(centres, n_types * n_dims) for centres in restarts]
    )


def _restart_costs(
    scores: np.ndarray, n_dims: int, proposals: np.ndarray
) -> list[float]:
    points = scores.reshape(-1, n_dims)
    restarts = proposals.reshape(N_RESTARTS, -1, n_dims)
    return [
        np.square(points - centres[_nearest_centroid(points, centres)]).sum()
        for centres in restarts
    ]


def _deduplicate_centroids(centres: np.ndarray, n_dims: int) -> np.ndarray:
    return np.unique(centres.reshape(-1, n_dims), axis=0).ravel()


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, n_centres: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++: at each step, sample three points by weighted squared distance and keep the lowest-cost one."""
    centres = [rng.choice(points, p=weights / weights.sum())]
    costs = weights * np.square(points - centres[0]).sum(axis=1)
    while len(centres) < n_centres and costs.any():
        candidates = rng.choice(points, 3, p=costs / costs.sum())
        candidate_costs = np.minimum(
            costs, weights * np.square(points - candidates[:, None]).sum(axis=2)
        )
        best = candidate_costs.sum(axis=1).argmin()
        centres.append(candidates[best])
        costs = candidate_costs[best]
    return np.array(centres)


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm until the cost stops decreasing."""
    prev_cost = np.inf
    while True:
        labels = _nearest_centroid(points, centres)
        cost = weights @ np.square(points - centres[labels]).sum(axis=1)
        if not cost < prev_cost:
            return centres
        (centres, _), prev_cost = _weighted_cluster_means(points, weights, labels), cost


def _weighted_cluster_means(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    member_weights = (labels == np.unique(labels)[:, None]) * weights
    totals = member_weights.sum(axis=1)
    return member_weights @ points / totals[:, None], totals


def _nearest_centroid(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (np.square(centres).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)

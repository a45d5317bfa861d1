"""Principal component analysis and outlier detection for each questionnaire's scores.

A questionnaire is a distinct combination of dimension list and scale across all tenants. Its id is
the minimum row key of its attempts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peermatch.functions.numbers import overflow_safe_divisor
from peermatch.functions.vectors import max_abs_score
from peermatch.learning.matrices import (
    MODEL,
    mean_and_scatter,
    apply_numpy_udf,
    pack_score_matrices,
    join_models,
    with_moments,
)
from peermatch.operators.joins import join_lookup
from peermatch.storage.scratch import StagedTable, stage_with_metrics

# Regularization added to every variance so that constant or duplicated dimensions do not inflate anomaly scores.
RIDGE = 0.01


@dataclass(frozen=True)
class Questionnaires:
    """Questionnaire metadata (`model_id`, `is_percent`, `dimensions`, `origin`, `units`) and packed score matrices.

    Packed scores and the origin are divided by the per-dimension scale factors in `units`, which are 1
    unless squaring the scores would overflow.
    """

    models: StagedTable
    matrices: DataFrame

    @classmethod
    def of(
        cls, attempts: DataFrame, min_attempts: int = 30, one_unit: bool = False
    ) -> Questionnaires:
        """Build the questionnaires that have at least `min_attempts` attempts.

        `attempts` must include `is_percent`, `layout` and `dimensions`. With `one_unit`, all dimensions
        of a questionnaire share one scale factor, which preserves relative distances.
        """
        keys = ["layout", "is_percent"]
        first_attempt = F.min_by(F.struct("row_key", "dimensions", "scores"), "row_key")
        unit = overflow_safe_divisor(F.max(max_abs_score("scores")))
        models = stage_with_metrics(
            attempts.groupBy(*keys)
            .agg(
                F.count("*").alias("n_attempts"),
                first_attempt.alias("first"),
                unit.alias("unit"),
            )
            .filter(F.col("n_attempts") >= min_attempts)
            .select(
                *keys,
                "n_attempts",
                "first.*",
                F.array_repeat("unit", F.size("first.scores")).alias("units"),
            )
            .withColumnsRenamed({"row_key": MODEL, "scores": "origin"}),
            largest_unit=F.max(F.array_max("units")),
        )
        if (models.figures["largest_unit"] or 1) > 1:
            metadata = (
                models.frame
                if one_unit
                else models.frame.drop("units").join(
                    _per_dimension_divisors(attempts, keys), keys
                )
            )
            models = stage_with_metrics(
                metadata.withColumn(
                    "origin", F.zip_with("origin", "units", _scale_score)
                )
            )
            attempts = join_lookup(
                attempts, models.select(*keys, "units"), keys, ["row_key"]
            )
            attempts = attempts.withColumn(
                "scores", F.zip_with("scores", "units", _scale_score)
            )
        return cls(
            models,
            pack_score_matrices(
                join_lookup(
                    attempts,
                    models.select(*keys, MODEL, "n_attempts"),
                    keys,
                    ["row_key"],
                )
            ),
        )


def principal_components(
    questionnaires: Questionnaires, n_components: int = 3
) -> DataFrame:
    """Return the leading eigenvectors of each questionnaire's covariance, one `loading` row per component and dimension."""

    def decompose(
        moments: np.ndarray, origin: np.ndarray, units: np.ndarray
    ) -> list[dict]:
        n, _, scatter = mean_and_scatter(moments, origin)
        unit = float(units.max())
        scatter = scatter * np.outer(units / unit, units / unit)
        eigenvalues, eigenvectors = np.linalg.eigh(scatter)
        total_scatter = scatter.trace()
        return [
            {
                "component": component,
                "eigenvalue": float(value) / float(n - 1) * unit * unit,
                "explained_share": value / total_scatter if total_scatter else None,
                "loadings": vector * np.sign(vector[np.abs(vector).argmax()]),
            }
            for component, value, vector in zip(
                range(1, n_components + 1),
                np.maximum(eigenvalues[::-1], 0),
                eigenvectors.T[::-1],
            )
        ]

    return_type = "array<struct<component: int, eigenvalue: double, explained_share: double, loadings: array<double>>>"
    return (
        with_moments(questionnaires.matrices, questionnaires.models)
        .select(
            MODEL,
            "dimensions",
            F.inline_outer(
                apply_numpy_udf(decompose, return_type, "moments", "origin", "units")
            ),
        )
        .select(
            "*",
            F.inline(F.arrays_zip("dimensions", "loadings")).alias(
                "qualifier", "loading"
            ),
        )
        .select(
            MODEL, "component", "qualifier", "eigenvalue", "explained_share", "loading"
        )
        .withColumnRenamed(MODEL, "questionnaire_id")
    )


def oddness(questionnaires: Questionnaires, threshold: float = 3.0) -> DataFrame:
    """Return each attempt's squared Mahalanobis distance divided by the number of dimensions.

    Typical values are around 1. Attempts above `threshold` are flagged as outliers.
    """

    def fit(moments: np.ndarray, origin: np.ndarray, units: np.ndarray) -> dict:
        n, mean, scatter = mean_and_scatter(moments, origin)
        covariance = scatter / (n - 1) + np.diag(
            np.maximum(RIDGE / units / units, np.finfo(float).tiny)
        )
        # Decompose the correlation matrix so that one very large variance does not cause precision loss in the others.
        std = np.sqrt(covariance.diagonal())
        eigenvalues, eigenvectors = np.linalg.eigh(covariance / std / std[:, None])
        whitening = (
            eigenvectors
            / std[:, None]
            / np.sqrt(np.maximum(eigenvalues, np.finfo(float).eps))
        )
        return {"mean": mean, "whitening": whitening.ravel()}

    def score(
        scores: np.ndarray, mean: np.ndarray, whitening: np.ndarray
    ) -> np.ndarray:
        # Unlike matmul, einsum gives bitwise-identical results for identical rows regardless of their position.
        whitened = np.einsum(
            "ij,jk",
            scores.reshape(-1, len(mean)) - mean,
            whitening.reshape(len(mean), -1),
        )
        return np.square(whitened).mean(axis=1)

    fitted = apply_numpy_udf(
        fit,
        "struct<mean: array<double>, whitening: array<double>>",
        "moments",
        "origin",
        "units",
    )
    models = with_moments(questionnaires.matrices, questionnaires.models).select(
        MODEL, fitted.alias("usual")
    )
    anomaly_scores = apply_numpy_udf(
        score, "array<double>", "scores", "usual.mean", "usual.whitening"
    )
    return (
        join_models(questionnaires.matrices, models)
        .select(
            MODEL,
            F.inline_outer(F.arrays_zip("row_keys", anomaly_scores)).alias(
                "row_key", "oddness"
            ),
        )
        .select("row_key", F.col(MODEL).alias("questionnaire_id"), "oddness")
        .withColumn("is_unusual", F.col("oddness") > threshold)
    )


def _per_dimension_divisors(attempts: DataFrame, keys: list[str]) -> DataFrame:
    return (
        attempts.select(*keys, F.posexplode("scores"))
        .groupBy(*keys, "pos")
        .agg(overflow_safe_divisor(F.max(F.abs("col"))).alias("unit"))
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "unit")))["unit"].alias("units")
        )
    )


def _scale_score(score: Column, unit: Column) -> Column:
    return score / unit

"""Impute an attempt's missing dimensions from its observed scores.

A test's *form* is the set of dimensions present in most of its attempts. One multivariate Gaussian
is fitted per form and scale, across tenants, and missing scores are imputed with their conditional
mean. The first score of each holdout attempt is masked beforehand and predicted to measure the error.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peermatch.functions.vectors import (
    clip_to_ten_points,
    layout_id,
    mean_score,
    scale_factor,
    align_scores,
    rescale_and_clip,
)
from peermatch.learning.holdout import is_held_out
from peermatch.learning.matrices import (
    MODEL,
    mean_and_scatter,
    apply_numpy_udf,
    pack_score_matrices,
    join_models,
    with_moments,
)
from peermatch.operators.attempts import TEST_KEY
from peermatch.operators.joins import join_lookup
from peermatch.storage.scratch import stage_with_metrics, stage

SCALE_MIDPOINT = 5.0
# Prior variances, in squared points, of the overall level between people and of scores around that
# level. For a rare form the prior dominates, so predictions are close to the mean of the other scores.
LEVEL_VARIANCE, NOISE_VARIANCE = 1.0, 0.5
PRIOR_ATTEMPTS = 3


def impute(attempts: DataFrame) -> DataFrame:
    """Return a `predicted_score` for every ``missing`` and ``held_out`` cell, on its test's scale.

    Each attempt must have `is_percent`, `dimensions` and at least two scores.
    """
    forms = stage(_get_test_forms(attempts))
    models = stage_with_metrics(
        forms.groupBy(MODEL, "is_percent", "form")
        .agg(F.sum("n").alias("n_attempts"))
        .filter("size(form) > 0")
        .withColumn("origin", F.array_repeat(F.lit(SCALE_MIDPOINT), F.size("form")))
    )
    forms_with_counts = join_lookup(
        forms, models.select(MODEL, "n_attempts"), [MODEL], TEST_KEY, "left"
    ).drop("is_percent", "n")
    masked_attempts = join_lookup(
        _mask_holdout_scores(attempts),
        forms_with_counts,
        TEST_KEY,
        ["row_key"],
        reused=True,
    )
    aligned_scores = align_scores(F.col("form"), F.col("dimensions"), F.col("scores"))
    matrices = pack_score_matrices(
        masked_attempts.filter("size(form) > 0").withColumn("scores", aligned_scores)
    )

    fitted_params = apply_numpy_udf(
        _fit_gaussian,
        "struct<mean: array<double>, precision: array<double>>",
        "moments",
        "origin",
    )
    gaussians = with_moments(matrices, models).select(
        MODEL, "is_percent", "form", fitted_params.alias("usual")
    )
    return_type = (
        "struct<rows: array<bigint>, columns: array<bigint>, guesses: array<double>>"
    )
    predictions = (
        join_models(matrices, gaussians)
        .withColumn(
            "gaps",
            apply_numpy_udf(
                _predict_missing, return_type, "scores", "usual.mean", "usual.precision"
            ),
        )
        .selectExpr(
            "is_percent",
            """inline_outer(arrays_zip(
                transform(gaps.rows, i -> row_keys[int(i)]), transform(gaps.columns, i -> form[int(i)]), gaps.guesses
            )) AS (row_key, qualifier, guess)""",
        )
        .filter("row_key IS NOT NULL")
    )
    # A masked dimension outside the form has no model, so fall back to the attempt's mean.
    holdout_cells = masked_attempts.filter(is_held_out()).select(
        "row_key",
        F.col("hidden").alias("qualifier"),
        "is_percent",
        mean_score("scores").alias("own_mean"),
    )
    return predictions.join(
        holdout_cells, ["row_key", "qualifier", "is_percent"], "full"
    ).select(
        "row_key",
        "qualifier",
        F.expr("if(own_mean IS NULL, 'missing', 'held_out') AS cell_kind"),
        (
            clip_to_ten_points(F.coalesce("guess", "own_mean"))
            * scale_factor(F.col("is_percent"))
        ).alias("predicted_score"),
    )


def evaluate_holdout_rmse(
    predictions: DataFrame, attempts: DataFrame
) -> dict[str, float | None]:
    """Compute holdout RMSE on a ten-point scale for the model and a baseline that averages the other scores."""
    actual = F.col("scores")[0]
    baseline = mean_score(F.slice("scores", 2, F.size("scores")))

    def compute_rmse(prediction: Column) -> Column:
        return F.sqrt(
            F.avg(F.pow((prediction - actual) / scale_factor(F.col("is_percent")), 2))
        )

    holdout = predictions.filter("cell_kind = 'held_out'").join(
        attempts.filter(is_held_out()), "row_key"
    )
    metrics = {
        "n_held_out": F.count("*"),
        "error": compute_rmse(F.col("predicted_score")),
        "baseline_error": compute_rmse(baseline),
    }
    return (
        holdout.agg(*(metric.alias(name) for name, metric in metrics.items()))
        .first()
        .asDict()
    )


def _get_test_forms(attempts: DataFrame) -> DataFrame:
    """Return each test's `form`, attempt count `n` and model id."""
    return (
        attempts.groupBy(*TEST_KEY, "is_percent", "dimensions")
        .count()
        .select("*", F.posexplode("dimensions").alias("position", "name"))
        .groupBy(*TEST_KEY, "is_percent", "name")
        .agg(
            F.expr("sum(count) AS n_with"),
            F.expr("sum(if(position = 0, count, 0)) AS n_first"),
        )
        .groupBy(*TEST_KEY, "is_percent")
        .agg(
            F.expr("sum(n_first) AS n"),
            F.expr("sort_array(collect_list(struct(name, n_with))) AS uses"),
        )
        .selectExpr(
            *TEST_KEY,
            "is_percent",
            "n",
            "filter(uses, use -> 2 * use.n_with > n).name AS form",
        )
        .withColumn(
            MODEL, F.concat(layout_id("form"), F.col("is_percent").cast("string"))
        )
    )


def _mask_holdout_scores(attempts: DataFrame) -> DataFrame:
    """Rescale scores to ten points and drop each holdout attempt's first dimension, named in `hidden`."""
    start = F.when(is_held_out(), 2).otherwise(1)
    return attempts.select(
        "row_key",
        *TEST_KEY,
        "is_percent",
        F.col("dimensions")[0].alias("hidden"),
        F.slice("dimensions", start, F.size("dimensions")).alias("dimensions"),
        rescale_and_clip(
            F.slice("scores", start, F.size("scores")), F.col("is_percent")
        ).alias("scores"),
    )


def _fit_gaussian(moments: np.ndarray, origin: np.ndarray) -> dict:
    n, mean, scatter = mean_and_scatter(moments, origin)
    n_dims = len(origin)
    covariance = (
        scatter + n_dims * (LEVEL_VARIANCE + NOISE_VARIANCE * np.eye(n_dims))
    ) / (n + n_dims)
    mean = (n * mean + PRIOR_ATTEMPTS * mean.mean()) / (n + PRIOR_ATTEMPTS)
    return {"mean": mean, "precision": np.linalg.inv(covariance).ravel()}


def _predict_missing(
    scores: np.ndarray, mean: np.ndarray, precision: np.ndarray
) -> dict:
    precision = precision.reshape(len(mean), -1)
    deviations = scores.reshape(-1, len(mean)) - mean
    is_missing = np.isnan(deviations)
    rows, columns = np.nonzero(is_missing)
    rhs = (np.nan_to_num(deviations) @ precision)[is_missing]
    predictions = mean[columns]
    n_missing = is_missing.sum(axis=1)[rows]
    # Attempts with the same number of missing scores are solved as one batch of small linear systems.
    for count in np.unique(n_missing):
        cells = np.flatnonzero(n_missing == count).reshape(-1, count)
        precision_blocks = precision[
            columns[cells][:, :, None], columns[cells][:, None, :]
        ]
        predictions[cells] -= np.linalg.solve(precision_blocks, rhs[cells][..., None])[
            ..., 0
        ]
    return {"rows": rows, "columns": columns, "guesses": predictions}

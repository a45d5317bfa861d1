"""Fit and apply many small models in parallel, each over any number of attempts.

A single shuffle packs each model's attempts into rows that each hold a matrix of bounded size.
A pass over the data is then one NumPy call per matrix, with Spark summing the small partial
results. Fitted models are joined to the matrices rather than to every attempt.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from peermatch.operators.joins import join_lookup, hash_slice_id
from peermatch.session import MATRIX_CELLS
from peermatch.storage.scratch import StagedTable, stage

MODEL = "model_id"


def pack_score_matrices(attempts: DataFrame) -> DataFrame:
    """Pack attempts into one row per model and `slice`, with `row_keys` and flattened `scores` in key order.

    `attempts` must have `model_id`, the model's attempt count `n_attempts`, and equal-length `scores` per model.
    """
    n_slices = F.ceil(
        F.col("n_attempts") * F.size("scores") / MATRIX_CELLS.of(attempts.sparkSession)
    )
    rows = F.sort_array(F.collect_list(F.struct("row_key", "scores")))
    sliced = attempts.groupBy(
        MODEL, hash_slice_id(["row_key"], n_slices).alias("slice")
    ).agg(rows.alias("rows"))
    return stage(
        sliced.selectExpr(
            MODEL, "slice", "rows.row_key AS row_keys", "flatten(rows.scores) AS scores"
        )
    )


def join_models(matrices: DataFrame, models: DataFrame | StagedTable) -> DataFrame:
    return join_lookup(matrices, models, [MODEL], ["slice"])


def apply_numpy_udf(func: Callable, return_type: str, *columns: Column | str) -> Column:
    """Apply `func` to each row, passing arrays of doubles as NumPy arrays; null elements become NaN."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_batch(*batch: pa.Array) -> pa.Array:
        return pa.array(
            [func(*map(_from_arrow_scalar, values)) for values in zip(*batch)],
            arrow_type,
        )

    return F.arrow_udf(apply_batch, spark_type)(*columns)


def sum_per_model(
    matrices: DataFrame, partial_sums: Column, output_col: str
) -> DataFrame:
    """Sum an array column element-wise per model, with partial aggregation before the shuffle."""
    return (
        matrices.select(MODEL, F.posexplode_outer(partial_sums))
        .groupBy(MODEL, "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy(MODEL)
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias(
                output_col
            )
        )
    )


def with_moments(matrices: DataFrame, models: StagedTable) -> DataFrame:
    """Add each model's `moments` for `mean_and_scatter`, using only attempts with no missing scores.

    Models must have an `origin`: a point near the data, subtracted before summing for numerical stability.
    """
    partial_moments = apply_numpy_udf(
        _compute_moments, "array<double>", "scores", "origin"
    )
    moments = sum_per_model(
        join_models(matrices, models.select(MODEL, "origin")),
        partial_moments,
        "moments",
    )
    return join_lookup(moments, models, [MODEL], [MODEL])


def mean_and_scatter(
    moments: np.ndarray, origin: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the attempt count, mean vector and scatter matrix."""
    sums = moments.reshape(len(origin) + 1, -1)
    n = sums[0, 0]
    offset = sums[0, 1:] / max(n, 1)
    return n, origin + offset, sums[1:, 1:] - n * np.outer(offset, offset)


def _compute_moments(scores: np.ndarray, origin: np.ndarray) -> np.ndarray:
    deviations = scores.reshape(-1, len(origin)) - origin
    design_matrix = np.insert(
        deviations[~np.isnan(deviations).any(axis=1)], 0, 1.0, axis=1
    )
    return (design_matrix.T @ design_matrix).ravel()


def _from_arrow_scalar(value: pa.Scalar) -> object:
    return (
        np.asarray(value.values) if isinstance(value, pa.ListScalar) else value.as_py()
    )

"""Summary statistics and correlations of the dimensions, per score scale."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peermatch.functions.numbers import (
    MAX_SAFE_EXPONENT,
    round_for_ranking,
    overflow_safe_divisor,
)
from peermatch.operators.attempts import explode_scores
from peermatch.operators.blocks import Vectors, find_block_boundaries
from peermatch.operators.joins import join_lookup
from peermatch.operators.ordering import with_running_totals, value_at_rank
from peermatch.storage.scratch import stage

DIMENSION_KEY = ["is_percent", "qualifier"]
DIMENSION_PAIR_KEY = ["is_percent", "qualifier_a", "qualifier_b"]
PARTIAL_MOMENTS_SCHEMA = """is_percent boolean, qualifier_a string, qualifier_b string, n bigint,
    unit_a double, unit_b double, mean_a double, mean_b double, squares_a double, squares_b double, products double"""


def compute_dimension_stats(attempts: DataFrame) -> DataFrame:
    """Compute the count, mean, stddev, min, max and exact median per dimension. Requires an `is_percent` column.

    All statistics are derived from counts per distinct score, which are partially aggregated before the shuffle.
    """
    counts = stage(
        explode_scores(attempts, "is_percent")
        .groupBy(*DIMENSION_KEY, "score")
        .agg(F.count("*").alias("n"))
    )
    # Dividing by a power of two loses no precision and keeps the sum from overflowing.
    mean = F.expr("sum(n * (score / pow(2, 64))) / sum(n) * pow(2, 64) AS mean_score")
    means = counts.groupBy(*DIMENSION_KEY).agg(
        mean, overflow_safe_divisor(F.max(F.abs("score"))).alias("unit")
    )
    cumulative_counts = with_running_totals(
        join_lookup(counts, means, DIMENSION_KEY, ["score"], reused=True),
        DIMENSION_KEY,
        ["score"],
        F.col("n"),
    )
    lower, upper = (
        value_at_rank("score", "n", F.expr(f"(total + {offset}) DIV 2"))
        for offset in (1, 2)
    )
    sum_of_squares = "if(min(score) = max(score), 0D, sum(n * pow(score / unit - mean_score / unit, 2)))"
    return cumulative_counts.groupBy(*DIMENSION_KEY).agg(
        F.sum("n").alias("n_scores"),
        F.min("mean_score").alias("mean_score"),
        F.expr(
            f"sqrt(try_divide({sum_of_squares}, sum(n) - 1)) * min(unit) AS stddev_score"
        ),
        F.min("score").alias("min_score"),
        (lower / 2 + upper / 2).alias("median_score"),
        F.max("score").alias("max_score"),
    )


def compute_correlations(
    attempts: DataFrame, qualifiers: Sequence[str], min_attempts: int = 30
) -> DataFrame:
    """Compute the Pearson correlation of each pair of dimensions, over the attempts that have both.

    `attempts` must have `is_percent` and `layout`; `qualifiers` lists all dimensions in byte order.
    Attempts are neither shuffled nor exploded into score pairs: each task aggregates its partition
    with matrix products and emits one partial aggregate per pair of dimensions.
    """
    qualifier_index = {name: i for i, name in enumerate(qualifiers)}

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments_by_scale = defaultdict(lambda: _PairMoments(len(qualifier_index)))
        for batch in filter(len, batches):
            vectors = Vectors(batch["scores"])
            boundaries = find_block_boundaries(
                pa.table(batch), ["is_percent", "layout"]
            )
            for start, stop in zip(boundaries, boundaries[1:]):
                dim_indices = [
                    qualifier_index[name] for name in batch["dimensions"][start].as_py()
                ]
                moments_by_scale[batch["is_percent"][start].as_py()].add(
                    dim_indices, vectors.matrix(np.arange(start, stop))
                )
        for is_percent, moments in moments_by_scale.items():
            yield moments.as_rows(is_percent, pa.array(list(qualifier_index)))

    rows = attempts.filter("n_dims > 1").select(
        "is_percent", "layout", "dimensions", "scores"
    )
    partial_moments = rows.sortWithinPartitions("layout", "is_percent").mapInArrow(
        compute_partial_moments, PARTIAL_MOMENTS_SCHEMA
    )

    # A pair of dimensions has at most one row per task.
    pair_window = Window.partitionBy(*DIMENSION_PAIR_KEY)
    n = F.col("n")
    a, b = (
        F.col(f"unit_{side}") / F.max(f"unit_{side}").over(pair_window) for side in "ab"
    )
    rescale_factors = {
        "mean_a": a,
        "mean_b": b,
        "squares_a": a * a,
        "squares_b": b * b,
        "products": a * b,
    }
    partial_moments = partial_moments.withColumns(
        {name: F.col(name) * factor for name, factor in rescale_factors.items()}
    )
    offsets = {
        f"offset_{side}": F.col(f"mean_{side}")
        - F.sum(n * F.col(f"mean_{side}")).over(pair_window)
        / F.sum(n).over(pair_window)
        for side in "ab"
    }

    def compute_centred_norm(side: str) -> Column:
        has_variance = f"max(squares_{side}) > 0 OR min(mean_{side}) < max(mean_{side})"
        return F.expr(
            f"if({has_variance}, sqrt(sum(squares_{side} + n * offset_{side} * offset_{side})), NULL)"
        )

    pearson = F.try_divide(
        F.expr("sum(products + n * offset_a * offset_b)"),
        compute_centred_norm("a") * compute_centred_norm("b"),
    )
    return (
        partial_moments.withColumns(offsets)
        .groupBy(*DIMENSION_PAIR_KEY)
        .agg(F.sum(n).alias("n_attempts"), pearson.alias("correlation"))
        .filter(F.col("n_attempts") >= min_attempts)
        .withColumn("correlation", round_for_ranking("correlation"))
    )


class _PairMoments:
    """Accumulator of central moments; entry [a, b] describes dimension a over the attempts that also have b.

    Uses the Chan-Golub-LeVeque update, which keeps a constant dimension's sum of squares at exactly 0. Each
    entry is scaled by its `unit`, which starts at 1 and grows only when a score's square would overflow.
    """

    def __init__(self, size: int) -> None:
        self.n, self.mean, self.squares, self.products = np.zeros((4, size, size))
        self.unit = np.ones((size, size))

    def add(self, dim_indices: Sequence[int], scores: np.ndarray) -> None:
        cells = np.ix_(dim_indices, dim_indices)
        batch_unit = 2.0 ** np.maximum(
            np.frexp(np.abs(scores).max(axis=0))[1] - MAX_SAFE_EXPONENT, 0
        )
        scores = scores / batch_unit
        unit = np.maximum(self.unit[cells], batch_unit[:, None])
        state_factor = self.unit[cells] / unit
        batch_factor = batch_unit[:, None] / unit
        if (state_factor < 1).any():
            self.unit[cells] = unit
            self.mean[cells] *= state_factor
            self.squares[cells] *= state_factor * state_factor
            self.products[cells] *= state_factor * state_factor.T
        mean = scores[0] + (scores - scores[0]).mean(axis=0)
        products = (scores - mean).T @ (scores - mean)
        delta = mean[:, None] * batch_factor - self.mean[cells]
        weight = len(scores) / (self.n[cells] + len(scores))
        self.squares[cells] += (
            products.diagonal()[:, None] * batch_factor * batch_factor
            + delta * delta * self.n[cells] * weight
        )
        self.products[cells] += (
            products * batch_factor * batch_factor.T
            + delta * delta.T * self.n[cells] * weight
        )
        self.mean[cells] += delta * weight
        self.n[cells] += len(scores)

    def as_rows(self, is_percent: bool, qualifiers: pa.Array) -> pa.RecordBatch:
        a, b = np.nonzero(np.triu(self.n, 1))
        return pa.record_batch(
            {
                "is_percent": np.full(len(a), is_percent),
                "qualifier_a": qualifiers.take(a),
                "qualifier_b": qualifiers.take(b),
                "n": self.n[a, b].astype(np.int64),
                "unit_a": self.unit[a, b],
                "unit_b": self.unit[b, a],
                "mean_a": self.mean[a, b],
                "mean_b": self.mean[b, a],
                "squares_a": self.squares[a, b],
                "squares_b": self.squares[b, a],
                "products": self.products[a, b],
            }
        )

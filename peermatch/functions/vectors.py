"""Arithmetic on score vectors. Sums are evaluated left to right, so results are bitwise reproducible."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from peermatch.rules import DEFAULT_RULES, Rules

NAME_SEPARATOR = "\0"


def mean_score(scores: Column | str) -> Column:
    """Return the mean of a vector, or null if it is empty."""
    return F.try_divide(
        F.aggregate(scores, F.lit(0.0), lambda acc, score: acc + score),
        F.array_size(scores),
    )


def max_abs_score(scores: Column | str) -> Column:
    return F.greatest(F.array_max(scores), -F.array_min(scores))


def layout_id(dimensions: Column | str) -> Column:
    """Hash a list of dimension names into a compact key that is cheaper to group and join on."""
    return F.md5(F.array_join(dimensions, NAME_SEPARATOR))


def scale_factor(is_percent: Column) -> Column:
    """Return the divisor that converts a score to the ten-point scale."""
    return F.when(is_percent, 10.0).otherwise(1.0)


def to_ten_point_scale(scores: Column, is_percent: Column) -> Column:
    """Convert percent scores to the ten-point scale, leaving other scores unchanged."""
    return F.when(
        is_percent, F.transform(scores, lambda score: score / 10.0)
    ).otherwise(scores)


def clip_to_ten_points(score: Column) -> Column:
    return F.least(F.greatest(score, F.lit(0.0)), F.lit(10.0))


def rescale_and_clip(scores: Column, is_percent: Column) -> Column:
    """Rescale as in `to_ten_point_scale` and clip out-of-range scores to [0, 10]."""
    return F.transform(
        scores, lambda score: clip_to_ten_points(score / scale_factor(is_percent))
    )


def align_scores(target_dims: Column, dimensions: Column, scores: Column) -> Column:
    """Align an attempt's scores to `target_dims`, with null for missing dimensions."""
    by_name = F.transform(
        target_dims,
        lambda name: F.get(scores, F.array_position(dimensions, name).cast("int") - 1),
    )
    return F.when(target_dims == dimensions, scores).otherwise(by_name)


def shared_abs_diffs(a: Column, b: Column) -> Column:
    """Return the absolute differences at positions where both vectors are non-null."""
    return F.array_compact(F.zip_with(a, b, lambda x, y: F.abs(x - y)))


def euclidean_norm(diffs: Column | str) -> Column:
    """Return the Euclidean (L2) norm of a vector of differences."""
    return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff))


def similarity(distance: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Convert a distance to a similarity percentage: 100 for equal vectors, approaching 0 as distance grows."""
    return 1.0 / (1.0 + rules.distance_weight * distance) * 100.0

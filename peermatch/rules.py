"""Similarity thresholds and row key formats used for matching."""

from __future__ import annotations

import math
from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Configuration for match criteria and match row keys.

    Attributes:
        max_diff: Maximum absolute difference allowed on any single dimension, inclusive.
        min_similarity: Similarity threshold in percent; a match must strictly exceed it.
        min_dims: Minimum scores per attempt; one attempt with fewer disqualifies its whole test.
        mean_ten: Minimum mean score to qualify in a ten-point test.
        mean_percent: Minimum mean score to qualify in a percent test.
        percent_above: A test is on the percent scale if any score exceeds this value.
        distance_weight: The ``w`` in ``similarity = 1 / (1 + w * distance) * 100``.
        user_width: Shorter user ids are right-padded to this many characters.
        user_pad: Padding character for user ids.
        salt_digits: Number of leading tenant id digits used to derive the salt.
        salt_buckets: Number of salt buckets; each salt is formatted as three digits.
        dim_prefix: Name prefix of the columns and cells that hold scores.
    """

    max_diff: float = 2.0
    min_similarity: float = 80.0
    min_dims: int = 10
    mean_ten: float = 7.0
    mean_percent: float = 70.0
    percent_above: float = 10.0
    distance_weight: float = 0.02
    user_width: int = 9
    user_pad: str = "*"
    salt_digits: int = 6
    salt_buckets: int = 256
    dim_prefix: str = "D_"

    def __post_init__(self) -> None:
        constraints = {
            "max_diff": (0 <= self.max_diff < math.inf, "a finite number, at least 0"),
            "min_similarity": (0 <= self.min_similarity <= 100, "between 0 and 100"),
            "min_dims": (self.min_dims >= 0, "at least 0"),
            "mean_ten": (math.isfinite(self.mean_ten), "a finite number"),
            "mean_percent": (math.isfinite(self.mean_percent), "a finite number"),
            "percent_above": (math.isfinite(self.percent_above), "a finite number"),
            "distance_weight": (
                0 < self.distance_weight < math.inf,
                "a finite number above 0",
            ),
            "user_width": (self.user_width >= 0, "at least 0"),
            "user_pad": (len(self.user_pad) == 1, "one character"),
            "salt_digits": (1 <= self.salt_digits <= 18, "between 1 and 18"),
            "salt_buckets": (1 <= self.salt_buckets <= 1000, "between 1 and 1000"),
            "dim_prefix": (bool(self.dim_prefix), "at least one character"),
        }
        for name, (is_valid, expected) in constraints.items():
            if not is_valid:
                raise ValueError(
                    f"{name} must be {expected}, got {getattr(self, name)!r}"
                )


DEFAULT_RULES = Rules()

"""Variants of the main job that each change one rule: which attempts are compared, or on what scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peermatch.functions.numbers import round_for_ranking
from peermatch.functions.vectors import to_ten_point_scale
from peermatch.operators.attempts import ATTEMPT_COLUMNS, PERSON_KEY, TEST_KEY
from peermatch.operators.groups import has_enough_dimensions
from peermatch.operators.joins import join_lookup
from peermatch.operators.ordering import (
    max_row_per_key,
    with_running_totals,
    value_at_rank,
)
from peermatch.operators.summaries import deduplicate_partners, count_matches_per_tile
from peermatch.rules import DEFAULT_RULES, Rules
from peermatch.sources.wide import LOAD_TIME
from peermatch.storage.scratch import stage


def get_latest_attempts(attempts: DataFrame) -> DataFrame:
    """Return the latest attempt per person and test by load time. Null load times count as the earliest."""
    return max_row_per_key(
        attempts.select(*ATTEMPT_COLUMNS, LOAD_TIME), PERSON_KEY, [LOAD_TIME, "row_key"]
    )


def qualify_top_fraction(
    attempts: DataFrame, fraction: float = 0.25, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Qualify attempts by rank within their test instead of a fixed mean threshold, keeping ties at the cutoff.

    Adds the test's `mean_limit` and `group_size`. The cutoff is computed from the counts of distinct
    means, which are partially aggregated before the shuffle.
    """
    mean_counts = stage(
        attempts.groupBy(*TEST_KEY, round_for_ranking("mean_score").alias("mean")).agg(
            F.count("*").alias("n"), F.min("n_dims").alias("min_dims")
        )
    )
    cutoff_rank = F.col("total") - F.ceil(F.col("total") * fraction) + 1
    cutoffs = (
        with_running_totals(mean_counts, TEST_KEY, ["mean"], weight=F.col("n"))
        .groupBy(*TEST_KEY)
        .agg(
            value_at_rank("mean", "n", cutoff_rank).alias("mean_limit"),
            F.sum(F.when(F.col("running") >= cutoff_rank, F.col("n"))).alias(
                "group_size"
            ),
            F.min("min_dims").alias("min_dims"),
        )
        .filter(has_enough_dimensions(rules))
    )
    attempts_with_cutoff = join_lookup(
        attempts, cutoffs, TEST_KEY, ["row_key"], reused=True
    )
    return attempts_with_cutoff.filter(
        round_for_ranking("mean_score") >= F.col("mean_limit")
    )


def normalize_score_scale(qualified: DataFrame) -> DataFrame:
    """Convert percentage scores to a ten-point scale so the difference limit is equally strict on both scales."""
    return qualified.withColumn(
        "scores", to_ten_point_scale(F.col("scores"), F.col("is_percent"))
    )


def count_similar_people(
    qualified: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the number of similar people (`n_similar`) and the `best_similarity` for every qualified person."""
    return (
        deduplicate_partners(count_matches_per_tile(qualified, rules))
        .unionByName(
            qualified.select(*PERSON_KEY, "is_percent"), allowMissingColumns=True
        )
        .groupBy(*PERSON_KEY)
        .agg(
            F.bool_or("is_percent").alias("is_percent"),
            F.expr("nvl(sum(n_similar), 0) AS n_similar"),
            F.max("similarity").alias("best_similarity"),
        )
    )

"""Entry points that run the matching queries against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peermatch.functions.vectors import similarity
from peermatch.matching.nearest import find_nearest_neighbours
from peermatch.matching.partners import (
    find_multi_test_pairs,
    get_top_partners,
    summarize_attempt_pairs,
)
from peermatch.matching.profiles import compute_retake_drift, similarity_to_profile
from peermatch.matching.sweep import sweep_thresholds
from peermatch.matching.variants import (
    get_latest_attempts,
    normalize_score_scale,
    count_similar_people,
    qualify_top_fraction,
)
from peermatch.operators.attempts import PERSON_KEY, TEST_KEY
from peermatch.operators.groups import qualify
from peermatch.operators.pairs import (
    PERSON_PAIR_KEY,
    best_per_person_pair,
    find_close_pairs,
    find_close_pairs_by_name,
    filter_matches,
    match_qualified_people,
)
from peermatch.sources.dataset import (
    load_attempts,
    load_qualified,
    read_attempts,
    read_table,
)
from peermatch.sources.wide import LOAD_TIME
from peermatch.storage.scratch import stage


def qualified_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-scoring attempts that are eligible for matching."""
    return load_qualified(spark, data_dir).select(
        "row_key", *PERSON_KEY, "n_dims", "mean_score", "is_percent"
    )


def close_attempt_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all qualified attempt pairs within the per-dimension difference limit, before filtering by similarity."""
    pairs = find_close_pairs(load_qualified(spark, data_dir), carry=["row_key"])
    return pairs.select(
        "row_key_a", "row_key_b", *PERSON_PAIR_KEY, "max_diff", "distance", "similarity"
    )


def similar_person_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published pair with its best-matching attempts and its similarity range across retakes."""
    return summarize_attempt_pairs(
        filter_matches(
            find_close_pairs(
                load_qualified(spark, data_dir), carry=["row_key"], merge_copies=True
            )
        )
    )


def approx_similar_pairs(
    spark: SparkSession, data_dir: str, recall: float = 0.98
) -> DataFrame:
    """Find similar pairs with no false positives, trading some recall for less shuffling on very large tests."""
    return match_qualified_people(load_qualified(spark, data_dir), recall=recall)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching attempt pairs, person pairs and tests for each stored threshold setting."""
    return sweep_thresholds(
        load_attempts(spark, data_dir),
        read_table(spark, data_dir, "threshold_settings"),
    )


def similarity_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar people with dimensions aligned by name, so a missing dimension does not shift the others."""
    return best_per_person_pair(
        filter_matches(
            find_close_pairs_by_name(load_qualified(spark, data_dir, "dimensions"))
        )
    )


def similarity_on_common_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count similar people per person after normalizing percentage scores to a ten-point scale."""
    return count_similar_people(normalize_score_scale(load_qualified(spark, data_dir)))


def similarity_with_adaptive_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar people within each test's top quartile, regardless of score scale."""
    pairs = filter_matches(
        find_close_pairs(
            qualify_top_fraction(load_attempts(spark, data_dir)),
            carry=["mean_limit"],
            merge_copies=True,
        )
    )
    best_pairs = best_per_person_pair(
        pairs.withColumnRenamed("mean_limit_a", "mean_limit"), "mean_limit"
    )
    return best_pairs.select(*PERSON_PAIR_KEY, "similarity", "mean_limit")


def similarity_of_latest_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar people using only their latest attempts, so earlier ones cannot match or disqualify a test."""
    latest_attempts = stage(get_latest_attempts(read_attempts(spark, data_dir)))
    pairs = filter_matches(
        find_close_pairs(qualify(latest_attempts), carry=["row_key"])
    )
    return pairs.select(*PERSON_PAIR_KEY, "row_key_a", "row_key_b", "similarity")


def top_similar_people(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each person's `k` most similar people per test, flagging mutual matches."""
    return get_top_partners(load_qualified(spark, data_dir), k)


def pairs_across_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of people who are similar in more than one of a tenant's tests."""
    attempts = load_attempts(spark, data_dir)
    return find_multi_test_pairs(match_qualified_people(qualify(attempts)), attempts)


def nearest_people(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Find each qualified attempt's `k` nearest people with the same test and dimensions, at any distance."""
    neighbours = find_nearest_neighbours(
        load_qualified(spark, data_dir, "layout"), [*TEST_KEY, "layout"], "user_id", k
    )
    return neighbours.select(
        "row_key",
        "place",
        "near_user_id",
        "distance",
        similarity(F.col("distance")).alias("similarity"),
    )


def approx_nearest_in_tenant(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Find the approximate nearest attempts by other people across a tenant's tests that share a questionnaire."""
    qualified = load_qualified(spark, data_dir, "layout")
    neighbours = find_nearest_neighbours(
        qualified, ["tenant_id", "is_percent", "layout"], "row_key", k, exact=False
    )
    return neighbours.select("row_key", "near_row_key", "place", "distance")


def fit_to_high_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each attempt's similarity to the average profile of its test's high scorers."""
    return similarity_to_profile(load_attempts(spark, data_dir, "dimensions"))


def retake_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score drift between a person's consecutive attempts at a test."""
    return compute_retake_drift(load_attempts(spark, data_dir, "dimensions", LOAD_TIME))

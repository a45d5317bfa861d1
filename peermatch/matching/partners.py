"""Views of matched pairs: attempt summaries, top matches per person, and matches across multiple tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peermatch.functions.numbers import round_for_ranking
from peermatch.operators.attempts import PERSON_KEY, TEST_KEY
from peermatch.operators.joins import join_lookup
from peermatch.operators.ordering import top_k_per_key
from peermatch.operators.pairs import PERSON_PAIR_KEY
from peermatch.operators.summaries import find_top_candidates
from peermatch.operators.tiles import join_many_to_many
from peermatch.rules import DEFAULT_RULES, Rules
from peermatch.storage.scratch import stage

TENANT_PAIR_KEYS = ["tenant_id", "user_a", "user_b"]


def summarize_attempt_pairs(attempt_pairs: DataFrame) -> DataFrame:
    """Return the match count, similarity range and best attempt pair for each pair of people."""
    best_pair = F.min(
        F.struct(-round_for_ranking("similarity"), "row_key_a", "row_key_b")
    )
    return attempt_pairs.groupBy(*PERSON_PAIR_KEY).agg(
        F.sum("n_pairs").alias("n_matches"),
        F.max("similarity").alias("best_similarity"),
        F.min("similarity").alias("worst_similarity"),
        best_pair["row_key_a"].alias("row_key_a"),
        best_pair["row_key_b"].alias("row_key_b"),
    )


def get_top_partners(
    qualified: DataFrame, k: int = 5, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each person's `k` most similar people, ranked by `place`, with an `is_mutual` flag."""
    candidates = find_top_candidates(qualified, k, rules).groupBy(
        *PERSON_KEY, "similar_user_id"
    )
    partners = candidates.agg(F.max("similarity").alias("similarity"))
    top_partners = top_k_per_key(
        partners,
        PERSON_KEY,
        [round_for_ranking("similarity").desc(), "similar_user_id"],
        k,
    )
    user_cols = ("user_id", "similar_user_id")
    pair_window = Window.partitionBy(
        *TEST_KEY, F.least(*user_cols), F.greatest(*user_cols)
    )
    return top_partners.withColumn("is_mutual", F.count("*").over(pair_window) == 2)


def find_multi_test_pairs(pairs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Find pairs of people who match in several of a tenant's tests, and count the tests both took."""
    multi_test_pairs = stage(
        pairs.groupBy(*TENANT_PAIR_KEYS)
        .agg(
            F.count("*").alias("n_similar_tests"),
            F.sort_array(F.collect_list("test_id")).alias("test_ids"),
            F.avg("similarity").alias("mean_similarity"),
        )
        .filter("n_similar_tests > 1")
    )
    pairs_with_counts = multi_test_pairs.join(
        _count_shared_tests(multi_test_pairs, attempts), TENANT_PAIR_KEYS
    )
    return pairs_with_counts.select(
        *TENANT_PAIR_KEYS,
        "n_similar_tests",
        "n_shared_tests",
        "test_ids",
        "mean_similarity",
    )


def _count_shared_tests(pairs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Count each pair's shared tests by expanding the person with fewer tests and semi-joining on the other."""
    join_keys = ["tenant_id", "user_id"]
    person_tests = stage(attempts.select(*PERSON_KEY).distinct())
    pair_members = pairs.selectExpr(
        *TENANT_PAIR_KEYS, "stack(2, user_a, user_b) AS user_id"
    )
    smaller_sides = (
        join_lookup(
            pair_members,
            person_tests.groupBy(*join_keys).count(),
            join_keys,
            TENANT_PAIR_KEYS,
        )
        .groupBy(*TENANT_PAIR_KEYS)
        .agg(F.min(F.struct("count", "user_id"))["user_id"].alias("user_id"))
    )
    probe_rows = join_many_to_many(person_tests, smaller_sides, join_keys).withColumn(
        "user_id", F.expr("if(user_id = user_a, user_b, user_a)")
    )
    shared_tests = join_lookup(
        probe_rows, person_tests, PERSON_KEY, TENANT_PAIR_KEYS, "left_semi"
    )
    return shared_tests.groupBy(*TENANT_PAIR_KEYS).agg(
        F.count("*").alias("n_shared_tests")
    )

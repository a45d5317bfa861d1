"""Compare attempts by dimension name with the test's high-scorer profile or the person's previous attempt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peermatch.functions.vectors import (
    euclidean_norm,
    align_scores,
    shared_abs_diffs,
    similarity,
)
from peermatch.operators.attempts import PERSON_KEY, TEST_KEY, explode_scores
from peermatch.operators.columns import prevent_filter_pushdown
from peermatch.operators.groups import is_high_scorer, qualify
from peermatch.operators.joins import join_lookup
from peermatch.operators.ordering import with_running_totals
from peermatch.rules import DEFAULT_RULES, Rules
from peermatch.sources.wide import LOAD_TIME


def similarity_to_profile(
    attempts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each attempt's similarity to the mean scores of its test's qualified attempts."""
    entries = F.sort_array(F.collect_list(F.struct("qualifier", "score")))
    profiles = (
        explode_scores(qualify(attempts, rules), *TEST_KEY, "is_percent")
        .groupBy(*TEST_KEY, "is_percent", "qualifier")
        .agg(F.avg("score").alias("score"))
        .groupBy(*TEST_KEY, "is_percent")
        .agg(
            F.struct(
                entries["qualifier"].alias("dimensions"),
                entries["score"].alias("scores"),
            ).alias("profile")
        )
    )
    attempts_with_diffs = join_lookup(
        attempts, profiles, TEST_KEY, ["row_key"]
    ).withColumn("gaps", _score_diffs_to("profile"))
    return (
        prevent_filter_pushdown(attempts_with_diffs, "gaps")
        .select(
            "row_key",
            *TEST_KEY,
            is_high_scorer(rules).alias("is_qualified"),
            F.array_size("gaps").alias("n_shared"),
            similarity(euclidean_norm("gaps"), rules).alias("similarity"),
        )
        .filter("n_shared > 0")
    )


def compute_retake_drift(
    attempts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the score drift between each retake and the person's previous attempt, ordered by load time."""
    attempt_struct = F.struct("row_key", "dimensions", "scores")
    retakes = with_running_totals(
        attempts, PERSON_KEY, [LOAD_TIME, "row_key"], carry=attempt_struct
    ).filter("running > 1")
    return retakes.withColumn("gaps", _score_diffs_to("previous")).select(
        "row_key",
        F.col("previous.row_key").alias("previous_row_key"),
        *PERSON_KEY,
        F.col("running").cast("int").alias("attempt_no"),
        F.array_size("gaps").alias("n_shared"),
        F.array_max("gaps").alias("max_diff"),
        F.when(
            F.array_size("gaps") > 0, similarity(euclidean_norm("gaps"), rules)
        ).alias("similarity"),
    )


def _score_diffs_to(reference_col: str) -> Column:
    reference_scores = align_scores(
        F.col("dimensions"),
        F.col(f"{reference_col}.dimensions"),
        F.col(f"{reference_col}.scores"),
    )
    return shared_abs_diffs(F.col("scores"), reference_scores)

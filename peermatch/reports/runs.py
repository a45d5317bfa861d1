"""Run diagnostics: which tests are compared, what they cost, and where rows are dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peermatch.functions.numbers import round_for_ranking
from peermatch.operators.attempts import (
    ATTEMPT_COLUMNS,
    PERSON_KEY,
    TEST_KEY,
    filter_invalid,
    filter_valid,
)
from peermatch.operators.groups import (
    compute_group_stats,
    has_enough_dimensions,
    qualify,
)
from peermatch.operators.joins import join_lookup
from peermatch.operators.pairs import find_close_pairs, find_near_misses
from peermatch.operators.summaries import count_pairs_per_band, count_matches_per_tile
from peermatch.rules import DEFAULT_RULES, Rules
from peermatch.storage.scratch import stage_with_metrics, stage

FUNNEL_STAGES = [
    "n_rows",
    "n_valid",
    "n_past_gate",
    "n_qualified",
    "n_matched",
    "n_result_rows",
]


def profile_tests(attempts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each test's size, scale and `status`: ``short``, ``too_few`` or ``compared``."""
    has_min_dims = has_enough_dimensions(rules)
    return compute_group_stats(
        attempts, rules, n_people=F.count_distinct("user_id")
    ).select(
        *TEST_KEY,
        "n_attempts",
        "n_people",
        "min_dims",
        "max_dims",
        "is_percent",
        F.when(has_min_dims, F.col("n_high")).otherwise(0).alias("n_qualified"),
        F.when(~has_min_dims, "short")
        .when(F.col("n_high") < 2, "too_few")
        .otherwise("compared")
        .alias("status"),
    )


def find_blocking_attempts(
    attempts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find attempts that prevent a test from being compared; `n_lost` counts those that would qualify without them.

    `fault` is ``short`` for too few scores, or ``stray_score`` for a score above the ten-point scale
    in a test where at most half of the complete attempts have such a score.
    """
    is_short = F.col("n_dims") < rules.min_dims
    exceeds_ten = F.col("top_score") > rules.percent_above
    is_mostly_percent = 2 * F.count_if(~is_short & exceeds_ten) > F.count_if(~is_short)
    n_qualified_percent = F.count_if(
        ~is_short & (F.col("mean_score") >= rules.mean_percent)
    )
    n_qualified_ten = F.count_if(
        ~is_short & ~exceeds_ten & (F.col("mean_score") >= rules.mean_ten)
    )
    test_stats = attempts.groupBy(*TEST_KEY).agg(
        is_mostly_percent.alias("is_mostly_percent"),
        F.when(is_mostly_percent, F.count_if(is_short))
        .otherwise(F.count_if(is_short | exceeds_ten))
        .alias("n"),
        F.when(is_mostly_percent, n_qualified_percent)
        .otherwise(n_qualified_ten)
        .alias("n_lost"),
    )
    fault = F.when(is_short, "short").when(
        exceeds_ten & ~F.col("is_mostly_percent"), "stray_score"
    )
    return (
        join_lookup(
            attempts, test_stats.filter("n > 0 AND n_lost > 1"), TEST_KEY, ["row_key"]
        )
        .select(
            "row_key",
            *PERSON_KEY,
            fault.alias("fault"),
            F.col("n").alias("n_spoilers"),
            "n_lost",
        )
        .filter("fault IS NOT NULL")
    )


def compute_pair_workload(qualified: DataFrame) -> DataFrame:
    """Compute each test's pair count and share of the total workload from its attempt counts."""
    per_test = (
        qualified.groupBy(*PERSON_KEY)
        .agg(F.count("*").alias("n"))
        .groupBy(*TEST_KEY)
        .agg(
            F.sum("n").alias("n_attempts"),
            F.count("*").alias("n_people"),
            F.expr("sum(n * (n - 1) DIV 2) AS same_person_pairs"),
        )
        .filter("n_attempts > 1")
        .withColumn(
            "compared_pairs",
            F.expr("n_attempts * (n_attempts - 1) DIV 2 - same_person_pairs"),
        )
    )
    staged = stage_with_metrics(
        per_test, total=F.sum(F.col("compared_pairs").cast("double"))
    )
    return staged.frame.withColumn(
        "work_share", F.col("compared_pairs") / (staged.figures["total"] or 1.0)
    )


def compute_funnel(validated: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the rows per tenant that reach each of the main job's `FUNNEL_STAGES`."""
    attempts = stage(
        validated.filter("tenant_id IS NOT NULL").select(*ATTEMPT_COLUMNS, "reason")
    )
    group_stats = stage(compute_group_stats(filter_valid(attempts), rules))
    has_min_dims = has_enough_dimensions(rules)
    rejected = filter_invalid(attempts).select("tenant_id", F.lit(1).alias("n_rows"))
    valid = group_stats.select(
        "tenant_id",
        F.col("n_attempts").alias("n_rows"),
        F.col("n_attempts").alias("n_valid"),
        F.when(has_min_dims, F.col("n_attempts")).alias("n_past_gate"),
        F.when(has_min_dims, F.col("n_high")).alias("n_qualified"),
    )
    matched = compute_match_totals(
        qualify(filter_valid(attempts), rules, group_stats), rules
    )
    counts = rejected.unionByName(valid, allowMissingColumns=True).unionByName(
        matched, allowMissingColumns=True
    )
    return counts.groupBy("tenant_id").agg(
        *(F.expr(f"nvl(sum({name}), 0) AS {name}") for name in FUNNEL_STAGES)
    )


def compute_match_totals(
    qualified: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each tenant's matched attempts (`n_matched`) and matched user pairs in both directions (`n_result_rows`)."""
    # The same attempt or (user, partner) pair can appear in several tiles; stack them to deduplicate both in one pass.
    stack_expr = """stack(2, row_key, NULL, n_copies, if(partner IS NULL, n_matches, 0), user_id, partner, 0L, 0L)
        AS (one, other, n_matched, n_unnamed)"""
    return (
        count_matches_per_tile(qualified, rules)
        .selectExpr(*TEST_KEY, stack_expr)
        .filter("n_matched > 0 OR other IS NOT NULL")
        .groupBy(*TEST_KEY, "one", "other", "n_matched")
        .agg(F.expr("if(other IS NULL, sum(n_unnamed), 1) AS n_result_rows"))
        .groupBy("tenant_id")
        .agg(
            F.sum("n_matched").alias("n_matched"),
            F.sum("n_result_rows").alias("n_result_rows"),
        )
    )


def compute_similarity_histogram(
    qualified: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count close pairs per scale and integer similarity `band`, with cumulative totals."""
    bands = (
        count_pairs_per_band(qualified, rules)
        .groupBy("is_percent", "band", *TEST_KEY)
        .agg(F.sum("n_pairs").alias("n_pairs"))
        .groupBy("is_percent", "band")
        .agg(F.sum("n_pairs").alias("n_pairs"), F.count("*").alias("n_groups"))
    )
    # Window partitions stay small: each scale has at most 101 bands.
    band_desc_window = Window.partitionBy("is_percent").orderBy(F.desc("band"))
    return bands.withColumn("n_at_or_above", F.sum("n_pairs").over(band_desc_window))


def compute_outcome_agreement(
    qualified: DataFrame, labels: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count close pairs with the same hiring decision per similarity `band`, and the number expected by chance.

    The chance baseline is the agreement rate over all pairs of labelled attempts by different users in the test.
    """
    labelled = stage(
        qualified.join(labels.filter("hired IS NOT NULL"), "row_key").drop("group_size")
    )
    users = labelled.groupBy(*PERSON_KEY).agg(
        F.expr("sum(double(hired)) AS yes"), F.expr("sum(double(NOT hired)) AS no")
    )
    n_disagreeing = "2 * (sum(yes) * sum(no) - sum(yes * no))"
    n_possible = "pow(sum(yes + no), 2) - sum(pow(yes + no, 2))"
    baselines = users.groupBy(*TEST_KEY).agg(
        F.expr("bigint(sum(yes + no)) AS group_size"),
        F.expr(f"1 - try_divide({n_disagreeing}, {n_possible}) chance"),
    )
    with_baseline = join_lookup(labelled, baselines, TEST_KEY, ["row_key"], reused=True)
    pairs = find_close_pairs(
        with_baseline, rules, carry=["is_percent", "hired", "chance"], merge_copies=True
    )
    return pairs.groupBy(
        F.col("is_percent_a").alias("is_percent"), _similarity_band()
    ).agg(
        F.expr("sum(n_pairs) AS n_pairs"),
        F.expr("sum(if(hired_a = hired_b, n_pairs, 0)) AS n_agreeing"),
        F.expr("sum(n_pairs * chance_a) AS n_by_chance"),
    )


def summarise_near_misses(
    qualified: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each dimension, count the pairs that exceed `max_diff` on it alone and compute their mean difference."""
    by_position = (
        find_near_misses(qualified, rules, carry=["is_percent", "layout"])
        .groupBy(
            *TEST_KEY,
            F.col("is_percent_a").alias("is_percent"),
            F.col("layout_a").alias("layout"),
            "widest_position",
        )
        .agg(
            F.sum("n_pairs").alias("n"), F.expr("sum(n_pairs * max_diff) AS total_diff")
        )
    )
    layouts = qualified.select("layout", "dimensions").distinct()
    return (
        join_lookup(stage(by_position), layouts, ["layout"], TEST_KEY)
        .groupBy(
            "is_percent", F.get("dimensions", "widest_position").alias("qualifier")
        )
        .agg(
            F.sum("n").alias("n_pairs"),
            F.count_distinct(*TEST_KEY).alias("n_groups"),
            (F.sum("total_diff") / F.sum("n")).alias("mean_diff"),
        )
    )


def _similarity_band() -> Column:
    return F.floor(round_for_ranking("similarity")).cast("int").alias("band")

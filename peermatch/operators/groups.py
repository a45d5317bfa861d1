"""Per-test statistics and the eligibility filters that select attempts for comparison.

Statistics use partial aggregation before the shuffle and are joined back to the
attempts, so no task ever holds an entire test.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peermatch.operators.attempts import TEST_KEY, stage_valid
from peermatch.operators.joins import join_lookup
from peermatch.rules import DEFAULT_RULES, Rules


def compute_group_stats(
    attempts: DataFrame, rules: Rules = DEFAULT_RULES, **extra_aggs: Column
) -> DataFrame:
    """Return one row per test with its attempt count, min and max dimensions, scale and high-scorer count."""
    is_percent = F.bool_or(
        F.coalesce(F.col("top_score") > rules.percent_above, F.lit(False))
    )
    mean = F.col("mean_score")
    n_high = F.when(is_percent, F.count_if(mean >= rules.mean_percent)).otherwise(
        F.count_if(mean >= rules.mean_ten)
    )
    return attempts.groupBy(*TEST_KEY).agg(
        F.count("*").alias("n_attempts"),
        F.min("n_dims").alias("min_dims"),
        F.max("n_dims").alias("max_dims"),
        is_percent.alias("is_percent"),
        n_high.alias("n_high"),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )


def has_enough_dimensions(rules: Rules = DEFAULT_RULES) -> Column:
    """Check that every attempt of a test has at least `rules.min_dims` scores. Applies to group stats."""
    return F.col("min_dims") >= rules.min_dims


def is_high_scorer(rules: Rules = DEFAULT_RULES) -> Column:
    """Check that an attempt's mean score meets the threshold for its test's scale. Requires `is_percent`."""
    return F.col("mean_score") >= F.when(
        F.col("is_percent"), rules.mean_percent
    ).otherwise(rules.mean_ten)


def with_scale(attempts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add `is_percent`, which indicates whether the attempt's test uses a percentage scale."""
    scales = compute_group_stats(attempts, rules).select(*TEST_KEY, "is_percent")
    return join_lookup(attempts, scales, TEST_KEY, ["row_key"], reused=True)


def qualify(
    attempts: DataFrame,
    rules: Rules = DEFAULT_RULES,
    group_stats: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the high-scoring attempts of tests that have enough dimensions.

    Adds the test's `is_percent`, `min_dims` and `group_size` (its number of high scorers).
    Pass a subset of the `compute_group_stats` output as `group_stats` to consider only those tests,
    and list any additional stats columns to include in `keep`.
    """
    group_stats = (
        compute_group_stats(attempts, rules) if group_stats is None else group_stats
    )
    eligible_tests = group_stats.filter(
        has_enough_dimensions(rules) & (F.col("n_high") > 0)
    ).select(
        *TEST_KEY, "is_percent", "min_dims", F.col("n_high").alias("group_size"), *keep
    )
    candidates = attempts.filter(
        F.col("mean_score") >= min(rules.mean_ten, rules.mean_percent)
    )
    return join_lookup(
        candidates, eligible_tests, TEST_KEY, ["row_key"], reused=True
    ).filter(is_high_scorer(rules))


def qualify_validated(
    validated: DataFrame,
    *extra_columns: str,
    rules: Rules = DEFAULT_RULES,
    rejects: str | None = None,
    label: str = "",
) -> DataFrame:
    """Compute ``qualify(stage_valid(validated))`` without staging vectors that cannot qualify on any scale."""
    masked = mask_low_scores(validated, *extra_columns, rules=rules)
    return qualify(
        stage_valid(masked, *extra_columns, rejects=rejects, label=label), rules
    )


def mask_low_scores(
    validated: DataFrame, *extra_columns: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Null `scores` and `extra_columns` for attempts that cannot qualify on any scale. They still count in group stats."""
    is_percent = F.col("top_score") > rules.percent_above
    min_threshold = F.when(is_percent, rules.mean_percent).otherwise(
        min(rules.mean_ten, rules.mean_percent)
    )
    may_qualify = F.col("mean_score") >= min_threshold
    return validated.withColumns(
        {name: F.when(may_qualify, F.col(name)) for name in ("scores", *extra_columns)}
    )

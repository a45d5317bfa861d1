"""Estimates for capacity planning: result size, score quantiles, distinct user counts and key ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peermatch.operators.attempts import TEST_KEY
from peermatch.operators.joins import join_lookup, with_join_hint
from peermatch.operators.ordering import with_global_rank
from peermatch.operators.pairs import find_close_pairs, filter_matches
from peermatch.rules import DEFAULT_RULES, Rules
from peermatch.sources.wide import LOAD_TIME
from peermatch.storage.scratch import stage_with_metrics

SAMPLE_GROWTH = 4
# An estimate has converged once this many standard errors fit within the error tolerance.
STANDARD_ERRORS = 3
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2 ** 14 HyperLogLog registers give a standard error under 1%; small counts are nearly exact.
SKETCH_BITS = 14


def estimate_match_counts(
    qualified: DataFrame,
    rules: Rules = DEFAULT_RULES,
    sample_size: int = 3000,
    tenant_error: float = 0.2,
    total_error: float = 0.05,
    least_error: float = 30.0,
) -> DataFrame:
    """Estimate the number of matching attempt pairs per tenant without comparing all pairs in large tests.

    The relative error tolerance is `tenant_error` per tenant and `total_error` overall, each with an absolute
    floor of `least_error` matches. Matches are counted in a deterministic sample of each test and extrapolated.
    A test that exceeds its share of either variance budget is resampled with a larger sample size. A small
    sample is therefore enough for tests with many matches, and for tests with too few to matter.
    """
    aggregates = {
        "estimated": F.sum("estimate"),
        "n_sampled": F.count_if(F.col("variance") > 0),
    }

    def compute_variance_budget(
        relative_error: float, estimated: Column, n_sampled: Column
    ) -> Column:
        share = (
            F.col("estimate") / F.greatest(estimated, F.lit(1))
            + 1 / F.greatest(n_sampled, F.lit(1))
        ) / 2
        return (
            share
            * (
                F.greatest(relative_error * estimated, F.lit(least_error))
                / STANDARD_ERRORS
            )
            ** 2
        )

    test_estimates = stage_with_metrics(
        _estimate(qualified, rules, sample_size), **aggregates
    )
    while test_estimates.figures["n_sampled"]:
        tenant_totals = test_estimates.frame.groupBy("tenant_id").agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        global_budget = compute_variance_budget(
            total_error, *map(F.lit, test_estimates.figures.values())
        )
        exceeds_budget = F.col("variance") > F.least(
            global_budget,
            compute_variance_budget(tenant_error, *map(F.col, aggregates)),
        )
        tests_to_resample = stage_with_metrics(
            join_lookup(test_estimates.frame, tenant_totals, ["tenant_id"], TEST_KEY)
            .filter(exceeds_budget)
            .select(*TEST_KEY)
        )
        if not tests_to_resample.n_rows:
            break
        sample_size *= SAMPLE_GROWTH
        refined_estimates = _estimate(
            join_lookup(
                qualified, tests_to_resample, TEST_KEY, ["row_key"], reused=True
            ),
            rules,
            sample_size,
        )
        test_estimates = stage_with_metrics(
            test_estimates.frame.join(
                with_join_hint(tests_to_resample), TEST_KEY, "left_anti"
            ).unionByName(refined_estimates),
            **aggregates,
        )
    return test_estimates.frame.groupBy("tenant_id").agg(
        F.sum("n_qualified").alias("n_qualified"),
        F.expr("bigint(rint(sum(estimate))) AS estimated_matches"),
    )


def _estimate(qualified: DataFrame, rules: Rules, sample_size: int) -> DataFrame:
    sample = qualified.filter(
        F.pmod(F.xxhash64(F.lit("sample"), "row_key"), F.col("group_size"))
        < sample_size
    )
    counts = [
        F.max("group_size").alias("n_qualified"),
        F.count("*").alias("group_size"),
    ]
    sizes = stage_with_metrics(sample.groupBy(*TEST_KEY).agg(*counts))
    sample = join_lookup(
        sample.drop("group_size"), sizes, TEST_KEY, ["row_key"], reused=True
    )
    degree_stats = (
        filter_matches(find_close_pairs(sample, rules, carry=["row_key"]), rules)
        .selectExpr(*TEST_KEY, "stack(2, row_key_a, row_key_b) AS row_key")
        .groupBy(*TEST_KEY, "row_key")
        .agg(F.count("*").cast("double").alias("degree"))
        .groupBy(*TEST_KEY)
        .agg(
            F.expr("sum(degree) / 2 AS n_matches"),
            F.expr("sum(degree * degree) AS squares"),
        )
    )
    # The count is a U-statistic, whose variance is derived from the variance of the per-attempt match counts.
    # Add a pseudocount of one match, since a sample with no matches is weak evidence that there are none.
    variance = "(1 - group_size / n_qualified) * (2 + nvl(squares - 4 * n_matches * n_matches / group_size, 0))"
    scale = "n_qualified / group_size * (n_qualified - 1) / greatest(group_size - 1, 1)"
    return sizes.frame.join(degree_stats, TEST_KEY, "left").selectExpr(
        *TEST_KEY,
        "n_qualified",
        f"nvl(n_matches, 0) * {scale} AS estimate",
        f"{variance} * pow({scale}, 2) AS variance",
    )


def estimate_mean_score_quantiles(
    attempts: DataFrame, percentiles: tuple[int, ...] = (25, 50, 75, 90)
) -> DataFrame:
    """Estimate percentiles of the mean score per tenant and scale, using mergeable quantile sketches."""
    quantiles = F.percentile_approx(
        "mean_score",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return attempts.groupBy("tenant_id", "is_percent").agg(
        F.count("*").alias("n_attempts"),
        *(
            quantiles[i].alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ),
    )


def estimate_people_per_month(attempts: DataFrame) -> DataFrame:
    """Estimate distinct users per tenant and `load_month`; the ``all`` row merges the monthly HLL sketches."""
    month = F.coalesce(
        F.regexp_substr(LOAD_TIME, F.lit(r"\A[0-9]{4}-[0-9]{2}")), F.lit("unknown")
    )
    return (
        attempts.groupBy("tenant_id", month.alias("month"))
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS).alias("people"),
        )
        .selectExpr("*", "stack(2, month, 'all') AS load_month")
        .groupBy("tenant_id", "load_month")
        .agg(
            F.sum("n").alias("n_attempts"),
            F.hll_sketch_estimate(F.hll_union_agg("people")).alias("approx_people"),
        )
    )


def compute_balanced_key_ranges(table: DataFrame, n_ranges: int = 256) -> DataFrame:
    """Split a table's keys into contiguous ranges whose sizes differ by at most one."""
    ranked, n_keys = with_global_rank(table.select("row_key"), ["row_key"])
    range_no = F.expr(
        f"int(rank * {min(n_ranges, n_keys)} DIV {max(n_keys, 1)}) AS range_no"
    )
    return ranked.groupBy(range_no).agg(
        F.min("row_key").alias("first_key"),
        F.max("row_key").alias("last_key"),
        F.count("*").alias("n_rows"),
    )

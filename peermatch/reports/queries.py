"""Entry points that run each report against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peermatch.operators.groups import with_scale
from peermatch.reports import dimensions, estimates, quality, runs
from peermatch.rules import DEFAULT_RULES
from peermatch.sources.dataset import (
    SCORES,
    load_attempts,
    load_qualified,
    read_attempts,
    read_validated,
    read_table,
    read_wide,
)
from peermatch.sources.wide import dimension_names


def group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each test's size, scale, qualified attempt count and comparison status."""
    return runs.profile_tests(read_attempts(spark, data_dir))


def group_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the possible pairs in each test to identify the tests that dominate a run."""
    return runs.compute_pair_workload(load_qualified(spark, data_dir))


def tenant_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each tenant's rows at every stage of the main job to show where they are dropped."""
    return runs.compute_funnel(read_validated(spark, data_dir))


def similarity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the similarity distribution per scale and the number of pairs at or above each threshold."""
    return runs.compute_similarity_histogram(load_qualified(spark, data_dir))


def blocking_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dimensions that are the only reason an otherwise close pair fails the `max_diff` check."""
    return runs.summarise_near_misses(
        load_qualified(spark, data_dir, "layout", "dimensions")
    )


def blocking_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incomplete or mis-scaled attempts that block a whole test's results, and their impact."""
    return runs.find_blocking_attempts(load_attempts(spark, data_dir))


def hiring_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and chance agreement between hiring decisions, by similarity band."""
    return runs.compute_outcome_agreement(
        load_qualified(spark, data_dir), read_table(spark, data_dir, "hiring_labels")
    )


def dimension_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null, unparseable and out-of-range cells, and distinct tenants, for each dimension column."""
    return quality.profile_cell_quality(
        read_wide(spark, data_dir), read_table(spark, data_dir, "dimension_list")
    )


def unlisted_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: dimensions that a scan of the known columns would miss."""
    raw_rows = read_table(spark, data_dir, "raw_score_rows")
    return quality.detect_dimension_drift(
        raw_rows, read_table(spark, data_dir, "dimension_list")
    )


def misaligned_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tests where comparing scores by position would pair up different dimensions."""
    return quality.find_mixed_layouts(read_attempts(spark, data_dir))


def identical_score_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct users with identical scores in a test, a sign of copied or careless answers."""
    return quality.find_shared_score_vectors(read_attempts(spark, data_dir))


def lookback_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving attempts that a nightly incremental read would miss, per lookback length."""
    return quality.compute_lookback_coverage(
        read_table(spark, data_dir, "score_changes")
    )


def dimension_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics per dimension and scale to show where a single `max_diff` is strict or lenient."""
    return dimensions.compute_dimension_stats(
        with_scale(load_attempts(spark, data_dir, "dimensions"))
    )


def dimension_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate co-occurring dimensions to find those effectively double-counted in the distance."""
    attempts = with_scale(load_attempts(spark, data_dir, "layout", "dimensions"))
    return dimensions.compute_correlations(
        attempts, dimension_names(read_table(spark, data_dir, SCORES))
    )


def estimate_result_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tenant's match count to plan storage and identify hot salt buckets."""
    return estimates.estimate_match_counts(load_qualified(spark, data_dir))


def approx_mean_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean score percentiles per tenant and scale to help tune the mean score threshold."""
    attempts = with_scale(load_attempts(spark, data_dir))
    return estimates.estimate_mean_score_quantiles(
        attempts.filter(F.col("n_dims") >= DEFAULT_RULES.min_dims)
    )


def approx_distinct_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users assessed by each tenant, per load month and overall."""
    return estimates.estimate_people_per_month(read_attempts(spark, data_dir))


def balanced_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stored pair keys into balanced ranges, since a large tenant makes its salt range a hotspot."""
    return estimates.compute_balanced_key_ranges(
        read_table(spark, data_dir, "stored_pairs")
    )

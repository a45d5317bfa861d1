"""Data quality reports: unparseable cells, schema drift, mixed layouts, duplicate score vectors and late data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peermatch.functions.numbers import parse_score
from peermatch.operators.attempts import TEST_KEY
from peermatch.operators.joins import join_lookup
from peermatch.rules import DEFAULT_RULES, Rules
from peermatch.sources.changes import PUT
from peermatch.sources.raw_rows import DATA_FAMILY
from peermatch.sources.wide import LOAD_TIME, dimension_names, to_text_attempts
from peermatch.storage.scratch import stage

LOWEST_SCORE, HIGHEST_SCORE = 0, 100


def profile_cell_quality(
    scores: DataFrame, dimension_list: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count non-null, unparseable and out-of-range cells, and distinct tenants, for each dimension column."""
    cells = (
        to_text_attempts(scores, rules)
        .select(
            "tenantid",
            F.inline_outer(F.arrays_zip("dimensions", "score_texts")).alias(
                "qualifier", "text"
            ),
        )
        .withColumn("score", parse_score(F.col("text")))
    )
    count_exprs = {
        "n_filled": F.count("text"),
        "n_unreadable": F.count("text") - F.count("score"),
        "n_out_of_range": F.count_if(
            ~F.col("score").between(LOWEST_SCORE, HIGHEST_SCORE)
        ),
        "n_tenants": F.count_distinct("tenantid"),
    }
    cell_stats = cells.groupBy("qualifier").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    names = F.lit(dimension_names(scores, rules)).cast("array<string>")
    qualifiers = scores.sparkSession.range(1, numPartitions=1).select(
        F.explode(names).alias("qualifier")
    )
    dimensions = join_lookup(
        qualifiers, dimension_list, ["qualifier"], ["qualifier"], "left"
    )
    return dimensions.join(cell_stats, "qualifier", "left").fillna(0, list(count_exprs))


def detect_dimension_drift(
    raw_rows: DataFrame, dimension_list: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find qualifiers that match the dimension prefix but are not in `dimension_list`, and when they were seen."""
    cells = (
        raw_rows.select(
            "row_key",
            F.inline(
                F.arrays_zip("cells.col_family", "cells.qualifier", "cells.version_ms")
            ),
        )
        .filter(F.col("col_family") == DATA_FAMILY)
        .filter(F.col("qualifier").startswith(rules.dim_prefix))
    )
    unlisted = join_lookup(
        cells,
        dimension_list.select("qualifier"),
        ["qualifier"],
        ["row_key"],
        "left_anti",
    )
    return unlisted.groupBy("qualifier").agg(
        F.count_distinct("row_key").alias("n_rows"),
        F.count("*").alias("n_cells"),
        F.min("version_ms").alias("first_version_ms"),
        F.max("version_ms").alias("last_version_ms"),
    )


def find_mixed_layouts(attempts: DataFrame) -> DataFrame:
    """Find tests whose attempts have different dimensions, which misaligns their score vectors."""
    layouts = stage(
        attempts.groupBy(*TEST_KEY, "dimensions").agg(F.count("*").alias("n"))
    )
    mixed_tests = (
        layouts.groupBy(*TEST_KEY)
        .agg(
            F.sum("n").alias("n_attempts"),
            F.count("*").alias("n_layouts"),
            F.count_distinct(F.size("dimensions")).alias("n_lengths"),
            (F.sum("n") - F.max("n")).alias("n_off_layout"),
        )
        .filter("n_layouts > 1")
    )
    dim_counts = (
        layouts.select(*TEST_KEY, F.explode("dimensions").alias("name"))
        .groupBy(*TEST_KEY, "name")
        .count()
    )
    # Force a sort-merge join: name arrays compress so well that Spark, estimating from file size, would broadcast them.
    unshared = dim_counts.join(mixed_tests.hint("merge"), TEST_KEY).filter(
        F.col("count") < F.col("n_layouts")
    )
    return unshared.groupBy(*mixed_tests.columns).agg(
        F.sort_array(F.collect_list("name")).alias("unshared_dimensions")
    )


def find_shared_score_vectors(
    attempts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find groups of distinct users with identical score vectors in the same test.

    Attempts are pre-aggregated per user, so `collect_list` buffers only the ids that appear in the result.
    """
    vector_key = [*TEST_KEY, "layout", "scores"]
    return (
        attempts.filter(F.col("n_dims") >= rules.min_dims)
        .groupBy(*vector_key, "user_id")
        .agg(F.min("row_key").alias("row_key"), F.count("*").alias("n"))
        .groupBy(*vector_key)
        .agg(
            F.min("row_key").alias("first_row_key"),
            F.sum("n").alias("n_attempts"),
            F.sort_array(F.collect_list("user_id")).alias("user_ids"),
        )
        .filter("size(user_ids) > 1")
        .selectExpr(
            "first_row_key",
            *TEST_KEY,
            "n_attempts",
            "user_ids",
            "array_min(scores) = array_max(scores) is_flat",
        )
    )


def compute_lookback_coverage(feed: DataFrame, max_days: int = 14) -> DataFrame:
    """For each lookback length, count the puts that the first nightly run after their arrival would read."""
    puts = (
        feed.filter(F.col("change_type") == PUT)
        .select("change_id", "received_at", LOAD_TIME)
        .distinct()
    )

    def build_count_expr(days: int) -> str:
        return f"count_if({LOAD_TIME} >= string(date(received_at) + 1 - {days}) || ' 00:00:00.000')"

    totals = puts.selectExpr(
        f"array({', '.join(build_count_expr(days) for days in range(max_days + 1))}) AS n_from",
        f"count({LOAD_TIME}) AS n_stamped",
        "count(*) AS n_puts",
    )
    return totals.selectExpr(
        "*", f"explode(sequence(1, {max_days})) AS lookback_days"
    ).selectExpr(
        "lookback_days",
        "n_from[lookback_days] - n_from[0] AS n_caught",
        "n_stamped - n_from[lookback_days] AS n_too_old",
        "n_from[0] AS n_too_new",
        "n_puts - n_stamped AS n_unstamped",
    )

"""Backfill any number of missed nightly runs with a single similarity join.

Each attempt version is tagged with the nights on which a run would have compared it: it was the current
version, its test was updated and met the minimum dimension count, and it qualified. A matching pair of
versions would last have been written on the latest night they have in common.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peermatch.operators.attempts import TEST_KEY, validate_attempts, stage_valid
from peermatch.operators.joins import join_lookup
from peermatch.operators.ordering import max_row_per_key
from peermatch.operators.pairs import PERSON_PAIR_KEY, find_close_pairs, filter_matches
from peermatch.plans.scores import CHANGE_ORDER
from peermatch.rules import DEFAULT_RULES, Rules
from peermatch.sources.changes import parse_changes
from peermatch.sources.scans import LoadWindow
from peermatch.sources.wide import LOAD_TIME, validate_wide
from peermatch.storage.scratch import stage
from peermatch.storage.tables import DELETED_COLUMN

# Nights are days since the Unix epoch. These sentinels mark the initial full run and an open-ended interval.
START, NEVER = -(2**31) + 1, 2**31 - 1
EPOCH = datetime(1970, 1, 1)


def simulate_nightly_runs(
    scores: DataFrame,
    change_feed: DataFrame,
    lookback_days: int,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the pairs that a full run, then a nightly run after each day in `change_feed`, would have stored.

    Each pair has the `similarity` and `last_run_at` of the last run that found it. `last_run_at` is null
    for the full run.
    """
    change_feed = change_feed.withColumn(
        "since", F.unix_date(F.col("received_at").cast("date")) + 1
    )
    nights = sorted(
        night for (night,) in change_feed.select("since").distinct().collect()
    )
    versions = stage(_build_attempt_versions(scores, change_feed, rules))
    with_runs = join_lookup(
        versions,
        _get_runs_per_test(versions, nights, lookback_days, rules),
        TEST_KEY,
        ["row_key"],
    )
    eligible_runs = F.filter(
        "runs",
        lambda run: _is_current(run.night) & (F.col("mean_score") >= run.mean_limit),
    )
    qualified = stage(
        with_runs.withColumn("nights", eligible_runs["night"])
        .drop("runs")
        .filter(F.size("nights") > 0)
    )
    pairs = filter_matches(
        find_close_pairs(qualified, rules, carry=["nights"], merge_copies=True), rules
    )
    night = F.array_max(F.array_intersect("nights_a", "nights_b")).alias("night")
    dated_pairs = pairs.select(*PERSON_PAIR_KEY, night, "similarity").filter(
        "night IS NOT NULL"
    )
    latest_pairs = max_row_per_key(
        dated_pairs, PERSON_PAIR_KEY, ["night", "similarity"]
    )
    run_timestamp = F.date_from_unix_date(F.nullif("night", F.lit(START))).cast(
        "timestamp_ntz"
    )
    return latest_pairs.select(
        *PERSON_PAIR_KEY, "similarity", run_timestamp.alias("last_run_at")
    )


def _build_attempt_versions(
    scores: DataFrame, change_feed: DataFrame, rules: Rules
) -> DataFrame:
    """Return each valid attempt version visible to any run, with its validity interval [`since`, `until`)."""
    nightly_changes = max_row_per_key(
        parse_changes(change_feed, rules, "since"), ["row_key", "since"], CHANGE_ORDER
    )
    key_window = Window.partitionBy("row_key").orderBy("since")
    change_order = F.struct(*CHANGE_ORDER)
    applied_changes = stage(
        nightly_changes.withColumn("newest", F.max(change_order).over(key_window))
        .filter(change_order == F.col("newest"))
        .withColumn("until", F.lead("since", 1, NEVER).over(key_window))
    )
    first_change = applied_changes.groupBy("row_key").agg(F.min("since").alias("until"))
    initial_versions = stage_valid(validate_wide(scores, rules), LOAD_TIME).join(
        first_change, "row_key", "left"
    )
    new_versions = stage_valid(
        validate_attempts(applied_changes.filter(~F.col(DELETED_COLUMN)), rules),
        LOAD_TIME,
        "since",
        "until",
    )
    return new_versions.unionByName(
        initial_versions.fillna({"until": NEVER}).withColumn("since", F.lit(START))
    )


def _get_runs_per_test(
    versions: DataFrame, nights: list[int], lookback_days: int, rules: Rules
) -> DataFrame:
    """Return each test's `group_size` and `runs`, the nights it would have been processed with their `mean_limit`."""
    windows = [
        vars(LoadWindow.looking_back(lookback_days, EPOCH + timedelta(night)))
        for night in nights
    ]
    runs_json = json.dumps(
        [
            {"night": START},
            *({"night": night, **window} for night, window in zip(nights, windows)),
        ]
    )
    all_runs = F.from_json(
        F.lit(runs_json), "array<struct<night: int, begin: string, end: string>>"
    )
    load_time = F.col(LOAD_TIME)
    covering_runs = F.filter(
        all_runs,
        lambda run: run.begin.isNull()
        | (load_time >= run.begin) & (load_time < run.end),
    )
    mean_limit = F.when(
        F.max("top_score") > rules.percent_above, rules.mean_percent
    ).otherwise(rules.mean_ten)
    return (
        # Pre-aggregate the versions before exploding them by night.
        versions.groupBy(
            *TEST_KEY, "since", "until", covering_runs["night"].alias("touches")
        )
        .agg(
            F.count("*").alias("n"),
            F.min("n_dims").alias("min_dims"),
            F.max("top_score").alias("top_score"),
        )
        .withColumn("group_size", F.sum("n").over(Window.partitionBy(*TEST_KEY)))
        .withColumn("night", F.explode(F.filter(all_runs["night"], _is_current)))
        .groupBy(*TEST_KEY, "group_size", "night")
        .agg(
            mean_limit.alias("mean_limit"),
            F.min("min_dims").alias("min_dims"),
            F.bool_or(F.array_contains("touches", F.col("night"))).alias("is_touched"),
        )
        .filter(F.col("is_touched") & (F.col("min_dims") >= rules.min_dims))
        .groupBy(*TEST_KEY, "group_size")
        .agg(
            F.sort_array(F.collect_list(F.struct("night", "mean_limit"))).alias("runs")
        )
    )


def _is_current(night: Column) -> Column:
    return (F.col("since") <= night) & (night < F.col("until"))

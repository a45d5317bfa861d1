"""Incrementally recompute only the tests whose attempts have changed.

A test is the unit of recomputation: one new attempt can make the test fail the minimum dimension
check or change its score scale, which affects pairs of users whose own attempts are unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peermatch.functions.keys import normalize_test_id
from peermatch.operators.attempts import TEST_KEY, validate_attempts, stage_valid
from peermatch.operators.groups import compute_group_stats, qualify
from peermatch.operators.joins import join_lookup
from peermatch.operators.ordering import max_row_per_key
from peermatch.operators.pairs import PERSON_PAIR_KEY, match_qualified_people
from peermatch.operators.results import build_result_rows
from peermatch.plans.scores import CHANGE_ORDER
from peermatch.plans.store import SIMILARITY_TOLERANCE
from peermatch.rules import DEFAULT_RULES, Rules
from peermatch.sources.changes import parse_changes
from peermatch.sources.raw_rows import decode, validate_decoded, with_test_and_time
from peermatch.sources.scans import LoadWindow
from peermatch.sources.wide import LOAD_TIME, validate_wide
from peermatch.storage.scratch import stage
from peermatch.storage.tables import DELETED_COLUMN


def find_pairs_in_updated_tests(
    scores: DataFrame,
    window: LoadWindow,
    rejects_path: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the matching user pairs for tests that received a valid attempt in the load window.

    `scores` is either the wide table or raw rows. Tests are selected using only ids and load times, so
    scores are parsed only for the updated tests.
    """
    is_raw = "cells" in scores.columns
    if not window.is_unbounded:
        rows = with_test_and_time(scores) if is_raw else scores
        scores = filter_by_tests(rows, rows.filter(window.contains()))
    validated = (
        validate_decoded(decode(scores, rules), rules)
        if is_raw
        else validate_wide(scores, rules)
    )
    attempts = stage_valid(validated, LOAD_TIME, rejects=rejects_path)
    updated_tests = compute_group_stats(
        attempts, rules, is_touched=F.bool_or(window.contains())
    ).filter("is_touched")
    return match_qualified_people(qualify(attempts, rules, updated_tests), rules)


def pair_changes(
    scores: DataFrame, change_feed: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the user pairs that a feed of score changes would ``insert``, ``update`` or ``delete``."""
    latest_changes = stage(
        max_row_per_key(parse_changes(change_feed, rules), ["row_key"], CHANGE_ORDER)
    )
    changed_keys = latest_changes.select("row_key")
    puts = latest_changes.filter(~F.col(DELETED_COLUMN))
    replaced = scores.select("row_key", "tenantid", "testid").join(
        changed_keys, "row_key", "left_semi"
    )
    affected_scores = filter_by_tests(
        scores, replaced.unionByName(puts.select(*replaced.columns))
    )

    before = stage_valid(validate_wide(affected_scores, rules))
    after = stage(
        before.join(changed_keys, "row_key", "left_anti").unionByName(
            stage_valid(validate_attempts(puts, rules))
        )
    )
    old_pairs, new_pairs = (
        match_qualified_people(qualify(attempts, rules), rules).withColumnRenamed(
            "similarity", name
        )
        for attempts, name in ((before, "old_similarity"), (after, "new_similarity"))
    )
    action = (
        F.when(F.isnull("old_similarity"), "insert")
        .when(F.isnull("new_similarity"), "delete")
        .when(
            F.abs(F.col("new_similarity") - F.col("old_similarity"))
            > SIMILARITY_TOLERANCE,
            "update",
        )
    )
    joined = old_pairs.join(new_pairs, PERSON_PAIR_KEY, "full")
    changes = joined.select(
        *PERSON_PAIR_KEY, action.alias("action"), "old_similarity", "new_similarity"
    )
    return changes.filter("action IS NOT NULL")


def build_table_changes(changes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Convert `pair_changes` output to puts and deletes in both directions, for `ResultStore.change`."""
    pairs = changes.selectExpr(
        *PERSON_PAIR_KEY,
        "new_similarity AS similarity",
        f"action = 'delete' AS {DELETED_COLUMN}",
    )
    return build_result_rows(pairs, rules)


def filter_by_tests(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Keep the rows whose raw `tenantid` and `testid` identify a test present in `reference_df`."""
    key_cols = {
        "tenant_id": F.col("tenantid").cast("string"),
        "test_id": normalize_test_id(F.col("testid").cast("string")),
    }
    tests = reference_df.withColumns(key_cols).select(*TEST_KEY).distinct()
    return join_lookup(
        df.withColumns(key_cols), tests, TEST_KEY, ["row_key"], "left_semi"
    ).drop(*TEST_KEY)

"""Streaming jobs that process each event exactly once against a table snapshot taken at query start."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from peermatch.functions.keys import tenant_salt
from peermatch.operators.attempts import (
    ATTEMPT_COLUMNS,
    PERSON_KEY,
    TEST_KEY,
    validate_attempts,
    filter_valid,
)
from peermatch.operators.groups import is_high_scorer
from peermatch.operators.joins import join_lookup, prune_by_lookup
from peermatch.operators.pairs import close_pairs_between, filter_matches
from peermatch.operators.results import index_results_by_prefix, build_request_prefixes
from peermatch.rules import DEFAULT_RULES, Rules
from peermatch.sources.changes import PUT, parse_changes
from peermatch.storage.scratch import stage_with_metrics
from peermatch.storage.tables import AppendTable
from peermatch.streaming.sinks import for_each_batch, deduplicate_stream

MATCHES_SCHEMA = """change_id bigint, tenant_id string, test_id string, user_id string,
    similar_user_id string, similarity double"""
REPLIES_SCHEMA = "request_id bigint, n_answers bigint, similar_user_ids array<string>, best_similarity double"


def match_incoming_attempts(
    changes_df: DataFrame,
    qualified_df: DataFrame,
    target: str,
    checkpoint: str,
    rules: Rules = DEFAULT_RULES,
    watermark_delay: str | None = None,
) -> DataStreamWriter:
    """For each qualifying put event, append the similar users found in `qualified_df` to `target`.

    Qualified attempts are stored in an `attempt_layout`, so each batch reads only the salts or tests it references.
    """
    table = AppendTable(changes_df.sparkSession, target)
    puts_df = filter_valid(
        validate_attempts(
            parse_changes(changes_df.filter(F.col("change_type") == PUT), rules), rules
        )
    )
    complete_df = puts_df.filter(F.col("n_dims") >= rules.min_dims).select(
        *ATTEMPT_COLUMNS, "change_id", "changed_at"
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        batch_counts = stage_with_metrics(
            batch_df.groupBy(
                tenant_salt("tenant_id", rules).alias("salt"), *TEST_KEY
            ).count()
        )
        pruned_df = prune_by_lookup(qualified_df, batch_counts, *TEST_KEY)
        tests_df = pruned_df.select(*TEST_KEY, "is_percent", "group_size").distinct()
        affected_tests = stage_with_metrics(
            join_lookup(tests_df, batch_counts, TEST_KEY, TEST_KEY).selectExpr(
                *TEST_KEY, "is_percent", "greatest(count, group_size) AS group_size"
            )
        )
        incoming_df = join_lookup(
            batch_df, affected_tests, TEST_KEY, ["change_id"], reused=True
        ).filter(is_high_scorer(rules))
        existing_df = join_lookup(
            pruned_df.select(*ATTEMPT_COLUMNS),
            affected_tests,
            TEST_KEY,
            ["row_key"],
            reused=True,
        )
        table.append(_match_incoming_batch(incoming_df, existing_df, rules), label)

    return for_each_batch(
        deduplicate_stream(complete_df, "change_id", "changed_at", watermark_delay),
        checkpoint,
        process_batch,
    )


def _match_incoming_batch(
    incoming_df: DataFrame, existing_df: DataFrame, rules: Rules
) -> DataFrame:
    # The join distributes rows by row key, and a hot key may have many puts. Use the unique change ID to avoid skew.
    incoming_df = incoming_df.withColumns(
        {"own_key": F.col("row_key"), "row_key": F.col("change_id").cast("string")}
    )
    existing_df = existing_df.withColumn("own_key", F.col("row_key"))
    return (
        filter_matches(
            close_pairs_between(
                incoming_df, existing_df, rules, carry=["own_key", "change_id"]
            ),
            rules,
        )
        .filter("own_key_a != own_key_b")
        .selectExpr(
            "nvl(change_id_a, change_id_b) AS change_id",
            *TEST_KEY,
            "if(change_id_a IS NULL, user_b, user_a) AS user_id",
            "if(change_id_a IS NULL, user_a, user_b) AS similar_user_id",
            "similarity",
        )
        .groupBy("change_id", *PERSON_KEY, "similar_user_id")
        .agg(F.max("similarity").alias("similarity"))
    )


def answer_lookups(
    requests_df: DataFrame,
    results_df: DataFrame,
    target: str,
    checkpoint: str,
    rules: Rules = DEFAULT_RULES,
    watermark_delay: str | None = None,
) -> DataStreamWriter:
    """Append one reply per request, listing any similar users in descending order of similarity.

    Each batch aggregates only the requested prefixes, once per distinct prefix. If
    `results_df` is partitioned by salt, only the matching partitions are read.
    """
    table = AppendTable(requests_df.sparkSession, target)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        lookups_df = build_request_prefixes(batch_df, rules)
        prefixes = stage_with_metrics(lookups_df.select("prefix").dropna().distinct())
        matches_df = index_results_by_prefix(results_df, prefixes).filter(
            "similarity IS NOT NULL"
        )
        similar_users_df = (
            join_lookup(
                matches_df, prefixes, ["prefix"], ["similar_user_id"], "left_semi"
            )
            .groupBy("prefix")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(-similarity, similar_user_id))).similar_user_id AS people"
                ),
                F.max("similarity").alias("best_similarity"),
            )
        )
        replies_df = join_lookup(
            lookups_df, similar_users_df, ["prefix"], ["request_id"], "left"
        ).selectExpr(
            "request_id",
            "bigint(nvl(array_size(people), 0)) AS n_answers",
            "nvl(people, array()) AS similar_user_ids",
            "best_similarity",
        )
        table.append(replies_df, label)

    return for_each_batch(
        deduplicate_stream(requests_df, "request_id", "requested_at", watermark_delay),
        checkpoint,
        process_batch,
    )

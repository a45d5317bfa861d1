"""Incrementally maintain the table of similar people so it matches a batch run over all attempts so far.

Valid attempts are stored in a history table that, like the pairs, is partitioned by salt. Each
micro-batch reads the affected partitions and compares its attempts with each other and with earlier
attempts of the same tests. Earlier attempts are not compared with each other again unless the batch
invalidates their test (`is_upset`) by making it fail the dimension check or changing its score scale.
In that case all of the test's pairs are retracted and recomputed from the attempts that still qualify.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from peermatch.functions.keys import concat_key_parts, tenant_salt
from peermatch.functions.numbers import format_percent
from peermatch.operators.attempts import (
    ATTEMPT_COLUMNS,
    PERSON_KEY,
    TEST_KEY,
    VALIDATION_COLUMNS,
    write_rejects,
    filter_valid,
)
from peermatch.operators.groups import (
    compute_group_stats,
    has_enough_dimensions,
    qualify,
    mask_low_scores,
)
from peermatch.operators.joins import join_lookup, prune_by_lookup
from peermatch.operators.pairs import PERSON_PAIR_KEY, close_pairs_added, filter_matches
from peermatch.operators.results import KEY_PARTS
from peermatch.plans.store import ResultStore
from peermatch.rules import DEFAULT_RULES, Rules
from peermatch.storage.scratch import stage_with_metrics
from peermatch.storage.tables import DELETED_COLUMN, KeyedTable, TableLayout
from peermatch.streaming.sinks import for_each_batch


def attempt_layout(**extra_columns: str) -> TableLayout:
    """Return the layout for valid attempts, partitioned by salt and sorted by test for partition pruning and file skipping."""
    id_columns = dict.fromkeys(["salt", "row_key", *PERSON_KEY], "string")
    score_columns = {
        "scores": "array<double>",
        "n_dims": "int",
        "mean_score": "double",
        "top_score": "double",
    }
    return TableLayout(
        id_columns | score_columns | extra_columns,
        key=["salt", *PERSON_KEY, "row_key"],
        sort_by=PERSON_KEY,
        partition_by=["salt"],
    )


def maintain_pairs(
    validated_df: DataFrame,
    target_path: str,
    rejects_path: str,
    checkpoint_path: str,
    rules: Rules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Upsert and delete rows in the result table at `target_path` from a stream of validated attempts."""
    store = ResultStore(validated_df.sparkSession, target_path, rules)
    history = KeyedTable.create(
        validated_df.sparkSession, f"{store.table.path}/_attempts", attempt_layout()
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        # The history is written last, so a retried batch is either fully committed or absent from the history.
        if history.has(label):
            return
        write_rejects(batch_df, rejects_path, label)
        new_df = filter_valid(batch_df).select(
            tenant_salt("tenant_id", rules).alias("salt"), *ATTEMPT_COLUMNS
        )
        store.change(
            _compute_result_changes(new_df, history.read(), store, rules), label
        )
        history.upsert(new_df, label)

    masked_df = mask_low_scores(validated_df, rules=rules)
    return for_each_batch(
        masked_df.select(*ATTEMPT_COLUMNS, *VALIDATION_COLUMNS),
        checkpoint_path,
        process_batch,
    )


def _compute_result_changes(
    new_df: DataFrame, history_df: DataFrame, store: ResultStore, rules: Rules
) -> DataFrame:
    """Compute the upserts and deletes to the stored pairs when the attempts in `new_df` are added to `history_df`."""
    affected_tests = stage_with_metrics(new_df.select("salt", *TEST_KEY).distinct())
    history_df = prune_by_lookup(history_df, affected_tests, *TEST_KEY)
    stored_df = store.pairs(affected_tests)
    peers_df = join_lookup(
        history_df, affected_tests, TEST_KEY, ["row_key"], "left_semi", reused=True
    )
    attempts_df = new_df.withColumn("is_new", F.lit(True)).unionByName(
        peers_df.withColumn("is_new", F.lit(False))
    )
    was_percent = F.bool_or(
        ~F.col("is_new") & (F.col("top_score") > rules.percent_above)
    )
    is_invalidated = ~has_enough_dimensions(rules) | ~F.col("is_percent").eqNullSafe(
        F.col("was_percent")
    )
    group_stats = stage_with_metrics(
        compute_group_stats(attempts_df, rules, was_percent=was_percent).withColumn(
            "is_upset", is_invalidated
        )
    )

    qualified_df = qualify(attempts_df, rules, group_stats.frame, keep=["is_upset"])
    needs_comparison = F.col("is_new") | F.col("is_upset")
    new_pairs_df = close_pairs_added(
        qualified_df.filter(needs_comparison),
        qualified_df.filter(~needs_comparison),
        rules,
    )
    existing_df = join_lookup(
        stored_df,
        group_stats.select(*TEST_KEY, "is_upset"),
        TEST_KEY,
        ["user_id", "similar_user_id"],
    )
    return _diff_results(filter_matches(new_pairs_df, rules), existing_df, rules)


def _diff_results(
    matches_df: DataFrame, existing_df: DataFrame, rules: Rules
) -> DataFrame:
    """Return upserts for new or higher-similarity matches, plus updates and deletes for stale pairs of invalidated tests.

    All rows for a pair of users are aggregated by id in one shuffle. Row keys and formatted text are built afterwards.
    """
    salt = tenant_salt("tenant_id", rules).alias("salt")
    canonical_df = existing_df.selectExpr(
        "salt",
        *TEST_KEY,
        "least(user_id, similar_user_id) AS user_a",
        "greatest(user_id, similar_user_id) AS user_b",
        "if(user_id <= similar_user_id, similarity, NULL) AS forth",
        "if(user_id > similar_user_id, similarity, NULL) AS back",
        "is_upset",
    )
    unpivot_expr = "stack(2, user_a, user_b, forth, user_b, user_a, back) AS (user_id, similar_user_id, stored)"
    changed_df = (
        matches_df.select(salt, *PERSON_PAIR_KEY, "similarity")
        .unionByName(canonical_df, allowMissingColumns=True)
        .groupBy("salt", *PERSON_PAIR_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("similarity", "forth", "back", "is_upset")
            )
        )
        .withColumn("similarity_text", format_percent(F.col("similarity")))
        .selectExpr(
            "salt", *TEST_KEY, unpivot_expr, "similarity", "similarity_text", "is_upset"
        )
        .filter(
            "similarity > stored OR (is_upset OR stored IS NULL) AND NOT similarity <=> stored"
        )
    )
    return changed_df.drop("stored", "is_upset").withColumns(
        {
            "row_key": concat_key_parts(*KEY_PARTS),
            DELETED_COLUMN: F.isnull("similarity"),
        }
    )

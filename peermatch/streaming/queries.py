"""Streaming jobs that run against the stored tables in a data directory.

Each job replays its input tables in several batches, stopping and restarting between them, and
returns the table it maintains. Tables, rejected rows, replay input and the checkpoint are written
under `out_dir`, which defaults to a new subdirectory of the shared checkpoint directory. Jobs are
idempotent: rerunning one with the same `out_dir` only processes the remaining input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peermatch.functions.keys import tenant_salt
from peermatch.operators.results import DIRECTED_PAIR_KEY
from peermatch.plans.scores import ScoreStore
from peermatch.plans.store import ResultStore
from peermatch.sources.dataset import load_qualified, read_table, read_wide
from peermatch.sources.wide import FIXED_COLUMNS, validate_wide
from peermatch.storage.scratch import new_shared_subdir
from peermatch.storage.tables import INITIAL_LOAD_LABEL, AppendTable, KeyedTable
from peermatch.streaming.answers import (
    MATCHES_SCHEMA,
    REPLIES_SCHEMA,
    answer_lookups,
    match_incoming_attempts,
)
from peermatch.streaming.monitors import count_hourly_puts, track_test_stats
from peermatch.streaming.replay import replay
from peermatch.streaming.similarity import attempt_layout, maintain_pairs
from peermatch.streaming.tables import ingest_scores, apply_result_mutations


def stream_score_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the score change feed to a copy of the score table."""
    output_dir = out_dir or new_shared_subdir(spark, "score-ingest")
    store = ScoreStore(spark, f"{output_dir}/scores").load(
        read_wide(spark, data_dir), INITIAL_LOAD_LABEL
    )
    replay(
        lambda changes: ingest_scores(
            changes, store, f"{output_dir}/rejects", f"{output_dir}/checkpoint"
        ),
        [read_table(spark, data_dir, "score_changes")],
        f"{output_dir}/deliveries",
    )
    return store.read().selectExpr(
        "row_key",
        *FIXED_COLUMNS,
        "size(dimensions) AS n_cells",
        "change_id",
        "changed_at",
    )


def stream_result_mutations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply streams of puts and deletes to a copy of the stored pairs, keeping the latest mutation per key."""
    output_dir = out_dir or new_shared_subdir(spark, "mutations")
    store = ResultStore(spark, f"{output_dir}/store").load(
        read_table(spark, data_dir, "stored_pairs"), label=INITIAL_LOAD_LABEL
    )
    replay(
        lambda puts, deletes: apply_result_mutations(
            puts, deletes, store, f"{output_dir}/rejects", f"{output_dir}/checkpoint"
        ),
        [
            read_table(spark, data_dir, "pair_puts"),
            read_table(spark, data_dir, "pair_deletes"),
        ],
        f"{output_dir}/deliveries",
    )
    return store.read()


def stream_similar_people(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally maintain the table of similar people from a stream of attempts."""
    output_dir = out_dir or new_shared_subdir(spark, "live-pairs")
    replay(
        lambda scores: maintain_pairs(
            validate_wide(scores),
            f"{output_dir}/pairs",
            f"{output_dir}/rejects",
            f"{output_dir}/checkpoint",
        ),
        [read_wide(spark, data_dir)],
        f"{output_dir}/deliveries",
    )
    return (
        ResultStore(spark, f"{output_dir}/pairs")
        .pairs()
        .select(*DIRECTED_PAIR_KEY, "similarity")
    )


def stream_match_arrivals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match each incoming attempt in the change feed to similar existing high scorers."""
    output_dir = out_dir or new_shared_subdir(spark, "arrivals")
    reference_table = KeyedTable.create(
        spark,
        f"{output_dir}/known",
        attempt_layout(is_percent="boolean", group_size="bigint"),
    )
    if not reference_table.has(INITIAL_LOAD_LABEL):
        reference_table.upsert(
            load_qualified(spark, data_dir).withColumn(
                "salt", tenant_salt("tenant_id")
            ),
            INITIAL_LOAD_LABEL,
        )
    replay(
        lambda changes: match_incoming_attempts(
            changes,
            reference_table.read(),
            f"{output_dir}/matches",
            f"{output_dir}/checkpoint",
        ),
        [read_table(spark, data_dir, "score_changes")],
        f"{output_dir}/deliveries",
    )
    return AppendTable(spark, f"{output_dir}/matches").read(MATCHES_SCHEMA)


def stream_lookup_answers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Serve a stream of lookup requests from the stored pairs, with one reply per request."""
    output_dir = out_dir or new_shared_subdir(spark, "replies")
    store = ResultStore(spark, f"{output_dir}/store").load(
        read_table(spark, data_dir, "stored_pairs"), label=INITIAL_LOAD_LABEL
    )
    replay(
        lambda requests: answer_lookups(
            requests,
            store.table.read(),
            f"{output_dir}/replies",
            f"{output_dir}/checkpoint",
        ),
        [read_table(spark, data_dir, "lookup_requests")],
        f"{output_dir}/deliveries",
    )
    return AppendTable(spark, f"{output_dir}/replies").read(REPLIES_SCHEMA)


def stream_group_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each test's size, score scale and eligibility for comparison from a stream of attempts."""
    output_dir = out_dir or new_shared_subdir(spark, "test-status")
    replay(
        lambda scores: track_test_stats(
            validate_wide(scores), f"{output_dir}/status", f"{output_dir}/checkpoint"
        ),
        [read_wide(spark, data_dir)],
        f"{output_dir}/deliveries",
    )
    return KeyedTable.open(spark, f"{output_dir}/status").read()


def stream_hourly_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count total and late-arriving score writes per tenant and event-time hour."""
    output_dir = out_dir or new_shared_subdir(spark, "hourly-puts")
    replay(
        lambda changes: count_hourly_puts(
            changes, f"{output_dir}/counts", f"{output_dir}/checkpoint"
        ),
        [read_table(spark, data_dir, "score_changes")],
        f"{output_dir}/deliveries",
    )
    return KeyedTable.open(spark, f"{output_dir}/counts").read()

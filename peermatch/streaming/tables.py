"""Merge change streams into keyed tables, keeping the latest change per key regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from peermatch.plans.scores import ScoreStore
from peermatch.plans.store import ResultStore
from peermatch.streaming.sinks import for_each_batch


def ingest_scores(
    changes_df: DataFrame, store: ScoreStore, rejects_path: str, checkpoint_path: str
) -> DataStreamWriter:
    """Apply a change feed of puts and deletes to a score store."""
    return for_each_batch(
        changes_df,
        checkpoint_path,
        lambda batch_df, label: store.apply(batch_df, rejects_path, label),
    )


def apply_result_mutations(
    puts_df: DataFrame,
    deletes_df: DataFrame,
    store: ResultStore,
    rejects_path: str,
    checkpoint_path: str,
) -> DataStreamWriter:
    """Apply a stream of puts and a stream of deletes to a result store, acting as its single writer."""
    mutations_df = puts_df.select(F.struct("*").alias("put")).unionByName(
        deletes_df.select(F.struct("*").alias("removal")), allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        batch_puts_df, batch_deletes_df = (
            batch_df.filter(F.isnotnull(op)).select(f"{op}.*")
            for op in ("put", "removal")
        )
        store.apply(batch_puts_df, rejects_path, batch_deletes_df, label)

    return for_each_batch(mutations_df, checkpoint_path, process_batch)

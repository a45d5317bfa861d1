"""Exactly-once writes from a stream into the library's tables."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from peermatch.storage.files import SharedPath
from peermatch.storage.scratch import scratch_scope, stage

# Keep state on executor disks. With changelog checkpointing, each micro-batch uploads only its changes.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def for_each_batch(
    stream_df: DataFrame,
    checkpoint_path: str,
    write_fn: Callable[[DataFrame, str], object],
) -> DataStreamWriter:
    """Return a writer that calls ``write_fn(batch_df, label)``. The caller sets a trigger and starts it.

    When Spark retries an interrupted micro-batch, the label stays the same, and tables skip writes
    whose label is already committed. The label includes the query id from the checkpoint, so batches
    of a stream started with a new checkpoint are not mistaken for earlier ones.

    Each batch is staged first. This runs stateful operators exactly once and moves the rows to
    the caller's session, which, unlike the streaming session, has adaptive query execution enabled.
    """
    spark = stream_df.sparkSession

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            (SharedPath(spark, checkpoint_path) / "metadata").read_text()
        )["id"]
        with scratch_scope():
            write_fn(stage(batch_df, spark), f"{query_id}.{batch_id}")

    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(write_batch)


def deduplicate_stream(
    stream_df: DataFrame, key: str, event_time_col: str, watermark_delay: str | None
) -> DataFrame:
    """Deduplicate a stream, keeping the first row for each key.

    By default every key stays in state, so late data is never lost. A `watermark_delay` such as
    ``30 days`` bounds the state, at the cost of dropping rows that arrive later than that. Either way
    the state is too large for the heap, so `ROCKSDB_STATE_SETTINGS` is applied to any unset session options.
    """
    conf = stream_df.sparkSession.conf
    for setting, value in ROCKSDB_STATE_SETTINGS.items():
        conf.set(setting, conf.get(setting, value))
    if watermark_delay is None:
        return stream_df.dropDuplicates([key])
    watermarked_df = stream_df.withColumn(
        "_event_time", stream_df[event_time_col].cast("timestamp")
    ).withWatermark("_event_time", watermark_delay)
    return watermarked_df.dropDuplicatesWithinWatermark([key]).drop("_event_time")

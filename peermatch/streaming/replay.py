"""Replay stored tables through a streaming job in several batches, for backfills or restart testing."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from peermatch.operators.joins import hash_slice_id
from peermatch.session import settings
from peermatch.storage.files import SharedPath


def replay(
    job: Callable[..., DataStreamWriter],
    tables: Sequence[DataFrame],
    staging_dir: str,
    n_batches: int = 3,
) -> None:
    """Call `job` with one file stream per table and run it until all rows are processed.

    Rows are hash-partitioned into batches on their first column, so they arrive out of order.
    The job stops after each batch and resumes from its checkpoint for the next. The batches are
    written once and kept in `staging_dir`, so rerunning with the same directory and checkpoint
    resumes where the previous run stopped.
    """
    spark = tables[0].sparkSession
    source_dirs = [
        SharedPath(spark, staging_dir) / f"source-{index}"
        for index in range(len(tables))
    ]
    streams = []
    for table, source_dir in zip(tables, source_dirs):
        if not (source_dir / "waiting").exists():
            temp_dir = source_dir / f"dealing-{uuid.uuid4().hex}"
            batched_df = table.withColumn(
                "delivery", hash_slice_id(table.columns[:1], F.lit(n_batches))
            )
            # One concurrent writer per batch avoids a per-task sort, which would spill on a wide table.
            with settings(
                spark, {"spark.sql.maxConcurrentOutputFileWriters": n_batches + 1}
            ):
                batched_df.write.parquet(str(temp_dir), partitionBy="delivery")
            temp_dir.rename(source_dir / "waiting")
        (source_dir / "inbox").mkdirs()
        streams.append(
            spark.readStream.schema(table.schema).parquet(
                str(source_dir / "inbox"), recursiveFileLookup=True
            )
        )

    writer = job(*streams).trigger(availableNow=True)
    for batch_index in range(n_batches):
        for source_dir in source_dirs:
            batch_dir = source_dir / "waiting" / f"delivery={batch_index}"
            if batch_dir.exists():
                batch_dir.rename(source_dir / "inbox" / str(batch_index))
        writer.start().awaitTermination()

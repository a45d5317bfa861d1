"""The holdout set: 25% of attempts, excluded from training and used for evaluation."""

from __future__ import annotations

import logging

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from peermatch.storage.tables import AppendTable

log = logging.getLogger(__name__)


def is_held_out() -> Column:
    """Flag holdout rows. Keys are opaque hex strings, so the last digit gives an unbiased, deterministic split."""
    return F.substring("row_key", -1, 1).isin("0", "1", "2", "3")


def report(spark: SparkSession, path: str, metrics: dict[str, float | None]) -> None:
    """Log a model's holdout metrics and append them as one row to the table at `path`."""
    log.info("held-out figures: %s", metrics)
    columns = (
        F.lit(value).cast("double").alias(name) for name, value in metrics.items()
    )
    AppendTable(spark, path).append(spark.range(1, numPartitions=1).select(*columns))

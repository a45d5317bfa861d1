"""Spark session setup and the size thresholds used to select physical execution strategies."""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    """A size limit that can be overridden in the Spark configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured, uncompressed size of a broadcast table.
BROADCAST_BYTES = ConfigLimit("spark.peermatch.broadcastBytes", 64 * 1024 * 1024)
# Target uncompressed input size for each comparison, solver or write task.
TASK_BYTES = ConfigLimit("spark.peermatch.taskBytes", 256 * 1024 * 1024)
# Keys with more rows than this are treated as skewed and split across tasks.
HOT_KEY_ROWS = ConfigLimit("spark.peermatch.hotKeyRows", 250_000)
# Target row count for each side of a comparison tile; larger tests are partitioned using a grid and tiles.
TILE_ROWS = ConfigLimit("spark.peermatch.tileRows", 4096)
# If a test has more pairs than this, its graph is processed with iterative joins instead of in a single task.
GRAPH_BLOCK_PAIRS = ConfigLimit("spark.peermatch.graphBlockPairs", 1_000_000)
# Target number of scores from one questionnaire to pack into a matrix.
MATRIX_CELLS = ConfigLimit("spark.peermatch.matrixCells", 65_536)

# These must be set before the session starts. Jobs run many short plans: the first two avoid recompiling
# generated classes, and the last avoids capturing a stack trace for each column expression.
STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "peermatch") -> SparkSession:
    """Return the active session, or create one with `STARTUP_SETTINGS` and the Spark UI disabled."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, "spark.ui.enabled": "false"}
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the minimum task count for a stage whose cost Spark cannot infer from its input size."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_task_count(spark: SparkSession, n_bytes: int) -> int:
    """Return the task count for a stage with a measured input size of `n_bytes`."""
    return max(parallelism(spark), -(-n_bytes // TASK_BYTES.of(spark)))


def spread(df: DataFrame, key: str = "row_key") -> DataFrame:
    """Repartition newly read input if it has too few splits to parallelise parsing across the available cores.

    Large tables already have enough splits and are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.select(key).rdd.getNumPartitions() > n_cores
        else df.repartition(n_cores, key)
    )


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size with its class definition, so executors do not need the class installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    """Override session settings for the duration of a block."""
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

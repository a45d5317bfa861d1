"""Intermediate tables, staged in the cluster's shared checkpoint directory.

A result that is reused, or that feeds the next iteration, is written as Parquet and
read back. This truncates its lineage, tolerates executor loss, and lets downstream
readers prune the columns they do not need.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import cache, wraps
from typing import Any, Concatenate, ParamSpec

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from peermatch.session import settings
from peermatch.storage.files import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# In local mode with no checkpoint directory configured, overrides the fallback to the warehouse directory.
LOCAL_DIR_ENV_VAR = "PEERMATCH_LOCAL_DIR"
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Arguments = ParamSpec("Arguments")
Operator = Callable[Concatenate[DataFrame, Arguments], DataFrame]

_staged_in_scope: ContextVar[list[SharedPath] | None] = ContextVar(
    "staged_in_scope", default=None
)


@dataclass(frozen=True)
class StagedTable:
    """A staged table and the metrics collected while writing it."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    figures: dict[str, Any]

    def view(self, subset_df: DataFrame) -> StagedTable:
        """Wrap a subset of the table's rows or columns, keeping the original size as an upper bound."""
        return replace(self, frame=subset_df)

    def select(self, *expressions: str) -> StagedTable:
        """Return a `view` of the selected columns."""
        return self.view(self.frame.selectExpr(*expressions))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(
        os.environ.get(LOCAL_DIR_ENV_VAR) or spark.conf.get("spark.sql.warehouse.dir")
    )
    return sc.getCheckpointDir()


def new_shared_subdir(spark: SparkSession, prefix: str) -> str:
    """Return a unique subdirectory path under the shared directory."""
    return f"{get_shared_dir(spark)}/peermatch/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables staged inside the block when it exits, rather than at application exit."""
    staged_dirs: list[SharedPath] = []
    token = _staged_in_scope.set(staged_dirs)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for scratch_dir in staged_dirs:
            scratch_dir.remove()


class IterationScopes:
    """Scratch scopes for a loop. Each iteration's tables are deleted after the next, so at most two sets use storage."""

    def __init__(self) -> None:
        self._previous: list[SharedPath] = []

    @contextmanager
    def step(self) -> Iterator[None]:
        outer_scope = _staged_in_scope.get()
        staged_dirs = []
        token = _staged_in_scope.set(staged_dirs)
        try:
            yield
        finally:
            _staged_in_scope.reset(token)
            if outer_scope is not None:
                outer_scope += staged_dirs
        for scratch_dir in self._previous:
            scratch_dir.remove()
        self._previous = staged_dirs


def new_scratch_dir(spark: SparkSession) -> SharedPath:
    """Return a unique directory path that is deleted when the enclosing `scratch_scope` or the application exits."""
    scratch_dir = _scratch_root(spark, get_shared_dir(spark)) / uuid.uuid4().hex
    if (scope := _staged_in_scope.get()) is not None:
        scope.append(scratch_dir)
    return scratch_dir


def stage(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize `frame` as Parquet and read it back, using the `spark` session if given."""
    spark = spark or frame.sparkSession
    scratch_dir = new_scratch_dir(spark)
    frame.write.parquet(str(scratch_dir))
    return spark.read.schema(frame.schema).parquet(str(scratch_dir))


def staged_result(operator: Operator[Arguments]) -> Operator[Arguments]:
    """Decorate a multi-step operator to stage its result and clean up its intermediate tables and shuffle files."""

    @wraps(operator)
    def wrapper(
        df: DataFrame, /, *args: Arguments.args, **kwargs: Arguments.kwargs
    ) -> DataFrame:
        spark = df.sparkSession
        scratch_dir = new_scratch_dir(spark)
        with scratch_scope(), settings(spark, SHUFFLE_CLEANUP_SETTINGS):
            result_df = operator(df, *args, **kwargs)
            result_df.write.parquet(str(scratch_dir))
        return spark.read.schema(result_df.schema).parquet(str(scratch_dir))

    return wrapper


def stage_with_metrics(frame: DataFrame, **metrics: Column) -> StagedTable:
    """Stage `frame`, collecting its row count, byte size and the given aggregates in the same pass."""
    observation = Observation()
    staged_df = stage(
        frame.observe(
            observation,
            F.expr("count(1) AS n_rows"),
            total_bytes(frame).alias("n_bytes"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )
    observed = observation.get
    return StagedTable(
        staged_df,
        observed["n_rows"],
        observed["n_bytes"],
        {name: observed[name] for name in metrics},
    )


def total_bytes(frame: DataFrame) -> Column:
    """Return an aggregate expression that estimates the uncompressed size of `frame` in bytes."""
    row_bytes_sql = " + ".join(
        _size_in_bytes_sql(f"`{field.name}`", field.dataType) for field in frame.schema
    )
    return F.expr(f"coalesce(sum({row_bytes_sql}), 0)")


@cache
def _scratch_root(spark: SparkSession, parent: str) -> SharedPath:
    root = SharedPath(spark, f"{parent}/peermatch/scratch-{uuid.uuid4().hex}")
    root.mkdirs()
    root.remove_at_exit()
    return root


def _size_in_bytes_sql(expr: str, dtype: DataType) -> str:
    """Build SQL that estimates a value's uncompressed size, allowing for offsets and padding."""
    if isinstance(dtype, (StringType, BinaryType)):
        return f"(16L + coalesce(octet_length({expr}), 0))"
    if isinstance(dtype, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _size_in_bytes_sql(f"{expr}.`{field.name}`", field.dataType)
                    for field in dtype
                ),
            ]
        )
    if isinstance(dtype, MapType):
        entry_type = (
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        return _size_in_bytes_sql(f"map_entries({expr})", ArrayType(entry_type))
    if isinstance(dtype, ArrayType):
        if isinstance(dtype.elementType, NumericType):
            return f"(24L + 9L * coalesce(array_size({expr}), 0))"
        return f"coalesce(aggregate({expr}, 24L, (total, item) -> total + {_size_in_bytes_sql('item', dtype.elementType)}), 8)"
    return "8L"

"""Parquet tables with atomic, idempotent writes.

Plain Parquet cannot be updated in place, so every write goes to a new version directory
and is committed by an empty marker file that names that directory. A failed write leaves
no marker, so readers continue to see the previous version. A write may have a label, such
as a micro-batch ID, as its idempotency key: it is skipped if that label is already committed.
A table supports any number of readers and one writer at a time. If two writers race for a
version number, only the first to create its claim file commits.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from peermatch.operators.ordering import max_row_per_key
from peermatch.session import parallelism, settings, estimate_task_count
from peermatch.storage.files import SharedPath
from peermatch.storage.scratch import (
    StagedTable,
    stage_with_metrics,
    scratch_scope,
    total_bytes,
)

# Commit kinds: full overwrite, inserts of new keys, upserts and deletes, or a compaction of prior change sets.
SNAPSHOT = "snapshot"
ADDITIONS = "additions"
CHANGES = "changes"
ALL_CHANGES = "allchanges"
DELETED_COLUMN = "is_deleted"
# Labels a table's initial load, so that rerunning the job does not reset the table.
INITIAL_LOAD_LABEL = "first-load"
# Change sets are compacted into one when their count reaches this threshold.
MANY_CHANGE_SETS = 30


@dataclass(frozen=True)
class Version:
    """A committed write. Its metadata is encoded in the marker file name, so one listing returns the commit history."""

    number: int
    token: str
    kind: str
    n_rows: int
    label: str

    @classmethod
    def from_marker(cls, name: str) -> Version:
        number, token, kind, n_rows, label = name.split("-", 4)
        return cls(int(number), token, kind, int(n_rows), label)

    @property
    def marker(self) -> str:
        return f"{self.number:09d}-{self.token}-{self.kind}-{self.n_rows}-{self.label}"

    @property
    def folder(self) -> str:
        return f"version={self.number:09d}-{self.token}"


class _VersionedDirectory:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = SharedPath(spark, path)

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return [
            Version.from_marker(name) for name in (self.path / "_committed").names()
        ]

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return bool(label) and any(
            version.label == label for version in self.versions()
        )

    def _commit(
        self,
        build_df: Callable[[], DataFrame],
        kind: str,
        label: str,
        partition_by: Sequence[str] = (),
    ) -> int:
        """Commit the result of `build_df` as the next version, failing if another writer commits concurrently."""
        if not re.fullmatch(r"[\w.-]*", label, re.ASCII):
            raise ValueError(
                f"a label may hold only letters, digits, '.', '_' and '-', got {label!r}"
            )
        # A writer that fails between claiming a version number and committing leaves that number unused.
        prior_versions = self.versions()
        number = (
            max(
                [
                    0,
                    *(version.number for version in prior_versions),
                    *map(int, (self.path / "_claimed").names()),
                ]
            )
            + 1
        )
        token = uuid.uuid4().hex[:12]
        version_dir = self.path / Version(number, token, kind, 0, label).folder
        df, observation = build_df(), Observation()
        df.observe(observation, F.expr("count(1) AS n_rows")).write.parquet(
            str(version_dir), partitionBy=list(partition_by)
        )
        version = Version(number, token, kind, observation.get["n_rows"], label)
        if not self._claim(number) or self.versions() != prior_versions:
            raise RuntimeError(
                f"another writer changed {self.path} meanwhile; this write was not committed"
            )
        (self.path / "_committed" / version.marker).create()
        return version.n_rows

    def _claim(self, number: int) -> bool:
        claim_file = self.path / "_claimed" / f"{number:09d}"
        try:
            claim_file.create()
        except Py4JJavaError:
            if not claim_file.exists():
                raise
            return False
        return True

    def _read(self, versions: Sequence[Version], schema: str) -> DataFrame:
        """Read the given versions, adding a `version` column that sorts in commit order."""
        schema = f"{schema}, version string"
        version_dirs = [
            str(self.path / version.folder) for version in versions if version.n_rows
        ]
        if not version_dirs:
            return self.spark.createDataFrame([], schema).limit(0)
        # By default, Spark launches one file listing task per partition directory.
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism(
                self.spark
            )
        }
        with settings(self.spark, listing_conf):
            return (
                self.spark.read.schema(schema)
                .option("basePath", str(self.path))
                .parquet(*version_dirs)
            )


class AppendTable(_VersionedDirectory):
    """A table without a primary key, for rejected rows, change logs, replies, and results overwritten by each run."""

    def append(self, df: DataFrame, label: str = "") -> int:
        """Append rows and return the number written."""
        return 0 if self.has(label) else self._commit(lambda: df, ADDITIONS, label)

    def append_new(self, df: DataFrame, id_column: str, label: str = "") -> int:
        """Append only rows whose `id_column` value is not already in the table, making reruns idempotent."""
        if _n_rows(self.versions()):
            existing_ids_df = self.read(df.select(id_column).schema.toDDL()).toDF(
                "_known_id"
            )
            df = df.join(
                existing_ids_df,
                F.col(id_column).eqNullSafe(F.col("_known_id")),
                "left_anti",
            )
        return self.append(df, label)

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with `df`."""
        return self._commit(lambda: df, SNAPSHOT, "")

    def read(self, schema: str | None = None) -> DataFrame:
        """Read the current rows. Passing `schema` skips schema merging across files and allows an empty table."""
        versions = _versions_from_latest(SNAPSHOT, self.versions())
        if schema is not None:
            return self._read(versions, schema).drop("version")
        if not versions:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self.spark.read.parquet(
            *(str(self.path / version.folder) for version in versions), mergeSchema=True
        )


@dataclass(frozen=True)
class TableLayout:
    """The schema and file layout of a keyed table.

    Attributes:
        columns: Ordered mapping of column name to SQL type.
        key: The primary key columns; never null.
        sort_by: The sort order of rows within each file.
        partition_by: Low-cardinality key columns that partition every write into directories.
    """

    columns: dict[str, str]
    key: list[str]
    sort_by: list[str]
    partition_by: list[str]


class KeyedTable(_VersionedDirectory):
    """A merge-on-read table with one row per key that supports upserts and deletes.

    The first write is a snapshot. Later writes store only the changed keys, so their cost
    scales with batch size rather than table size. Readers merge these change sets with the
    snapshot, which is rewritten once they exceed half its row count.
    """

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout) -> None:
        super().__init__(spark, path)
        self.layout = layout
        self._listed_snapshot: tuple[list[Version], DataFrame] | None = None

    @classmethod
    def create(cls, spark: SparkSession, path: str, layout: TableLayout) -> KeyedTable:
        """Create the table if it does not exist; otherwise open it without modifying it."""
        layout_file = SharedPath(spark, path) / "_layout.json"
        if not layout_file.exists():
            temp_file = SharedPath(spark, path) / f"_layout-{uuid.uuid4().hex}"
            temp_file.create(json.dumps(asdict(layout), indent=2))
            temp_file.rename(layout_file)
        return cls.open(spark, path, layout)

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, expected_layout: TableLayout | None = None
    ) -> KeyedTable:
        layout_file = SharedPath(spark, path) / "_layout.json"
        if not layout_file.exists():
            raise FileNotFoundError(f"there is no table at {path}")
        layout = TableLayout(**json.loads(layout_file.read_text()))
        if expected_layout is not None and layout != expected_layout:
            raise ValueError(
                f"the table at {path} has the layout {layout}, not {expected_layout}"
            )
        return cls(spark, path, layout)

    def read(self) -> DataFrame:
        """Read the current rows. Later writes do not affect the returned DataFrame."""
        return self._entries().filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)

    def upsert(self, df: DataFrame, label: str = "") -> int:
        """Insert or update rows, which must be unique by key."""
        return self.merge(df.withColumn(DELETED_COLUMN, F.lit(False)), label)

    def merge(
        self, changes: DataFrame | StagedTable, label: str = "", all_new: bool = False
    ) -> int:
        """Atomically commit upserts and deletes, given as one row per key with an `is_deleted` flag.

        Set `all_new` when every key is known to be new, so the rows can be appended directly to the snapshot.
        """
        if self.has(label):
            return 0
        snapshot, change_sets = self._live_versions()
        kind = ADDITIONS if all_new and not change_sets else CHANGES
        n_rows = self._write_arranged(
            changes, kind if _n_rows(snapshot + change_sets) else SNAPSHOT, label
        )
        snapshot, change_sets = self._live_versions()
        if 2 * _n_rows(change_sets) > _n_rows(snapshot):
            self.compact()
        elif len(change_sets) >= MANY_CHANGE_SETS:
            self._write_arranged(self._latest(change_sets), ALL_CHANGES, "")
        return n_rows

    def merge_newest(
        self, changes_df: DataFrame, order: Sequence[str], label: str = ""
    ) -> int:
        """Merge the latest change per key, ranked by `order`, if it is newer than the stored row.

        Deleted keys are kept as tombstones with their `order` values, so changes may be late,
        duplicated or out of order. The first `order` column of a change must not be null.
        """
        key, leading_column = self.layout.key, order[0]
        with scratch_scope():
            batch = stage_with_metrics(
                max_row_per_key(self._conform(changes_df), key, order),
                oldest=F.min(leading_column).cast("string"),
                **{name: F.collect_set(name) for name in self.layout.partition_by},
            )
            # Stored rows older than the entire batch cannot supersede a change; file statistics let Spark skip them.
            lower_bound = F.lit(batch.figures["oldest"]).cast(
                self.layout.columns[leading_column]
            )
            existing_df = self._entries().filter(F.col(leading_column) >= lower_bound)
            for name in self.layout.partition_by:
                existing_df = existing_df.filter(F.col(name).isin(batch.figures[name]))
            stale_conditions = [
                F.col(f"change.{name}") == F.col(f"rival.{name}") for name in key
            ]
            stale_conditions.append(_fields("rival", order) >= _fields("change", order))
            newer_df = batch.frame.alias("change").join(
                existing_df.alias("rival"), stale_conditions, "left_anti"
            )
            return self.merge(batch.view(newer_df), label)

    def compact(self) -> None:
        """Compact all change sets into a new snapshot."""
        _, change_sets = self._live_versions()
        if change_sets:
            self._commit(self._folded, SNAPSHOT, "", self.layout.partition_by)

    def superseded_folders(self) -> list[str]:
        """Return the version directories that new readers no longer need, for a retention job to delete."""
        live_versions = [
            version for group in self._live_versions() for version in group
        ]
        if not live_versions:
            return []
        live_dirs = {version.folder for version in live_versions}
        older_dirs = (
            name
            for name in self.path.names()
            if name.startswith("version=") and name < live_versions[-1].folder
        )
        return [str(self.path / name) for name in older_dirs if name not in live_dirs]

    def _live_versions(self) -> tuple[list[Version], list[Version]]:
        """Return the latest snapshot with its additions, and the subsequent change sets."""
        versions = _versions_from_latest(SNAPSHOT, self.versions())
        snapshot = [
            version for version in versions if version.kind in (SNAPSHOT, ADDITIONS)
        ]
        return snapshot, _versions_from_latest(ALL_CHANGES, versions[len(snapshot) :])

    def _entries(self) -> DataFrame:
        """Return the latest record for each key, including tombstones."""
        snapshot, change_sets = self._live_versions()
        if self._listed_snapshot is None or self._listed_snapshot[0] != snapshot:
            self._listed_snapshot = snapshot, self._stored(snapshot).drop("version")
        snapshot_df = self._listed_snapshot[1]
        if not _n_rows(change_sets):
            return snapshot_df
        unchanged_df = snapshot_df.join(
            self._stored(change_sets).select(*self.layout.key),
            self.layout.key,
            "left_anti",
        )
        return self._latest(change_sets).unionByName(unchanged_df)

    def _folded(self, key_filter: Column | str = "true") -> DataFrame:
        """Return the `_entries` that match `key_filter`, range-partitioned and sorted for writing.

        A single shuffle both partitions the rows and co-locates all versions of each key.
        """
        snapshot, change_sets = self._live_versions()
        stored_df = self._stored(snapshot + change_sets).filter(key_filter)
        partitioned_df = self._in_ranges(
            stored_df, stored_df.select(total_bytes(stored_df)).first()[0]
        )
        is_latest = F.col("version") == F.max("version").over(
            Window.partitionBy(*self.layout.key)
        )
        latest_df = partitioned_df.withColumn("_is_latest", is_latest).filter(
            "_is_latest"
        )
        return latest_df.select(
            *self.layout.columns, DELETED_COLUMN
        ).sortWithinPartitions(*self._file_order)

    def _latest(self, change_sets: Sequence[Version]) -> DataFrame:
        """Return the latest record for each key in the given change sets."""
        changes_df = self._stored(change_sets)
        if len(change_sets) > 1:
            changes_df = max_row_per_key(changes_df, self.layout.key, ["version"])
        return changes_df.select(*self.layout.columns, DELETED_COLUMN)

    def _stored(self, versions: Sequence[Version]) -> DataFrame:
        columns = {**self.layout.columns, DELETED_COLUMN: "boolean"}
        schema = ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
        return self._read(versions, schema).selectExpr(*columns, "version")

    def _conform(self, changes_df: DataFrame) -> DataFrame:
        """Cast and reorder columns to match the table schema, filling missing non-key columns with null."""
        input_columns = set(changes_df.columns)
        if missing_keys := [
            name for name in self.layout.key if name not in input_columns
        ]:
            raise ValueError(
                f"rows for {self.path} lack the key columns {missing_keys}"
            )
        columns = self.layout.columns.items()
        return changes_df.selectExpr(
            *(
                f"CAST({name if name in input_columns else 'NULL'} AS {dtype}) AS {name}"
                for name, dtype in columns
            ),
            DELETED_COLUMN,
        )

    def _write_arranged(
        self, changes: DataFrame | StagedTable, kind: str, label: str
    ) -> int:
        def prepare_for_write() -> DataFrame:
            if isinstance(changes, StagedTable):
                return self._arranged(changes.view(self._conform(changes.frame)))
            return self._arranged(stage_with_metrics(self._conform(changes)))

        with scratch_scope():
            return self._commit(
                prepare_for_write, kind, label, self.layout.partition_by
            )

    def _arranged(self, staged: StagedTable) -> DataFrame:
        return self._in_ranges(staged.frame, staged.n_bytes).sortWithinPartitions(
            *self._file_order
        )

    def _in_ranges(self, df: DataFrame, n_bytes: int) -> DataFrame:
        # Partition by range rather than hash, so a skewed partition splits into files with disjoint key ranges.
        return df.repartitionByRange(
            estimate_task_count(self.spark, n_bytes), *self._file_order
        )

    @property
    def _file_order(self) -> list[str]:
        return [*self.layout.partition_by, *self.layout.sort_by]


def _versions_from_latest(kind: str, versions: list[Version]) -> list[Version]:
    """Return the latest version of the given kind and all later versions, or all versions if none matches."""
    start = max(
        (index for index, version in enumerate(versions) if version.kind == kind),
        default=0,
    )
    return versions[start:]


def _n_rows(versions: Sequence[Version]) -> int:
    return sum(version.n_rows for version in versions)


def _fields(alias: str, columns: Sequence[str]) -> Column:
    return F.struct(*(F.col(f"{alias}.{name}") for name in columns))

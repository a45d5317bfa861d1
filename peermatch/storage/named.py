"""Keyed tables registered in the catalog, so other applications can query them without this library.

The catalog table is plain partitioned Parquet. After each write, the current rows of the affected partitions
are written to a new directory and the partition locations are updated. Each partition is therefore swapped
atomically: readers see it either before or after the write, and never see overwritten or deleted rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peermatch.operators.columns import quoted, to_sql_literal
from peermatch.storage.scratch import StagedTable
from peermatch.storage.tables import DELETED_COLUMN, KeyedTable, TableLayout

# A source or target with this prefix refers to a table in the session's catalog.
CATALOG_PREFIX = "table:"
FOLDER_PROPERTY = "peermatch.folder"
VERSION_PROPERTY = "peermatch.version"


def resolve_table_location(spark: SparkSession, target: str) -> str:
    """Return a target's storage location. A catalog table that does not exist yet defaults to the warehouse."""
    name = target.removeprefix(CATALOG_PREFIX)
    if name == target:
        return target
    if not spark.catalog.tableExists(_quote_identifier(name)):
        return f"{spark.conf.get('spark.sql.warehouse.dir')}/{name}"
    if location := _get_table_properties(spark, name).get(FOLDER_PROPERTY):
        return location
    raise ValueError(f"the table {name} exists and was not made by this library")


class CatalogTable(KeyedTable):
    """A keyed table with a single plain-text partition column. Created if missing, at `location` if given."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        layout: TableLayout,
        location: str | None = None,
    ) -> None:
        if location is None or spark.catalog.tableExists(_quote_identifier(name)):
            location = resolve_table_location(spark, CATALOG_PREFIX + name)
        KeyedTable.create(spark, location, layout)
        super().__init__(spark, location, layout)
        self.name, (self._partition,) = name, layout.partition_by
        (self.path / "current").mkdirs()
        spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {_quote_identifier(name)} ({", ".join(map(" ".join, layout.columns.items()))})
            USING parquet PARTITIONED BY ({self._partition}) LOCATION {to_sql_literal(str(self.path / "current"))}
            TBLPROPERTIES ('{FOLDER_PROPERTY}' = {to_sql_literal(location)}, '{VERSION_PROPERTY}' = '0')"""
        )
        self._show_commits()

    def merge(
        self, changes: DataFrame | StagedTable, label: str = "", all_new: bool = False
    ) -> int:
        n_rows = super().merge(changes, label, all_new)
        self._show_commits()
        return n_rows

    def _show_commits(self) -> None:
        """Publish pending commits to the catalog, including any left unpublished by an interrupted writer."""
        published_version = int(
            _get_table_properties(self.spark, self.name)[VERSION_PROPERTY]
        )
        pending = [
            version for version in self.versions() if version.number > published_version
        ]
        if not pending:
            return
        prefix = f"{self._partition}="
        alter_sql = f"ALTER TABLE {_quote_identifier(self.name)}"
        entry_names = {
            name for version in pending for name in (self.path / version.folder).names()
        }
        partition_values = sorted(
            name.removeprefix(prefix) for name in entry_names if name.startswith(prefix)
        )
        output_dir = (
            self.path / "current" / f"{pending[-1].number:09d}-{uuid.uuid4().hex[:12]}"
        )
        self._current_rows(partition_values).write.parquet(
            str(output_dir), partitionBy=self._partition
        )
        existing_partitions = {
            row[0]
            for row in self.spark.sql(
                f"SHOW PARTITIONS {_quote_identifier(self.name)}"
            ).collect()
        }
        add_clauses = []
        for value in partition_values:
            location = output_dir / f"{prefix}{value}"
            location.mkdirs()
            partition_sql = f"PARTITION ({prefix}{to_sql_literal(value)})"
            location_sql = f"LOCATION {to_sql_literal(str(location))}"
            if f"{prefix}{value}" in existing_partitions:
                self.spark.sql(f"{alter_sql} {partition_sql} SET {location_sql}")
            else:
                add_clauses.append(f"{partition_sql} {location_sql}")
        if add_clauses:
            self.spark.sql(f"{alter_sql} ADD {' '.join(add_clauses)}")
        self.spark.sql(
            f"{alter_sql} SET TBLPROPERTIES ('{VERSION_PROPERTY}' = '{pending[-1].number}')"
        )

    def _current_rows(self, partition_values: list[str]) -> DataFrame:
        """Return the partitions' current rows, clustered for writing. A snapshot is pre-clustered and needs no shuffle."""
        partition_filter = F.col(self._partition).isin(partition_values)
        _, change_sets = self._live_versions()
        if change_sets:
            return (
                self._folded(partition_filter)
                .filter(~F.col(DELETED_COLUMN))
                .drop(DELETED_COLUMN)
            )
        return (
            self.read().filter(partition_filter).sortWithinPartitions(*self._file_order)
        )


def _quote_identifier(name: str) -> str:
    return ".".join(map(quoted, name.split(".")))


def _get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {_quote_identifier(name)}").collect())

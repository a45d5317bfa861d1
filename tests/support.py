"""Helpers for comparing results against the reference SQL definitions or inline expected rows."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from peermatch.catalog import discover_queries
from peermatch.definitions import read_sql_definition
from peermatch.session import (
    BROADCAST_BYTES,
    GRAPH_BLOCK_PAIRS,
    HOT_KEY_ROWS,
    MATRIX_CELLS,
    TILE_ROWS,
)

# Low thresholds so that a few dozen rows exercise the code paths for hot keys and very large assessments.
TIGHT_LIMITS = {
    BROADCAST_BYTES.key: 0,
    HOT_KEY_ROWS.key: 12,
    TILE_ROWS.key: 16,
    GRAPH_BLOCK_PAIRS.key: 30,
    MATRIX_CELLS.key: 400,
}
# Sample data, synthetic edge-case data, and the same edge-case data under `TIGHT_LIMITS`.
ALL_CASES = SAMPLE, ODD, SPLIT = "sample", "odd", "split"


def parametrize_cases(*cases: str) -> pytest.MarkDecorator:
    """Parametrize a test over a subset of `ALL_CASES`."""
    return pytest.mark.parametrize("case", cases, indirect=True)


def sample_data_path(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


class SqlOracle:
    """Run reference SQL in DuckDB against the Parquet tables in a data directory."""

    def __init__(self, data_dir: str) -> None:
        self._connection = duckdb.connect()
        for name in os.listdir(data_dir):
            path = os.path.join(data_dir, name)
            file_pattern = (
                os.path.join(path, "*.parquet") if os.path.isdir(path) else path
            )
            self._connection.read_parquet(file_pattern).create_view(
                name.removesuffix(".parquet")
            )

    def rows(self, name: str) -> pa.Table:
        return self.run(read_sql_definition(name))

    def run(self, sql: str) -> pa.Table:
        return self._connection.sql(sql).to_arrow_table()


@dataclass(frozen=True)
class DatasetCase:
    """A test dataset with helpers to run library queries and load inputs for brute-force checks."""

    spark: SparkSession
    data_dir: str

    def run(self, query: str, **kwargs: object) -> DataFrame:
        return discover_queries()[query](self.spark, self.data_dir, **kwargs)

    def rows(self, query: str, **kwargs: object) -> list[dict]:
        return self.run(query, **kwargs).toArrow().to_pylist()

    def expected(self, query: str) -> pa.Table:
        return _run_oracle_query(self.data_dir, read_sql_definition(query))

    def sql(self, statement: str) -> list[dict]:
        return _run_oracle_query(self.data_dir, statement).to_pylist()

    def attempts(self, min_dims: int = 0) -> list[dict]:
        """Return valid attempts with at least `min_dims` dimensions, each with its test's score scale."""
        attempts = self.sql(
            f"WITH attempts AS ({read_sql_definition('wide_attempts')}) {read_sql_definition('scaled_attempts')}"
        )
        return [attempt for attempt in attempts if attempt["n_dims"] >= min_dims]

    def qualified(self) -> list[dict]:
        return self.sql(read_sql_definition("wide_qualified"))


@cache
def _run_oracle_query(data_dir: str, statement: str) -> pa.Table:
    return SqlOracle(data_dir).run(statement)


def extract_key(row: dict, *key_columns: str) -> tuple:
    return tuple(
        tuple(row[name]) if isinstance(row[name], list) else row[name]
        for name in key_columns
    )


def group_rows(rows: Iterable[dict], *key_columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[extract_key(row, *key_columns)].append(row)
    return dict(groups)


def make_score_table(spark: SparkSession, attempts: Sequence[tuple]) -> DataFrame:
    """Build a wide DataFrame from (tenant, test, user, scores) tuples, using the row index as the row key."""
    n_dims = max((len(scores) for *_, scores in attempts), default=0)
    columns = [
        "row_key",
        "tenantid",
        "testid",
        "userid",
        *(f"d_{i:03d}" for i in range(n_dims)),
    ]
    string_rows = (
        [None if value is None else str(value) for value in (row_index, *ids, *scores)]
        for row_index, (*ids, scores) in enumerate(attempts)
    )
    schema = pa.schema(dict.fromkeys([*columns, "etlinserttime"], pa.string()))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in string_rows], schema)
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles to about nine digits."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_rows(actual, _to_tuples(expected))


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    actual_rows = sorted(
        _to_tuples(actual.toArrow() if isinstance(actual, DataFrame) else actual),
        key=_row_sort_key,
    )
    expected_rows = sorted(expected, key=_row_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            row, expected_row
        ), f"{row} != {expected_row} ({len(actual_rows)} rows, expected {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unexpected {actual_rows[len(expected_rows) :][:3]}, missing {expected_rows[len(actual_rows) :][:3]}"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, f"{f.type.value_type}[]" if pa.types.is_list(f.type) else str(f.type))
        for f in table.schema
    ]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _row_sort_key(row: tuple) -> tuple[str, str]:
    return repr([value for value in row if not isinstance(value, float)]), repr(row)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=2e-9)
    if isinstance(one, (list, tuple)) and isinstance(other, (list, tuple)):
        return (
            one == other
            or len(one) == len(other)
            and all(map(_values_match, one, other))
        )
    return one == other

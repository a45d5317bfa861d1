"""Helpers for working with DataFrame columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prevent_filter_pushdown(df: DataFrame, name: str) -> DataFrame:
    """Make downstream filters reuse an expensive column instead of recomputing it.

    Catalyst pushes a filter below a projection by inlining the projection's expressions.
    It cannot push a filter below the single-row generator used here, and because that is an
    outer generator, it does not infer a new filter from it either.
    """
    return df.withColumn(name, F.array(name)).withColumn(name, F.explode_outer(name))


def require_columns(df: DataFrame, required: Sequence[str], source_name: str) -> None:
    """Raise `ValueError` if any required column is missing. Names are matched case-insensitively."""
    present = {name.lower() for name in df.columns}
    if missing := [name for name in required if name.lower() not in present]:
        raise ValueError(f"{source_name} lacks the columns {', '.join(missing)}")


def quoted(name: str) -> str:
    """Quote a column name for safe use in SQL expressions and `F.col`."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

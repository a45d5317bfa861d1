"""Scans of the wide score table. Key ranges, filters and column projections are pushed down to the file scan."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peermatch.operators.columns import quoted
from peermatch.sources.wide import (
    FIXED_COLUMNS,
    LOAD_TIME,
    sort_in_byte_order,
    non_null_names,
    non_null_texts,
)

log = logging.getLogger(__name__)


def scan(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    start_key: str | None = None,
    stop_key: str | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Scan the key range from `start_key` (inclusive) to `stop_key` (exclusive).

    If `columns` is given, return only the row key and those columns and, as in a sparse
    store, drop rows where all of them are null. Unknown column names are ignored.
    The `where` filter may reference any column.
    """
    if start_key is not None:
        df = df.filter(F.col("row_key") >= start_key)
    if stop_key is not None:
        df = df.filter(F.col("row_key") < stop_key)
    if where is not None:
        df = df.filter(where)
    if not columns:
        return df
    available = {name.lower(): name for name in df.columns if name.lower() != "row_key"}
    selected = [
        quoted(available[name])
        for name in dict.fromkeys(name.lower() for name in columns)
        if name in available
    ]
    return df.filter(
        " OR ".join(f"{name} IS NOT NULL" for name in selected) or "false"
    ).select("row_key", *selected)


def extract_cell_values(df: DataFrame) -> DataFrame:
    """Drop the row key, keep the fixed columns and collect other non-null cells into `qualifiers` and `cell_texts`."""
    cell_columns = sort_in_byte_order(
        name for name in df.columns if name.lower() not in ("row_key", *FIXED_COLUMNS)
    )
    return df.select(
        *FIXED_COLUMNS,
        non_null_names(cell_columns).alias("qualifiers"),
        non_null_texts(df, cell_columns).alias("cell_texts"),
    )


@dataclass(frozen=True)
class LoadWindow:
    """A load time range from `begin` (inclusive) to `end` (exclusive); matches all rows if unbounded.

    Load times are stored and compared as strings, which allows predicate pushdown.
    """

    begin: str | None = None
    end: str | None = None

    @classmethod
    def looking_back(cls, days: int, run_time: datetime | None = None) -> LoadWindow:
        """Build a window from midnight `days` days before the run to `run_time`, truncated to the second.

        The window is unbounded if `days` is zero or negative.
        """
        run_time = run_time or datetime.now()
        window = cls()
        if days > 0:
            window = cls(
                f"{run_time - timedelta(days):%Y-%m-%d} 00:00:00.000",
                f"{run_time:%Y-%m-%d %H:%M:%S}.000",
            )
        log.info("load window: %s", window)
        return window

    def __str__(self) -> str:
        return "everything" if self.is_unbounded else f"[{self.begin}, {self.end})"

    @property
    def is_unbounded(self) -> bool:
        return self.begin is None and self.end is None

    def contains(self, load_time_column: str = LOAD_TIME) -> Column:
        in_window = F.lit(True)
        if self.begin is not None:
            in_window &= F.col(load_time_column) >= self.begin
        if self.end is not None:
            in_window &= F.col(load_time_column) < self.end
        return in_window

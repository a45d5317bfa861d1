"""Decoding for raw key-value store rows, each a row key and an unordered array of versioned byte cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peermatch.operators.attempts import validate_attempts
from peermatch.rules import DEFAULT_RULES, Rules
from peermatch.sources.wide import FIXED_COLUMNS, LOAD_TIME

DATA_FAMILY = "0"


def first_per_qualifier(sorted_cells: Column) -> Column:
    """Keep the first cell for each qualifier. Cells must be sorted by qualifier, then by precedence."""
    return F.filter(
        sorted_cells,
        lambda cell, i: ~cell.qualifier.eqNullSafe(
            F.get(sorted_cells, i - 1).qualifier
        ),
    )


def filter_qualifiers(
    raw_rows: DataFrame, qualifiers: Sequence[str] | None
) -> DataFrame:
    """Keep only cells that exactly match one of `qualifiers`, or all cells if none are given."""
    if not qualifiers:
        return raw_rows
    return raw_rows.withColumn(
        "cells", F.filter("cells", lambda cell: cell.qualifier.isin(*qualifiers))
    )


def with_test_and_time(raw_rows: DataFrame, family: str = DATA_FAMILY) -> DataFrame:
    """Add `tenantid`, `testid` and the load time, resolved as in `decode`, without decoding the scores."""

    def get_latest_value(qualifier: str) -> Column:
        def is_matching_cell(cell: Column) -> Column:
            return (
                (cell.qualifier == qualifier)
                & (cell.col_family == family)
                & cell.cell_bytes.isNotNull()
            )

        return F.make_valid_utf8(
            F.array_min(
                F.transform(F.filter("cells", is_matching_cell), _cell_sort_key)
            ).text
        )

    return raw_rows.withColumns(
        {
            name: get_latest_value(name.upper())
            for name in ("tenantid", "testid", LOAD_TIME)
        }
    )


def decode(
    raw_rows: DataFrame, rules: Rules = DEFAULT_RULES, family: str = DATA_FAMILY
) -> DataFrame:
    """Decode raw rows into text attempts using the latest version of each cell in one column family.

    Timestamp ties resolve to the first cell listed. `bad_qualifier` identifies the first selected
    cell with invalid UTF-8; `cells` is retained for such rows and is null for all others.
    """
    fixed_qualifiers = {name: name.upper() for name in FIXED_COLUMNS}

    def should_decode(cell: Column) -> Column:
        matches_qualifier = cell.qualifier.startswith(
            rules.dim_prefix
        ) | cell.qualifier.isin(*fixed_qualifiers.values())
        return (
            (cell.col_family == family)
            & matches_qualifier
            & cell.cell_bytes.isNotNull()
        )

    def get_cell_text(qualifier: str) -> Column:
        return F.get(
            F.filter("winners", lambda cell: cell.qualifier == qualifier), 0
        ).text

    undecodable_cells = F.filter("winners", lambda cell: ~F.is_valid_utf8(cell.text))
    return (
        raw_rows.withColumn(
            "ranked",
            F.sort_array(F.transform(F.filter("cells", should_decode), _cell_sort_key)),
        )
        .withColumn("winners", first_per_qualifier(F.col("ranked")))
        .withColumn(
            "scored",
            F.filter(
                "winners", lambda cell: cell.qualifier.startswith(rules.dim_prefix)
            ),
        )
        .withColumn("bad_qualifier", F.get(undecodable_cells, 0).qualifier)
        .select(
            "row_key",
            *(
                F.make_valid_utf8(get_cell_text(qualifier)).alias(name)
                for name, qualifier in fixed_qualifiers.items()
            ),
            F.col("scored.qualifier").alias("dimensions"),
            F.when(F.col("bad_qualifier").isNull(), F.col("scored.text")).alias(
                "score_texts"
            ),
            "bad_qualifier",
            F.when(F.col("bad_qualifier").isNotNull(), F.col("cells")).alias("cells"),
        )
    )


def validate_decoded(decoded: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Apply `validate_attempts`, adding an ``undecodable`` rejection reason that takes precedence over the others."""
    is_undecodable = F.col("bad_qualifier").isNotNull()
    return validate_attempts(decoded, rules).withColumns(
        {
            "reason": F.when(is_undecodable, "undecodable").otherwise(F.col("reason")),
            "bad_dimension": F.coalesce("bad_qualifier", "bad_dimension"),
        }
    )


def _cell_sort_key(cell: Column, place: Column) -> Column:
    return F.struct(
        cell.qualifier.alias("qualifier"),
        cell.version_ms.isNull().alias("undated"),
        F.bitwise_not(cell.version_ms).alias("age"),
        place.alias("place"),
        cell.cell_bytes.cast("string").alias("text"),
    )

"""Parsing for the score table's change feed of puts and deletes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peermatch.rules import DEFAULT_RULES, Rules
from peermatch.sources.raw_rows import first_per_qualifier
from peermatch.sources.wide import FIXED_COLUMNS
from peermatch.storage.tables import DELETED_COLUMN

PUT, DELETE = "put", "delete"


def parse_changes(
    feed: DataFrame, rules: Rules = DEFAULT_RULES, *extra_columns: str
) -> DataFrame:
    """Parse puts and deletes into text attempts with `change_id`, `changed_at`, `is_deleted` and `extra_columns`.

    If a put lists a dimension more than once, the last non-null value is used.
    """

    def is_score(cell: Column) -> Column:
        return cell.qualifier.startswith(rules.dim_prefix) & cell.cell_text.isNotNull()

    def to_sort_key(cell: Column, index: Column) -> Column:
        return F.struct(
            cell.qualifier.alias("qualifier"),
            (-index).alias("age"),
            cell.cell_text.alias("text"),
        )

    sorted_cells = F.sort_array(
        F.transform(F.filter(F.coalesce("cells", F.array()), is_score), to_sort_key)
    )
    return (
        feed.filter(F.col("change_type").isin(PUT, DELETE))
        .withColumn("ranked", sorted_cells)
        .withColumn("scored", first_per_qualifier(F.col("ranked")))
        .select(
            "row_key",
            *FIXED_COLUMNS,
            F.col("scored.qualifier").alias("dimensions"),
            F.col("scored.text").alias("score_texts"),
            "change_id",
            "changed_at",
            (F.col("change_type") == DELETE).alias(DELETED_COLUMN),
            *extra_columns,
        )
    )


def get_unsupported_changes(feed: DataFrame) -> DataFrame:
    """Return the full records that are neither puts nor deletes, deduplicated by `change_id`, with a `reason`."""
    is_supported = F.coalesce(F.col("change_type").isin(PUT, DELETE), F.lit(False))
    return (
        feed.filter(~is_supported)
        .dropDuplicates(["change_id"])
        .withColumn("reason", F.lit("unknown_type"))
    )

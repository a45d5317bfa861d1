"""The wide, sparse score table: one row per attempt and one string column per dimension."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peermatch.functions.keys import is_saltable
from peermatch.functions.numbers import all_finite, cast_scores
from peermatch.functions.vectors import NAME_SEPARATOR
from peermatch.operators.attempts import (
    VALIDATION_COLUMNS,
    find_first_invalid_cell,
    validate_attempts,
    validate_parsed_attempts,
)
from peermatch.operators.columns import quoted, require_columns, to_sql_literal
from peermatch.rules import DEFAULT_RULES, Rules
from peermatch.session import spread
from peermatch.storage.named import CATALOG_PREFIX

ID_COLUMNS = ["tenantid", "testid", "userid"]
LOAD_TIME = "etlinserttime"
FIXED_COLUMNS = [*ID_COLUMNS, LOAD_TIME]
# Reader options that load text formats as named string columns, without type inference.
TEXT_OPTIONS = {"csv": {"header": True}, "json": {"primitivesAsString": True}}


def read_scores(
    spark: SparkSession, source: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a wide score table from files, or from the catalog if `source` is ``table:<name>``."""
    is_catalog_table = source.startswith(CATALOG_PREFIX)
    if is_catalog_table:
        scores_df = spark.table(source.removeprefix(CATALOG_PREFIX))
    else:
        scores_df = spark.read.load(
            source, file_format, **TEXT_OPTIONS.get(file_format, {})
        )
    require_columns(scores_df, ["row_key", *ID_COLUMNS], f"the score table {source}")
    return scores_df if is_catalog_table else spread(scores_df)


def stream_scores(
    spark: SparkSession, input_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream score files from a directory, inferring the schema from the existing files."""
    schema = read_scores(spark, input_dir, file_format).schema
    return spark.readStream.load(
        input_dir, file_format, schema, **TEXT_OPTIONS.get(file_format, {})
    )


def sort_in_byte_order(columns: Iterable[str]) -> list[str]:
    """Sort column names by the bytes of their upper-case form, which defines the score order."""
    return sorted(columns, key=lambda name: name.upper().encode())


def dimension_columns(scores_df: DataFrame, rules: Rules = DEFAULT_RULES) -> list[str]:
    """Return the score columns, matched by case-insensitive prefix."""
    return sort_in_byte_order(
        name
        for name in scores_df.columns
        if name.upper().startswith(rules.dim_prefix.upper())
    )


def dimension_names(scores_df: DataFrame, rules: Rules = DEFAULT_RULES) -> list[str]:
    """Return all dimension names, in the same case and order as an attempt's `dimensions`."""
    return [name.upper() for name in dimension_columns(scores_df, rules)]


def non_null_names(columns: list[str]) -> Column:
    """Return an array of the upper-cased names of each row's non-null columns."""
    return F.array_remove(F.split(_concat_non_null_names(columns), NAME_SEPARATOR), "")


def non_null_texts(scores_df: DataFrame, columns: list[str]) -> Column:
    """Return an array of each row's non-null values in `columns`, as strings."""
    columns_sql = _string_columns_sql(scores_df, columns)
    has_separator = F.expr(f"contains(concat_ws('', {columns_sql}), ',')")
    return F.when(has_separator, _compact_array(columns_sql)).otherwise(
        _compact_array_via_split(columns_sql, len(columns))
    )


def count_non_null(columns: list[str]) -> Column:
    """Count each row's non-null values in `columns`."""
    flags_sql = "".join(f", if({quoted(name)} IS NULL, NULL, '1')" for name in columns)
    return F.expr(f"length(concat_ws(''{flags_sql}))")


def to_text_attempts(scores_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Convert wide rows to text attempts, collecting non-null cells into `dimensions` and `score_texts`."""
    columns = dimension_columns(scores_df, rules)
    return scores_df.select(
        *_fixed_columns(scores_df),
        non_null_names(columns).alias("dimensions"),
        non_null_texts(scores_df, columns).alias("score_texts"),
    )


def validate_wide(scores_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """A faster ``validate_attempts(to_text_attempts(scores_df))`` that collects raw strings only for invalid rows."""
    columns = dimension_columns(scores_df, rules)
    dimensions = non_null_names(columns)
    parsed_scores = _parse_score_columns(scores_df, columns)
    parsed_df = scores_df.select(
        *_fixed_columns(scores_df),
        dimensions.alias("dimensions"),
        F.md5(_concat_non_null_names(columns)).alias("layout"),
        parsed_scores.alias("numbers"),
        find_first_invalid_cell(
            parsed_scores,
            dimensions,
            _compact_array(_string_columns_sql(scores_df, columns)),
        ).alias("bad_cell"),
    )
    return validate_parsed_attempts(parsed_df, rules)


def rejected_rows(scores_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the rows that fail validation, with their original columns plus `VALIDATION_COLUMNS`."""
    columns = dimension_columns(scores_df, rules)
    has_valid_ids = is_saltable("tenantid", rules).eqNullSafe(True) & F.isnotnull(
        "userid"
    )
    invalid_df = scores_df.filter(
        ~has_valid_ids | ~all_finite(_parse_score_columns(scores_df, columns))
    ).select(
        F.struct("*").alias("whole"),
        *_fixed_columns(scores_df),
        non_null_names(columns).alias("dimensions"),
        _compact_array(_string_columns_sql(scores_df, columns)).alias("score_texts"),
    )
    return validate_attempts(invalid_df, rules).select("whole.*", *VALIDATION_COLUMNS)


def text_attempts_from_map(
    df: DataFrame, map_column: str = "cells", rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build text attempts from rows that store their scores in a map of cell name to string value."""
    score_map = F.map_filter(
        map_column,
        lambda name, value: name.startswith(rules.dim_prefix) & value.isNotNull(),
    )
    return df.withColumn("scored", F.sort_array(F.map_entries(score_map))).select(
        "row_key",
        *FIXED_COLUMNS,
        F.col("scored.key").alias("dimensions"),
        F.col("scored.value").alias("score_texts"),
    )


def _fixed_columns(scores_df: DataFrame) -> list[Column]:
    """Return the row key, IDs and load time cast to string. A missing load time column becomes null."""
    require_columns(scores_df, ["row_key", *ID_COLUMNS], "the score table")
    input_columns = {name.lower() for name in scores_df.columns}
    return [
        F.expr(f"string({name if name in input_columns else 'NULL'}) AS {name}")
        for name in ("row_key", *FIXED_COLUMNS)
    ]


def _parse_score_columns(scores_df: DataFrame, columns: list[str]) -> Column:
    """Parse the non-null scores. A cell containing a comma fails the character check, so it is never read as two."""
    columns_sql = _string_columns_sql(scores_df, columns)
    return cast_scores(
        _compact_array_via_split(columns_sql, len(columns)),
        F.expr(f"concat_ws('', {columns_sql})"),
    )


def _compact_array(columns_sql: str) -> Column:
    return F.expr(f"array_compact(array({columns_sql}))")


def _compact_array_via_split(columns_sql: str, n_columns: int) -> Column:
    """Like `_compact_array`, for comma-free values only. This uses codegen, whereas `_compact_array` is interpreted."""
    return F.expr(
        f"slice(split(concat_ws(',', '', {columns_sql}), ','), 2, {n_columns})"
    )


def _concat_non_null_names(columns: list[str]) -> Column:
    names_sql = "".join(
        f", if({quoted(name)} IS NULL, NULL, {to_sql_literal(name.upper())})"
        for name in columns
    )
    return F.expr(f"concat_ws(chr({ord(NAME_SEPARATOR)}){names_sql})")


def _string_columns_sql(scores_df: DataFrame, columns: list[str]) -> str:
    dtypes = dict(scores_df.dtypes)
    expressions = (
        quoted(name) if dtypes[name] == "string" else f"string({quoted(name)})"
        for name in columns
    )
    return ", ".join(expressions) or "string(NULL)"

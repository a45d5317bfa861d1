"""Schemas and readers for the tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from peermatch.operators.attempts import stage_valid, filter_valid
from peermatch.operators.columns import require_columns
from peermatch.operators.groups import qualify_validated
from peermatch.session import spread
from peermatch.sources.wide import TEXT_OPTIONS, validate_wide

# The wide score table is omitted because its dimension columns are inferred from its files.
SCHEMAS = {
    "raw_score_rows": """row_key string,
        cells array<struct<col_family: string, qualifier: string, version_ms: bigint, cell_bytes: binary>>""",
    "score_lines": "line_id bigint, group_key string, payload string",
    "score_changes": """change_id bigint, change_type string, row_key string,
        changed_at timestamp_ntz, received_at timestamp_ntz,
        tenantid string, testid string, userid string, etlinserttime string,
        cells array<struct<qualifier: string, cell_text: string>>""",
    "stored_pairs": "row_key string, similarity_text string, written_at timestamp_ntz",
    "pair_puts": "put_id bigint, row_key string, similarity_text string, put_at timestamp_ntz",
    "pair_deletes": "delete_id bigint, row_key string, deleted_at timestamp_ntz",
    "row_keys": "row_key string",
    "lookup_requests": "request_id bigint, tenantid string, testid string, userid string, requested_at timestamp_ntz",
    "hiring_labels": "row_key string, hired boolean",
    "threshold_settings": "setting_id bigint, max_diff double, min_similarity double, min_dims int",
    "dimension_list": "qualifier string, dim_family string",
}
SCORES = "assessment_scores"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide score table, repartitioning if needed, for jobs that process every cell."""
    return spread(read_table(spark, data_dir, SCORES))


def read_with_schema(
    spark: SparkSession, path: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read files of any format using one of the `SCHEMAS`, raising an error if a column is missing."""
    schema = StructType.fromDDL(SCHEMAS[name])
    df = spark.read.load(path, file_format, **TEXT_OPTIONS.get(file_format, {}))
    require_columns(df, schema.names, path)
    if file_format != "csv":
        return spark.read.load(path, file_format, schema)
    # With an explicit schema, the CSV reader would match columns by position instead of by name.
    return df.select(
        *(df[field.name].cast(field.dataType).alias(field.name) for field in schema)
    )


def read_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and validate all score rows, tagging invalid ones with a rejection reason."""
    return validate_wide(read_wide(spark, data_dir))


def read_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid attempts from the score table, for single-pass jobs."""
    return filter_valid(read_validated(spark, data_dir))


def load_attempts(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Read the valid attempts from the score table and stage them for reuse."""
    return stage_valid(read_validated(spark, data_dir), *extra_columns)


def load_qualified(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load the attempts in the score table that qualify for comparison."""
    return qualify_validated(read_validated(spark, data_dir), *extra_columns)

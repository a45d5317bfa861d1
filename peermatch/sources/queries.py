"""Entry points for scanning, decoding, parsing and validating the tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peermatch.operators.attempts import PERSON_KEY, VALIDATION_COLUMNS
from peermatch.session import spread
from peermatch.sources.dataset import SCORES, read_attempts, read_table, read_wide
from peermatch.sources.lines import parse_lines
from peermatch.sources.raw_rows import decode
from peermatch.sources.scans import LoadWindow, extract_cell_values, scan
from peermatch.sources.wide import (
    FIXED_COLUMNS,
    count_non_null,
    dimension_columns,
    rejected_rows,
)
from peermatch.storage.scratch import new_shared_subdir, stage
from peermatch.storage.tables import AppendTable

# Default run time and window length for lookback queries.
DEFAULT_RUN_TIME = datetime(2024, 6, 28, 12, 0, 0, 750_000)
DEFAULT_LOOKBACK_DAYS = 7


def scan_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null cells of every score row, excluding the row key."""
    return extract_cell_values(read_wide(spark, data_dir))


def scan_columns(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] | None = ("d_ec_1", "d_ec_sd", "d_competency_1", "d_ec_99"),
) -> DataFrame:
    """Select `columns` from the score rows where at least one of them is non-null."""
    return scan(read_table(spark, data_dir, SCORES), columns)


def scan_key_range(
    spark: SparkSession,
    data_dir: str,
    start_key: str | None = "4",
    stop_key: str | None = "c",
    where: Column | str | None = "etlinserttime >= '2024-04-01 00:00:00.000'",
    columns: Sequence[str] | None = ("tenantid", "testid", "userid", "d_ec_sd"),
) -> DataFrame:
    """Select `columns` from the score rows that fall in a key range and match a filter."""
    return scan(
        read_table(spark, data_dir, SCORES), columns, start_key, stop_key, where
    )


def scan_incremental(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Return the score rows loaded within a lookback window, each with its count of non-null score cells."""
    scores = read_table(spark, data_dir, SCORES)
    recent = scan(
        scores, where=LoadWindow.looking_back(lookback_days, run_time).contains()
    )
    return recent.select(
        "row_key",
        *FIXED_COLUMNS,
        count_non_null(dimension_columns(scores)).alias("n_cells"),
    )


def decode_raw_rows(
    spark: SparkSession, data_dir: str, rejects_path: str | None = None
) -> DataFrame:
    """Decode raw byte cells into text attempts, quarantining the full rows that contain invalid UTF-8."""
    decoded = stage(decode(spread(read_table(spark, data_dir, "raw_score_rows"))))
    undecodable = decoded.filter(F.col("bad_qualifier").isNotNull())
    AppendTable(spark, rejects_path or new_shared_subdir(spark, "rejects")).append_new(
        undecodable.select(
            "row_key", "cells", F.lit("undecodable").alias("reason"), "bad_qualifier"
        ),
        "row_key",
    )
    return decoded.filter(F.col("bad_qualifier").isNull()).select(
        "row_key", *FIXED_COLUMNS, "dimensions", "score_texts"
    )


def parse_score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delimited lines into typed score vectors, reporting parse failures in `status`."""
    return parse_lines(read_table(spark, data_dir, "score_lines")).select(
        "line_id", "status", *PERSON_KEY, "scores"
    )


def score_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid attempts with normalised ids, an ordered score vector and its mean."""
    return read_attempts(spark, data_dir).select(
        "row_key", *PERSON_KEY, "dimensions", "scores", "n_dims", "mean_score"
    )


def rejected_attempts(
    spark: SparkSession, data_dir: str, rejects_path: str | None = None
) -> DataFrame:
    """Quarantine the full score rows with invalid ids or unparseable scores, and return their rejection reasons."""
    quarantine = AppendTable(spark, rejects_path or new_shared_subdir(spark, "rejects"))
    quarantine.replace(rejected_rows(read_wide(spark, data_dir)))
    return quarantine.read().select("row_key", *VALIDATION_COLUMNS)

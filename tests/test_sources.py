"""Test scans, score parsing and the supported score table formats."""

from __future__ import annotations

import logging
import math
import re
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from peermatch.functions.numbers import parse_score
from peermatch.operators.attempts import VALIDATION_COLUMNS, validate_attempts
from peermatch.sources.dataset import SCORES, read_with_schema, read_table
from peermatch.sources.scans import LoadWindow, scan
from peermatch.sources.wide import (
    FIXED_COLUMNS,
    dimension_columns,
    validate_wide,
    read_scores,
    to_text_attempts,
    text_attempts_from_map,
)
from peermatch.storage.tables import AppendTable
from tests.made_up import INVALID_NUMBERS
from tests.support import (
    ODD,
    SAMPLE,
    assert_rows,
    assert_same_rows,
    parametrize_cases,
    get_executed_plan,
    make_score_table,
)


@pytest.fixture
def scores(spark, odd_data):
    return read_table(spark, odd_data, SCORES)


def test_short_string_parses_as_score_iff_it_is_a_finite_decimal(spark):
    texts = [
        "".join(chars)
        for length in range(1, 6)
        for chars in product("9.e-+ ,", repeat=length)
    ] + INVALID_NUMBERS
    decimal_re = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)? *")
    numbers = [
        (
            float(text)
            if decimal_re.fullmatch(text) and math.isfinite(float(text))
            else None
        )
        for text in texts
    ]
    scores_df = make_score_table(spark, [("1", "t", "u", [text]) for text in texts])
    expected = [(str(key), number) for key, number in enumerate(numbers)]
    assert_rows(scores_df.select("row_key", parse_score(F.col("d_000"))), expected)
    assert_rows(
        validate_wide(scores_df).select("row_key", F.get("scores", 0)), expected
    )


def test_wide_validation_fast_path_matches_general_validation(scores):
    fast_path_df = validate_wide(scores)
    assert_same_rows(
        fast_path_df,
        validate_attempts(to_text_attempts(scores)).select(*fast_path_df.columns),
    )


def test_map_and_wide_inputs_produce_the_same_attempts(scores):
    entries = (
        part
        for name in [*dimension_columns(scores)[::-1], "remark"]
        for part in (F.lit(name.upper()), name)
    )
    map_df = scores.select(
        "row_key", *FIXED_COLUMNS, F.create_map(*entries).alias("cells")
    )
    assert_same_rows(text_attempts_from_map(map_df), to_text_attempts(scores))


def test_columns_may_have_numeric_types_upper_case_or_special_characters(spark):
    scores_df = spark.sql(
        "SELECT 1 AS ROW_KEY, 42 AS TENANTID, 7 AS TESTID, 5 AS USERID, 8.5D AS `D_a.b`, 9 AS `d_it's`"
    )
    attempts = validate_wide(scores_df).select(
        "row_key", "user_id", "dimensions", "scores", "reason"
    )
    assert_rows(attempts, [("1", "5********", ["D_A.B", "D_IT'S"], [8.5, 9.0], None)])


def test_table_without_dimensions_has_empty_vectors(spark):
    attempts = validate_wide(make_score_table(spark, [("1", "t", "u", [])]))
    assert_rows(
        attempts.select("dimensions", "scores", "n_dims", "mean_score", "reason"),
        [([], [], 0, None, None)],
    )


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_other_file_formats_produce_the_same_attempts(spark, tmp_path, file_format):
    scores_df = make_score_table(
        spark,
        [("012345", None, "007", ["7.50", None, "8"]), ("x", "t", "李", [1, "7,5", 3])],
    )
    scores_df.write.save(str(tmp_path / "scores"), file_format, header=True)
    assert_same_rows(
        validate_wide(read_scores(spark, str(tmp_path / "scores"), file_format)),
        validate_wide(scores_df),
    )


def test_reads_scores_from_catalog(spark, scores):
    scores.createOrReplaceTempView("listed_scores")
    assert_same_rows(read_scores(spark, "table:listed_scores"), scores)


def test_files_with_missing_columns_are_rejected(spark, odd_data):
    with pytest.raises(ValueError, match="tenantid, testid, userid"):
        read_scores(spark, f"{odd_data}/stored_pairs.parquet")
    with pytest.raises(ValueError, match="put_id, put_at"):
        read_with_schema(spark, f"{odd_data}/stored_pairs.parquet", "pair_puts")


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_read_with_schema_resolves_columns_by_name(spark, tmp_path, file_format):
    labels = spark.sql("SELECT true AS hired, 'extra' AS note, '007' AS row_key")
    labels.write.save(f"{tmp_path}/labels", file_format, header=True)
    assert_rows(
        read_with_schema(spark, f"{tmp_path}/labels", "hiring_labels", file_format),
        [("007", True)],
    )


def test_scan_column_projection(scores):
    assert scan(scores, None).columns == scan(scores, []).columns == scores.columns
    assert scan(scores, []).count() == scores.count()
    assert scan(scores, ["D_EC_1", "d_ec_1", "row_key", "nothing"]).columns == [
        "row_key",
        "d_ec_1",
    ]
    assert (
        scan(scores, ["nothing"]).isEmpty()
        and scan(scores, ["d_never_filled"]).isEmpty()
    )


def test_key_range_includes_start_and_excludes_stop(spark):
    scores_df = make_score_table(spark, [("1", "t", "u", [])] * 31)
    keys = {
        row.row_key for row in scan(scores_df, start_key="28", stop_key="4").collect()
    }
    assert keys == {"28", "29", "3", "30"}


def test_load_window_is_logged(caplog):
    with caplog.at_level(logging.INFO, "peermatch"):
        window = LoadWindow.looking_back(2, datetime(2024, 3, 1, 0, 0, 5, 999_000))
    assert window == LoadWindow("2024-02-28 00:00:00.000", "2024-03-01 00:00:05.000")
    assert str(window) in caplog.text


@parametrize_cases(ODD)
@pytest.mark.parametrize("days", [0, -1])
def test_non_positive_lookback_reads_all_rows(case, scores, days):
    assert case.run("scan_incremental", lookback_days=days).count() == scores.count()


@parametrize_cases(SAMPLE)
@pytest.mark.parametrize(
    "query, in_plan",
    [
        (
            "scan_columns",
            "ReadSchema: struct<row_key:string,d_ec_1:string,d_competency_1:string,d_ec_sd:string>",
        ),
        (
            "scan_key_range",
            "GreaterThanOrEqual(row_key,4), LessThan(row_key,c), GreaterThanOrEqual(etlinserttime,",
        ),
        ("scan_incremental", "LessThan(etlinserttime,2024-06-28 12:00:00.000)"),
    ],
)
def test_scan_uses_column_pruning_and_predicate_pushdown(case, query, in_plan):
    plan = get_executed_plan(case.run(query))
    assert in_plan in plan and "Exchange" not in plan


@parametrize_cases(ODD)
def test_rejected_rows_retain_all_source_columns(case, scores, tmp_path):
    rejected = case.run("rejected_attempts", rejects=str(tmp_path))
    expected = scores.join(rejected, "row_key").select(
        *scores.columns, *VALIDATION_COLUMNS
    )
    assert_same_rows(AppendTable(case.spark, str(tmp_path)).read(), expected)


@parametrize_cases(ODD)
def test_undecodable_rows_retain_all_source_columns(case, tmp_path):
    decoded = case.run("decode_raw_rows", rejects=str(tmp_path))
    undecodable = read_table(case.spark, case.data_dir, "raw_score_rows").join(
        decoded, "row_key", "left_anti"
    )
    assert not undecodable.isEmpty()
    assert_same_rows(
        AppendTable(case.spark, str(tmp_path)).read().select("row_key", "cells"),
        undecodable,
    )

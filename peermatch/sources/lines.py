"""Parsing for delimited score lines with a group key ``tenant_test_`` and a payload ``user,score,score,...``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peermatch.functions.keys import is_saltable, pad_user_id
from peermatch.functions.numbers import all_finite, cast_scores
from peermatch.operators.attempts import score_stat_columns
from peermatch.rules import DEFAULT_RULES, Rules

# The tenant id ends at the first underscore; the test id may itself contain underscores.
_GROUP_KEY_PATTERN = r"(?s)\A([^_]*)_(.*)_\z"


def parse_lines(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Deduplicate and parse lines, adding a `status`. Parsed ids and scores are null unless it is ``ok``."""
    distinct_lines = lines.select("line_id", "group_key", "payload").distinct()
    split_lines = distinct_lines.withColumns(
        {
            "tenant_id": F.regexp_extract(
                F.coalesce("group_key", F.lit("")), _GROUP_KEY_PATTERN, 1
            ),
            "test_id": F.regexp_extract("group_key", _GROUP_KEY_PATTERN, 2),
            "fields": F.split(
                F.rtrim(F.coalesce("payload", F.lit("")), F.lit(",")), ","
            ),
        }
    )
    raw_user_id = F.col("fields")[0]
    status = (
        F.when(~is_saltable("tenant_id", rules), "bad_key")
        .when(raw_user_id == "", "no_user")
        .when(~all_finite("scores"), "bad_score")
        .otherwise("ok")
    )
    parsed = split_lines.withColumns(
        {
            "user_id": pad_user_id(raw_user_id, rules),
            "scores": cast_scores(F.slice("fields", 2, F.size("fields"))),
        }
    ).withColumn("status", status)
    parsed_columns = ("tenant_id", "test_id", "user_id", "scores")
    masked_columns = (
        F.when(F.col("status") == "ok", F.col(name)).alias(name)
        for name in parsed_columns
    )
    return parsed.select("line_id", "status", *masked_columns, "group_key", "payload")


def validate_lines(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Convert lines to validated attempts keyed by line id; `bad_text` holds the invalid group key or payload."""
    status = F.col("status")
    parsed = parse_lines(lines, rules).select("*", *score_stat_columns())
    return parsed.withColumns(
        {
            "row_key": F.col("line_id").cast("string"),
            "reason": F.when(status != "ok", status),
            "bad_dimension": F.lit(None).cast("string"),
            "bad_text": F.when(status == "bad_key", F.col("group_key")).when(
                status != "ok", F.col("payload")
            ),
        }
    )

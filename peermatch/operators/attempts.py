"""Parse and validate raw attempts, producing normalized ids and a score vector.

Every source yields *text attempts*: ``row_key``, the raw ``tenantid``, ``testid``,
``userid`` and ``etlinserttime``, and two parallel arrays ``dimensions`` and ``score_texts``.
`validate_attempts` assigns each one either a score vector or a rejection reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peermatch.functions.keys import is_saltable, normalize_test_id, pad_user_id
from peermatch.functions.numbers import all_finite, cast_scores, parse_score
from peermatch.functions.vectors import layout_id, mean_score
from peermatch.operators.columns import prevent_filter_pushdown
from peermatch.rules import DEFAULT_RULES, Rules
from peermatch.storage.scratch import stage
from peermatch.storage.tables import AppendTable

TEST_KEY = ["tenant_id", "test_id"]
PERSON_KEY = [*TEST_KEY, "user_id"]
ATTEMPT_COLUMNS = [
    "row_key",
    *PERSON_KEY,
    "scores",
    "n_dims",
    "mean_score",
    "top_score",
]
VALIDATION_COLUMNS = ["reason", "bad_dimension", "bad_text"]


def validate_attempts(raw_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add normalized ids, `scores` with their `score_stat_columns`, `layout`, and a `reason` that is null if valid.

    When the reason is ``bad_score``, `bad_dimension` and `bad_text` identify the first invalid cell.
    """
    parsed_df = raw_df.withColumns(
        {
            "layout": layout_id("dimensions"),
            "numbers": cast_scores(F.col("score_texts")),
        }
    )
    invalid_cell = find_first_invalid_cell(
        F.col("numbers"), F.col("dimensions"), F.col("score_texts")
    )
    return validate_parsed_attempts(
        parsed_df.withColumn("bad_cell", invalid_cell), rules
    )


def find_first_invalid_cell(
    parsed_scores: Column, dimensions: Column, score_texts: Column
) -> Column:
    """Return the dimension name and text of the first non-numeric cell. Evaluated only if parsing failed."""
    cells = F.arrays_zip(dimensions, score_texts).cast(
        "array<struct<qualifier: string, text: string>>"
    )
    return F.when(
        ~all_finite(parsed_scores),
        F.get(F.filter(cells, lambda cell: parse_score(cell.text).isNull()), 0),
    )


def validate_parsed_attempts(
    parsed_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Validate text attempts that already have `layout`, cast `numbers` and `bad_cell`. See `validate_attempts`."""
    reason = (
        F.when(F.isnull("tenantid"), "no_tenant")
        .when(~is_saltable("tenantid", rules), "bad_tenant")
        .when(F.isnull("userid"), "no_user")
        .when(F.isnull("scores"), "bad_score")
    )
    scores_df = prevent_filter_pushdown(parsed_df, "numbers").withColumn(
        "scores", F.when(all_finite("numbers"), F.col("numbers"))
    )
    return scores_df.select(
        F.expr("* EXCEPT (numbers, bad_cell)"),
        F.expr("tenantid AS tenant_id"),
        normalize_test_id("testid").alias("test_id"),
        pad_user_id("userid", rules).alias("user_id"),
        *score_stat_columns(),
        reason.alias("reason"),
        F.expr("if(reason = 'bad_score', bad_cell.qualifier, NULL) AS bad_dimension"),
        F.expr("if(reason = 'bad_score', bad_cell.text, NULL) AS bad_text"),
    )


def score_stat_columns() -> list[Column]:
    """Return `n_dims`, `mean_score` and `top_score`, so qualification filters need not read the score vectors."""
    return [
        F.expr("array_size(scores) AS n_dims"),
        mean_score("scores").alias("mean_score"),
        F.expr("array_max(scores) AS top_score"),
    ]


def filter_valid(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("reason IS NULL")


def filter_invalid(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("reason IS NOT NULL")


def explode_scores(attempts: DataFrame, *columns: str) -> DataFrame:
    """Return one row per score with the given columns, the dimension name as `qualifier`, and the `score`."""
    return attempts.select(
        *columns,
        F.inline(F.arrays_zip("dimensions", "scores")).alias("qualifier", "score"),
    )


def stage_valid(
    validated_df: DataFrame,
    *extra_columns: str,
    rejects: str | None = None,
    label: str = "",
) -> DataFrame:
    """Stage and return the valid attempts so the source is scanned and parsed only once.

    Only `ATTEMPT_COLUMNS` and the `extra_columns` are computed. If `rejects` is set,
    invalid attempts are written to that directory.
    """
    columns = [*ATTEMPT_COLUMNS, *extra_columns]
    if rejects is None:
        return stage(filter_valid(validated_df).select(*columns))
    staged_df = stage(validated_df.select(*columns, *VALIDATION_COLUMNS))
    write_rejects(staged_df, rejects, label)
    return filter_valid(staged_df).select(*columns)


def write_rejects(validated_df: DataFrame, rejects: str, label: str = "") -> None:
    """Append invalid attempts and their reasons to the `rejects` directory, skipping rows written by earlier runs."""
    invalid_df = filter_invalid(validated_df).select(
        "row_key", *PERSON_KEY, *VALIDATION_COLUMNS
    )
    AppendTable(validated_df.sparkSession, rejects).append_new(
        invalid_df, "row_key", label
    )

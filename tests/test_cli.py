"""Tests for CLI commands, profiles and exit codes."""

from __future__ import annotations

import pytest

from peermatch.cli import main
from peermatch.plans.store import ResultStore
from peermatch.session import settings
from peermatch.storage.tables import KeyedTable
from tests.support import (
    ODD,
    assert_rows,
    assert_same_rows,
    parametrize_cases,
    make_score_table,
)

SAMPLE_ATTEMPTS = [
    ("123456", "t", "a", [8] * 10),
    ("123456", "t", "b", [8] * 9 + [10]),
    ("123456", "t", "c", [8] * 10),
]


@pytest.fixture
def source(spark, tmp_path):
    make_score_table(spark, SAMPLE_ATTEMPTS).write.parquet(str(tmp_path / "scores"))
    return tmp_path / "scores"


@pytest.fixture
def target(tmp_path):
    return tmp_path / "target"


def run(command: str) -> int:
    return main(command.split())


@pytest.mark.parametrize("more", ["", "--run-id first"])
def test_publish_and_lookup(source, target, capsys, more):
    assert run(f"publish --source {source} --target {target} {more}") == 0
    assert run(f"lookup --target {target} --tenant 123456 --test t --user a") == 0
    assert capsys.readouterr().out == f"c********\t100.0\nb********\t{1 / 1.04 * 100}\n"


def test_profile_provides_default_paths(spark, source, target):
    profile = {
        "spark.peermatch.profile.test.source": source,
        "spark.peermatch.profile.test.target": "unused",
    }
    with settings(spark, profile):
        assert run(f"publish --profile online --target {target}") == 2
        assert run(f"publish --profile test --target {target} --max-diff 1") == 0
    assert KeyedTable.open(spark, str(target)).read().count() == 2


@pytest.mark.parametrize(
    "wrong",
    [
        "--colour red",
        "--max-dif 1",
        "--max-diff -1",
        "--max-diff nan",
        "--min-similarity 120",
        "--profile x",
    ],
)
def test_invalid_arguments_are_rejected_before_writing(source, target, wrong):
    assert run(f"publish --source {source} --target {target} {wrong}") == 2
    assert not target.exists()


@pytest.mark.parametrize("table", ["stored_pairs", "absent"])
def test_invalid_source_fails_before_writing(spark, odd_data, target, table):
    assert run(f"publish --source {odd_data}/{table}.parquet --target {target}") == 1
    assert not target.exists()


@parametrize_cases(ODD)
@pytest.mark.parametrize(
    "shape, table, query",
    [
        ("raw", "raw_score_rows", "similarity_from_raw_rows"),
        ("lines", "score_lines", "similarity_from_lines"),
    ],
)
def test_publish_supports_raw_and_line_formats(case, target, shape, table, query):
    assert (
        run(
            f"publish --shape {shape} --source {case.data_dir}/{table}.parquet --target {target}"
        )
        == 0
    )
    expected = case.expected(query)
    assert_same_rows(
        ResultStore(case.spark, str(target)).pairs().select(*expected.column_names),
        expected,
    )


@parametrize_cases(ODD)
def test_store_maintenance_commands(case, source, target, capsys):
    for command, table in {
        "load": "stored_pairs",
        "upsert": "pair_puts",
        "delete": "pair_deletes",
    }.items():
        assert (
            run(f"{command} --source {case.data_dir}/{table}.parquet --target {target}")
            == 0
        )
    store = ResultStore(case.spark, str(target))
    n_stored = store.read().count()
    assert (
        run(
            f"refresh --source {source} --target {target} --lookback-days 7 --run-time 2024-06-28T12:00"
        )
        == 0
    )
    assert store.read().count() == n_stored
    assert run(f"refresh --source {source} --target {target}") == 0
    assert store.read().count() == n_stored + 6
    assert run(f"sync --source {source} --target {target} --max-diff 0") == 0
    assert run(f"compact --target {target}") == 0
    assert "version=000000001" in capsys.readouterr().out
    expected_keys = [
        ("064_123456_t_a********_c********",),
        ("064_123456_t_c********_a********",),
    ]
    assert_rows(store.read().select("row_key"), expected_keys)


@parametrize_cases(ODD)
@pytest.mark.parametrize(
    "shape, table, query",
    [
        ("wide", "assessment_scores", "publish_similar_people"),
        ("raw", "raw_score_rows", "similarity_from_raw_rows"),
    ],
)
def test_commands_share_named_table_queryable_with_sql(
    case, tmp_path, capsys, shape, table, query
):
    source = f"--shape {shape} --source {case.data_dir}/{table}.parquet"
    target = f"--target table:pairs_{shape}"

    def read_current_keys():
        return (
            case.spark.newSession()
            .sql(f"SELECT row_key FROM pairs_{shape} WHERE salt = left(row_key, 3)")
            .toArrow()
        )

    expected = {row["row_key"] for row in case.expected(query).to_pylist()}
    assert run(f"publish {source} {target}") == 0
    assert_rows(read_current_keys(), zip(expected))
    assert (
        run(f"refresh {source} {target} --lookback-days 7 --run-time 2024-06-28T12:00")
        == 0
    )
    assert_rows(read_current_keys(), zip(expected))
    retained_keys = {
        key for key in expected if key.startswith("064_123456_big_copied***_")
    }
    case.spark.createDataFrame(
        zip(expected - retained_keys), "row_key string"
    ).write.parquet(f"{tmp_path}/keys")
    assert run(f"delete --source {tmp_path}/keys {target}") == 0
    assert_rows(read_current_keys(), zip(retained_keys))
    assert run(f"lookup {target} --tenant 123456 --test big --user copied") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(retained_keys) > 0


def test_only_listed_dimensions_are_compared(spark, source, target):
    assert (
        run(
            f"refresh --source {source} --target {target} --max-diff 0 --min-dims 2 --dimensions D_000 D_001"
        )
        == 0
    )
    assert ResultStore(spark, str(target)).read().count() == 6


def test_watch_resumes_and_processes_new_files(spark, source, target):
    assert run(f"watch --source {source} --target {target}") == 0
    assert KeyedTable.open(spark, str(target)).read().count() == 6
    make_score_table(spark, [("123456", "t", "d", [8] * 10)]).write.parquet(
        str(source), mode="append"
    )
    assert run(f"watch --source {source} --target {target}") == 0
    assert KeyedTable.open(spark, str(target)).read().count() == 12


@parametrize_cases(ODD)
@pytest.mark.parametrize("query", ["group_profile", "upsert_by_key"])
def test_runs_builtin_query_by_name(case, target, query):
    assert run(f"query {query} --source {case.data_dir} --target {target}") == 0
    assert_same_rows(case.spark.read.parquet(f"{target}/rows"), case.expected(query))

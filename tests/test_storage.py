"""Tests for keyed table merge semantics, write atomicity, and scratch tables in the shared directory."""

from __future__ import annotations

import random
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from peermatch.session import TASK_BYTES, settings
from peermatch.storage.scratch import (
    CHECKPOINT_SETTING,
    IterationScopes,
    stage_with_metrics,
    scratch_scope,
    stage,
    staged_result,
)
from peermatch.storage.tables import (
    ALL_CHANGES,
    CHANGES,
    DELETED_COLUMN,
    SNAPSHOT,
    AppendTable,
    KeyedTable,
    TableLayout,
)
from tests.support import assert_rows

LAYOUT = TableLayout(
    {"part": "string", "id": "int", "time": "int"}, ["part", "id"], ["id"], ["part"]
)


def create_changes_df(spark, *rows):
    """Create a DataFrame of changes from (id, time, is_deleted) tuples."""
    df = spark.createDataFrame(rows, f"id int, time int, {DELETED_COLUMN} boolean")
    return df.withColumn("part", F.expr("'00' || id % 3"))


def contents(table):
    return dict(table.read().select("id", "time").collect())


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable.create(spark, str(tmp_path / "table"), LAYOUT)


@pytest.mark.parametrize("n_first, folded_into", [(8, SNAPSHOT), (200, ALL_CHANGES)])
def test_merge_matches_dict_model_across_compactions(
    spark, table, monkeypatch, n_first, folded_into
):
    monkeypatch.setattr("peermatch.storage.tables.MANY_CHANGE_SETS", 5)
    rng, model = random.Random(1), {}
    for time in range(8):
        keys = rng.sample(range(20), 8) if time else range(n_first)
        batch = [(key, time, rng.random() < 0.3) for key in keys]
        table.merge(create_changes_df(spark, *batch))
        model |= {key: None if is_deleted else time for key, time, is_deleted in batch}
        expected = [
            (f"00{key % 3}", key, time)
            for key, time in model.items()
            if time is not None
        ]
        assert_rows(table.read(), expected)
    assert {version.kind for version in table.versions()[1:]} - {CHANGES} == {
        folded_into
    }
    assert all("/part=00" in file for file in table.read().inputFiles())


def test_merge_newest_handles_out_of_order_changes_across_compaction(spark, table):
    table.merge_newest(
        create_changes_df(spark, (1, 5, False), (2, 5, False), (2, 5, False)), ["time"]
    )
    table.merge_newest(
        create_changes_df(
            spark, (1, 7, True), (2, 3, True), (3, 9, True), (3, 2, False)
        ),
        ["time"],
    )
    table.compact()
    assert (
        table.merge_newest(
            create_changes_df(spark, (1, 6, False), (2, 5, False), (3, 10, False)),
            ["time"],
        )
        == 1
    )
    assert contents(table) == {2: 5, 3: 10}


def test_rows_merged_as_all_new_can_be_updated_and_deleted(spark, table):
    table.merge(create_changes_df(spark, (1, 1, False)), all_new=True)
    table.merge(create_changes_df(spark, (2, 1, False), (3, 1, False)), all_new=True)
    table.merge(create_changes_df(spark, (2, 2, False), (3, 2, True)))
    table.merge(create_changes_df(spark, (4, 3, False)), all_new=True)
    assert_rows(table.read().select("id", "time"), [(1, 1), (2, 2), (4, 3)])


def test_failed_write_preserves_existing_rows(spark, table):
    table.upsert(create_changes_df(spark, (1, 1, False)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.upsert(
            create_changes_df(spark, (1, 2, False), (2, 0, False)).withColumn(
                "time", F.expr("4 DIV time")
            )
        )
    assert contents(table) == {1: 1}
    table.upsert(create_changes_df(spark, (2, 2, False)))
    assert contents(table) == {1: 1, 2: 2}


@pytest.mark.parametrize(
    "trace", ["_committed/000000002-rival-changes-0-", "_claimed/000000002"]
)
def test_concurrent_write_conflict_aborts_commit(spark, table, tmp_path, trace):
    table.upsert(create_changes_df(spark, (1, 1, False)))
    conflict_marker = tmp_path / "table" / trace
    inject_conflict = F.udf(lambda time: conflict_marker.touch() or time, "int")
    with pytest.raises(RuntimeError, match="another writer"):
        table.upsert(
            create_changes_df(spark, (1, 2, False)).withColumn(
                "time", inject_conflict("time")
            )
        )
    assert contents(table) == {1: 1}


def test_reads_are_snapshot_isolated(spark, table):
    table.upsert(create_changes_df(spark, (1, 1, False)))
    snapshot_df = table.read()
    table.upsert(create_changes_df(spark, (1, 2, False)))
    table.compact()
    assert_rows(snapshot_df, [("001", 1, 1)])
    assert len(table.superseded_folders()) == 2
    assert not any(
        folder in file
        for folder in table.superseded_folders()
        for file in table.read().inputFiles()
    )


def test_labelled_writes_are_idempotent(spark, table, tmp_path):
    append_table = AppendTable(spark, str(tmp_path / "log"))
    for time in (1, 2):
        table.upsert(create_changes_df(spark, (1, time, False)), "batch-1")
        append_table.append(create_changes_df(spark, (1, time, False)), "batch-1")
    assert contents(table) == {1: 1} and append_table.read().count() == 1
    with pytest.raises(ValueError, match="label"):
        append_table.append(create_changes_df(spark, (1, 1, False)), "../elsewhere")


def test_create_is_idempotent_and_rejects_layout_mismatch(spark, table, tmp_path):
    assert table.read().isEmpty()
    table.upsert(create_changes_df(spark, (1, 1, False)))
    assert contents(KeyedTable.create(spark, str(table.path), LAYOUT)) == {1: 1}
    with pytest.raises(ValueError, match="layout"):
        KeyedTable.create(spark, str(table.path), replace(LAYOUT, partition_by=[]))
    with pytest.raises(FileNotFoundError):
        KeyedTable.open(spark, str(tmp_path / "absent"))


def test_scratch_scope_cleans_up_only_its_own_tables_in_shared_directory(spark):
    def get_first_input_file(frame):
        return Path(urlparse(frame.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(stage(spark.range(3)))
    with scratch_scope():
        scoped_file = get_first_input_file(stage(spark.range(3)))
        assert scoped_file.exists() and scoped_file.is_relative_to(
            spark.conf.get(CHECKPOINT_SETTING)
        )
    assert unscoped_file.exists() and not scoped_file.exists()


@pytest.mark.parametrize("n_rows, top", [(0, None), (50, 49)])
def test_staging_collects_metrics(spark, n_rows, top):
    df = spark.range(n_rows).selectExpr(
        "id", "map(id, struct(repeat('x', 100))) AS nested"
    )
    staged = stage_with_metrics(df, top=F.max("id"))
    assert (staged.n_rows, staged.frame.count(), staged.figures) == (
        n_rows,
        n_rows,
        {"top": top},
    )
    assert 100 * n_rows <= staged.n_bytes <= 300 * n_rows


def exists(frame):
    return Path(urlparse(frame.inputFiles()[0]).path).exists()


def test_iteration_scopes_retain_only_latest_step_tables(spark):
    iterations = IterationScopes()
    state_dfs = [spark.range(3)]
    with scratch_scope():
        for _ in range(3):
            with iterations.step():
                state_dfs.append(stage(state_dfs[-1]))
        assert list(map(exists, state_dfs[1:])) == [False, False, True]
    assert not exists(state_dfs[-1])


def test_staged_result_survives_cleanup_of_intermediate_tables(spark):
    intermediate_dfs = []

    @staged_result
    def double_ids(df):
        intermediate_dfs.append(stage(df))
        return intermediate_dfs[0].selectExpr("2 * id AS id")

    assert_rows(double_ids(spark.range(2)), [(0,), (2,)])
    assert not exists(intermediate_dfs[0])


def test_write_task_count_scales_with_measured_size(spark, table):
    with settings(spark, {TASK_BYTES.key: 4000}):
        table.upsert(spark.range(4000).selectExpr("'000' AS part", "id", "id AS time"))
    assert 30 < len(table.read().inputFiles()) < 60


def test_append_new_skips_existing_source_ids_and_replace_overwrites_all_rows(
    spark, tmp_path
):
    append_table = AppendTable(spark, str(tmp_path))
    assert [
        append_table.append_new(spark.range(n).selectExpr("nullif(id, 0) AS id"), "id")
        for n in (2, 3, 3)
    ] == [2, 1, 0]
    append_table.replace(spark.range(7, 8))
    assert_rows(append_table.read(), [(7,)])

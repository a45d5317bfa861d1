"""Tests that table updates avoid unnecessary writes and shuffles."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from peermatch.sources.dataset import SCORES, table_path
from peermatch.storage.named import CatalogTable
from peermatch.storage.tables import DELETED_COLUMN, KeyedTable, TableLayout
from tests.support import DatasetCase, assert_rows, get_executed_plan, make_score_table

LAYOUT = TableLayout(
    {"part": "string", "id": "int", "time": "int"}, ["part", "id"], ["id"], ["part"]
)


def create_rows_df(spark, n_rows, time):
    return spark.range(n_rows).selectExpr(
        "'00' || id % 3 AS part", "id", f"{time} AS time"
    )


@pytest.fixture
def shuffles_per_write(monkeypatch):
    original_parquet = DataFrameWriter.parquet
    shuffle_counts = []

    def record_shuffles_and_write(writer, *args, **kwargs):
        shuffle_counts.append(get_executed_plan(writer._df).count("Exchange"))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_shuffles_and_write)
    return shuffle_counts


def test_compaction_uses_one_shuffle_and_one_write(spark, tmp_path, shuffles_per_write):
    table = KeyedTable.create(spark, str(tmp_path), LAYOUT)
    table.upsert(create_rows_df(spark, 20, 1))
    table.upsert(create_rows_df(spark, 4, 2))
    shuffles_per_write.clear()
    table.compact()
    assert shuffles_per_write == [1]
    assert_rows(
        table.read().select("id", "time"),
        [(key, 2 if key < 4 else 1) for key in range(20)],
    )


def test_low_scoring_attempts_are_stored_without_scores_but_count_in_dimension_check(
    spark, tmp_path
):
    high_score_attempts = [
        ("1", test, user, [8] * 10) for test in ("open", "closed") for user in "ab"
    ]
    low_score_attempts = [("1", "open", "c", [3] * 10), ("1", "closed", "c", [3] * 9)]
    make_score_table(spark, high_score_attempts + low_score_attempts).write.parquet(
        table_path(tmp_path, SCORES)
    )
    pairs_df = DatasetCase(spark, str(tmp_path)).run(
        "stream_similar_people", out_dir=f"{tmp_path}/out"
    )
    assert_rows(pairs_df.select("test_id", "similarity"), [("open", 100.0)] * 2)
    history_df = KeyedTable.open(spark, f"{tmp_path}/out/pairs/_attempts").read()
    assert_rows(
        history_df.filter("scores IS NULL").select("test_id", "n_dims"),
        [("open", 10), ("closed", 9)],
    )


def test_catalog_table_publishes_snapshot_without_shuffle_and_changes_with_one_shuffle(
    spark, tmp_path, shuffles_per_write
):
    table = CatalogTable(spark, "cheaply_shown", LAYOUT, str(tmp_path))
    storage_shuffles = [0, 1]
    table.upsert(create_rows_df(spark, 20, 1))
    table.merge(
        create_rows_df(spark, 4, 2).selectExpr("*", f"id < 2 AS {DELETED_COLUMN}")
    )
    assert shuffles_per_write == [*storage_shuffles, 0, *storage_shuffles, 1]
    assert_rows(
        spark.sql("SELECT id, time FROM cheaply_shown"),
        [(key, 2 if key < 4 else 1) for key in range(2, 20)],
    )

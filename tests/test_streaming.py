"""Tests that streaming jobs match batch results across restarts and keep tables correct after each micro-batch."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from peermatch.operators.joins import prune_by_lookup
from peermatch.plans.store import ResultStore
from peermatch.session import settings
from peermatch.sources.dataset import SCHEMAS
from peermatch.sources.wide import validate_wide
from peermatch.storage.files import SharedPath
from peermatch.storage.scratch import stage_with_metrics
from peermatch.storage.tables import SNAPSHOT, AppendTable, KeyedTable
from peermatch.streaming.monitors import count_hourly_puts
from peermatch.streaming.similarity import maintain_pairs
from peermatch.streaming.tables import apply_result_mutations
from tests.support import (
    ODD,
    assert_rows,
    assert_same_rows,
    parametrize_cases,
    get_executed_plan,
    make_score_table,
)


class FileStreamSource:
    """A streaming source backed by a directory of Parquet files."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.spark, self.folder = spark, str(folder)
        self.stream = spark.readStream.schema(schema).parquet(self.folder)

    def deliver(self, *rows):
        self.spark.createDataFrame(rows, self.stream.schema).coalesce(1).write.parquet(
            self.folder, mode="append"
        )


def run_available_now(writer):
    writer.trigger(availableNow=True).start().awaitTermination()


@pytest.fixture
def crashes(monkeypatch):
    """Inject a failure immediately after each commit in a stream's second micro-batch."""
    original_create = SharedPath.create
    crash_paths = []

    def create_and_crash(path, text=""):
        original_create(path, text)
        if str(path).endswith(".1"):
            crash_paths.append(path)
            raise ConnectionError("the machine went away")

    monkeypatch.setattr(SharedPath, "create", create_and_crash)
    return crash_paths


@parametrize_cases(ODD)
@pytest.mark.parametrize(
    "query, n_commits, rejects",
    [
        ("stream_similar_people", 3, "rejected_attempts"),
        ("stream_result_mutations", 2, "failed_put_report"),
        ("stream_score_ingest", 2, None),
        ("stream_match_arrivals", 1, None),
        ("stream_lookup_answers", 1, None),
        ("stream_hourly_changes", 1, None),
        ("stream_group_status", 1, None),
    ],
)
def test_crash_recovery_is_exactly_once(
    case, crashes, tmp_path, query, n_commits, rejects
):
    for _ in range(n_commits):
        with pytest.raises(StreamingQueryException):
            case.run(query, out_dir=str(tmp_path))
    assert_same_rows(case.run(query, out_dir=str(tmp_path)), case.expected(query))
    assert len(crashes) == n_commits
    commits = sorted(tmp_path.glob("**/_committed/*"))
    assert_same_rows(case.run(query, out_dir=str(tmp_path)), case.expected(query))
    assert (
        sorted(tmp_path.glob("**/_committed/*")) == commits
    ), "a finished job that is called again changes nothing"
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]*"))) >= 3
    if rejects:
        expected = case.expected(rejects)
        assert_same_rows(
            AppendTable(case.spark, f"{tmp_path}/rejects")
            .read()
            .select(*expected.column_names),
            expected,
        )


def test_pairs_are_inserted_updated_and_deleted_as_attempts_arrive(spark, tmp_path):
    batches = [
        [("gate", "a", [8] * 10), ("scale", "a", [8] * 10), ("scale", "b", [8] * 10)],
        [("gate", "b", [8] * 9 + [10])],
        [("gate", "b", [8] * 10), ("scale", "c", [80] * 10), ("scale", "d", [80] * 10)],
        [("gate", "c", [8] * 9), ("scale", "d", [81] * 10)],
    ]
    expected = [
        [("scale", "a", "b", 100.0)],
        [("scale", "a", "b", 100.0), ("gate", "a", "b", 100 / 1.04)],
        [("scale", "c", "d", 100.0), ("gate", "a", "b", 100.0)],
        [("scale", "c", "d", 100.0)],
    ]
    scores_df = make_score_table(
        spark, [("1", *attempt) for batch in batches for attempt in batch]
    )
    source = FileStreamSource(spark, tmp_path / "in", scores_df.schema)
    pending_rows = scores_df.collect()
    writer = maintain_pairs(
        validate_wide(source.stream),
        *(f"{tmp_path}/{name}" for name in ("pairs", "rejects", "state")),
    )
    for batch, expected_pairs in zip(batches, expected):
        source.deliver(*(pending_rows.pop(0) for _ in batch))
        run_available_now(writer)
        pairs_df = ResultStore(spark, f"{tmp_path}/pairs").pairs()
        actual_df = pairs_df.selectExpr(
            "test_id", "left(user_id, 1)", "left(similar_user_id, 1)", "similarity"
        )
        assert_rows(
            actual_df,
            [
                *expected_pairs,
                *(
                    (test, b, a, similarity)
                    for test, a, b, similarity in expected_pairs
                ),
            ],
        )


def test_batch_with_many_tests_prunes_salt_partitions_and_compacts_history(
    spark, tmp_path
):
    def make_attempts(tenant, user):
        return [(tenant, test, user, [8] * 10) for test in range(70)]

    scores_df = make_score_table(
        spark,
        make_attempts("1", "a")
        + make_attempts("2", "a")
        + make_attempts("2", "b")
        + make_attempts("1", "b") * 2,
    )
    source = FileStreamSource(spark, tmp_path / "in", scores_df.schema)
    rows = scores_df.collect()
    writer = maintain_pairs(
        validate_wide(source.stream),
        *(f"{tmp_path}/{name}" for name in ("pairs", "rejects", "state")),
    )
    source.deliver(*rows[:210])
    run_available_now(writer)
    store = ResultStore(spark, f"{tmp_path}/pairs")
    history = KeyedTable.open(spark, f"{tmp_path}/pairs/_attempts")
    affected_tests = stage_with_metrics(
        history.read().filter("tenant_id = '1'").select("salt", "tenant_id", "test_id")
    )
    for pruned_df in (
        store.pairs(affected_tests),
        prune_by_lookup(history.read(), affected_tests, "tenant_id", "test_id"),
    ):
        assert re.search(
            r"PartitionFilters: \[[^\]]*salt#\d+ = 001", get_executed_plan(pruned_df)
        )
    source.deliver(*rows[210:])
    run_available_now(writer)
    assert store.pairs().count() == 280 and history.read().count() == 350
    assert history.versions()[-1].kind == SNAPSHOT


def test_put_restores_deleted_key_only_if_newer_than_delete(spark, tmp_path):
    put_source, delete_source = (
        FileStreamSource(spark, tmp_path / name, SCHEMAS[name])
        for name in ("pair_puts", "pair_deletes")
    )
    store = ResultStore(spark, f"{tmp_path}/store")
    deleted_at = datetime(2024, 7, 1, 12)
    writer = apply_result_mutations(
        put_source.stream,
        delete_source.stream,
        store,
        f"{tmp_path}/rejects",
        f"{tmp_path}/state",
    )
    delete_source.deliver(*((hour, f"000_{hour}", deleted_at) for hour in (11, 12, 13)))
    run_available_now(writer)
    put_source.deliver(
        *(
            (hour, f"000_{hour}", "90%", deleted_at.replace(hour=hour))
            for hour in (11, 12, 13)
        )
    )
    run_available_now(writer)
    assert_rows(store.read(), [("000_13", "90%", deleted_at.replace(hour=13))])


@pytest.mark.parametrize("horizon", [None, "30 days"])
def test_hourly_counts_ignore_duplicates_and_session_time_zone(
    spark, tmp_path, horizon
):
    dst_gap_time = datetime(2024, 3, 31, 2, 30)

    def make_put(change_id, received_at):
        return (
            change_id,
            "put",
            "key",
            dst_gap_time,
            received_at,
            "1",
            None,
            None,
            None,
            None,
        )

    source = FileStreamSource(spark, tmp_path / "in", SCHEMAS["score_changes"])
    next_day = datetime(2024, 4, 1)
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Paris"}):
        writer = count_hourly_puts(
            source.stream, f"{tmp_path}/counts", f"{tmp_path}/state", horizon
        )
        for batch in (
            [make_put(1, dst_gap_time)],
            [make_put(1, dst_gap_time), make_put(2, next_day)],
        ):
            source.deliver(*batch)
            run_available_now(writer)
    assert_rows(
        KeyedTable.open(spark, f"{tmp_path}/counts").read(),
        [("1", datetime(2024, 3, 31, 2), 2, 1, next_day)],
    )
    assert (
        "RocksDB" in (tmp_path / "state" / "offsets" / "0").read_text()
    ), "the ids are kept off the heap"

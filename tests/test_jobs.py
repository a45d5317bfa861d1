"""Tests for batch job output: table layout, rejected records and idempotency."""

from __future__ import annotations

import re
from datetime import datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from peermatch import Rules
from peermatch.operators.results import (
    answer_requests,
    build_result_rows,
    lookup_similar_users,
)
from peermatch.plans.publish import (
    FINISHED,
    NOT_STARTED,
    UNFINISHED,
    ResumableRun,
    find_similar_people,
    publish,
    list_unfinished_runs,
)
from peermatch.plans.scores import ScoreStore
from peermatch.plans.store import ResultStore
from peermatch.sources.dataset import SCHEMAS, SCORES, read_validated, read_table
from peermatch.sources.wide import validate_wide
from peermatch.storage.files import SharedPath
from peermatch.storage.tables import AppendTable, KeyedTable
from tests.support import (
    DatasetCase,
    assert_rows,
    assert_same_rows,
    extract_key,
    get_executed_plan,
)


@pytest.fixture
def case(spark, odd_data):
    return DatasetCase(spark, odd_data)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path)


def read_case_table(case, name):
    return read_table(case.spark, case.data_dir, name)


def read_append_table(case, path):
    return AppendTable(case.spark, path).read()


def get_expected_results(case):
    return case.spark.createDataFrame(case.expected("publish_similar_people"))


def assert_partitioned_by_salt_and_sorted(table_dir):
    files = list(table_dir.glob("version=*/**/*.parquet"))
    assert files
    for file in files:
        keys = pq.ParquetFile(file).read()["row_key"].to_pylist()
        assert keys == sorted(keys)
        assert {f"salt={key[:3]}" for key in keys} == {file.parent.name}


def test_publish_partitions_table_writes_rejects_and_is_idempotent(case, out, tmp_path):
    case.run("publish_similar_people", out_dir=out)
    assert (
        len(list(tmp_path.glob("pairs/*/salt=064/*.parquet"))) > 4
    ), "a hot salt is written by many tasks"
    rerun_df = case.run("publish_similar_people", out_dir=out)
    assert_same_rows(rerun_df, case.expected("publish_similar_people"))
    assert "Join" not in get_executed_plan(
        rerun_df
    ), "a write as large as the table is folded in at once"
    assert_partitioned_by_salt_and_sorted(tmp_path / "pairs")
    expected_rejects = case.expected("rejected_attempts")
    assert_same_rows(
        read_append_table(case, f"{out}/rejects").select(
            *expected_rejects.column_names
        ),
        expected_rejects,
    )


@pytest.mark.parametrize(
    "query, folder",
    [
        ("rejected_attempts", "rejects"),
        ("remove_repeated_loads", "out_dir"),
        ("predict_hiring", "out_dir"),
        ("apply_score_changes", "out_dir"),
        ("backfill_daily_runs", "out_dir"),
        ("publish_named_table", "out_dir"),
    ],
)
def test_rerun_with_same_output_dir_returns_same_rows(case, out, query, folder):
    first_result = case.run(query, **{folder: out}).toArrow()
    assert_same_rows(case.run(query, **{folder: out}), first_result)


def test_maintenance_preserves_salt_partitioning_without_duplicating_rejects(
    case, out, tmp_path
):
    case.run("maintain_result_table", out_dir=out)
    files = ResultStore(case.spark, f"{out}/store").read().inputFiles()
    assert files and all("/salt=" in file for file in files)
    rejected_keys_df = read_append_table(case, f"{out}/rejected_attempts").select(
        "row_key"
    )
    assert 0 < rejected_keys_df.count() == rejected_keys_df.distinct().count()
    assert read_append_table(case, f"{out}/rejected_puts").count() == len(
        case.expected("failed_put_report")
    )


def test_stale_put_does_not_restore_bulk_deleted_key(spark, out):
    def make_put(timestamp):
        return spark.createDataFrame(
            [(timestamp.day, "000_a", "90%", timestamp)], SCHEMAS["pair_puts"]
        )

    store = ResultStore(spark, f"{out}/store")
    store.apply(make_put(datetime(2024, 7, 10)), f"{out}/rejects")
    assert store.delete(store.read())
    assert store.apply(make_put(datetime(2024, 7, 1)), f"{out}/rejects") == 0
    assert (
        store.apply(make_put(datetime(9999, 1, 2)), f"{out}/rejects")
        == store.read().count()
        == 1
    )


def test_changing_pair_preserves_other_pair_with_colliding_row_key(spark, out):
    def make_changes(*rows):
        schema = "tenant_id string, test_id string, user_a string, user_b string, similarity double, is_deleted boolean"
        return build_result_rows(spark.createDataFrame(rows, schema)).filter(
            "user_id = 'a'"
        )

    store = ResultStore(spark, out)
    store.change(make_changes(("000001_b", "x", "a", "b", 95.0, False)))
    store.change(make_changes(("000001", "b_x", "a", "b", 90.0, False)))
    assert_rows(
        store.read().select("row_key", "similarity_text"),
        [("001_000001_b_x_a_b", "95.0%")],
    )
    store.change(make_changes(("000001_b", "x", "a", "b", None, True)))
    assert_rows(store.read().select("similarity_text"), [("90.0%",)])
    assert_rows(
        store.pairs().select("tenant_id", "test_id", "similarity"),
        [("000001", "b_x", 90.0)],
    )


@pytest.mark.parametrize(
    "query", ["incremental_similarity_run", "pair_changes_from_feed"]
)
def test_only_scores_of_affected_tests_are_parsed(case, monkeypatch, query):
    def raise_with_plan(validated_df, *columns, **options):
        raise InterruptedError(get_executed_plan(validated_df))

    monkeypatch.setattr("peermatch.plans.incremental.stage_valid", raise_with_plan)
    with pytest.raises(InterruptedError) as exc_info:
        case.run(query)
    above_join, below_join = str(exc_info.value).split("LeftSemi")
    assert (
        "Generate" in above_join
        and "split(" in above_join
        and "split(" not in below_join
    )


def test_refresh_reads_only_affected_salt_partitions(case, out):
    store = ResultStore(case.spark, out).load(read_case_table(case, "stored_pairs"))
    written_df = store.refresh(get_expected_results(case).filter("salt = '000'"))
    assert re.search(
        r"PartitionFilters: \[[^\]]*salt#\d+ = 000", get_executed_plan(written_df)
    )


def test_lookup_prunes_partitions_and_pushes_down_key_prefix(case, out):
    similar_users_df = lookup_similar_users(
        case.run("publish_similar_people", out_dir=out), "123456", None, "12"
    )
    published = case.expected("publish_similar_people").to_pylist()
    user_rows = [
        row
        for row in published
        if extract_key(row, "test_id", "user_id") == ("null", "12*******")
    ]
    assert user_rows
    assert_rows(
        similar_users_df,
        [extract_key(row, "similar_user_id", "similarity") for row in user_rows],
    )
    plan = get_executed_plan(similar_users_df)
    assert (
        "= 064)]" in plan
        and "StringStartsWith(row_key,064_123456_null_12*******_)" in plan
    )


def test_small_request_batch_prunes_partitions_and_pushes_down_key_prefixes(case, out):
    store = ResultStore(case.spark, out).load(read_case_table(case, "stored_pairs"))
    actual = answer_requests(
        read_case_table(case, "lookup_requests").filter("request_id < 30"),
        store.table.read(),
    )
    expected = case.spark.createDataFrame(case.expected("similar_to_lookup")).filter(
        "request_id < 30"
    )
    assert re.search(
        r"PartitionFilters: \[salt#.*PushedFilters: .*StringStartsWith",
        get_executed_plan(actual),
    )
    assert not expected.isEmpty()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "query, reasons",
    [
        (
            "similarity_from_raw_rows",
            {"undecodable", "no_tenant", "bad_tenant", "no_user", "bad_score"},
        ),
        ("similarity_from_lines", {"bad_key", "no_user", "bad_score"}),
    ],
)
def test_raw_and_line_formats_write_rejects(case, out, tmp_path, query, reasons):
    case.run(query, out_dir=out)
    assert_partitioned_by_salt_and_sorted(tmp_path / "pairs")
    assert {
        row.reason for row in read_append_table(case, f"{out}/rejects").collect()
    } == reasons


@pytest.mark.parametrize(
    "n_markers",
    [3, 5, 8],
    ids=["before the pairs", "between two steps", "at the very end"],
)
def test_crashed_run_resumes_on_restart(case, out, tmp_path, monkeypatch, n_markers):
    run = ResumableRun(case.spark, f"{out}/pairs", "june")
    validated_df = read_validated(case.spark, case.data_dir)
    assert run.status() == NOT_STARTED
    original_create = SharedPath.create
    marker_counter = count()

    def create_or_crash(path, text=""):
        if "/_claimed/" not in str(path) and next(marker_counter) == n_markers:
            raise ConnectionError("the file system went away")
        original_create(path, text)

    monkeypatch.setattr(SharedPath, "create", create_or_crash)
    with pytest.raises(ConnectionError):
        run.publish(validated_df, f"{out}/rejects")
    assert run.status() == UNFINISHED and list_unfinished_runs(
        case.spark, f"{out}/pairs"
    ) == ["june"]

    store = run.publish(validated_df, f"{out}/rejects")
    assert run.status() == FINISHED and not list_unfinished_runs(
        case.spark, f"{out}/pairs"
    )
    assert_same_rows(store.pairs(), case.expected("publish_similar_people"))
    assert_partitioned_by_salt_and_sorted(tmp_path / "pairs")
    assert read_append_table(case, f"{out}/rejects").count() == len(
        case.expected("rejected_attempts")
    )

    commits = store.table.versions()
    assert run.publish(validated_df, f"{out}/rejects").table.versions() == commits
    with pytest.raises(ValueError, match="other arguments"):
        run.publish(validated_df, f"{out}/rejects", Rules(max_diff=1))


def test_resumable_run_overwrites_rows_from_previous_run(case, out):
    validated_df = read_validated(case.spark, case.data_dir)
    publish(
        validated_df,
        f"{out}/pairs",
        f"{out}/rejects",
        Rules(max_diff=1, distance_weight=0.01),
    )
    store = ResumableRun(case.spark, f"{out}/pairs", "july").publish(
        validated_df, f"{out}/rejects", n_steps=2
    )
    assert_same_rows(store.pairs(), case.expected("publish_similar_people"))


def test_loaded_and_rejected_rows_reconcile_with_input(case, out, tmp_path):
    case.run("create_result_table", out_dir=out)
    assert_partitioned_by_salt_and_sorted(tmp_path / "store")
    combined_df = (
        ResultStore(case.spark, f"{out}/store")
        .read()
        .union(read_append_table(case, f"{out}/rejects").drop("reason"))
    )
    assert_same_rows(combined_df, read_case_table(case, "stored_pairs"))


def test_upsert_is_idempotent(case, out):
    case.run("upsert_by_key", out_dir=out)
    store = ResultStore(case.spark, f"{out}/store")
    assert store.apply(read_case_table(case, "pair_puts"), f"{out}/rejects") == 0
    assert_same_rows(store.read(), case.expected("upsert_by_key"))
    expected_rejects = case.expected("failed_put_report")
    assert_same_rows(
        read_append_table(case, f"{out}/rejects").select(
            *expected_rejects.column_names
        ),
        expected_rejects,
    )


def test_delete_is_idempotent_and_atomic_and_reports_failure(case, out):
    case.run("delete_by_key", out_dir=out)
    store = ResultStore(case.spark, f"{out}/store")
    assert store.delete(read_case_table(case, "pair_deletes")) is True
    failing_df = store.read().selectExpr(
        "if(row_key LIKE '%_big_%', raise_error('lost'), row_key) AS row_key"
    )
    assert store.delete(failing_df) is False
    assert_same_rows(store.read(), case.expected("delete_by_key"))


def test_repeated_refresh_preserves_keys_and_values(case, out):
    case.run("refresh_result_table", out_dir=out)
    store = ResultStore(case.spark, f"{out}/store")
    before_df = store.read()
    assert store.refresh(get_expected_results(case)).filter("NOT was_stored").isEmpty()
    assert_same_rows(store.read().drop("written_at"), before_df.drop("written_at"))


def test_incremental_run_preserves_unaffected_rows(case, out):
    written_df = case.run("incremental_similarity_run", out_dir=out)
    after_df = ResultStore(case.spark, f"{out}/store").read()
    before_df = read_case_table(case, "stored_pairs")
    assert written_df.join(after_df, "row_key", "left_anti").isEmpty()
    assert_same_rows(
        after_df.join(written_df, "row_key", "left_anti"),
        before_df.join(written_df, "row_key", "left_anti"),
    )


def test_incremental_run_without_lookback_matches_full_run(case):
    written_df = case.run("incremental_similarity_run", lookback_days=0).drop(
        "was_stored"
    )
    assert_same_rows(written_df, get_expected_results(case).select(*written_df.columns))


def test_synced_keys_match_recomputed_results(case, out):
    case.run("sync_result_table", out_dir=out)
    store = ResultStore(case.spark, f"{out}/store")
    assert_same_rows(
        store.read().select("row_key"),
        get_expected_results(case).select("row_key").distinct(),
    )
    assert store.sync(get_expected_results(case)).isEmpty()


def test_mirror_repair_is_idempotent(case, out):
    case.run("repair_mirror_rows", out_dir=out)
    assert ResultStore(case.spark, f"{out}/store").repair_mirrors().isEmpty()


def test_salt_repair_rekeys_rows_and_keeps_latest_on_conflict(case, out):
    expected = {
        row["row_key"]: extract_key(row, "written_at", "similarity_text")
        for row in case.sql("FROM stored_pairs")
    }
    for repair in case.rows("repair_salts", out_dir=out):
        record = expected.pop(repair["row_key"])
        expected[repair["right_key"]] = max(
            record, expected.get(repair["right_key"], record)
        )
    store = ResultStore(case.spark, f"{out}/store")
    assert_rows(
        store.read(),
        [(key, text, written_at) for key, (written_at, text) in expected.items()],
    )
    assert store.repair_salts().isEmpty()


def test_purge_deletes_only_returned_keys(case, out):
    purged_df = case.run("purge_departed_people", out_dir=out)
    expected = read_case_table(case, "stored_pairs").join(
        purged_df, "row_key", "left_anti"
    )
    assert_same_rows(ResultStore(case.spark, f"{out}/store").read(), expected)


def test_migration_routes_each_row_to_table_or_rejects(case, out, tmp_path):
    typed_df = case.run("typed_result_rows", out_dir=out)
    valid_df = typed_df.filter("status = 'ok'").drop("status")
    invalid_df = typed_df.filter("status != 'ok'")
    assert_partitioned_by_salt_and_sorted(tmp_path / "pairs")
    assert_same_rows(
        KeyedTable.open(case.spark, f"{out}/pairs").read().select(*valid_df.columns),
        valid_df,
    )
    assert_same_rows(
        read_append_table(case, f"{out}/rejects").select("row_key", "status"),
        invalid_df.select("row_key", "status"),
    )


def test_applying_change_feed_matches_full_recompute_from_merged_scores(case, out):
    for query in (
        "publish_similar_people",
        "pair_changes_from_feed",
        "apply_score_changes",
    ):
        case.run(query, out_dir=f"{out}/{query}")
    store = ResultStore(case.spark, f"{out}/publish_similar_people/pairs")
    store.change(read_append_table(case, f"{out}/pair_changes_from_feed/changes"))
    score_store = ScoreStore(case.spark, f"{out}/apply_score_changes/scores")
    assert_same_rows(
        store.pairs(), build_result_rows(find_similar_people(score_store.judged()))
    )

    feed_df = read_case_table(case, "score_changes")
    invalid_changes_df = feed_df.filter(
        ~F.col("change_type").isin("put", "delete")
    ).distinct()
    assert_same_rows(
        read_append_table(case, f"{out}/apply_score_changes/rejects").drop("reason"),
        invalid_changes_df,
    )
    assert score_store.apply(feed_df, f"{out}/rejects") == 0


def test_deduplicating_loads_preserves_columns_and_published_pairs(case, out):
    removed_df = case.run("remove_repeated_loads", out_dir=out)
    deduplicated_df = read_append_table(case, f"{out}/scores")
    assert_same_rows(
        deduplicated_df,
        read_case_table(case, SCORES).join(removed_df, "row_key", "left_anti"),
    )
    assert_same_rows(
        build_result_rows(find_similar_people(validate_wide(deduplicated_df))),
        case.expected("publish_similar_people"),
    )

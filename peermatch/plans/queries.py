"""Batch job entry points that run on a data directory.

The data directory is never modified. Each job writes its tables and rejected rows under `out_dir`,
by default a new subdirectory of the shared checkpoint directory, and returns what it wrote or changed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peermatch import cli
from peermatch.functions.keys import format_salt
from peermatch.functions.numbers import parse_percent
from peermatch.operators.results import (
    DIRECTED_PAIR_KEY,
    KEY_PARTS,
    answer_requests,
    get_rejected_puts,
    build_result_rows,
    parse_result_rows,
    with_lookup_counts,
)
from peermatch.plans.backfill import simulate_nightly_runs
from peermatch.plans.incremental import (
    pair_changes,
    find_pairs_in_updated_tests,
    build_table_changes,
)
from peermatch.plans.publish import ResumableRun, find_similar_people, publish
from peermatch.plans.scores import ScoreStore, find_duplicate_loads
from peermatch.plans.store import STORED_COLUMNS, ResultStore
from peermatch.session import spread
from peermatch.sources.dataset import (
    SCORES,
    load_attempts,
    read_validated,
    read_table,
    read_wide,
    table_path,
)
from peermatch.sources.lines import validate_lines
from peermatch.sources.queries import DEFAULT_LOOKBACK_DAYS, DEFAULT_RUN_TIME
from peermatch.sources.raw_rows import decode, validate_decoded, filter_qualifiers
from peermatch.sources.scans import LoadWindow
from peermatch.sources.wide import FIXED_COLUMNS, LOAD_TIME, validate_wide
from peermatch.storage.named import CATALOG_PREFIX
from peermatch.storage.scratch import new_shared_subdir, stage
from peermatch.storage.tables import (
    INITIAL_LOAD_LABEL,
    AppendTable,
    KeyedTable,
    TableLayout,
)

TYPED_PAIRS_LAYOUT = TableLayout(
    columns={
        **dict.fromkeys(KEY_PARTS, "string"),
        "similarity": "double",
        "row_key": "string",
    },
    key=KEY_PARTS,
    sort_by=["row_key"],
    partition_by=["salt"],
)
# Sentinel that selects the fixed columns plus every column in the dataset's dimension list.
KNOWN_COLUMNS = ("*known*",)


def publish_similar_people(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the main job: publish each test's pairs of similar high scorers, in both directions, with salted keys."""
    return _publish_and_read_pairs(read_validated(spark, data_dir), out_dir)


def similarity_from_raw_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the main job on raw byte cells, whose dimensions are known only at run time."""
    validated = validate_decoded(
        decode(spread(read_table(spark, data_dir, "raw_score_rows")))
    )
    return _publish_and_read_pairs(validated, out_dir).select(
        *DIRECTED_PAIR_KEY, "similarity", "row_key"
    )


def similarity_from_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the main job on delimited lines of unnamed scores."""
    validated = validate_lines(read_table(spark, data_dir, "score_lines"))
    return _publish_and_read_pairs(validated, out_dir).select(
        *DIRECTED_PAIR_KEY, "similarity", "row_key"
    )


def run_from_command_line(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the main job through the CLI with strict thresholds: score differences up to 1, similarity over 90."""
    target = f"{out_dir or new_shared_subdir(spark, 'strict-run')}/pairs"
    path_args = ["--source", table_path(data_dir, SCORES), "--target", target]
    cli.run(["publish", *path_args, "--max-diff", "1", "--min-similarity", "90"], spark)
    return ResultStore(spark, target).pairs().select(*DIRECTED_PAIR_KEY, "similarity")


def resume_stopped_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Interrupt the main job mid-write, resume it, and aggregate the final table by test."""
    out_dir = out_dir or new_shared_subdir(spark, "resumed-run")
    validated = read_validated(spark, data_dir)
    ResumableRun(spark, f"{out_dir}/pairs", "full").publish(
        validated, f"{out_dir}/rejects", stop_after=2
    )
    store = ResumableRun(spark, f"{out_dir}/pairs", "full").publish(
        validated, f"{out_dir}/rejects"
    )
    return (
        store.pairs()
        .groupBy("tenant_id", "test_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("user_id").alias("n_people"),
            F.sum("similarity").alias("similarity_sum"),
        )
    )


def create_result_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the result store, load the stored rows, and return the row count and key range per salt."""
    out_dir = out_dir or new_shared_subdir(spark, "new-store")
    ResultStore(spark, f"{out_dir}/store").load(
        read_table(spark, data_dir, "stored_pairs"), f"{out_dir}/rejects"
    )
    reopened = ResultStore(spark, f"{out_dir}/store")
    salt_stats = (
        reopened.table.read()
        .groupBy("salt")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("row_key").alias("first_key"),
            F.max("row_key").alias("last_key"),
        )
    )
    all_salts = spark.range(reopened.rules.salt_buckets, numPartitions=1).select(
        format_salt(F.col("id")).alias("salt")
    )
    return all_salts.join(salt_stats, "salt", "left").fillna({"n_rows": 0})


def refresh_result_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the main job's results into a copy of the stored pairs, and return each row with its `origin`."""
    out_dir = out_dir or new_shared_subdir(spark, "refresh")
    store = _copy_result_store(spark, data_dir, out_dir)
    pairs = find_similar_people(read_validated(spark, data_dir), f"{out_dir}/rejects")
    written = (
        store.refresh(build_result_rows(pairs))
        .groupBy("row_key")
        .agg(F.bool_or("was_stored").alias("was_stored"))
    )
    return (
        store.read()
        .join(written, "row_key", "left")
        .select(
            "row_key",
            _similarity_column(),
            F.expr(
                "CASE was_stored WHEN true THEN 'overwritten' WHEN false THEN 'inserted' ELSE 'kept' END AS origin"
            ),
        )
    )


def incremental_similarity_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Run the daily job: upsert the pairs of recently loaded tests into a copy of the stored pairs."""
    out_dir = out_dir or new_shared_subdir(spark, "daily-run")
    window = LoadWindow.looking_back(lookback_days, run_time)
    pairs = find_pairs_in_updated_tests(
        read_wide(spark, data_dir), window, f"{out_dir}/rejects"
    )
    written = _copy_result_store(spark, data_dir, out_dir).refresh(
        build_result_rows(pairs), run_time
    )
    return written.select(*DIRECTED_PAIR_KEY, "similarity", "row_key", "was_stored")


def incremental_run_from_raw_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    columns: Sequence[str] | None = KNOWN_COLUMNS,
    run_time: datetime = DEFAULT_RUN_TIME,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Run the daily job on raw byte cells, using only the listed `columns`, or all columns if None."""
    out_dir = out_dir or new_shared_subdir(spark, "raw-daily-run")
    if columns is KNOWN_COLUMNS:
        dimension_rows = (
            read_table(spark, data_dir, "dimension_list").select("qualifier").collect()
        )
        columns = [
            *map(str.upper, FIXED_COLUMNS),
            *(row.qualifier for row in dimension_rows),
        ]
    raw_rows = filter_qualifiers(
        spread(read_table(spark, data_dir, "raw_score_rows")), columns
    )
    pairs = find_pairs_in_updated_tests(
        raw_rows, LoadWindow.looking_back(lookback_days, run_time), f"{out_dir}/rejects"
    )
    written = _copy_result_store(spark, data_dir, out_dir).write(
        build_result_rows(pairs), run_time
    )
    return written.frame.select(*DIRECTED_PAIR_KEY, "similarity", "row_key")


def backfill_daily_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Backfill the result table by simulating nightly runs over the change feed; return it with `last_run_at`."""
    store = ResultStore(
        spark, f"{out_dir or new_shared_subdir(spark, 'backfill')}/store"
    )
    change_feed = read_table(spark, data_dir, "score_changes")
    pairs = simulate_nightly_runs(
        read_wide(spark, data_dir), change_feed, lookback_days
    )
    store.write(build_result_rows(pairs), at=F.col("last_run_at"))
    return store.read().select(
        "row_key", _similarity_column(), F.col("written_at").alias("last_run_at")
    )


def maintain_result_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_run: datetime = datetime(2024, 6, 21),
    run_time: datetime = DEFAULT_RUN_TIME,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Apply an initial run, a daily run, puts and deletes to one table, and return its rows with lookup counts."""
    out_dir = out_dir or new_shared_subdir(spark, "table-life")
    scores = read_wide(spark, data_dir)
    rejects = f"{out_dir}/rejected_attempts"
    in_first_run = F.isnull(LOAD_TIME) | (
        F.col(LOAD_TIME) < first_run.isoformat(" ", "milliseconds")
    )
    store = publish(
        validate_wide(scores.filter(in_first_run)),
        f"{out_dir}/store",
        rejects,
        at=first_run,
    )
    window = LoadWindow.looking_back(lookback_days, run_time)
    store.write(
        build_result_rows(find_pairs_in_updated_tests(scores, window, rejects)),
        run_time,
    )
    store.apply(read_table(spark, data_dir, "pair_puts"), f"{out_dir}/rejected_puts")
    _delete_listed_keys(store, data_dir)
    rows_with_counts = with_lookup_counts(
        store.table.read(), read_table(spark, data_dir, "lookup_requests")
    )
    return rows_with_counts.select(
        "row_key", _similarity_column(), "written_at", "n_lookups"
    )


def publish_named_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Load, refresh and delete from a catalog table (a new one by default), then read it back via `spark.table`."""
    out_dir = out_dir or new_shared_subdir(spark, "named-table")
    table = (
        table or f"similar_people_{hashlib.sha256(out_dir.encode()).hexdigest()[:12]}"
    )
    store = ResultStore(spark, CATALOG_PREFIX + table, location=f"{out_dir}/store")
    store.load(
        read_table(spark, data_dir, "stored_pairs"),
        f"{out_dir}/rejected_rows",
        INITIAL_LOAD_LABEL,
    )
    store.write(
        build_result_rows(
            find_similar_people(
                read_validated(spark, data_dir), f"{out_dir}/rejected_attempts"
            )
        )
    )
    _delete_listed_keys(store, data_dir)
    return spark.table(table).select("row_key", "salt", _similarity_column())


def sync_result_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sync a copy of the stored pairs with the results of a full run, and return the change log."""
    out_dir = out_dir or new_shared_subdir(spark, "sync")
    pairs = find_similar_people(read_validated(spark, data_dir), f"{out_dir}/rejects")
    return _copy_result_store(spark, data_dir, out_dir).sync(build_result_rows(pairs))


def upsert_by_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the pending puts into a copy of the stored pairs, keeping the latest value per key."""
    out_dir = out_dir or new_shared_subdir(spark, "upsert")
    store = _copy_result_store(spark, data_dir, out_dir)
    store.apply(read_table(spark, data_dir, "pair_puts"), f"{out_dir}/rejects")
    return store.read()


def delete_by_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete the listed keys from a copy of the stored pairs, and return the remaining rows."""
    store = _copy_result_store(
        spark, data_dir, out_dir or new_shared_subdir(spark, "delete")
    )
    _delete_listed_keys(store, data_dir)
    return store.read()


def purge_departed_people(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete pairs that reference a user with no attempt at the test from a copy of the stored pairs."""
    store = _copy_result_store(
        spark, data_dir, out_dir or new_shared_subdir(spark, "purge")
    )
    return store.purge_departed(read_table(spark, data_dir, SCORES))


def repair_mirror_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair a copy of the stored pairs so that each pair exists in both directions with the same value."""
    return _copy_result_store(
        spark, data_dir, out_dir or new_shared_subdir(spark, "repair")
    ).repair_mirrors()


def repair_salts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """In a copy of the stored pairs, rekey the rows that lookups miss because of a wrong or missing salt."""
    return _copy_result_store(
        spark, data_dir, out_dir or new_shared_subdir(spark, "resalt")
    ).repair_salts()


def failed_put_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending puts that fail validation, with the rejection reason."""
    return get_rejected_puts(
        read_table(spark, data_dir, "pair_puts").select(
            "put_id", "row_key", "similarity_text"
        )
    )


def typed_result_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate the stored pairs to a typed table, writing invalid rows to the rejects table."""
    out_dir = out_dir or new_shared_subdir(spark, "migration")
    parsed = stage(parse_result_rows(read_table(spark, data_dir, "stored_pairs")))
    KeyedTable.create(spark, f"{out_dir}/pairs", TYPED_PAIRS_LAYOUT).upsert(
        parsed.filter("status = 'ok'")
    )
    AppendTable(spark, f"{out_dir}/rejects").replace(
        parsed.filter("status != 'ok'").select(*STORED_COLUMNS, "status")
    )
    return parsed.select("row_key", "status", *KEY_PARTS, "similarity")


def similar_to_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the similar people for each request in the stored pairs."""
    return answer_requests(
        read_table(spark, data_dir, "lookup_requests"),
        read_table(spark, data_dir, "stored_pairs"),
    )


def apply_score_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into a copy of the score table, and return each row with its `origin`."""
    out_dir = out_dir or new_shared_subdir(spark, "score-merge")
    store = ScoreStore(spark, f"{out_dir}/scores").load(
        read_wide(spark, data_dir), INITIAL_LOAD_LABEL
    )
    store.apply(read_table(spark, data_dir, "score_changes"), f"{out_dir}/rejects")
    merged = store.read()
    columns = ["row_key", *FIXED_COLUMNS, "dimensions", "score_texts"]
    # Force a sort-merge join: Spark underestimates the size of one column out of hundreds and would broadcast every key.
    existing_keys = (
        read_table(spark, data_dir, SCORES)
        .selectExpr("row_key", "true AS existed")
        .hint("merge")
    )
    changed = merged.filter("change_id IS NOT NULL").join(
        existing_keys, "row_key", "left"
    )
    unchanged = merged.filter("change_id IS NULL").selectExpr(
        *columns, "'kept' AS origin"
    )
    return unchanged.unionByName(
        changed.selectExpr(*columns, "if(existed, 'replaced', 'added') AS origin")
    )


def pair_changes_from_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the pairs that the change feed adds, updates or removes, and write the matching puts and deletes."""
    changes = stage(
        pair_changes(
            read_wide(spark, data_dir), read_table(spark, data_dir, "score_changes")
        )
    )
    AppendTable(
        spark, f"{out_dir or new_shared_subdir(spark, 'pair-changes')}/changes"
    ).replace(build_table_changes(changes))
    return changes


def remove_repeated_loads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the score table, and return the duplicate attempts that were removed."""
    duplicates = stage(
        find_duplicate_loads(
            load_attempts(spark, data_dir, "dimensions", "etlinserttime")
        )
    )
    deduplicated = read_wide(spark, data_dir).join(
        duplicates.select("row_key"), "row_key", "left_anti"
    )
    AppendTable(
        spark, f"{out_dir or new_shared_subdir(spark, 'single-loads')}/scores"
    ).replace(deduplicated)
    return duplicates


def _copy_result_store(spark: SparkSession, data_dir: str, out_dir: str) -> ResultStore:
    return ResultStore(spark, f"{out_dir}/store").load(
        read_table(spark, data_dir, "stored_pairs"), label=INITIAL_LOAD_LABEL
    )


def _publish_and_read_pairs(validated: DataFrame, out_dir: str | None) -> DataFrame:
    out_dir = out_dir or new_shared_subdir(validated.sparkSession, "run")
    return publish(validated, f"{out_dir}/pairs", f"{out_dir}/rejects").pairs()


def _delete_listed_keys(store: ResultStore, data_dir: str) -> None:
    if not store.delete(read_table(store.spark, data_dir, "pair_deletes")):
        raise RuntimeError(f"nothing was deleted from {store.table.path}")


def _similarity_column() -> Column:
    return parse_percent(F.col("similarity_text")).alias("similarity")

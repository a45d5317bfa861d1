"""The result table shared by all jobs that publish, update or look up pairs.

Each pair is stored as a row key and a string value, the format that lookup services read. External
clients also write to the table, so rows may be malformed.
"""

from __future__ import annotations

import logging
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peermatch.functions.keys import (
    KEY_SEPARATOR,
    concat_key_parts,
    parse_key_salt,
    normalize_test_id,
    pad_user_id,
    tenant_salt,
)
from peermatch.functions.numbers import parse_percent, format_percent
from peermatch.operators.attempts import PERSON_KEY, TEST_KEY
from peermatch.operators.joins import filter_by_salts, join_lookup, prune_by_lookup
from peermatch.operators.results import (
    DIRECTED_PAIR_KEY,
    KEY_PARTS,
    get_rejected_puts,
    validate_puts,
    parse_result_rows,
)
from peermatch.rules import DEFAULT_RULES, Rules
from peermatch.storage.named import CATALOG_PREFIX, CatalogTable
from peermatch.storage.scratch import StagedTable, stage_with_metrics, stage
from peermatch.storage.tables import (
    DELETED_COLUMN,
    AppendTable,
    KeyedTable,
    TableLayout,
)

log = logging.getLogger(__name__)

PAIR_TYPE = "struct<tenant_id: string, test_id: string, user_id: string, similar_user_id: string, similarity: double>"
RESULT_TABLE_LAYOUT = TableLayout(
    columns={
        "salt": "string",
        "row_key": "string",
        "similarity_text": "string",
        "written_at": "timestamp_ntz",
        "put_id": "bigint",
        # IDs that contain the separator cannot be parsed from the key, and several pairs may share that key.
        "pairs": f"array<{PAIR_TYPE}>",
    },
    key=["salt", "row_key"],
    sort_by=["row_key"],
    partition_by=["salt"],
)
STORED_COLUMNS = ["row_key", "similarity_text", "written_at"]
# Partition value for keys without a salt prefix.
NO_SALT = "none"
# The latest action wins. Ties go to a delete, then the higher put_id, then the stored row.
PRECEDENCE = ["written_at", DELETED_COLUMN, "put_id"]
SIMILARITY_TOLERANCE = 1e-9


class ResultStore:
    """Result table stored at a path or, as ``table:<name>``, in the catalog. Created if it does not exist."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        rules: Rules = DEFAULT_RULES,
        location: str | None = None,
    ) -> None:
        self.spark, self.rules = spark, rules
        if target.startswith(CATALOG_PREFIX):
            self.table = CatalogTable(
                spark,
                target.removeprefix(CATALOG_PREFIX),
                RESULT_TABLE_LAYOUT,
                location,
            )
        else:
            self.table = KeyedTable.create(spark, target, RESULT_TABLE_LAYOUT)

    def read(self) -> DataFrame:
        return self.table.read().select(*STORED_COLUMNS)

    def pairs(self, tests: StagedTable | None = None) -> DataFrame:
        """Return the stored pairs as typed result rows. If `tests` is given, prune partitions to its salts."""
        parts = F.split("row_key", KEY_SEPARATOR)
        similarity = F.substring_index("similarity_text", "%", 1).try_cast("double")
        parsed_pair = F.struct(
            *(F.get(parts, i) for i in range(1, len(KEY_PARTS))), similarity
        ).cast(PAIR_TYPE)
        pairs = F.coalesce(
            "pairs", F.when(F.size(parts) == len(KEY_PARTS), F.array(parsed_pair))
        )
        rows = self.table.read().select("salt", F.inline(pairs), "row_key")
        rows = rows if tests is None else prune_by_lookup(rows, tests, *TEST_KEY)
        return rows.withColumn("similarity_text", format_percent(F.col("similarity")))

    def load(
        self, rows: DataFrame, rejects: str | None = None, label: str = ""
    ) -> ResultStore:
        """Upsert rows as they are. If `rejects` is given, unsalted rows are written there instead."""
        salted = self._salted(rows)
        if rejects is not None:
            unsalted = salted.filter(F.col("salt") == NO_SALT).drop("salt")
            AppendTable(self.spark, rejects).append_new(
                unsalted.withColumn("reason", F.lit("bad_salt")), "row_key"
            )
            salted = salted.filter(F.col("salt") != NO_SALT)
        self.table.upsert(salted, label)
        return self

    def write(
        self,
        results: DataFrame,
        at: datetime | Column | None = None,
        label: str = "",
        all_new: bool = False,
    ) -> StagedTable:
        """Upsert result rows unconditionally with timestamp `at` (default: now), and return the staged rows.

        If rows share a key, the value comes from the latest one, with ties broken by highest similarity.
        """
        staged = stage_with_metrics(
            results.withColumn("written_at", _to_timestamp_column(at))
        )
        self.table.merge(
            staged.view(
                _entries(staged.frame.withColumn(DELETED_COLUMN, F.lit(False)))
            ),
            label,
            all_new,
        )
        return staged

    def change(self, changes: DataFrame, label: str = "") -> int:
        """Upsert or delete individual pairs from result rows with `is_deleted`, keeping other pairs with the same key."""
        changes = stage_with_metrics(
            changes.withColumn("written_at", _to_timestamp_column(None)),
            n_ambiguous=F.count_if(_is_ambiguous_key()),
        )
        rows = changes.frame
        if changes.figures["n_ambiguous"]:
            ambiguous = rows.filter(_is_ambiguous_key())
            colliding_pairs = filter_by_salts(self.pairs(), ambiguous).join(
                ambiguous, "row_key", "left_semi"
            )
            unchanged_pairs = colliding_pairs.join(ambiguous, KEY_PARTS, "left_anti")
            write_columns = {
                "written_at": ambiguous.select(F.max("written_at")).scalar(),
                DELETED_COLUMN: F.lit(False),
            }
            rows = rows.unionByName(
                unchanged_pairs.withColumns(write_columns), allowMissingColumns=True
            )
        return self.table.merge(changes.view(_entries(rows)), label)

    def apply(
        self,
        puts: DataFrame,
        rejects: str,
        deletes: DataFrame | None = None,
        label: str = "",
    ) -> int:
        """Apply timestamped puts and deletes with last-write-wins semantics per key.

        Invalid puts are written to `rejects`. Returns the number of changed keys.
        """
        AppendTable(self.spark, rejects).append_new(
            get_rejected_puts(puts, self.rules), "put_id", label
        )
        valid_puts = validate_puts(puts, self.rules).filter("reason IS NULL")
        actions = valid_puts.selectExpr(
            "row_key",
            "similarity_text",
            "put_at AS written_at",
            "put_id",
            f"false {DELETED_COLUMN}",
        )
        if deletes is not None:
            valid_deletes = deletes.filter("row_key IS NOT NULL")
            actions = actions.unionByName(
                valid_deletes.selectExpr(
                    "row_key", "deleted_at written_at", f"true {DELETED_COLUMN}"
                ),
                True,
            )
        return self.table.merge_newest(self._salted(actions), PRECEDENCE, label)

    def delete(self, keys: DataFrame) -> bool:
        """Atomically delete the given `row_key`s and return True on success. Older puts cannot restore them."""
        try:
            self._remove(keys)
        except (PySparkException, Py4JJavaError, RuntimeError):
            log.exception("could not delete from %s", self.table.path)
            return False
        return True

    def refresh(self, results: DataFrame, at: datetime | None = None) -> DataFrame:
        """Upsert result rows and return them with a `was_stored` flag, computed by reading only their salt partitions."""
        snapshot = self.table.read()
        written = self.write(results, at).frame
        stored_keys = filter_by_salts(snapshot, written).select(
            "row_key", F.lit(True).alias("was_stored")
        )
        return (
            written.drop("written_at")
            .join(stored_keys, "row_key", "left")
            .fillna({"was_stored": False})
        )

    def sync(self, results: DataFrame) -> DataFrame:
        """Insert, update and delete rows so that the store matches `results`, and return the change log."""
        stored = self.read().selectExpr(
            "row_key", "similarity_text AS old_text", "true AS was_stored"
        )
        incoming = results.groupBy("row_key").agg(
            F.max("similarity").alias("new_similarity"), _collect_ambiguous_pairs()
        )
        similarity_diff = F.abs(
            parse_percent(F.col("old_text")) - F.col("new_similarity")
        )
        action = (
            F.when(F.isnull("was_stored"), "insert")
            .when(F.isnull("new_similarity"), "delete")
            .when(
                similarity_diff.isNull() | (similarity_diff > SIMILARITY_TOLERANCE),
                "update",
            )
        )
        joined = stored.join(incoming, "row_key", "full")
        changes = stage_with_metrics(
            joined.withColumn("action", action).filter("action IS NOT NULL")
        )
        write_columns = {
            "similarity_text": format_percent(F.col("new_similarity")),
            "written_at": _to_timestamp_column(None),
        }
        entries = self._salted(changes.frame).withColumns(
            {**write_columns, DELETED_COLUMN: F.col("action") == "delete"}
        )
        self.table.merge(changes.view(entries))
        return changes.frame.select("row_key", "action", "old_text", "new_similarity")

    def purge_departed(self, scores: DataFrame) -> DataFrame:
        """Delete and return the pairs that reference a user with no attempt at the test."""
        orphaned_pairs = stage(find_orphaned_pairs(self.read(), scores, self.rules))
        self._remove(orphaned_pairs)
        return orphaned_pairs

    def repair_mirrors(self) -> DataFrame:
        """Upsert and return repairs for pairs whose reverse row is missing or has a different value."""
        repairs = stage(build_symmetry_repairs(self.read(), self.rules))
        self.table.upsert(self._salted(repairs))
        return repairs

    def repair_salts(self) -> DataFrame:
        """Rekey and return the rows with a wrong or missing salt. On a key conflict, the newer row wins."""
        invalid_rows = stage(find_invalid_salt_rows(self.read(), self.rules))
        rekey_expr = (
            f"stack(2, row_key, true, right_key, false) AS (row_key, {DELETED_COLUMN})"
        )
        actions = invalid_rows.selectExpr(rekey_expr, "similarity_text", "written_at")
        self.table.merge_newest(self._salted(actions), [*PRECEDENCE, "similarity_text"])
        return invalid_rows

    def _salted(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "salt", F.coalesce(parse_key_salt("row_key", self.rules), F.lit(NO_SALT))
        )

    def _remove(self, keys: DataFrame) -> None:
        tombstones = self._salted(keys.select("row_key").dropna().distinct())
        self.table.merge(
            tombstones.withColumns(
                {"written_at": _to_timestamp_column(None), DELETED_COLUMN: F.lit(True)}
            )
        )


def find_orphaned_pairs(
    stored: DataFrame, scores: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return well-formed pairs with a user who has no attempt at the test; `departed` names the missing side(s)."""
    people = scores.select(
        F.col("tenantid"), normalize_test_id("testid"), pad_user_id("userid", rules)
    ).toDF(*PERSON_KEY)
    distinct_people = stage_with_metrics(people.distinct())
    pairs = (
        parse_result_rows(stored, rules)
        .filter("status = 'ok'")
        .select("row_key", *DIRECTED_PAIR_KEY)
    )
    for side in ("user", "similar_user"):
        user_lookup = distinct_people.select(
            *TEST_KEY, f"user_id AS {side}_id", f"true AS has_{side}"
        )
        pairs = join_lookup(
            pairs,
            user_lookup,
            [*TEST_KEY, f"{side}_id"],
            ["row_key"],
            "left",
            reused=side == "user",
        )
    return pairs.filter("has_user IS NULL OR has_similar_user IS NULL").selectExpr(
        "row_key",
        "CASE WHEN has_user THEN 'similar_user' WHEN has_similar_user THEN 'user' ELSE 'both' END departed",
    )


def build_symmetry_repairs(
    stored: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows to upsert so that every well-formed pair exists in both directions with the same value.

    If the two directions conflict, the later write wins, with ties broken by higher similarity.
    """
    latest = F.max(
        F.struct(
            "written_at", "similarity", "similarity_text", "user_id", "similar_user_id"
        )
    )
    pairs = (
        parse_result_rows(stored, rules)
        .filter("status = 'ok'")
        .groupBy(
            "salt",
            *TEST_KEY,
            F.least("user_id", "similar_user_id"),
            F.greatest("user_id", "similar_user_id"),
        )
        .agg(
            latest.alias("winner"),
            F.when(F.count("*") == 1, "missing")
            .when(F.min("similarity") != F.max("similarity"), "different")
            .alias("fault"),
        )
    )
    return pairs.filter("fault IS NOT NULL").select(
        concat_key_parts(
            "salt", *TEST_KEY, "winner.similar_user_id", "winner.user_id"
        ).alias("row_key"),
        "fault",
        "winner.similarity_text",
        "winner.written_at",
    )


def find_invalid_salt_rows(
    stored: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that lookups miss because their salt is ``wrong`` or ``missing``, with their `right_key`.

    A key that is one part short but starts with a salt is missing a different part, and is skipped.
    """
    n_parts = F.size(F.split("row_key", KEY_SEPARATOR))
    is_salt_missing = (n_parts == len(KEY_PARTS) - 1) & parse_key_salt(
        "row_key", rules
    ).isNull()
    unsalted_key = F.substring_index("row_key", KEY_SEPARATOR, 1 - len(KEY_PARTS))
    return stored.select(
        "row_key",
        F.when(n_parts == len(KEY_PARTS), "wrong")
        .when(is_salt_missing, "missing")
        .alias("fault"),
        concat_key_parts(
            tenant_salt(F.substring_index(unsalted_key, KEY_SEPARATOR, 1), rules),
            unsalted_key,
        ).alias("right_key"),
        "similarity_text",
        "written_at",
    ).filter("fault IS NOT NULL AND right_key != row_key")


def _to_timestamp_column(at: datetime | Column | None) -> Column:
    if at is None:
        return F.localtimestamp()
    return (
        F.lit(at.isoformat()).cast("timestamp_ntz") if isinstance(at, datetime) else at
    )


def _is_ambiguous_key() -> Column:
    return F.substring_index("row_key", KEY_SEPARATOR, len(KEY_PARTS)) != F.col(
        "row_key"
    )


def _collect_ambiguous_pairs() -> Column:
    pairs = F.collect_list(
        F.when(F.isnotnull("similarity"), F.struct(*DIRECTED_PAIR_KEY, "similarity"))
    )
    return F.when(_is_ambiguous_key(), F.sort_array(pairs)).alias("pairs")


def _entries(results: DataFrame) -> DataFrame:
    """Reduce result rows with `written_at` and `is_deleted` to one entry per key. Only ambiguous keys are shuffled."""
    value_columns = ["similarity_text", "written_at", DELETED_COLUMN]
    winner = F.max_by(
        F.struct(*value_columns),
        F.struct(~F.col(DELETED_COLUMN), "written_at", "similarity"),
    ).alias("winner")
    ambiguous = (
        results.filter(_is_ambiguous_key())
        .groupBy("salt", "row_key")
        .agg(winner, _collect_ambiguous_pairs())
    )
    unambiguous = results.filter(~_is_ambiguous_key()).select(
        "salt", "row_key", *value_columns
    )
    return unambiguous.unionByName(
        ambiguous.select("salt", "row_key", "winner.*", "pairs"),
        allowMissingColumns=True,
    )

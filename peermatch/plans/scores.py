"""Score table maintenance: merging the change feed and deduplicating repeated loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peermatch.operators.attempts import PERSON_KEY, validate_attempts
from peermatch.operators.joins import join_lookup
from peermatch.rules import DEFAULT_RULES, Rules
from peermatch.sources.changes import parse_changes, get_unsupported_changes
from peermatch.sources.wide import FIXED_COLUMNS, LOAD_TIME, to_text_attempts
from peermatch.storage.tables import AppendTable, KeyedTable, TableLayout

SCORE_TABLE_LAYOUT = TableLayout(
    columns={
        "row_key": "string",
        **dict.fromkeys(FIXED_COLUMNS, "string"),
        "dimensions": "array<string>",
        "score_texts": "array<string>",
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
    },
    key=["row_key"],
    sort_by=["row_key"],
    partition_by=[],
)
CHANGE_ORDER = ["changed_at", "change_id"]


class ScoreStore:
    """Keyed table of unparsed attempts that tracks the last change to each row. Created if it does not exist."""

    def __init__(
        self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.spark, self.rules = spark, rules
        self.table = KeyedTable.create(spark, path, SCORE_TABLE_LAYOUT)

    def read(self) -> DataFrame:
        return self.table.read()

    def judged(self) -> DataFrame:
        """Return the current rows as validated attempts, the input format of the main job."""
        return validate_attempts(self.read(), self.rules)

    def load(self, scores: DataFrame, label: str = "") -> ScoreStore:
        """Upsert a snapshot of the wide table. Its rows are treated as older than any change."""
        self.table.upsert(to_text_attempts(scores, self.rules), label)
        return self

    def apply(self, change_feed: DataFrame, rejects: str, label: str = "") -> int:
        """Merge puts and deletes, which may arrive out of order, and return the number of changed keys.

        Unsupported change types are written to `rejects`.
        """
        AppendTable(self.spark, rejects).append_new(
            get_unsupported_changes(change_feed), "change_id", label
        )
        return self.table.merge_newest(
            parse_changes(change_feed, self.rules), CHANGE_ORDER, label
        )


def find_duplicate_loads(attempts: DataFrame) -> DataFrame:
    """Return the duplicates to drop among attempts with the same person, dimensions and scores.

    The earliest loaded row is kept; null load times sort last.
    """
    dedup_key = [*PERSON_KEY, "dimensions", "scores"]
    first_loaded = F.min_by(
        "row_key", F.struct(F.isnull(LOAD_TIME), LOAD_TIME, "row_key")
    )
    groups = attempts.groupBy(*dedup_key).agg(
        first_loaded.alias("kept_row_key"), F.count("*").alias("n_copies")
    )
    duplicates = join_lookup(
        attempts, groups.filter("n_copies > 1"), dedup_key, ["row_key"]
    )
    return duplicates.filter("row_key != kept_row_key").select(
        "row_key", "kept_row_key", "n_copies"
    )

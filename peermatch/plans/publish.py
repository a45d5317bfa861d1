"""The main job: find similar high-scoring users in each test and publish them under salted row keys."""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peermatch.functions.keys import tenant_salt
from peermatch.operators.groups import qualify_validated
from peermatch.operators.pairs import match_qualified_people
from peermatch.operators.results import build_result_rows
from peermatch.plans.store import ResultStore
from peermatch.rules import DEFAULT_RULES, Rules
from peermatch.storage.files import SharedPath
from peermatch.storage.named import resolve_table_location
from peermatch.storage.scratch import scratch_scope
from peermatch.storage.tables import AppendTable

NOT_STARTED = "not_started"
UNFINISHED = "unfinished"
FINISHED = "finished"


def find_similar_people(
    validated: DataFrame,
    rejects_path: str | None = None,
    rules: Rules = DEFAULT_RULES,
    label: str = "",
) -> DataFrame:
    """Return the distinct matching user pairs. Invalid attempts are written to `rejects_path`, if given."""
    return match_qualified_people(
        qualify_validated(validated, rules=rules, rejects=rejects_path, label=label),
        rules,
    )


def publish(
    validated: DataFrame,
    target: str,
    rejects_path: str,
    rules: Rules = DEFAULT_RULES,
    at: datetime | None = None,
) -> ResultStore:
    """Upsert both directions of every matching pair into the result table at `target`, in one commit."""
    store = ResultStore(validated.sparkSession, target, rules)
    with scratch_scope():
        store.write(
            build_result_rows(
                find_similar_people(validated, rejects_path, rules), rules
            ),
            at,
        )
    return store


class ResumableRun:
    """A checkpointed version of `publish`, for long runs that would be expensive to restart from scratch.

    The pairs are computed once and checkpointed alongside the table. They are then published
    with one commit per salt range. A run restarted with the same `run_id` skips the committed
    steps, so no rows are lost or duplicated regardless of where it was interrupted.
    """

    def __init__(self, spark: SparkSession, target: str, run_id: str) -> None:
        self.spark = spark
        self.target = target
        self.run_id = run_id
        self._folder = (
            SharedPath(spark, resolve_table_location(spark, target)) / "_runs" / run_id
        )

    def status(self) -> str:
        """Return `NOT_STARTED`, `UNFINISHED` or `FINISHED`. Readers should check this before relying on the table."""
        if (self._folder / "_FINISHED").exists():
            return FINISHED
        return UNFINISHED if self._folder.exists() else NOT_STARTED

    def publish(
        self,
        validated: DataFrame,
        rejects_path: str,
        rules: Rules = DEFAULT_RULES,
        n_steps: int = 4,
        stop_after: int | None = None,
    ) -> ResultStore:
        """Run the pending steps, or at most `stop_after` of them."""
        store = ResultStore(self.spark, self.target, rules)
        self._pin_arguments({**asdict(rules), "n_steps": n_steps})
        if self.status() == FINISHED:
            return store

        checkpoint = AppendTable(self.spark, str(self._folder / "pairs"))
        if not checkpoint.has(self.run_id):
            step = F.floor(
                tenant_salt("tenant_id", rules).cast("int")
                * n_steps
                / rules.salt_buckets
            )
            with scratch_scope():
                pairs = find_similar_people(validated, rejects_path, rules, self.run_id)
                checkpoint.append(
                    pairs.withColumn("step", step).sortWithinPartitions("step"),
                    self.run_id,
                )

        pairs = checkpoint.read()
        labels = [f"{self.run_id}.{step}" for step in range(n_steps)]
        pending_steps = [
            step for step, label in enumerate(labels) if not store.table.has(label)
        ]
        # Steps cover disjoint salt ranges, so if only this run has written to the table, all of a step's keys are new.
        insert_only = all(version.label in labels for version in store.table.versions())
        for step in pending_steps[:stop_after]:
            with scratch_scope():
                store.write(
                    build_result_rows(pairs.filter(F.col("step") == step), rules),
                    None,
                    labels[step],
                    insert_only,
                )
        if pending_steps == pending_steps[:stop_after]:
            (self._folder / "_FINISHED").create()
        return store

    def _pin_arguments(self, arguments: dict) -> None:
        arguments_path = self._folder / "arguments.json"
        if not arguments_path.exists():
            temp_path = self._folder / f"arguments-{uuid.uuid4().hex}"
            temp_path.create(json.dumps(arguments))
            temp_path.rename(arguments_path)
        elif json.loads(arguments_path.read_text()) != arguments:
            raise ValueError(
                f"run {self.run_id} was started with other arguments: {arguments_path.read_text()}"
            )


def list_unfinished_runs(spark: SparkSession, target: str) -> list[str]:
    """Return the ids of the resumable runs on `target` that have started but not finished."""
    run_ids = (
        SharedPath(spark, resolve_table_location(spark, target)) / "_runs"
    ).names()
    return [
        run_id
        for run_id in run_ids
        if ResumableRun(spark, target, run_id).status() != FINISHED
    ]

"""The command line: ``python -m peermatch <command> ...``, or the same through ``spark-submit``.

Paths are given directly or through a profile. A profile's paths live in the Spark
configuration as ``spark.peermatch.profile.<online|test>.<source|target|rejects>``.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields
from datetime import datetime
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from peermatch.catalog import discover_queries
from peermatch.operators.results import build_result_rows, lookup_similar_users
from peermatch.plans.incremental import find_pairs_in_updated_tests
from peermatch.plans.publish import (
    ResumableRun,
    find_similar_people,
    publish,
    list_unfinished_runs,
)
from peermatch.plans.store import ResultStore
from peermatch.rules import DEFAULT_RULES, Rules
from peermatch.session import build_session
from peermatch.sources.dataset import read_with_schema
from peermatch.sources.lines import validate_lines
from peermatch.sources.raw_rows import decode, validate_decoded, filter_qualifiers
from peermatch.sources.scans import LoadWindow, scan
from peermatch.sources.wide import (
    FIXED_COLUMNS,
    validate_wide,
    read_scores,
    stream_scores,
)
from peermatch.storage.named import resolve_table_location
from peermatch.storage.scratch import scratch_scope
from peermatch.storage.tables import KeyedTable
from peermatch.streaming.similarity import maintain_pairs

log = logging.getLogger(__name__)

PROFILES = ("online", "test")
PATHS = {
    "source": "where to read; a wide score table may also be table:<catalog name>",
    "target": "the folder of the result; a result table may also be table:<catalog name>",
    "rejects": "the folder for rows that cannot be used (default: _rejects in the target's folder)",
}


class UsageError(ValueError):
    """The arguments are wrong. Nothing has been written."""


class _Parser(argparse.ArgumentParser):
    def error(self, message: str):
        raise UsageError(f"{self.format_usage()}{message}")


def run(arguments: Sequence[str], spark: SparkSession | None = None) -> None:
    """Run one command. Raises `UsageError` for wrong arguments, and whatever made a job fail."""
    options = _parser().parse_args(arguments)
    try:
        rules = Rules(
            **{
                field.name: getattr(options, field.name)
                for field in fields(Rules)
                if field.name in options
            }
        )
    except ValueError as error:
        raise UsageError(str(error)) from error
    spark = spark or build_session()
    _resolve_paths(spark, options)
    with scratch_scope():
        options.command(spark, options, rules)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status: 0, 1 if it failed, or 2 if it was misused."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("peermatch").setLevel(logging.INFO)
    try:
        run(sys.argv[1:] if arguments is None else arguments)
    except UsageError as error:
        print(error, file=sys.stderr)
        return 2
    except Exception:
        log.exception("the job failed")
        return 1
    return 0


def _publish(spark: SparkSession, options: argparse.Namespace, rules: Rules) -> None:
    """Find similar people and upsert them into a result table."""
    judged = _read_validated_attempts(spark, options, rules)
    if options.run_id:
        ResumableRun(spark, options.target, options.run_id).publish(
            judged, options.rejects, rules
        )
    else:
        publish(judged, options.target, options.rejects, rules)


def _refresh(spark: SparkSession, options: argparse.Namespace, rules: Rules) -> None:
    """Upsert the pairs of recently loaded tests, or of all, into a result table."""
    window = LoadWindow.looking_back(options.lookback_days, options.run_time)
    pairs = find_pairs_in_updated_tests(
        _read_scores(spark, options), window, options.rejects, rules
    )
    ResultStore(spark, options.target, rules).write(
        build_result_rows(pairs, rules), options.run_time
    )


def _sync(spark: SparkSession, options: argparse.Namespace, rules: Rules) -> None:
    """Make a result table equal to a fresh run, deleting stale pairs."""
    pairs = find_similar_people(
        _read_validated_attempts(spark, options, rules), options.rejects, rules
    )
    changes = ResultStore(spark, options.target, rules).sync(
        build_result_rows(pairs, rules)
    )
    log.info("changed keys: %s", dict(changes.groupBy("action").count().collect()))


def _watch(spark: SparkSession, options: argparse.Namespace, rules: Rules) -> None:
    """Keep a result table current while files of wide scores arrive in a folder."""
    judged = validate_wide(stream_scores(spark, options.source, options.format), rules)
    checkpoint = f"{resolve_table_location(spark, options.target)}/_checkpoint"
    writer = maintain_pairs(judged, options.target, options.rejects, checkpoint, rules)
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer.trigger(**trigger).start().awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace, rules: Rules) -> None:
    """Run a ready-made query on a data folder, and write its rows to <target>/rows."""
    query = discover_queries()[options.name]
    own_folders = (
        {"out_dir": options.target} if "out_dir" in signature(query).parameters else {}
    )
    query(spark, options.source, **own_folders).write.parquet(f"{options.target}/rows")


def _load(spark: SparkSession, options: argparse.Namespace, rules: Rules) -> None:
    """Create a result table if it is absent and load stored rows into it."""
    rows = read_with_schema(spark, options.source, "stored_pairs", options.format)
    ResultStore(spark, options.target, rules).load(rows, options.rejects)


def _upsert(spark: SparkSession, options: argparse.Namespace, rules: Rules) -> None:
    """Apply timed puts to a result table."""
    puts = read_with_schema(spark, options.source, "pair_puts", options.format)
    log.info(
        "changed keys: %d",
        ResultStore(spark, options.target, rules).apply(puts, options.rejects),
    )


def _delete(spark: SparkSession, options: argparse.Namespace, rules: Rules) -> None:
    """Delete a list of keys from a result table."""
    keys = read_with_schema(spark, options.source, "row_keys", options.format)
    if not ResultStore(spark, options.target, rules).delete(keys):
        raise RuntimeError(f"nothing was deleted from {options.target}")


def _lookup(spark: SparkSession, options: argparse.Namespace, rules: Rules) -> None:
    """Print the people similar to one person, most similar first."""
    if unfinished := list_unfinished_runs(spark, options.target):
        log.warning(
            "the answer may be incomplete; unfinished runs: %s", ", ".join(unfinished)
        )
    table = KeyedTable.open(spark, resolve_table_location(spark, options.target)).read()
    people = lookup_similar_users(
        table, options.tenant, options.test, options.user, rules
    )
    for user, similarity in people.orderBy(
        people.similarity.desc(), "similar_user_id"
    ).toLocalIterator():
        print(f"{user}\t{similarity}")


def _compact(spark: SparkSession, options: argparse.Namespace, rules: Rules) -> None:
    """Fold a table's change sets into a snapshot, and print the folders that it no longer needs."""
    table = KeyedTable.open(spark, resolve_table_location(spark, options.target))
    table.compact()
    print(*table.superseded_folders(), sep="\n")


def _read_scores(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """The wide table or the raw rows, with only the listed dimensions if there is a list."""
    if options.shape == "raw":
        columns = options.dimensions and [
            *map(str.upper, FIXED_COLUMNS),
            *options.dimensions,
        ]
        return filter_qualifiers(
            read_with_schema(spark, options.source, "raw_score_rows", options.format),
            columns,
        )
    columns = options.dimensions and [*FIXED_COLUMNS, *options.dimensions]
    return scan(read_scores(spark, options.source, options.format), columns)


def _read_validated_attempts(
    spark: SparkSession, options: argparse.Namespace, rules: Rules
) -> DataFrame:
    if options.shape == "lines":
        if options.dimensions:
            raise UsageError("lines have no named dimensions")
        return validate_lines(
            read_with_schema(spark, options.source, "score_lines", options.format),
            rules,
        )
    scores = _read_scores(spark, options)
    return (
        validate_decoded(decode(scores, rules), rules)
        if options.shape == "raw"
        else validate_wide(scores, rules)
    )


def _resolve_paths(spark: SparkSession, options: argparse.Namespace) -> None:
    for name in (name for name in PATHS if name in options):
        path = getattr(options, name)
        if path is None and options.profile:
            path = spark.conf.get(
                f"spark.peermatch.profile.{options.profile}.{name}", None
            )
        if path is None and name == "rejects":
            path = f"{resolve_table_location(spark, options.target)}/_rejects"
        if path is None:
            raise UsageError(
                f"give --{name}, or a --profile for which spark.peermatch.profile.<profile>.{name} is set"
            )
        setattr(options, name, path)


def _parser() -> argparse.ArgumentParser:
    parser = _Parser(prog="peermatch", description=__doc__, allow_abbrev=False)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        function, *paths: str, has_rules: bool = True
    ) -> argparse.ArgumentParser:
        name = function.__name__.lstrip("_")
        summary = function.__doc__
        sub = commands.add_parser(
            name, help=summary, description=summary, allow_abbrev=False
        )
        sub.set_defaults(command=function)
        sub.add_argument(
            "--profile", choices=PROFILES, help="take omitted paths from this profile"
        )
        for path in paths:
            sub.add_argument(f"--{path}", help=PATHS[path])
        if not has_rules:
            return sub
        if "source" in paths:
            sub.add_argument(
                "--format",
                default="parquet",
                help="the source's file format (default: %(default)s)",
            )
        thresholds = sub.add_argument_group("rules")
        for field in fields(Rules):
            default = getattr(DEFAULT_RULES, field.name)
            flag = "--" + field.name.replace("_", "-")
            thresholds.add_argument(
                flag, type=type(default), default=default, help="default: %(default)s"
            )
        return sub

    publishing, refreshing, syncing = (
        command(function, *PATHS) for function in (_publish, _refresh, _sync)
    )
    for sub in (publishing, syncing):
        sub.add_argument(
            "--shape",
            choices=("wide", "raw", "lines"),
            default="wide",
            help="how the scores are stored",
        )
    refreshing.add_argument(
        "--shape",
        choices=("wide", "raw"),
        default="wide",
        help="how the scores are stored",
    )
    for sub in (publishing, refreshing, syncing):
        sub.add_argument(
            "--dimensions", nargs="+", help="read only these dimensions (default: all)"
        )
    publishing.add_argument(
        "--run-id", help="publish in steps; repeat the command to resume this run"
    )
    refreshing.add_argument(
        "--lookback-days", type=int, default=0, help="0 recomputes every test"
    )
    refreshing.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="the end of the window (default: now)",
    )
    watching = command(_watch, *PATHS)
    watching.add_argument(
        "--every",
        help="look for files this often, such as '5 minutes' (default: catch up and end)",
    )
    querying = command(_query, "source", "target", has_rules=False)
    querying.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    command(_load, *PATHS)
    command(_upsert, *PATHS)
    command(_delete, "source", "target")
    command(_compact, "target", has_rules=False)
    looking_up = command(_lookup, "target")
    looking_up.add_argument("--tenant", required=True)
    looking_up.add_argument("--test")
    looking_up.add_argument("--user", required=True)
    return parser

"""Build result rows from pairs, parse them from stored keys and values, and serve lookups."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peermatch.functions.keys import (
    KEY_SEPARATOR,
    SALT_WIDTH,
    concat_key_parts,
    parse_key_salt,
    lookup_prefix,
    tenant_salt,
)
from peermatch.functions.numbers import parse_percent, format_percent
from peermatch.operators.attempts import PERSON_KEY
from peermatch.operators.columns import prevent_filter_pushdown
from peermatch.operators.joins import MAX_PUSHDOWN_KEYS, filter_by_salts, join_lookup
from peermatch.operators.pairs import mirror_pairs
from peermatch.operators.tiles import join_many_to_many
from peermatch.rules import DEFAULT_RULES, Rules
from peermatch.storage.scratch import StagedTable, stage_with_metrics

DIRECTED_PAIR_KEY = [*PERSON_KEY, "similar_user_id"]
KEY_PARTS = ["salt", *DIRECTED_PAIR_KEY]


def build_result_rows(pairs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each user pair in both directions, with `salt`, `row_key` and `similarity_text` added."""
    symmetric_cols = {
        "salt": tenant_salt("tenant_id", rules),
        "text": format_percent(F.col("similarity")),
    }
    return mirror_pairs(pairs.withColumns(symmetric_cols)).select(
        "salt",
        F.expr("* EXCEPT (salt, text)"),
        concat_key_parts(*KEY_PARTS).alias("row_key"),
        F.col("text").alias("similarity_text"),
    )


def parse_result_rows(results: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add a validation `status` to stored rows and, where it is ``ok``, the parsed key parts and `similarity`."""
    key_cols = {name: F.get("parts", index) for index, name in enumerate(KEY_PARTS)}
    status = (
        F.when(F.size("parts") < len(KEY_PARTS), "short_key")
        .when(F.size("parts") > len(KEY_PARTS), "ambiguous_key")
        .when(
            ~tenant_salt(key_cols["tenant_id"], rules).eqNullSafe(key_cols["salt"]),
            "bad_salt",
        )
        .when(key_cols["user_id"] == key_cols["similar_user_id"], "self_pair")
        .when(F.isnull("similarity"), "bad_value")
        .otherwise("ok")
    )
    is_ok = F.col("status") == "ok"
    output_cols = {**key_cols, "similarity": F.col("similarity")}
    parsed_cols = {
        "parts": F.split("row_key", KEY_SEPARATOR),
        "similarity": parse_percent(F.col("similarity_text")),
    }
    return (
        prevent_filter_pushdown(
            results.withColumns(parsed_cols).withColumn("status", status), "status"
        )
        .withColumns(
            {name: F.when(is_ok, value) for name, value in output_cols.items()}
        )
        .drop("parts")
    )


def validate_puts(puts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add a rejection `reason` to each put, or null if the put is valid."""
    reason = (
        F.when(F.expr("coalesce(row_key, '') = ''"), "no_key")
        .when(parse_key_salt("row_key", rules).isNull(), "bad_salt")
        .when(F.expr("coalesce(similarity_text, '') = ''"), "no_value")
        .when(parse_percent(F.col("similarity_text")).isNull(), "bad_value")
    )
    return puts.withColumn("reason", reason)


def get_rejected_puts(puts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the distinct invalid puts with all their columns and the rejection `reason`."""
    return validate_puts(puts, rules).filter("reason IS NOT NULL").distinct()


def index_results_by_prefix(results: DataFrame, requested: StagedTable) -> DataFrame:
    """Index `similar_user_id` and `similarity` by row key `prefix`, covering at least the `requested` prefixes.

    Ids may contain the separator, so a key is split after its fourth separator and after each later
    one. This turns a prefix search into an equi-join; nearly all keys produce a single row.
    A table partitioned by salt is pruned to the requested salts. A small set of prefixes is also
    pushed down as a row key filter.
    """
    if requested.n_rows <= MAX_PUSHDOWN_KEYS:
        prefixes = {row.prefix for row in requested.frame.collect()}
        results = results.filter(
            reduce(or_, map(F.col("row_key").startswith, prefixes), F.lit(False))
        )
        if "salt" in results.columns:
            results = results.filter(
                F.col("salt").isin([prefix[:SALT_WIDTH] for prefix in prefixes])
            )
    elif "salt" in results.columns:
        results = filter_by_salts(
            results,
            requested.frame.select(F.substring("prefix", 1, SALT_WIDTH).alias("salt")),
        )
    n_prefix_parts = len(KEY_PARTS) - 1
    return (
        results.withColumn(
            "n_separators", F.size(F.split("row_key", KEY_SEPARATOR)) - 1
        )
        .filter(F.col("n_separators") >= n_prefix_parts)
        .withColumn(
            "cut", F.explode_outer(F.sequence(F.lit(n_prefix_parts), "n_separators"))
        )
        .select(
            F.expr(
                f"substring_index(row_key, '{KEY_SEPARATOR}', cut) || '{KEY_SEPARATOR}' AS prefix"
            ),
            F.expr("substring(row_key, length(prefix) + 1) AS similar_user_id"),
            parse_percent(F.col("similarity_text")).alias("similarity"),
        )
    )


def build_request_prefixes(
    requests: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the row key `prefix` for each request, or null if the request cannot match any row."""
    return requests.select(
        "request_id",
        lookup_prefix("tenantid", "testid", "userid", rules).alias("prefix"),
    )


def answer_requests(
    requests: DataFrame, results: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Look up each distinct request in `results` and return one row per similar user."""
    requested = stage_with_metrics(
        build_request_prefixes(requests, rules).filter("prefix IS NOT NULL").distinct()
    )
    responses = join_many_to_many(
        index_results_by_prefix(results, requested), requested, ["prefix"]
    )
    return responses.select("request_id", "similar_user_id", "similarity")


def with_lookup_counts(
    results: DataFrame, requests: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add `n_lookups`, the number of distinct requests matching each row. Requests are aggregated before the join."""
    prefix_counts = stage_with_metrics(
        build_request_prefixes(requests, rules)
        .dropna(subset="prefix")
        .distinct()
        .groupBy("prefix")
        .count()
    )
    lookup_counts = (
        join_lookup(
            index_results_by_prefix(results, prefix_counts),
            prefix_counts,
            ["prefix"],
            ["similar_user_id"],
        )
        .groupBy(F.concat("prefix", "similar_user_id").alias("row_key"))
        .agg(F.sum("count").alias("n_lookups"))
    )
    return results.join(lookup_counts, "row_key", "left").fillna({"n_lookups": 0})


def lookup_similar_users(
    results: DataFrame,
    tenant_id: str,
    test_id: str | None,
    user_id: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the users similar to the given user, scanning one key range of a single salt partition."""
    tenant, test, user = (
        F.lit(value).cast("string") for value in (tenant_id, test_id, user_id)
    )
    prefix = lookup_prefix(tenant, test, user, rules)
    return results.filter(
        (F.col("salt") == tenant_salt(tenant, rules))
        & F.col("row_key").startswith(prefix)
    ).select(
        F.substr("row_key", F.length(prefix) + 1).alias("similar_user_id"),
        parse_percent(F.col("similarity_text")).alias("similarity"),
    )

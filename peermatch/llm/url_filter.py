"""URL filtering with explicit rules, falling back to a classifier over the words in the host and path.

Names such as ``cheappillsonline`` are segmented into their most likely words with a unigram model and the
Viterbi algorithm, then scored with multinomial naive Bayes. Word counts and classifier weights are joined
as lookup tables, so neither has to fit in memory, and each distinct name is segmented only once.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peermatch.llm.arrays import map_slices, configure_arrow_batch_size
from peermatch.llm.dom import whole_text
from peermatch.operators.columns import prevent_filter_pushdown
from peermatch.operators.joins import join_lookup
from peermatch.storage.scratch import (
    StagedTable,
    stage_with_metrics,
    stage,
    staged_result,
)

# Words that mark a host as blocked, used to derive weak labels when no labels are provided.
SEED_WORDS = (
    *(
        "casino",
        "casinos",
        "poker",
        "roulette",
        "jackpot",
        "slots",
        "bets",
        "betting",
        "gambling",
    ),
    *("adult", "porn", "porno", "xxx", "escort", "escorts", "camgirls", "hentai"),
    *("pills", "viagra", "cialis", "steroids"),
    *("spam", "scam", "phishing", "malware", "warez", "keygen", "payday", "backlinks"),
    *("ads", "adserver", "popunder", "clickbait"),
)
# Minimum relative frequency of a seed word during segmentation.
SEED_WORD_FREQUENCY = 1e-4
# Longer letter sequences never match a known word, but can still appear as unknown segments.
MAX_WORD_LETTERS = 24
# Each letter makes an unknown segment ten times less likely.
UNKNOWN_LETTER_COST = math.log(10)
LETTERS_PATTERN = r"[\p{L}\p{M}]+"


class UrlRule(NamedTuple):
    """Rule that applies `verdict` to a host and all its subdomains when the URL path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class NaiveBayes:
    """Model whose log-odds of blocking are `prior` plus the `weight` of each `word`. Unseen words have zero weight."""

    weights: StagedTable
    prior: float


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?``, ``#`` or the end. Empty if absent."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?``, ``#`` or the end. Empty if the URL has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def count_words(df: DataFrame, text: Column) -> DataFrame:
    """Build a unigram model from a text column: each lowercased `word` and its `count`."""
    return (
        df.select(F.explode(_extract_letter_runs(text)).alias("word"))
        .groupBy("word")
        .count()
    )


def count_page_words(pages: DataFrame) -> DataFrame:
    """Build a unigram model from the full text of every page's `html`. Null pages contribute no words."""

    @F.arrow_udf("string")
    def extract_text(htmls: pa.Array) -> pa.Array:
        return map_slices(
            lambda chunk: pa.array(
                map(whole_text, chunk.fill_null("").to_pylist()), pa.string()
            ),
            htmls,
        )

    configure_arrow_batch_size(pages.sparkSession)
    return count_words(pages, extract_text(F.col("html").cast("string")))


@staged_result
def judge_urls(
    pages: DataFrame,
    word_counts: DataFrame,
    rules: Sequence[UrlRule] = (),
    labels: DataFrame | None = None,
    seed_words: Sequence[str] = SEED_WORDS,
) -> DataFrame:
    """Classify each (`page_id`, `url`) row, returning `host`, `path`, `rule`, `verdict`, `block_chance` and `words`.

    The longest matching rule applies, with ties broken by longer host and then by block over allow.
    If no rule matches, a URL is blocked when its `block_chance` exceeds 0.5. The classifier is trained on
    `labels` (`url`, boolean `blocked`) if given, otherwise on all distinct page addresses, labelling those
    with a seed word in the host as blocked. A null or malformed URL has no words and is allowed.
    Ids are passed through, duplicate rows get identical results, and other columns are ignored.
    """
    parsed_pages = stage(_with_url_parts(pages, "page_id"))
    parsed_labels = (
        None if labels is None else stage(_with_url_parts(labels, "blocked"))
    )
    addresses = parsed_pages.select("address", "host", "path")
    if parsed_labels is not None:
        addresses = addresses.union(parsed_labels.select(addresses.columns))
    tokenized = stage(
        _tokenize_addresses(addresses.distinct(), word_counts, seed_words)
    )
    if parsed_labels is None:
        examples = tokenized.withColumn(
            "blocked", F.arrays_overlap("host_words", _string_array_literal(seed_words))
        )
    else:
        examples = tokenized.join(
            parsed_labels.select("address", "blocked").distinct(), "address"
        )
    scored = _score_addresses(tokenized, fit_naive_bayes(examples))
    rule = _first_matching_rule(rules)
    block_prob = F.coalesce("block_chance", F.lit(0.0))
    return join_lookup(parsed_pages, scored, ["address"], ["page_id"], "left").select(
        "page_id",
        "host",
        "path",
        rule["rule"].alias("rule"),
        F.coalesce(
            rule["verdict"], F.when(block_prob > 0.5, "block").otherwise("allow")
        ).alias("verdict"),
        block_prob.alias("block_chance"),
        F.coalesce("words", _string_array_literal([])).alias("words"),
    )


def segment_names(
    names: DataFrame, word_counts: DataFrame, seed_words: Sequence[str] = ()
) -> DataFrame:
    """Segment each distinct `name` into its most likely `words`, looking up substring counts with a join."""
    counts = stage_with_metrics(
        word_counts.select("word", "count").filter("count > 0"), total=F.sum("count")
    )
    total = max(counts.figures["total"] or 0, 1 / SEED_WORD_FREQUENCY)
    seed_counts = names.sparkSession.range(1).select(
        F.explode(_string_array_literal(seed_words)), F.lit(total * SEED_WORD_FREQUENCY)
    )
    costs = (
        counts.frame.union(seed_counts)
        .groupBy("word")
        .agg(F.log(total / F.sum("count")).alias("cost"))
    )
    keyed_names = (
        names.select("name").distinct().withColumn("key", F.unhex(F.md5("name")))
    )
    name_letters = prevent_filter_pushdown(
        keyed_names.select("key", F.split("name", "").alias("letters")), "letters"
    )
    substrings = F.transform(
        "letters",
        lambda _, i: F.array_join(F.slice("letters", i + 1, MAX_WORD_LETTERS), ""),
    )
    prefixes = F.transform(
        F.sequence(F.lit(1), F.length("start")), lambda n: F.left(F.col("start"), n)
    )
    candidates = name_letters.select("key", F.explode(substrings).alias("start"))
    candidates = candidates.select("key", F.explode(prefixes).alias("word"))
    costs_by_name = (
        join_lookup(candidates, costs, ["word"], ["key"])
        .groupBy("key")
        .agg(F.map_from_entries(F.collect_set(F.struct("word", "cost"))).alias("costs"))
    )
    segment_udf = F.udf(
        lambda name, costs: viterbi(name or "", costs or {}, math.log(total)),
        "array<string>",
        useArrow=True,
    )
    return keyed_names.join(costs_by_name, "key", "left").select(
        "name", segment_udf("name", "costs").alias("words")
    )


def viterbi(name: str, costs: Mapping[str, float], unknown_cost: float) -> list[str]:
    """Return the minimum-cost segmentation of `name`. Unknown segments cost `unknown_cost` plus a per-letter penalty."""
    best_costs, backpointers = [0.0], [0]
    # Cost of the best path ending in an unknown segment at the current letter, and that segment's start index.
    best_unknown = (math.inf, 0)
    for stop in range(1, len(name) + 1):
        cost, start = min(best_unknown, (best_costs[-1] + unknown_cost, stop - 1))
        best = best_unknown = (cost + UNKNOWN_LETTER_COST, start)
        for start in range(max(0, stop - MAX_WORD_LETTERS), stop):
            best = min(
                best, (best_costs[start] + costs.get(name[start:stop], math.inf), start)
            )
        best_costs.append(best[0])
        backpointers.append(best[1])
    words, stop = [], len(name)
    while stop:
        words.append(name[backpointers[stop] : stop])
        stop = backpointers[stop]
    return words[::-1]


def fit_naive_bayes(examples: DataFrame, smoothing: float = 0.1) -> NaiveBayes:
    """Fit on all (`words`, `blocked`) rows. If either class is missing, return a neutral model that blocks nothing.

    Smoothing is proportional to class size. Uniform smoothing would make every rare
    word look like evidence for the minority class.
    """
    labelled = examples.filter(F.col("blocked").isNotNull())
    class_count_exprs = F.count_if("blocked").alias("blocked"), F.count_if(
        ~F.col("blocked")
    ).alias("allowed")
    n_blocked, n_allowed = labelled.agg(*class_count_exprs).first()
    counts = stage_with_metrics(
        labelled.select(F.explode("words").alias("word"), "blocked")
        .groupBy("word")
        .agg(*class_count_exprs),
        blocked=F.sum("blocked"),
        allowed=F.sum("allowed"),
    )
    if not all(counts.figures.values()):
        return NaiveBayes(counts.select("word", "0D AS weight"), 0.0)
    total = sum(counts.figures.values())
    blocked, allowed = (
        F.col(name) * (total / counts.figures[name]) + smoothing
        for name in ("blocked", "allowed")
    )
    weights = counts.frame.select("word", F.log(blocked / allowed).alias("weight"))
    return NaiveBayes(counts.view(weights), math.log(n_blocked / n_allowed))


def _string_array_literal(values: Sequence[str]) -> Column:
    return F.lit(list(values)).cast("array<string>")


def _extract_letter_runs(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(LETTERS_PATTERN), 0)


def _with_url_parts(df: DataFrame, passthrough_col: str) -> DataFrame:
    parsed = df.select(
        passthrough_col,
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
    )
    return parsed.withColumn("address", F.unhex(F.sha2(F.concat("host", "path"), 256)))


def _tokenize_addresses(
    addresses: DataFrame, word_counts: DataFrame, seed_words: Sequence[str]
) -> DataFrame:
    """Return the ordered `words` and the `host_words` subset for each `address` whose host or path contains letters."""
    host_tokens = _extract_letter_runs(F.col("host"))
    path_tokens = _extract_letter_runs(F.coalesce(F.try_url_decode("path"), "path"))
    tokenized = addresses.select(
        "address",
        F.size(host_tokens).alias("n_in_host"),
        F.concat(host_tokens, path_tokens).alias("names"),
    )
    names = stage(
        tokenized.select(
            "address", "n_in_host", F.posexplode("names").alias("position", "name")
        )
    )
    segmented = join_lookup(
        names,
        segment_names(names, word_counts, seed_words),
        ["name"],
        ["address", "position"],
    )
    indexed_words = F.struct("position", "words")
    return segmented.groupBy("address").agg(
        F.flatten(F.sort_array(F.collect_list(indexed_words))["words"]).alias("words"),
        F.flatten(
            F.collect_list(
                F.when(F.col("position") < F.col("n_in_host"), F.col("words"))
            )
        ).alias("host_words"),
    )


def _score_addresses(tokenized: DataFrame, model: NaiveBayes) -> DataFrame:
    words = tokenized.select("address", F.posexplode("words").alias("position", "word"))
    weighted_words = join_lookup(
        words, model.weights, ["word"], ["address", "position"], "left"
    ).fillna(0.0, "weight")
    terms = F.sort_array(F.collect_list(F.struct("position", "word", "weight"))).alias(
        "terms"
    )
    log_odds = F.aggregate(
        "terms.weight", F.lit(model.prior), lambda acc, weight: acc + weight
    )
    block_prob = 1 / (1 + F.exp(-log_odds))
    grouped = weighted_words.groupBy("address").agg(terms)
    return grouped.select(
        "address", F.col("terms.word").alias("words"), block_prob.alias("block_chance")
    )


def _first_matching_rule(rules: Sequence[UrlRule]) -> Column:
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(
            f"a rule must allow or block, not {', '.join(sorted(invalid_verdicts))}"
        )
    dotted_host = F.concat(F.lit("."), "host")
    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    match_exprs = (
        F.when(
            dotted_host.endswith(f".{rule.host.lower()}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted_rules
    )
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )

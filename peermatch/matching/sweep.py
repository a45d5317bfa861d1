"""Compare threshold settings using a single similarity join at the most permissive thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from peermatch.operators.attempts import TEST_KEY
from peermatch.operators.groups import qualify
from peermatch.operators.pairs import PERSON_PAIR_KEY
from peermatch.operators.summaries import count_matches_per_setting
from peermatch.rules import DEFAULT_RULES, Rules

# Each setting adds counter columns, so longer lists are batched across several joins.
SETTINGS_PER_JOIN = 30
SCHEMA = (
    "setting_id bigint, n_attempt_pairs bigint, n_person_pairs bigint, n_groups bigint"
)


def sweep_thresholds(
    attempts: DataFrame, settings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the matches for each setting of `max_diff`, `min_similarity` and `min_dims`."""
    setting_rows = settings.orderBy("max_diff").toLocalIterator()
    counts = []
    while batch := list(islice(setting_rows, SETTINGS_PER_JOIN)):
        counts.append(_count_matches(attempts, batch, rules))
    return (
        reduce(DataFrame.unionByName, counts)
        if counts
        else attempts.sparkSession.createDataFrame([], SCHEMA)
    )


def _count_matches(
    attempts: DataFrame, settings: Sequence[Row], rules: Rules
) -> DataFrame:
    relaxed_rules = replace(
        rules,
        max_diff=max(0.0, *(setting.max_diff for setting in settings)),
        min_dims=max(0, min(setting.min_dims for setting in settings)),
    )
    thresholds = [
        (setting.max_diff, setting.min_similarity, setting.min_dims)
        for setting in settings
    ]
    indices = range(len(settings))
    attempt_pair_sums = [F.expr(f"sum(attempts{i}) AS attempts{i}") for i in indices]
    # Without retakes the user ids are null, and each attempt pair counts as a distinct person pair.
    person_pair_sums = (
        F.expr(
            f"sum(if(user_a IS NULL, attempts{i}, least(attempts{i}, 1))) AS people{i}"
        )
        for i in indices
    )
    match_counts = count_matches_per_setting(
        qualify(attempts, relaxed_rules), thresholds, relaxed_rules
    )
    counts_per_test = (
        match_counts.groupBy(*PERSON_PAIR_KEY)
        .agg(*attempt_pair_sums)
        .groupBy(*TEST_KEY)
        .agg(*attempt_pair_sums, *person_pair_sums)
    )
    total_exprs = (
        f"struct({setting.setting_id}L, nvl(sum(attempts{i}), 0), nvl(sum(people{i}), 0), count_if(people{i} > 0))"
        for i, setting in enumerate(settings)
    )
    totals_array = F.expr(f"array({', '.join(total_exprs)})").cast(
        f"array<struct<{SCHEMA}>>"
    )
    return counts_per_test.agg(totals_array.alias("totals")).select(F.inline("totals"))

"""Learn a distance metric to replace the baseline rules' global `max_diff` and `distance_weight`.

    distance = sqrt(sum(weight * gap ** 2) / sum(weight)), with every gap at most its dimension's max_diff
    similarity = 1 / (1 + distance_weight * distance) * 100

Each dimension's `max_diff` is estimated from test-retest noise, and its weight from its effect on
hiring decisions. `distance_weight` is calibrated so that random pairs of different people
("strangers") match at the same rate as under the baseline rules, which keeps the output size
about the same. All parameters are learned per scale, in that scale's units.
"""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peermatch.functions.vectors import (
    NAME_SEPARATOR,
    layout_id,
    scale_factor,
    align_scores,
    similarity,
)
from peermatch.learning.hiring import HiringModel
from peermatch.learning.holdout import is_held_out
from peermatch.operators.attempts import PERSON_KEY, TEST_KEY
from peermatch.operators.joins import join_lookup
from peermatch.operators.ordering import with_running_totals
from peermatch.operators.pairs import (
    best_per_person_pair,
    find_close_pairs_aligned,
    filter_matches,
)
from peermatch.rules import DEFAULT_RULES, Rules
from peermatch.sources.wide import LOAD_TIME
from peermatch.storage.scratch import stage_with_metrics, stage

DIMENSION_KEYS = ["is_percent", "qualifier"]
QUESTIONNAIRE_KEYS = ["is_percent", "questionnaire"]
# `max_diff` as a multiple of the RMS score difference between retakes.
CAP_WIDTH = 3.0
# Prior pseudo-count. With few retakes, a dimension shrinks towards its scale, and a scale towards the baseline.
PRIOR_RETAKES = 20
# Fraction of the weight distributed uniformly, so that no dimension is ignored.
UNIFORM_WEIGHT_FRACTION = 0.5
# The random-pair match rate is calibrated to a resolution of 1 / N_QUANTILES.
N_QUANTILES = 1000
# Widen the distance threshold slightly so that rounding cannot decide whether the boundary pair matches.
LIMIT_MARGIN = 1 + 1e-6


def build_example_diffs(attempts: DataFrame) -> DataFrame:
    """Compute the per-dimension `gap` between each attempt and up to two others, labelled by `is_retake`.

    A retake pair uses the person's previous attempt, unless it is a duplicate load. A random pair uses
    the test's previous attempt in key order, if it belongs to someone else; keys are opaque, so this
    order is effectively random.
    """
    # Pack names into one string and diffs into one array: a row or element per name costs far more to shuffle.
    packed = attempts.select(
        "row_key",
        *PERSON_KEY,
        LOAD_TIME,
        "is_percent",
        "scores",
        F.array_join("dimensions", NAME_SEPARATOR).alias("names"),
    )
    attempt_struct = F.struct("user_id", "names", "scores")
    # Most people take a test once and can skip the ordered scan. A hash collision only lets an extra row through.
    hashed = packed.withColumn("person", F.xxhash64(*PERSON_KEY))
    retakers = hashed.groupBy("person").count().filter("count > 1").select("person")
    retaker_attempts = join_lookup(
        hashed, retakers, ["person"], ["row_key"], "left_semi", reused=True
    ).drop("person")
    retake_pairs = with_running_totals(
        retaker_attempts, PERSON_KEY, [LOAD_TIME, "row_key"], carry=attempt_struct
    ).filter("scores != previous.scores")
    random_pairs = with_running_totals(
        packed, TEST_KEY, ["row_key"], carry=attempt_struct
    ).filter("user_id != previous.user_id")
    current_dims, previous_dims = (
        F.split(column, NAME_SEPARATOR) for column in ("names", "previous.names")
    )
    aligned_scores = align_scores(
        F.col("ours"), F.col("theirs"), F.col("previous.scores")
    )
    layouts_differ = F.col("names") != F.col("previous.names")
    previous_scores = F.when(layouts_differ, aligned_scores).otherwise(
        F.col("previous.scores")
    )
    examples = stage(
        retake_pairs.unionByName(random_pairs)
        .select(
            "*",
            F.inline_outer(
                F.when(layouts_differ, F.array(F.struct(current_dims, previous_dims)))
            ).alias("ours", "theirs"),
        )
        .select(
            "row_key",
            F.expr("user_id = previous.user_id AS is_retake"),
            "is_percent",
            "names",
            F.zip_with(
                "scores",
                previous_scores,
                lambda score, previous_score: F.abs(score - previous_score),
            ).alias("gaps"),
        )
    )
    exploded = examples.select(
        "*",
        F.inline_outer(F.arrays_zip(current_dims, "gaps")).alias("qualifier", "gap"),
    )
    # A difference larger than the scale's range is a data error, so clip it to that range.
    clipped_diff = F.least("gap", 10 * scale_factor(F.col("is_percent")))
    return exploded.filter("gap IS NOT NULL").select(
        "row_key", "is_retake", *DIMENSION_KEYS, clipped_diff.alias("gap")
    )


def learn_metric(
    attempts: DataFrame,
    diffs: DataFrame,
    hiring_model: HiringModel,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Learn `weight` (normalized to mean 1), `max_diff` and `distance_weight` for each scale's dimensions."""
    diffs = diffs.filter(~is_held_out())
    layouts = attempts.select("is_percent", "dimensions").distinct()
    retake_stats = (
        diffs.filter("is_retake")
        .unionByName(
            layouts.selectExpr("is_percent", "explode(dimensions) AS qualifier"),
            allowMissingColumns=True,
        )
        .groupBy(*DIMENSION_KEYS)
        .agg(
            F.count("gap").alias("n_retakes"),
            F.expr("nvl(sum(gap * gap), 0) AS squares"),
        )
    )
    param_columns = [
        _dimension_weight(hiring_model).alias("weight"),
        _dimension_max_diff(rules).alias("max_diff"),
    ]
    weights = stage_with_metrics(
        retake_stats.select(*DIMENSION_KEYS, *param_columns, "n_retakes")
    )

    quantiles_sql = ", ".join(
        f"{step / N_QUANTILES}D" for step in range(N_QUANTILES + 1)
    )
    threshold_sql = f"percentile_approx(distance, array({quantiles_sql}))[int(avg(int(matches_by_hand)) * {N_QUANTILES})]"
    distance_weights = (
        _aggregate_pair_distances(
            join_lookup(
                diffs.filter("NOT is_retake"), weights, DIMENSION_KEYS, ["row_key"]
            ),
            rules,
        )
        .groupBy("is_percent")
        .agg(
            F.try_divide(
                _max_scaled_distance(rules), F.expr(threshold_sql) * LIMIT_MARGIN
            ).alias("learned")
        )
    )
    return weights.frame.join(distance_weights, "is_percent", "left").select(
        *DIMENSION_KEYS,
        "weight",
        "max_diff",
        F.coalesce("learned", F.lit(rules.distance_weight)).alias("distance_weight"),
        "n_retakes",
    )


def evaluate_holdout_match_rates(
    metric: DataFrame, diffs: DataFrame, rules: Rules = DEFAULT_RULES
) -> dict[str, float | None]:
    """Compute holdout match rates for retakes and random pairs under the learned metric and the baseline rules.

    A good metric matches many retakes and few random pairs, so the two rates must be read together.
    """
    weighted_diffs = join_lookup(
        diffs.filter(is_held_out()), metric, DIMENSION_KEYS, ["row_key"]
    )
    pairs = _aggregate_pair_distances(
        weighted_diffs, rules, F.min("distance_weight").alias("constant")
    )
    learned_similarity = similarity(
        F.col("constant") * F.col("distance"), replace(rules, distance_weight=1.0)
    )
    match_conditions = {
        "": F.col("within_caps") & (learned_similarity > rules.min_similarity),
        "baseline_": F.col("matches_by_hand"),
    }
    match_rates = (
        F.avg(F.when(is_pair_type, is_match.cast("double"))).alias(
            f"{prefix}{pair_type}_matched"
        )
        for pair_type, is_pair_type in {
            "retakes": F.col("is_retake"),
            "strangers": ~F.col("is_retake"),
        }.items()
        for prefix, is_match in match_conditions.items()
    )
    return pairs.agg(F.count("*").alias("n_held_out"), *match_rates).first().asDict()


def similar_people_by_metric(
    qualified: DataFrame, metric: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find matching pairs of people under a learned metric, using the shared dimensions that it covers.

    In a match, each difference is bounded by both `max_diff` and the value that alone would reach the
    distance threshold. Scores are divided by the smaller bound, so the standard similarity join finds
    the pairs with a `max_diff` of 1.
    """
    tests, metric_params = metric_by_questionnaire(qualified, metric, rules)
    with_questionnaire = join_lookup(
        qualified, tests, TEST_KEY, ["row_key"], reused=True
    )
    aligned_scores = align_scores(F.col("known"), F.col("dimensions"), F.col("scores"))
    rescaled = join_lookup(
        with_questionnaire, metric_params, QUESTIONNAIRE_KEYS, ["row_key"], reused=True
    ).withColumn("scores", F.zip_with(aligned_scores, "caps", F.try_divide))
    unit_rules = replace(rules, max_diff=1.0, distance_weight=1.0)
    return best_per_person_pair(
        filter_matches(
            find_close_pairs_aligned(
                rescaled, unit_rules, weighted=True, only_matches=True
            ),
            rules,
        )
    )


def metric_by_questionnaire(
    qualified: DataFrame, metric: DataFrame, rules: Rules
) -> tuple[DataFrame, DataFrame]:
    """Return each test's `questionnaire` (the id of its dimension set) and the metric parameters per questionnaire.

    The second DataFrame has the `known` dimensions with their `weights`, `caps` and `units`.
    """
    tests = stage(
        qualified.select(*TEST_KEY, "is_percent", "dimensions")
        .distinct()
        .select(*TEST_KEY, "is_percent", F.explode("dimensions").alias("qualifier"))
        .groupBy(*TEST_KEY, "is_percent")
        .agg(F.sort_array(F.collect_set("qualifier")).alias("dimensions"))
        .withColumn("questionnaire", F.unhex(layout_id("dimensions")))
    )
    questionnaires = tests.select(*QUESTIONNAIRE_KEYS, "dimensions").distinct()
    questionnaire_dims = questionnaires.select(
        *QUESTIONNAIRE_KEYS, F.explode("dimensions").alias("qualifier")
    )

    def compute_cap(term: Column) -> Column:
        return F.least(
            term.max_diff,
            _max_scaled_distance(rules)
            / F.col("distance_weight")
            * F.sqrt(F.col("total") / term.weight),
        )

    metric_params = (
        join_lookup(questionnaire_dims, metric, DIMENSION_KEYS, ["questionnaire"])
        .groupBy(*QUESTIONNAIRE_KEYS, "distance_weight")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(qualifier, max_diff, weight))) terms"
            ),
            F.expr("sum(weight) total"),
        )
        .withColumn("caps", F.transform("terms", compute_cap))
        .withColumn("units", F.expr("transform(caps, cap -> cap * distance_weight)"))
        .selectExpr(
            *QUESTIONNAIRE_KEYS,
            "terms.qualifier AS known",
            "terms.weight AS weights",
            "caps",
            "units",
        )
    )
    return tests.select(*TEST_KEY, "questionnaire"), metric_params


def _dimension_max_diff(rules: Rules) -> Column:
    """Estimate `max_diff` from one row per dimension with `n_retakes` and `squares` (sum of squared differences)."""

    def shrink_to_prior(
        prior: Column, sum_squares: Column, n_retakes: Column
    ) -> Column:
        return (sum_squares + PRIOR_RETAKES * prior) / (n_retakes + PRIOR_RETAKES)

    scale_window = Window.partitionBy("is_percent")
    baseline_variance = F.pow(
        rules.max_diff * scale_factor(F.col("is_percent")) / CAP_WIDTH, 2
    )
    pooled_variance = shrink_to_prior(
        baseline_variance,
        F.sum("squares").over(scale_window),
        F.sum("n_retakes").over(scale_window),
    )
    return CAP_WIDTH * F.sqrt(
        shrink_to_prior(pooled_variance, F.col("squares"), F.col("n_retakes"))
    )


def _dimension_weight(hiring_model: HiringModel) -> Column:
    """Weight a dimension by its absolute hiring coefficient. Squaring would let a few noisy estimates dominate."""
    coefficients = F.from_json(
        F.lit(json.dumps(hiring_model.shape)), "map<string, double>"
    )
    importance = F.abs(F.coalesce(coefficients[F.col("qualifier")], F.lit(0.0)))
    relative_importance = F.try_divide(
        importance, F.avg(importance).over(Window.partitionBy("is_percent"))
    )
    return UNIFORM_WEIGHT_FRACTION + (1 - UNIFORM_WEIGHT_FRACTION) * F.coalesce(
        relative_importance, F.lit(1.0)
    )


def _max_scaled_distance(rules: Rules) -> Column:
    """Return the `distance_weight * distance` at which similarity falls to `min_similarity`, or null if it never does."""
    return F.try_divide(F.lit(100.0), F.lit(rules.min_similarity)) - 1


def _aggregate_pair_distances(
    weighted_diffs: DataFrame, rules: Rules, *extra_aggs: Column
) -> DataFrame:
    baseline_similarity = similarity(F.expr("sqrt(sum(gap * gap))"), rules)
    return weighted_diffs.groupBy("row_key", "is_retake", "is_percent").agg(
        F.expr("sqrt(sum(weight * gap * gap) / sum(weight)) AS distance"),
        F.expr("bool_and(gap <= max_diff) AS within_caps"),
        (
            (F.max("gap") <= rules.max_diff)
            & (baseline_similarity > rules.min_similarity)
        ).alias("matches_by_hand"),
        *extra_aggs,
    )

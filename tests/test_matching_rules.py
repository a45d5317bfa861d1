"""Test boundary cases of the main job's matching rules against hand-computed results."""

from __future__ import annotations

import pytest

from peermatch import Rules
from peermatch.operators.results import build_result_rows
from peermatch.plans.publish import find_similar_people
from peermatch.sources.wide import validate_wide
from tests.support import assert_rows, make_score_table

A, B = "a********", "b********"
# Each case has its own test_id and holds its (user, scores) attempts and the similarity of a and b (None if no match).
BOUNDARY_CASES = {
    "39 gaps at the cap stay above the limit": (
        [("a", [7] * 39), ("b", [9] * 39)],
        80.01280717406827,
    ),
    "40 gaps at the cap do not": ([("a", [7] * 40), ("b", [9] * 40)], None),
    "a similarity of exactly 80 fails": (
        [("a", [7] * 40), ("b", [9] * 39 + [7.5])],
        None,
    ),
    "the cap holds in unrounded doubles": (
        [("a", [7.3] + [8] * 9), ("b", [9.3] + [8] * 9)],
        None,
    ),
    "ten scores are enough": ([("a", [8] * 10), ("b", [8] * 10)], 100.0),
    "one short attempt closes the test": (
        [("a", [8] * 12), ("b", [8] * 12), ("c", [1] * 9)],
        None,
    ),
    "so does one without scores": ([("a", [8] * 12), ("b", [8] * 12), ("c", [])], None),
    "an invalid attempt closes nothing": (
        [("a", [8] * 12), ("b", [8] * 12), ("c", [50, "N/A"])],
        100.0,
    ),
    "a score of ten keeps the scale": ([("a", [10] * 10), ("b", [10] * 10)], 100.0),
    "a weak attempt can change the scale": (
        [("a", [9] * 10), ("b", [9] * 10), ("c", [10.5] + [1] * 9)],
        None,
    ),
    "a mean of exactly 70 passes": ([("a", [70] * 10), ("b", [70] * 10)], 100.0),
    "a mean just below 70 fails": ([("a", [70] * 10), ("b", [69.9] + [70] * 9)], None),
    "further scores of side b are ignored": ([("a", [8] * 12), ("b", [8] * 14)], 100.0),
    "further scores of side a meet zeros": ([("a", [8] * 14), ("b", [8] * 12)], None),
    "a zero may be within the cap": (
        [("a", [9] * 10 + [2]), ("b", [9] * 10)],
        1 / 1.04 * 100,
    ),
    "scores line up by position": (
        [("a", [None, 10] + [7] * 9), ("b", [10] + [7] * 9)],
        100.0,
    ),
    "padding makes two ids one person": ([("a", [8] * 10), (A, [8] * 10)], None),
}


def get_match_results(spark, attempts, rules=Rules()):
    return build_result_rows(
        find_similar_people(
            validate_wide(make_score_table(spark, attempts), rules), rules=rules
        ),
        rules,
    )


@pytest.fixture(scope="module")
def edge_results(spark):
    attempts = [
        ("123456", name, *attempt)
        for name, (attempts, _) in BOUNDARY_CASES.items()
        for attempt in attempts
    ]
    return get_match_results(spark, attempts).collect()


@pytest.mark.parametrize("name", BOUNDARY_CASES)
def test_boundary_case(edge_results, name):
    _, similarity = BOUNDARY_CASES[name]
    actual = sorted(
        (row.user_id, row.similar_user_id, row.similarity)
        for row in edge_results
        if row.test_id == name
    )
    assert actual == (
        [] if similarity is None else [(A, B, similarity), (B, A, similarity)]
    )


def test_user_similarity_uses_closest_attempt(spark):
    user_scores = [
        ("100000001", 8),
        ("100000001", 8.25),
        ("100000002", 8.5),
        ("12", 9),
        ("100000004", 6.9),
        ("5", 7),
    ]
    results = get_match_results(
        spark, [("123456", "77", user, [score] * 10) for user, score in user_scores]
    )
    pairs = [
        ("100000001", "100000002", "98.44347203792529%"),
        ("100000001", "12*******", "95.47139414657724%"),
        ("100000001", "5********", "94.05165128480245%"),
        ("100000002", "12*******", "96.93465699682844%"),
        ("100000002", "5********", "91.33518367254779%"),
        ("12*******", "5********", "88.77122902370577%"),
    ]
    expected = [
        (f"064_123456_77_{user_pair}", text)
        for a, b, text in pairs
        for user_pair in (f"{a}_{b}", f"{b}_{a}")
    ]
    assert_rows(results.select("row_key", "similarity_text"), expected)


def test_row_keys_for_edge_case_ids(spark):
    tenants = ["1234567", "12345", "000256_b", "12_3", "", None]
    results = get_match_results(
        spark,
        [
            (tenant, None, user, [8] * 10)
            for tenant in tenants
            for user in ("", "1234567890")
        ],
    )
    prefixes = ["064_1234567", "057_12345", "000_000256_b"]
    expected = [(f"{prefix}_null_*********_1234567890",) for prefix in prefixes]
    assert_rows(results.filter("user_id < similar_user_id").select("row_key"), expected)


def test_every_rule_can_be_overridden(spark):
    rules = Rules(
        max_diff=3,
        min_similarity=20,
        min_dims=2,
        mean_ten=12,
        percent_above=20,
        distance_weight=1,
        user_width=3,
        user_pad="#",
        salt_digits=2,
        salt_buckets=10,
        dim_prefix="D_00",
    )
    results = get_match_results(
        spark, [("47x", "t", "a", [12, 12]), ("47x", "t", "b", [15, 12])], rules
    )
    expected = [("007_47x_t_a##_b##", "25.0%"), ("007_47x_t_b##_a##", "25.0%")]
    assert_rows(results.select("row_key", "similarity_text"), expected)


@pytest.mark.parametrize(
    "field, value",
    [
        ("max_diff", -1),
        ("max_diff", float("nan")),
        ("min_similarity", 101),
        ("user_pad", ""),
        ("salt_buckets", 1001),
    ],
)
def test_invalid_rules_are_rejected(field, value):
    with pytest.raises(ValueError, match=field):
        Rules(**{field: value})

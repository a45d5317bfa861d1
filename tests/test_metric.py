"""Test that intermediate tables stay compact when learning and applying a metric."""

from __future__ import annotations

from pyspark.ml.linalg import SparseVector

from peermatch import Rules
from peermatch.functions.vectors import layout_id
from peermatch.learning.hiring import build_training_examples
from peermatch.learning.metric import build_example_diffs, metric_by_questionnaire
from peermatch.operators.pairs import find_close_pairs_aligned
from tests.support import assert_rows


def create_attempts_df(spark, *records):
    """Create attempts on the ten-point scale from (row key, test, user, scores by dimension) tuples."""
    rows = [
        (key, "1", test, user, None, False, [*scores], [*scores.values()])
        for key, test, user, scores in records
    ]
    base_schema = "row_key string, tenant_id string, test_id string, user_id string, etlinserttime string"
    df = spark.createDataFrame(
        rows,
        f"{base_schema}, is_percent boolean, dimensions array<string>, scores array<double>",
    )
    return df.withColumn("layout", layout_id("dimensions"))


def test_diffs_are_aligned_by_dimension_name_and_staged_as_one_row_per_pair(spark):
    attempts = create_attempts_df(
        spark,
        ("a", "t", "ann", {"A": 8.0, "B": 7.0, "C": 9.0}),
        ("b", "t", "ann", {"A": 6.0, "C": 8.0, "D": 1.0}),
        ("c", "t", "bob", {"A": 6.5, "C": 8.0, "D": -50.0}),
    )
    diffs = build_example_diffs(attempts)
    retake_diffs = [("b", True, "A", 2.0), ("b", True, "C", 1.0)]
    cross_user_diffs = [
        ("c", False, "A", 0.5),
        ("c", False, "C", 0.0),
        ("c", False, "D", 10.0),
    ]
    assert_rows(diffs.drop("is_percent"), retake_diffs + cross_user_diffs)
    assert spark.read.parquet(*diffs.inputFiles()).count() == 2


def test_training_examples_store_only_present_dimensions(spark):
    attempts = create_attempts_df(
        spark, ("a", "t", "ann", {"B": 7.0, "D": 9.0, "UNLISTED": 8.0})
    )
    labels = spark.createDataFrame([("a", True)], "row_key string, hired boolean")
    [(label, features)] = build_training_examples(
        attempts, labels, list("ABCDE")
    ).collect()
    assert label == 1 and isinstance(features, SparseVector)
    assert list(features.indices) == [0, 2, 4] and list(features.toArray()) == [
        1,
        0,
        -1,
        0,
        1,
        0,
    ]


def test_metric_terms_are_shared_by_tests_with_the_same_dimensions(spark):
    records = [
        (str(test), str(test), "ann", dict.fromkeys("AB" if test % 2 else "AC", 8.0))
        for test in range(30)
    ]
    schema = "is_percent boolean, qualifier string, weight double, max_diff double, distance_weight double"
    metric = spark.createDataFrame(
        [(False, "A", 1.0, 2.0, 0.02), (False, "B", 3.0, 1.0, 0.02)], schema
    )
    tests, terms = metric_by_questionnaire(
        create_attempts_df(spark, *records), metric, Rules()
    )
    assert_rows(
        terms.select("known", "weights", "caps"),
        [(["A", "B"], [1, 3], [2, 1]), (["A"], [1], [2])],
    )
    assert tests.join(terms, "questionnaire").count() == 30


def test_only_matches_filters_non_matching_pairs_inside_the_join(spark):
    records = [
        (user, "t", user, {"A": score})
        for user, score in {"a": 8.0, "b": 8.1, "c": 9.0}.items()
    ]
    attempts = create_attempts_df(spark, *records).selectExpr("*", "3 AS group_size")
    pairs = find_close_pairs_aligned(
        attempts, Rules(min_dims=1, distance_weight=1.0), only_matches=True
    )
    assert_rows(pairs.select("user_a", "user_b"), [("a", "b")])

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from peermatch.llm.threshold_search import SortedLists, quantize, top_inner_products
from tests.llm.corpus import sort_rows, collect_sorted_rows, table

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scores = {
            vec_id: sum(x * y for x, y in zip(query, vector))
            for vec_id, vector in candidates
            if vec_id != query_id
        }
        clipped = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), vec_id)
            for vec_id, score in scores.items()
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(clipped[:k], 1)
        ]
    return sort_rows(results)


@pytest.mark.parametrize("block_rows", [8192, 25])
def test_matches_brute_force_with_ties_and_duplicate_vectors(spark, rng, block_rows):
    rows = [
        (i - 20, [3, 3, -3] if i % 3 == 0 else [rng.randint(-3, 3) for _ in range(3)])
        for i in range(120)
    ]
    result_df = top_inner_products(
        table(spark, rows[::4], VECTORS_SCHEMA),
        table(spark, rows, VECTORS_SCHEMA),
        7,
        block_rows,
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(rows[::4], rows, 7)


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [2, 2]),
        (2, [5]),
        (3, []),
        (4, [1] * 5000),
        (5, [2**62, -(2**63)]),
        (6, [2**40, 1]),
        (7, [0, 0]),
    ]
    vectors_df = table(
        spark,
        [
            *valid_rows,
            valid_rows[0],
            (1, [1, 9]),
            (None, [1]),
            (8, None),
            (9, [1, None]),
        ],
        VECTORS_SCHEMA,
    )
    assert collect_sorted_rows(
        top_inner_products(vectors_df, vectors_df, 20)
    ) == brute_force_top_k(valid_rows, valid_rows, 20)


def test_returns_no_rows_for_empty_input_or_self_match(spark):
    single_row_df = table(spark, [(1, [1])], VECTORS_SCHEMA)
    empty_df = table(spark, [], VECTORS_SCHEMA)
    for queries_df, candidates_df in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        assert (
            collect_sorted_rows(top_inner_products(queries_df, candidates_df, 3)) == []
        )


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        (1, [0.5, -0.001, 0.0]),
        (2, [math.nan]),
        (3, [-math.inf]),
        (4, [1.0, None]),
        (5, None),
    ]
    result_df = table(spark, rows, "vec_id long, x array<float>").select(
        "vec_id", quantize(F.col("x"), 64)
    )
    assert collect_sorted_rows(result_df) == [
        (1, [32, -1, 0]),
        (2, None),
        (3, None),
        (4, None),
        (5, None),
    ]


@pytest.mark.parametrize("largest", [3, 1000])
def test_search_terminates_early_and_returns_exact_top_k(largest):
    rng = np.random.default_rng(1)
    vectors, queries = (
        rng.integers(-largest, largest + 1, (n, 3)).astype(float) for n in (20_000, 30)
    )
    sorted_lists = SortedLists(vectors)
    top_indices, _ = sorted_lists.search(queries, 5)
    expected = np.argsort(-(queries @ vectors.T), axis=1, kind="stable")[:, :5]
    assert (np.sort(top_indices) == np.sort(expected)).all()
    assert sorted_lists.n_scored < 0.8 * len(vectors) * len(queries)

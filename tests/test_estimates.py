"""Approximate queries match brute-force results within their documented error bounds."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from peermatch.operators import grid
from peermatch.operators.groups import qualify_validated
from peermatch.operators.pairs import match_qualified_people
from peermatch.reports import estimates
from peermatch.reports.estimates import (
    compute_balanced_key_ranges,
    estimate_match_counts,
)
from peermatch.sources.wide import validate_wide
from peermatch.storage.scratch import stage
from tests.support import (
    ODD,
    SAMPLE,
    assert_rows,
    group_rows,
    parametrize_cases,
    make_score_table,
)

PERSON_PAIR_KEY = ("tenant_id", "test_id", "user_a", "user_b")


def get_exact_matches(case) -> list[dict]:
    return [
        pair
        for pair in case.expected("close_attempt_pairs").to_pylist()
        if pair["similarity"] > 80
    ]


def test_approximate_pairs_have_no_false_positives_and_high_recall(case):
    exact = group_rows(get_exact_matches(case), *PERSON_PAIR_KEY)
    approx = group_rows(case.rows("approx_similar_pairs"), *PERSON_PAIR_KEY)
    for pair_key, [pair] in approx.items():
        assert pytest.approx(pair["similarity"]) in [
            match["similarity"] for match in exact[pair_key]
        ]
    assert len(approx) >= 0.95 * len(exact)
    approx_counts_by_test = Counter(pair_key[:2] for pair_key in approx)
    for test_key, n_exact in Counter(pair_key[:2] for pair_key in exact).items():
        assert n_exact < 200 or approx_counts_by_test[test_key] >= 0.9 * n_exact


def make_large_test_group(spark, scores):
    ids = pa.array(np.arange(len(scores)).astype(str))
    df = spark.createDataFrame(
        pa.table({"row_key": ids, "user_id": ids, "scores": list(scores)})
    )
    return stage(
        df.selectExpr(
            "*", "'1' AS tenant_id", "'t' AS test_id", f"{len(scores)}L AS group_size"
        )
    )


@pytest.mark.parametrize(
    "piled", [True, False], ids=["piled_near_cell_borders", "spread"]
)
def test_approximate_pairs_in_large_group_maintain_recall_with_fewer_cell_probes(
    spark, monkeypatch, piled
):
    rng = np.random.default_rng(0)
    probe_counts = []
    original_in_cells = grid.in_cells
    profiles = (
        rng.choice([77, 85, 93], (2000, 12))
        if piled
        else rng.uniform(70, 100, (2000, 12))
    )
    attempts_df = make_large_test_group(
        spark, profiles.repeat(20, axis=0) + rng.normal(0, 0.5, (40_000, 12))
    )

    def in_cells_spy(*args):
        probe_counts.append(original_in_cells(*args).count())
        return original_in_cells(*args)

    monkeypatch.setattr(grid, "in_cells", in_cells_spy)
    n_exact, n_approx = (
        match_qualified_people(attempts_df, recall=recall).count()
        for recall in (1, 0.98)
    )
    assert 0.95 * n_exact <= n_approx <= n_exact
    assert piled or probe_counts[-1] < probe_counts[0]


def test_large_sparse_group_is_estimated_without_joining_all_rows(spark, monkeypatch):
    scores = np.random.default_rng(0).uniform(70, 100, (20_000, 12))
    sample_sizes = []
    estimate = estimates._estimate
    scores[:7] = scores[-7:]
    monkeypatch.setattr(
        estimates,
        "_estimate",
        lambda *args: sample_sizes.append(args[-1]) or estimate(*args),
    )
    assert (
        estimate_match_counts(make_large_test_group(spark, scores))
        .first()
        .estimated_matches
        <= 7 + 30
    )
    assert sum(sample_sizes) < len(scores)


def test_approximate_nearest_neighbours_have_high_recall(case):
    actual = group_rows(case.rows("approx_nearest_in_tenant"), "row_key")
    hits = defaultdict(list)
    for group in group_rows(
        case.qualified(), "tenant_id", "is_percent", "dimensions"
    ).values():
        points = np.array([attempt["scores"] for attempt in group])
        for attempt, point in zip(group, points):
            all_distances = zip(group, np.linalg.norm(points - point, axis=1).tolist())
            exact = {
                other["row_key"]: dist
                for other, dist in all_distances
                if other["user_id"] != attempt["user_id"]
            }
            rows = actual.pop((attempt["row_key"],), [])
            rows.sort(key=lambda row: (round(row["distance"], 9), row["near_row_key"]))
            assert [row["place"] for row in rows] == list(
                range(1, min(5, len(exact)) + 1)
            )
            assert len({row["near_row_key"] for row in rows}) == len(rows)
            assert all(
                abs(row["distance"] - exact[row["near_row_key"]]) < 1e-9 for row in rows
            )
            kth_distance = max(sorted(exact.values())[:5], default=0)
            hits[attempt["tenant_id"]] += [
                row["distance"] <= kth_distance + 1e-9 for row in rows
            ]
    assert not actual
    assert np.mean(sum(hits.values(), [])) >= 0.9
    assert all(
        np.mean(tenant_hits) >= 0.8 for tenant_hits in hits.values() if tenant_hits
    )


@parametrize_cases(SAMPLE, ODD)
def test_result_size_of_small_groups_is_exact(case):
    n_matches = Counter(pair["tenant_id"] for pair in get_exact_matches(case))
    n_qualified = Counter(attempt["tenant_id"] for attempt in case.qualified())
    assert_rows(
        case.run("estimate_result_size"),
        [(tenant, n, n_matches[tenant]) for tenant, n in n_qualified.items()],
    )


def test_result_size_of_large_groups_is_estimated_from_samples(spark):
    rng = np.random.default_rng(3)
    by_tenant = {
        "1": rng.normal(85, 0.6, (3000, 10)).round(1),
        "2": rng.normal(85, 2.5, (1500, 10)).round(1),
    }
    attempts = [
        (tenant, "t", user, row)
        for tenant, scores in by_tenant.items()
        for user, row in enumerate(scores)
    ]
    qualified_df = qualify_validated(validate_wide(make_score_table(spark, attempts)))
    tenant_estimates = estimate_match_counts(
        qualified_df, sample_size=400, tenant_error=0.09, least_error=0
    ).collect()
    assert len(tenant_estimates) == 2
    for tenant, n_qualified, estimate in tenant_estimates:
        scores = by_tenant[tenant]
        n_matches = sum(
            (np.abs(scores[:i] - row) <= 2).all(axis=1).sum()
            for i, row in enumerate(scores)
        )
        assert n_qualified == len(scores)
        assert estimate == pytest.approx(n_matches, rel=0.1)


@parametrize_cases(SAMPLE, ODD)
def test_approximate_quantiles_are_within_rank_error(case):
    groups = group_rows(case.attempts(min_dims=10), "tenant_id", "is_percent")
    actual = group_rows(case.rows("approx_mean_quantiles"), "tenant_id", "is_percent")
    assert actual.keys() == groups.keys()
    for key, [row] in actual.items():
        means = sorted(attempt["mean_score"] for attempt in groups[key])
        assert row["n_attempts"] == len(means)
        assert row["p25"] <= row["p50"] <= row["p75"] <= row["p90"]
        for percentile in (25, 50, 75, 90):
            value = row[f"p{percentile}"]
            ranks = range(bisect_left(means, value) + 1, bisect_right(means, value) + 1)
            assert any(
                abs(rank - percentile / 100 * len(means)) <= 0.01 * len(means) + 1
                for rank in ranks
            )


@parametrize_cases(SAMPLE, ODD)
def test_approximate_distinct_counts_are_within_tolerance(case):
    users = defaultdict(list)
    for attempt in case.attempts():
        month = re.match("[0-9]{4}-[0-9]{2}", attempt["etlinserttime"] or "")
        for period in ("all", month[0] if month else "unknown"):
            users[attempt["tenant_id"], period].append(attempt["user_id"])
    actual = group_rows(case.rows("approx_distinct_people"), "tenant_id", "load_month")
    assert actual.keys() == users.keys()
    for key, [row] in actual.items():
        assert row["n_attempts"] == len(users[key])
        assert (
            1
            <= row["approx_people"]
            == pytest.approx(len(set(users[key])), rel=0.05, abs=2)
        )


@parametrize_cases(SAMPLE, ODD)
def test_key_ranges_are_balanced_and_cover_every_key(case):
    keys = sorted(
        row["row_key"] for row in case.sql("SELECT row_key FROM stored_pairs")
    )
    ranges = sorted(case.rows("balanced_key_ranges"), key=lambda row: row["range_no"])
    assert [row["range_no"] for row in ranges] == list(range(256))
    start = 0
    for row in ranges:
        assert abs(row["n_rows"] - len(keys) / 256) < 1
        assert (row["first_key"], row["last_key"]) == (
            keys[start],
            keys[start + row["n_rows"] - 1],
        )
        start += row["n_rows"]
    assert start == len(keys)


def test_one_range_per_key_when_fewer_keys_than_ranges(spark):
    keys_df = spark.createDataFrame([("b",), ("",), ("a",)], "row_key string")
    assert_rows(
        compute_balanced_key_ranges(keys_df),
        [(0, "", "", 1), (1, "a", "a", 1), (2, "b", "b", 1)],
    )

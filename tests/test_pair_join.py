"""Test the similarity join against a brute-force reference and check that work per task is bounded."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from peermatch import Rules
from peermatch.graph.clusters import find_clusters, cluster_similar_people
from peermatch.matching.partners import get_top_partners
from peermatch.matching.variants import count_similar_people
from peermatch.operators import grid
from peermatch.operators.blocks import Vectors
from peermatch.operators.comparison import generate_candidate_pairs
from peermatch.operators.ordering import top_k_per_key
from peermatch.operators.pairs import (
    best_per_person_pair,
    find_close_pairs,
    close_pairs_added,
    close_pairs_between,
    filter_matches,
    mirror_pairs,
    find_near_misses,
    match_qualified_people,
)
from peermatch.operators.summaries import (
    count_pairs_per_band,
    count_matches_per_tile,
    count_matches_per_setting,
    find_top_candidates,
)
from peermatch.operators.tiles import MEMBER, VISITOR, join_many_to_many, tile
from peermatch.reports.runs import compute_match_totals, compute_similarity_histogram
from peermatch.session import TILE_ROWS, settings
from peermatch.storage.scratch import stage
from tests.support import assert_rows, assert_same_rows

ATTEMPTS_SCHEMA = "row_key string, tenant_id string, test_id string, user_id string, scores array<double>, group_size long"
PAIR_KEY_COLUMNS = ["row_key_a", "row_key_b"]


def create_single_test_attempts_df(spark, vectors, users=None):
    users = users or range(len(vectors))
    rows = [
        (f"{i:05d}", "1", "t", f"{user:05d}", list(map(float, scores)), len(vectors))
        for i, (user, scores) in enumerate(zip(users, vectors))
    ]
    return spark.createDataFrame(rows, ATTEMPTS_SCHEMA)


def generate_clustered_vectors(n, n_dims=12, seed=0):
    """Generate clustered vectors, some truncated. Rounding to 0.1 puts many diffs just above or below `max_diff`."""
    rng = np.random.default_rng(seed)
    centroids = rng.uniform(-20, 60, (12, n_dims))
    centroids[::2, -1] = 1
    scores = (rng.choice(centroids, n) + rng.normal(0, 0.7, (n, n_dims))).round(1)
    scores[: n // 10] = scores[-(n // 10) :]
    return [row[: n_dims - rng.choice(3, p=[0.8, 0.15, 0.05])] for row in scores]


def find_pairs_brute_force(vectors, max_diff, n_wide=0):
    """Yield the keys, largest diff and distance of each pair that exceeds `max_diff` at exactly `n_wide` positions."""
    n_dims = max(map(len, vectors))
    padded = np.array([np.pad(scores, (0, n_dims - len(scores))) for scores in vectors])
    for a, scores in enumerate(vectors):
        diffs = np.abs(padded[:, : len(scores)] - scores)
        for b in np.flatnonzero(
            ((diffs > max_diff).sum(axis=1) == n_wide) & (np.arange(len(vectors)) > a)
        ):
            yield f"{a:05d}", f"{b:05d}", float(diffs[b].max()), float(
                np.linalg.norm(diffs[b])
            )


@pytest.fixture(params=[4096, 40], ids=["one_tile", "grid_and_tiles"])
def tile_rows(request, spark):
    with settings(
        spark,
        {
            TILE_ROWS.key: request.param,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
        },
    ):
        yield


@pytest.mark.parametrize("cap, width", [(2.0, 12), (0.0, 12), (2.3, 60)])
def test_close_pairs_match_brute_force(spark, tile_rows, cap, width):
    vectors = generate_clustered_vectors(700, width)
    pairs = find_close_pairs(
        create_single_test_attempts_df(spark, vectors),
        Rules(max_diff=cap),
        carry=["row_key"],
    )
    assert_rows(
        pairs.select(*PAIR_KEY_COLUMNS, "max_diff", "distance"),
        find_pairs_brute_force(vectors, cap),
    )


def test_near_misses_are_found_exactly_once(spark, tile_rows):
    vectors = generate_clustered_vectors(600)
    for i, scores in enumerate(vectors[:100]):
        scores[i % 10] += 50
    pairs = find_near_misses(
        create_single_test_attempts_df(spark, vectors), carry=["row_key"]
    )
    assert_rows(
        pairs.select(*PAIR_KEY_COLUMNS, "max_diff", "distance"),
        find_pairs_brute_force(vectors, 2.0, n_wide=1),
    )


@pytest.mark.parametrize(
    "join, n_new", [(close_pairs_between, {1}), (close_pairs_added, {1, 2})]
)
def test_two_sided_joins_return_only_requested_pairs(spark, tile_rows, join, n_new):
    vectors = generate_clustered_vectors(600)
    attempts = create_single_test_attempts_df(spark, vectors)
    pairs = join(
        attempts.filter("row_key % 3 = 0"), attempts.filter("row_key % 3 != 0")
    )
    expected = [
        pair[:2]
        for pair in find_pairs_brute_force(vectors, 2.0)
        if sum(int(key) % 3 == 0 for key in pair[:2]) in n_new
    ]
    assert_rows(pairs.select("user_a", "user_b"), expected)


def test_join_handles_extreme_scores_without_dropping_pairs(spark, tile_rows):
    vectors = generate_clustered_vectors(200)
    for i, extreme in enumerate([1e308, -1e308, 1e18, 5e-324, -0.0]):
        vectors += [np.where(np.arange(12) == i, extreme, 8.0)] * 2
    with np.errstate(over="ignore"):
        expected = [pair[:2] for pair in find_pairs_brute_force(vectors, 2.0)]
    assert_rows(
        find_close_pairs(
            create_single_test_attempts_df(spark, vectors), carry=["row_key"]
        ).select(*PAIR_KEY_COLUMNS),
        expected,
    )


def test_duplicates_are_compared_once_but_all_counted(spark):
    attempts = create_single_test_attempts_df(
        spark, [[8] * 10] * 30_000, users=[1, 2, 2] * 10_000
    )
    pairs = find_close_pairs(attempts, carry=["row_key"], merge_copies=True)
    assert_rows(
        pairs.select(*PAIR_KEY_COLUMNS, "n_pairs"), [("00000", "00001", 200_000_000)]
    )


def test_grid_prunes_most_pairs_when_scores_are_dispersed(spark):
    n = 6000
    attempts = create_single_test_attempts_df(
        spark, np.random.default_rng(1).normal(75, 12, (n, 12))
    ).withColumn("role", F.lit(MEMBER))
    with settings(spark, {TILE_ROWS.key: 50}):
        cells = grid.in_cells(grid.with_grid_axes(attempts, 2.0), 2.0).groupBy("cell")
    cell_sizes = cells.agg(
        F.count_if(F.col("role") == MEMBER), F.count_if(F.col("role") == VISITOR)
    ).collect()
    assert sum(n_members for _, n_members, _ in cell_sizes) == n
    assert (
        sum(
            n_members * (n_members / 2 + n_visitors)
            for _, n_members, n_visitors in cell_sizes
        )
        < 0.02 * n * n / 2
    )


@pytest.mark.parametrize("owner, most_copies", [("id", 40), ("greatest(id, 3900)", 3)])
def test_tiles_are_bounded_and_skip_replication_for_same_owner_pairs(
    spark, owner, most_copies
):
    df = spark.range(4000).selectExpr(
        "id", "'hot' AS key", f"{owner} AS owner", f"{MEMBER} AS role"
    )
    with settings(spark, {TILE_ROWS.key: 100}):
        tiles = tile(df, ["key"], ["id"], owner="owner")
    tile_sizes = [
        row["count"] for row in tiles.rows.groupBy(*tiles.keys).count().collect()
    ]
    assert max(tile_sizes) < 300
    assert sum(tile_sizes) <= 4000 * most_copies


def test_many_to_many_join_handles_skew_on_both_sides(spark, tight_limits):
    left = spark.range(150).selectExpr(
        "nullif(greatest(id, 100), 149) AS key", "id % 120 AS ours"
    )
    right = spark.range(60, 170).selectExpr(
        "nullif(greatest(id, 100), 149) AS key", "id AS theirs"
    )
    assert_same_rows(join_many_to_many(left, right, ["key"]), left.join(right, "key"))


def test_hot_key_is_spread_across_partitions_despite_small_input_size(spark):
    left, right = (
        spark.range(300).selectExpr("'hot' AS key", f"id AS {name}").coalesce(1)
        for name in "ab"
    )
    with settings(spark, {TILE_ROWS.key: 100}):
        partition_sizes = (
            join_many_to_many(left, right, ["key"])
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert (
        sum(row["count"] for row in partition_sizes) == 300 * 300
        and len(partition_sizes) > 3
    )


def test_summaries_match_pairwise_results_with_duplicates_ragged_vectors_and_retakes(
    spark, tile_rows
):
    rng = np.random.default_rng(2)
    vectors = [
        scores
        for scores in generate_clustered_vectors(120)
        for _ in range(rng.choice([1, 1, 2, 9]))
    ]
    attempts = create_single_test_attempts_df(
        spark, vectors, rng.integers(0, 4 * len(vectors), len(vectors)).tolist()
    )
    attempts = stage(attempts.withColumn("is_percent", F.lit(True)))
    pairs = stage(mirror_pairs(match_qualified_people(attempts)))
    counts = pairs.groupBy("user_id").agg(
        F.count("*").alias("n_similar"), F.max("similarity").alias("best_similarity")
    )
    assert_same_rows(
        count_similar_people(attempts).filter("n_similar > 0").select(*counts.columns),
        counts,
    )
    top_partners = top_k_per_key(
        pairs, ["user_id"], [F.round("similarity", 9).desc(), "similar_user_id"], 3
    )
    assert_same_rows(get_top_partners(attempts, 3).drop("is_mutual"), top_partners)


def test_bands_totals_and_clusters_match_pairwise_results_with_duplicate_loads(
    spark, tile_rows
):
    rng = np.random.default_rng(3)
    vectors = [
        scores
        for scores in generate_clustered_vectors(120)
        for _ in range(rng.choice([1, 1, 2, 9]))
    ]
    users = rng.integers(0, 4 * len(vectors), len(vectors)).tolist()
    attempts = create_single_test_attempts_df(
        spark, vectors + vectors[::7], users + users[::7]
    )
    attempts = stage(attempts.withColumn("is_percent", F.lit(True)))
    pairs = stage(find_close_pairs(attempts, carry=["row_key"]))
    band_counts = pairs.groupBy(F.floor(F.round("similarity", 9))).count().collect()
    assert_rows(
        compute_similarity_histogram(attempts).select("band", "n_pairs"),
        map(tuple, band_counts),
    )
    user_pairs = stage(best_per_person_pair(filter_matches(pairs)))
    matched_keys = {
        key
        for pair in filter_matches(pairs).select(*PAIR_KEY_COLUMNS).collect()
        for key in pair
    }
    assert_rows(
        compute_match_totals(attempts),
        [("1", len(matched_keys), 2 * user_pairs.count())],
    )
    assert_same_rows(cluster_similar_people(attempts), find_clusters(user_pairs))


def test_tile_output_is_bounded_for_many_users_with_identical_scores(spark):
    n = 30_000
    attempts = stage(
        create_single_test_attempts_df(spark, [[8] * 10] * n).withColumn(
            "min_dims", F.lit(10)
        )
    )
    n_rows, n_matches = (
        count_matches_per_tile(attempts, Rules())
        .agg(F.count("*"), F.sum("n_matches"))
        .first()
    )
    assert n_rows <= 8 * n and n_matches == n * (n - 1)
    match_counts = count_matches_per_setting(attempts, [(2.0, 80.0, 10)], Rules())
    n_rows, n_pairs = match_counts.agg(F.count("*"), F.sum("attempts0")).first()
    assert n_rows < 100 and n_pairs == n * (n - 1) // 2
    assert find_top_candidates(attempts, 5, Rules()).count() <= 8 * 6 * n
    band_counts = count_pairs_per_band(
        attempts.withColumn("is_percent", F.lit(False)), Rules()
    )
    n_rows, min_band, n_pairs = band_counts.agg(
        F.count("*"), F.min("band"), F.sum("n_pairs")
    ).first()
    assert n_rows < 100 and (min_band, n_pairs) == (100, n * (n - 1) // 2)
    clusters = (
        cluster_similar_people(attempts)
        .groupBy("cluster_id", "cluster_size", "n_similar")
        .count()
    )
    assert_rows(clusters, [("00000", n, n - 1, n)])


def test_tile_output_is_bounded_for_dense_group_with_retakes(spark):
    n = 600
    vectors = np.random.default_rng(4).uniform(7, 9, (2 * n, 10))
    attempts = stage(create_single_test_attempts_df(spark, vectors, [*range(n)] * 2))
    with settings(spark, {TILE_ROWS.key: 20}):
        n_rows, n_matches = (
            count_matches_per_tile(attempts, Rules())
            .agg(F.count("*"), F.sum("n_matches"))
            .first()
        )
    assert n_rows <= 16 * len(vectors) and n_matches == n * (n - 1)


def test_partners_are_counted_once_in_dense_group_with_skewed_retakes(spark, tile_rows):
    rng = np.random.default_rng(5)
    vectors = [
        scores
        for scores in rng.normal(8, 1, (400, 10)).round(1)
        for _ in range(rng.choice([1, 1, 3]))
    ]
    users = np.where(
        rng.random(len(vectors)) < 0.1, 7, rng.integers(0, 500, len(vectors))
    ).tolist()
    partners_by_user = {}
    for a, b, _, distance in find_pairs_brute_force(vectors, 2.0):
        for user, partner in permutations({users[int(a)], users[int(b)]}, 2):
            partners = partners_by_user.setdefault(f"{user:05d}", {})
            partners[partner] = max(
                partners.get(partner, 0), 100 / (1 + 0.02 * distance)
            )
    counts = count_similar_people(
        stage(
            create_single_test_attempts_df(spark, vectors, users).withColumn(
                "is_percent", F.lit(False)
            )
        )
    )
    expected = [
        (user, len(partners), max(partners.values()))
        for user, partners in partners_by_user.items()
    ]
    assert_rows(
        counts.filter("n_similar > 0").select(
            "user_id", "n_similar", "best_similarity"
        ),
        expected,
    )


def test_tile_indexed_in_chunks_yields_each_candidate_once(monkeypatch):
    monkeypatch.setattr("peermatch.operators.comparison.INDEXED_RESIDENTS", 70)
    vectors = np.random.default_rng(6).normal(8, 1, (300, 10))
    roles = np.repeat([MEMBER, VISITOR], [200, 100])
    batches = generate_candidate_pairs(
        Vectors(pa.array(vectors.tolist())), roles, np.array([0, 300]), 2.0, 0
    )
    actual = sorted(
        pair
        for probe_indices, build_indices in batches
        for pair in zip(build_indices, probe_indices)
    )
    assert actual == [
        (int(a), int(b))
        for a, b, *_ in find_pairs_brute_force(vectors, 2.0)
        if int(a) < 200
    ]

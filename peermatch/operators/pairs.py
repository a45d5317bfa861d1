"""Similarity join: find pairs of attempts of the same test whose score differences are all within the cap.

A test that fits in one tile is shuffled once, by its key. Larger tests are partitioned into grid cells
(`grid`), and oversized cells are split into tiles (`tiles`), so every task gets bounded
units of work, which it compares using a bitmap index (`comparison`). Every step is lossless.

Input attempts have the test key, `user_id`, `row_key`, `scores` and `group_size`. Output pairs have the
test key, `user_a`, `user_b`, `max_diff`, `distance` and `similarity`, plus each column listed in
`carry` as ``<name>_a`` and ``<name>_b``. Side a has the bytewise smaller user id, and
same-user pairs are excluded.

Callers that only count pairs or keep the best one can set `merge_copies`. In a large test, a user's
attempts with identical scores are then deduplicated, keeping the smallest row key. Each output row represents
`n_pairs` pairs of attempts, the product of both sides' `n_copies`. Callers that only need aggregates pass
a `TileAggregator`, which runs within each tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peermatch.functions.vectors import align_scores, similarity
from peermatch.operators import grid
from peermatch.operators.attempts import PERSON_KEY, TEST_KEY
from peermatch.operators.blocks import Vectors, dense_ranks, map_blocks
from peermatch.operators.comparison import (
    PAIRS_PER_BATCH,
    generate_candidate_pairs,
    compute_pair_metrics,
)
from peermatch.operators.joins import join_lookup
from peermatch.operators.tiles import HOST, MEMBER, VISITOR, Tiles, tile
from peermatch.rules import DEFAULT_RULES, Rules
from peermatch.session import TILE_ROWS, estimate_task_count
from peermatch.storage.scratch import stage

PERSON_PAIR_KEY = [*TEST_KEY, "user_a", "user_b"]
# Each pattern of missing axes replicates the test once more, so comparing by name uses fewer axes.
AXES_BY_NAME = 7
# Per-test sample size and fraction for estimating recall; the larger applies. The sample is joined exactly.
N_PROBES, PROBE_SHARE = 2000, 0.02
# A test falls back to an exact join if fewer sampled attempts than this find a match.
MIN_MATCHED_PROBES = 200
# Shuffle size of one attempt, excluding its scores.
ATTEMPT_BYTES = 128
# Maximum tile size multiplier for very dense cells.
TILE_GROWTH = 8

# Takes the rows of a batch of tiles and the tile boundaries; yields row indices a and b of close pairs with their metrics.
ClosePairs = Callable[
    [pa.Table, np.ndarray],
    Iterator[tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]],
]


@dataclass(frozen=True)
class TileAggregator:
    """Per-tile aggregation that emits `schema` rows instead of pairs. Input rows include `n_copies` and `carry`.

    With `whole_people`, `carry` must include `has_retakes` and `is_scattered`. All attempts of two users are then
    co-located in one tile, unless either is marked `is_scattered`, by the caller or because the grid may split their retakes.
    """

    function: Callable[[ClosePairs, pa.Table, np.ndarray], Iterator[dict]]
    schema: str
    carry: Sequence[str] = ()
    whole_people: bool = False


def find_close_pairs(
    attempts: DataFrame,
    rules: Rules = DEFAULT_RULES,
    carry: Sequence[str] = (),
    merge_copies: bool = False,
    recall: float = 1.0,
) -> DataFrame:
    """Return the pairs within the cap, comparing scores by position over the length of side a.

    Side b is zero-padded. With `recall` below 1, attempts of large tests skip the most distant
    cells, provided a sample of the test's own matches shows that the target recall is still met.
    """
    return _SimilarityJoin(rules, carry, merge_copies, recall).run(
        _select_group_members(attempts), _join_on_grid
    )


def summarise_close_pairs(
    attempts: DataFrame, aggregator: TileAggregator, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Apply `aggregator` to each tile. Each pair from `find_close_pairs` belongs to exactly one tile."""
    return _SimilarityJoin(
        rules, aggregator.carry, merge_copies=True, summary=aggregator
    ).run(_select_group_members(attempts), _join_on_grid)


def close_pairs_between(
    few: DataFrame,
    many: DataFrame,
    rules: Rules = DEFAULT_RULES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Like `find_close_pairs`, but each pair has one attempt from each DataFrame.

    For each test, `group_size` must be equal on both sides and at least the size of the larger side.
    """
    probe_side = few.withColumn("role", F.lit(VISITOR))
    build_side = many.withColumn("role", F.lit(HOST))
    return _SimilarityJoin(rules, carry).run(
        probe_side.unionByName(build_side, allowMissingColumns=True), _join_on_grid
    )


def close_pairs_added(
    new: DataFrame, old: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Like `close_pairs_between`, but also includes pairs within `new`. Duplicate attempts are merged."""
    combined = _select_group_members(new).unionByName(
        old.withColumn("role", F.lit(VISITOR))
    )
    return _SimilarityJoin(rules, merge_copies=True).run(combined, _join_on_grid)


def find_near_misses(
    attempts: DataFrame, rules: Rules = DEFAULT_RULES, carry: Sequence[str] = ()
) -> DataFrame:
    """Return pairs that exceed the cap at exactly one position, `widest_position`. Duplicate attempts are merged."""
    return _SimilarityJoin(rules, carry, merge_copies=True, n_wide=1).run(
        _select_group_members(attempts), _join_on_two_grids
    )


def find_close_pairs_by_name(
    attempts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Like `find_close_pairs`, but on shared `dimensions` (at least `rules.min_dims`). Duplicate attempts are merged."""
    all_dimensions = (
        attempts.select(*TEST_KEY, "dimensions")
        .distinct()
        .select(*TEST_KEY, F.explode("dimensions").alias("name"))
        .groupBy(*TEST_KEY)
        .agg(F.sort_array(F.collect_set("name")).alias("all_dimensions"))
    )
    with_dimensions = join_lookup(
        attempts, all_dimensions, TEST_KEY, ["row_key"], reused=True
    )
    aligned_scores = align_scores(
        F.col("all_dimensions"), F.col("dimensions"), F.col("scores")
    )
    return find_close_pairs_aligned(
        with_dimensions.withColumn("scores", aligned_scores), rules
    )


def find_close_pairs_aligned(
    attempts: DataFrame,
    rules: Rules = DEFAULT_RULES,
    weighted: bool = False,
    only_matches: bool = False,
) -> DataFrame:
    """Like `find_close_pairs_by_name`, for scores already aligned to all of their test's dimensions, null where missing.

    If `weighted`, attempts also need `units` and `weights` with the same alignment, and the distance is the
    weighted root mean square of the differences, each multiplied by its unit. With `only_matches`, pairs
    that fail the similarity threshold are filtered out within the task.
    """
    join = _SimilarityJoin(
        rules,
        merge_copies=True,
        min_shared=rules.min_dims,
        weighted=weighted,
        only_matches=only_matches,
    )
    return join.run(_select_group_members(attempts), _join_on_shared_axes)


def filter_matches(pairs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep the close pairs whose similarity exceeds `rules.min_similarity`."""
    return pairs.filter(F.col("similarity") > rules.min_similarity)


def best_per_person_pair(pairs: DataFrame, *extra_keys: str) -> DataFrame:
    """Return one row per test and user pair, with the highest similarity across their attempts."""
    return pairs.groupBy(*PERSON_PAIR_KEY, *extra_keys).agg(
        F.max("similarity").alias("similarity")
    )


def match_qualified_people(
    qualified: DataFrame, rules: Rules = DEFAULT_RULES, recall: float = 1.0
) -> DataFrame:
    """Return the distinct matching user pairs per test among qualified attempts."""
    return best_per_person_pair(
        filter_matches(
            find_close_pairs(qualified, rules, merge_copies=True, recall=recall), rules
        )
    )


def mirror_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions, with its users as `user_id` and `similar_user_id`."""
    stack_expr = (
        "stack(2, user_a, user_b, user_b, user_a) AS (user_id, similar_user_id)"
    )
    return pairs.selectExpr(
        *TEST_KEY,
        stack_expr,
        *(name for name in pairs.columns if name not in PERSON_PAIR_KEY),
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    """Join that finds pairs sharing at least `min_shared` positions and exceeding the cap at exactly `n_wide` of them."""

    rules: Rules
    carry: Sequence[str] = ()
    merge_copies: bool = False
    recall: float = 1.0
    n_wide: int = 0
    min_shared: int = 1
    weighted: bool = False
    only_matches: bool = False
    summary: TileAggregator | None = None
    n_tasks: int = 0

    @property
    def vectors(self) -> list[str]:
        return ["scores", "units", "weights"] if self.weighted else ["scores"]

    def carrying(self, *columns: str) -> _SimilarityJoin:
        return replace(self, carry=[*self.carry, *columns])

    def run(
        self,
        attempts: DataFrame,
        join_large: Callable[[DataFrame, _SimilarityJoin], DataFrame],
    ) -> DataFrame:
        """Compare each small test as a single tile; stage the attempts of large tests and pass them to `join_large`."""
        is_large = F.col("group_size") > TILE_ROWS.of(attempts.sparkSession)
        value_columns = [
            name
            for name in dict.fromkeys([*PERSON_KEY, "role", *self.vectors, *self.carry])
            if name != "row_key"
        ]
        small_df, large_df = (
            attempts.filter(condition).select("row_key", *value_columns)
            for condition in (~is_large, is_large)
        )
        n_bytes = dict(
            attempts.groupBy(is_large)
            .agg(F.sum(ATTEMPT_BYTES + 8 * F.size("scores")))
            .collect()
        )
        small_config, large_config = (
            replace(
                self,
                n_tasks=estimate_task_count(
                    attempts.sparkSession, n_bytes.get(large_flag) or 0
                ),
            )
            for large_flag in (False, True)
        )
        if self.merge_copies:
            small_df = small_df.withColumn("n_copies", F.lit(1).cast("long"))
            large_df = large_df.groupBy(*value_columns).agg(
                F.min("row_key").alias("row_key"), F.count("*").alias("n_copies")
            )
            small_config = small_config.carrying("n_copies")
            large_config = large_config.carrying("n_copies")
        result = small_config.compare(Tiles(small_df, TEST_KEY))
        if True in n_bytes:
            result = result.unionByName(join_large(stage(large_df), large_config))
        needs_pair_count = self.merge_copies and not self.summary
        return (
            result.selectExpr("*", "n_copies_a * n_copies_b AS n_pairs")
            if needs_pair_count
            else result
        )

    def compare_cells(self, attempts: DataFrame, *lane_keys: str) -> DataFrame:
        """Compare attempts that share a cell in the grid defined by their `axes`."""
        hash_column = "row_key"
        growth_factor = TILE_GROWTH if self.weighted else 1
        if self.summary and self.summary.whole_people:
            attempts = attempts.withColumn(
                "is_scattered", F.expr("is_scattered OR has_retakes AND size(axes) > 0")
            )
            attempts = attempts.withColumn(
                "bundle", F.expr("if(is_scattered, row_key, user_id)")
            )
            hash_column, growth_factor = "bundle", TILE_GROWTH
        replicated = grid.in_cells(attempts, self.rules.max_diff)
        return self.compare(
            tile(
                replicated,
                [*TEST_KEY, *lane_keys, "cell"],
                [hash_column],
                "user_id",
                growth_factor,
            )
        )

    def compare(self, tiles: Tiles) -> DataFrame:
        """Return the close pairs within each tile, or their aggregates if `summary` is set."""
        find_pairs = partial(
            _find_close_pairs_in_tiles,
            self.vectors,
            float(self.rules.max_diff),
            self.n_wide,
            self.min_shared,
        )
        # Map each pass-through output column to its pair side and source column.
        passthrough = {name: ("a", name) for name in TEST_KEY} | {
            f"user_{side}": (side, "user_id") for side in "ab"
        }
        passthrough |= {
            f"{name}_{side}": (side, name) for name in self.carry for side in "ab"
        }
        metric_types = {"max_diff": "double", "distance": "double"} | (
            {"widest_position": "int"} if self.n_wide else {}
        )
        rules = self.rules
        only_matches = self.only_matches

        def generate_pair_batches(rows: pa.Table, edges: np.ndarray) -> Iterator[dict]:
            for a, b, metrics in find_pairs(rows, edges):
                if only_matches:
                    is_match = (
                        similarity(metrics["distance"], rules) > rules.min_similarity
                    )
                    a, b, metrics = (
                        a[is_match],
                        b[is_match],
                        {name: metrics[name][is_match] for name in metric_types},
                    )
                columns = {
                    name: rows[source].take(a if side == "a" else b)
                    for name, (side, source) in passthrough.items()
                }
                yield columns | {name: metrics[name] for name in metric_types}

        input_df = tiles.rows.selectExpr(
            *dict.fromkeys([*tiles.keys, "role", "user_id", *self.vectors, *self.carry])
        )
        map_tiles = partial(
            map_blocks,
            input_df,
            tiles.keys,
            order=["role"],
            n_tasks=max(tiles.n_tasks, self.n_tasks),
        )
        if self.summary:
            return map_tiles(
                partial(self.summary.function, find_pairs), self.summary.schema
            )
        input_types = dict(input_df.dtypes)
        output_types = {
            name: input_types[source] for name, (_, source) in passthrough.items()
        } | metric_types
        pairs = map_tiles(
            generate_pair_batches,
            ", ".join(f"{name} {dtype}" for name, dtype in output_types.items()),
        )
        return pairs.withColumn("similarity", similarity(F.col("distance"), self.rules))


def _find_close_pairs_in_tiles(
    vectors: Sequence[str],
    cap: float,
    n_wide: int,
    min_shared: int,
    rows: pa.Table,
    edges: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]]:
    scores, *weighting = (Vectors(rows[name]) for name in vectors)
    user_ranks = dense_ranks(rows["user_id"])
    for left, right in generate_candidate_pairs(
        scores, rows["role"].to_numpy(), edges, cap, n_wide
    ):
        ordered_pairs = np.where(
            user_ranks[left] < user_ranks[right], (left, right), (right, left)
        )[:, user_ranks[left] != user_ranks[right]]
        for a, b in np.array_split(
            ordered_pairs, ordered_pairs.shape[1] // PAIRS_PER_BATCH + 1, axis=1
        ):
            metrics = compute_pair_metrics(scores, a, b, cap, weighting)
            is_close = (metrics["n_wide"] == n_wide) & (
                metrics["n_shared"] >= max(min_shared, 1)
            )
            yield a[is_close], b[is_close], {
                name: values[is_close] for name, values in metrics.items()
            }


def _select_group_members(attempts: DataFrame) -> DataFrame:
    return attempts.filter("group_size > 1").withColumn("role", F.lit(MEMBER))


def _join_on_grid(attempts: DataFrame, join: _SimilarityJoin) -> DataFrame:
    attempts = grid.with_grid_axes(attempts, join.rules.max_diff)
    if join.recall < 1:
        attempts = join_lookup(
            attempts,
            _estimate_max_borders(attempts, join),
            TEST_KEY,
            ["row_key"],
            "left",
            reused=True,
        )
    return join.compare_cells(attempts)


def _estimate_max_borders(attempts: DataFrame, join: _SimilarityJoin) -> DataFrame:
    """Sample each test to estimate `max_borders`, the cell boundaries replicas must cross to reach the target recall."""
    with_axes = attempts.filter(F.size("axes") > 0)
    with_counts = join_lookup(
        with_axes,
        with_axes.groupBy(*TEST_KEY).count(),
        TEST_KEY,
        ["row_key"],
        key_size="count",
    )
    sample_bucket = F.pmod(F.xxhash64(F.lit("probe"), "row_key"), F.col("count"))
    probes = with_counts.filter(
        sample_bucket < F.greatest(F.lit(N_PROBES), F.col("count") * PROBE_SHARE)
    ).drop("count")
    combined = probes.withColumn("role", F.lit(VISITOR)).unionByName(
        with_axes.withColumn("role", F.lit(HOST))
    )
    matches = filter_matches(
        join.carrying("role", "n_borders").compare_cells(combined), join.rules
    )
    return (
        matches.groupBy(*TEST_KEY)
        .agg(
            F.ceil(
                F.percentile(F.greatest("n_borders_a", "n_borders_b"), join.recall)
            ).alias("max_borders"),
            F.expr(
                f"approx_count_distinct(if(role_a = {VISITOR}, user_a, user_b)) AS n_matched"
            ),
        )
        .filter(F.col("n_matched") >= MIN_MATCHED_PROBES)
        .drop("n_matched")
    )


def _join_on_two_grids(attempts: DataFrame, join: _SimilarityJoin) -> DataFrame:
    """Find near misses by splitting each test's axes round-robin into two disjoint grids (lanes).

    The position that exceeds the cap cannot be in both. A pair is found in lane 1 if that position is in lane 0, else in lane 0.
    """
    with_lanes = (
        grid.with_grid_axes(attempts, join.rules.max_diff, lanes=2)
        .withColumn("lane", F.expr("explode(sequence(0, least(size(axes), 1)))"))
        .withColumn(
            "first_lane", F.expr("filter(axes, (axis, place) -> place % 2 = 0)")
        )
        .withColumn("axes", F.expr("filter(axes, (axis, place) -> place % 2 = lane)"))
    )
    pairs = join.carrying("lane", "first_lane").compare_cells(with_lanes, "lane")
    deduplicated = pairs.filter(
        "array_contains(first_lane_a, widest_position) = (lane_a = 1)"
    )
    return deduplicated.drop("lane_a", "lane_b", "first_lane_a", "first_lane_b")


def _join_on_shared_axes(attempts: DataFrame, join: _SimilarityJoin) -> DataFrame:
    """Join vectors that contain nulls, using a bitmask of the axes on which each attempt has a score.

    Each pair of masks in a test forms a lane whose grid uses their shared axes. The smaller mask is the probe side.
    """
    bits_expr = "transform(axes, (axis, place) -> if(scores[axis] IS NULL, 0, shiftleft(1, place)))"
    with_mask = grid.with_grid_axes(
        attempts, join.rules.max_diff, coverage=0.25, max_axes=AXES_BY_NAME
    ).withColumn(
        "mask", F.expr(f"aggregate({bits_expr}, 0, (mask, bit) -> mask + bit)")
    )
    masks_by_test = with_mask.groupBy(*TEST_KEY).agg(
        F.collect_set("mask").alias("masks")
    )
    with_lanes = (
        join_lookup(with_mask, masks_by_test, TEST_KEY, ["row_key"], reused=True)
        .withColumn("other", F.explode_outer("masks"))
        .withColumns(
            {
                "axes": F.expr(
                    "filter(axes, (axis, place) -> bit_get(mask & other, place) = 1)"
                ),
                "lane": F.expr(
                    f"shiftleft(least(mask, other), {AXES_BY_NAME}) + greatest(mask, other)"
                ),
                "role": F.expr(
                    f"CASE WHEN mask < other THEN {VISITOR} WHEN mask > other THEN {HOST} ELSE role END"
                ),
            }
        )
        .drop("mask", "masks", "other")
    )
    return join.compare_cells(with_lanes, "lane")

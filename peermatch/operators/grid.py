"""Lossless grid partitioning that avoids an all-pairs comparison within large tests.

Selected score positions serve as grid *axes*, each divided into cells four times as wide as the cap
(the maximum score difference). Two attempts within the cap fall in the same or adjacent cells on every
axis. Each attempt is therefore assigned to a *home* cell and replicated to the adjacent cells whose
boundary is within the cap, and only attempts that share a cell need to be shuffled together.

Each additional axis multiplies replication by about 1.5 and prunes a fraction of the candidates,
so larger tests get more axes. When the score spread is barely wider than the cap, no axis is
selective. Many pairs in such a test are true matches, and tiling distributes the work instead.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peermatch.operators.attempts import TEST_KEY
from peermatch.operators.comparison import get_search_radius
from peermatch.operators.joins import join_lookup
from peermatch.operators.tiles import HOST, MEMBER, VISITOR
from peermatch.session import TILE_ROWS

CAPS_PER_CELL = 4
MIN_CELL_WIDTH = 0.01
# Shifts cell boundaries away from integers, where scores cluster.
GRID_OFFSET = 0.382
# Cell coordinates wrap around on each axis, which can only add candidates; 37 ** 12 fits in a long.
CELLS_PER_AXIS, MAX_AXES = 37, 12
# Lower bound on an axis's estimated collision probability, since one outlier can inflate the spread.
MIN_COLLISION_PROBABILITY = 0.15


def with_grid_axes(
    attempts: DataFrame,
    cap: float,
    lanes: int = 1,
    coverage: float = 1.0,
    max_axes: int = MAX_AXES,
) -> DataFrame:
    """Add each test's grid `axes`, chosen greedily by descending spread while the estimated cost decreases.

    Args:
        attempts: Attempts of large tests; scanned multiple times.
        lanes: Number of disjoint grids the caller will split the axes into.
        coverage: Minimum fraction of a test's attempts that must have a score on an axis.
        max_axes: Maximum number of axes per lane.
    """
    tile_rows = TILE_ROWS.of(attempts.sparkSession)
    width = _cell_width(cap)
    # Probability that one attempt is sent to another's cell on an axis, assuming normally distributed scores.
    collision_probability = F.try_divide(
        F.lit((width + 2 * cap) / (2 * math.sqrt(math.pi))), F.stddev_pop("score")
    )
    position_stats = (
        attempts.select(
            *TEST_KEY, F.posexplode_outer("scores").alias("position", "score")
        )
        .groupBy(*TEST_KEY, "position")
        .agg(
            F.count("*").alias("n_attempts"),
            F.count("score").alias("n_scores"),
            collision_probability.alias("chance"),
        )
        .groupBy(*TEST_KEY)
        .agg(
            F.max("n_attempts").alias("n_attempts"),
            F.sort_array(
                F.collect_list(F.struct("chance", "position", "n_scores"))
            ).alias("positions"),
        )
    )
    # Cost model: an attempt is shuffled once per cell it is sent to, plus once per tile of candidates.
    replication_cost = f"cost.copies * {1 + 2 * cap / width!r}D"
    tile_cost = f"cost.tiles * greatest(axis.chance, {MIN_COLLISION_PROBABILITY}D)"
    axes_by_test = position_stats.selectExpr(
        *TEST_KEY,
        f"filter(positions, axis -> axis.chance < 1 AND axis.n_scores >= {coverage!r}D * n_attempts) AS usable",
        "n_attempts",
    ).selectExpr(
        *TEST_KEY,
        f"""slice(usable.position, 1, if(size(usable) < {lanes}, 0, {lanes}) * aggregate(
            usable,
            struct(0 AS n_axes, 1D AS copies, n_attempts / {tile_rows} AS tiles),
            (cost, axis) -> if(
                cost.n_axes < {max_axes} AND {replication_cost} + {tile_cost} < cost.copies + cost.tiles,
                struct(cost.n_axes + 1 AS n_axes, {replication_cost} AS copies, {tile_cost} AS tiles),
                cost)
        ).n_axes) AS axes""",
    )
    joined = join_lookup(
        attempts, axes_by_test, TEST_KEY, ["row_key"], "left", reused=True
    )
    return joined.withColumn("axes", F.coalesce("axes", F.array()))


def in_cells(attempts: DataFrame, cap: float) -> DataFrame:
    """Replicate each attempt to its home `cell` and the adjacent cells in range. Requires `axes` and `role`.

    Hosts are not replicated. For a pair of members, only the one with the lower cell id needs a replica.
    Each replica crosses `n_borders` cell boundaries and is dropped if that exceeds the attempt's `max_borders`.
    """

    def build_coordinate_expr(offset: float) -> str:
        scaled_score = (
            f"(scores[axis] + {offset!r}D) / {_cell_width(cap)!r}D + {GRID_OFFSET}D"
        )
        return (
            f"pmod(floor(least(greatest({scaled_score}, -1e9), 1e9)), {CELLS_PER_AXIS})"
        )

    lower, home, upper = (
        build_coordinate_expr(offset)
        for offset in (-get_search_radius(cap), 0.0, get_search_radius(cap))
    )
    stride = f"array({', '.join(f'{CELLS_PER_AXIS**power}L' for power in range(MAX_AXES))})[place]"
    with_home_cell = attempts.selectExpr(
        "*",
        f"aggregate(transform(axes, (axis, place) -> {home} * {stride}), 0L, (sum, part) -> sum + part) AS home",
        f"array_remove(transform(axes, (axis, place) -> ({lower} + {upper} - 2 * {home}) * {stride}), 0L) AS steps",
    )
    # Each subset of `steps` maps to one cell, whose array index is a bitmask of the steps applied.
    cells_expr = "aggregate(steps, array(home), (cells, step) -> concat(cells, transform(cells, cell -> cell + step)))"
    replicated = with_home_cell.selectExpr(
        "*",
        f"posexplode_outer(if(role = {HOST}, array(home), {cells_expr})) AS (taken, cell)",
    )
    replicated = replicated.withColumn("n_borders", F.bit_count("taken"))
    if "max_borders" in attempts.columns:
        replicated = replicated.filter("n_borders <= coalesce(max_borders, n_borders)")
    return (
        replicated.filter(f"role != {MEMBER} OR cell >= home")
        .withColumn("role", F.expr(f"if(taken = 0, role, {VISITOR})"))
        .drop("axes", "home", "steps", "taken")
    )


def _cell_width(cap: float) -> float:
    return float(max(CAPS_PER_CELL * cap, MIN_CELL_WIDTH))

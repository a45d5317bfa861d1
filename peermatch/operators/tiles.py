"""Handle data skew by splitting hot keys into tiles, bounded groups of rows that each fit in one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peermatch.operators.joins import fits_broadcast, join_lookup, hash_slice_id
from peermatch.session import TILE_ROWS, parallelism
from peermatch.storage.scratch import StagedTable, stage_with_metrics

# Row roles. Visitor rows are joined to the resident (non-visitor) rows with the same key. A key's
# residents are either all members, which are also self-joined, or all hosts, which are not.
MEMBER, HOST, VISITOR = 0, 1, 2
TILES_PER_TASK = 4
MAX_TASKS = 100_000
# This many slices per key gives enough parallelism; more would only increase row replication.
TARGET_SLICES = 16


@dataclass(frozen=True)
class Tiles:
    """Rows tagged with a `role`, and the key columns that group them into tiles of bounded size."""

    rows: DataFrame
    keys: list[str]
    n_tasks: int = 0


def tile(
    df: DataFrame,
    keys: Sequence[str],
    hash_cols: Sequence[str],
    owner: str | None = None,
    max_growth: int = 1,
) -> Tiles:
    """Split hot keys into tiles, so that each pair of rows to be joined is paired in exactly one tile.

    The rows of a hot key are hashed into slices, and each row is replicated once per slice it
    must be joined to. Other keys are not split. Slices grow to at most `max_growth` times their
    usual size before a key gets more than `TARGET_SLICES`.

    Rows with the same `owner` need not be paired. If a key's largest owner exceeds the tile size
    on its own, its rows (the *heap*) get dedicated slices that are joined only to the remaining
    *mixed* slices. One user's many duplicates then cost linear work, and the remaining
    same-owner comparisons are fewer than the useful ones.
    """
    keys = list(keys)
    spark = df.sparkSession
    tile_rows = TILE_ROWS.of(spark)
    is_visitor = F.col("role") == VISITOR
    role_counts = [
        F.count_if(~is_visitor).alias("n_residents"),
        F.count_if(is_visitor).alias("n_visitors"),
    ]
    is_hot = f"greatest(n_residents, n_visitors) > {tile_rows}"
    target_slice_rows = f"ceil((n_residents + n_visitors) / {TARGET_SLICES})"
    slice_rows = (
        f"least(greatest({target_slice_rows}, {tile_rows}), {max_growth * tile_rows})"
    )
    if owner is None:
        key_counts = df.groupBy(*keys).agg(*role_counts)
        in_heap = "false"
        n_heap_residents = "0"
        n_heap_visitors = "0"
    else:
        heap_struct = f"struct(n_residents + n_visitors AS size, {owner}, n_residents, n_visitors)"
        totals = [F.sum(name).alias(name) for name in ("n_residents", "n_visitors")]
        owner_counts = df.groupBy(*keys, owner).agg(*role_counts)
        key_counts = owner_counts.groupBy(*keys).agg(
            *totals, F.expr(f"max(if({is_hot}, {heap_struct}, NULL)) AS heap")
        )
        in_heap = f"coalesce({owner} = heap.{owner}, false)"
        n_heap_residents = "coalesce(heap.n_residents, 0)"
        n_heap_visitors = "coalesce(heap.n_visitors, 0)"
    hot_keys = stage_with_metrics(
        key_counts.filter(is_hot),
        n_tiles=F.expr(
            f"sum(ceil(n_residents / {slice_rows}) * ceil((n_residents + n_visitors) / {slice_rows}))"
        ),
    )
    if not hot_keys.n_rows:
        return Tiles(df, keys)
    with_counts = join_lookup(df, hot_keys, keys, hash_cols, "left")

    # Slices are numbered in this order: heap residents, mixed residents, mixed visitors, heap visitors.
    # The slices a row can hash into and the slices it joins to are then both contiguous ranges.
    with_bounds = with_counts.selectExpr(
        *df.columns,
        f"{in_heap} AS in_heap",
        f"int(ceil({n_heap_residents} / {slice_rows})) AS edge1",
        f"edge1 + int(ceil((coalesce(n_residents, 1) - {n_heap_residents}) / {slice_rows})) AS edge2",
        f"edge2 + int(ceil((coalesce(n_visitors, 0) - {n_heap_visitors}) / {slice_rows})) AS edge3",
        f"edge3 + int(ceil({n_heap_visitors} / {slice_rows})) AS edge4",
        "n_residents IS NOT NULL AS is_cut",
    )

    def select_bound(resident: tuple[str, str], visitor: tuple[str, str]) -> Column:
        """Select a row's slice bound from its role's (mixed, heap) pair. Rows of unsplit keys are mixed residents."""
        resident_expr, visitor_expr = (
            f"if(in_heap, {heap}, {mixed})" for mixed, heap in (resident, visitor)
        )
        return F.expr(
            f"if(is_cut AND role = {VISITOR}, {visitor_expr}, {resident_expr})"
        )

    hash_start = select_bound(("edge1", "0"), ("edge2", "edge3"))
    hash_end = select_bound(("edge2", "edge1"), ("edge3", "edge4"))
    is_split_host = F.col("is_cut") & (F.col("role") == HOST)
    join_start = F.when(is_split_host, F.col("edge2")).otherwise(
        select_bound(("0", "edge1"), ("0", "edge1"))
    )
    join_end = select_bound(("edge4", "edge3"), ("edge2", "edge2"))
    replicated = with_bounds.select(
        *df.columns,
        (hash_start + hash_slice_id(hash_cols, hash_end - hash_start)).alias("own"),
        F.explode_outer(
            F.when(join_start < join_end, F.sequence(join_start, join_end - 1))
        ).alias("met"),
    )
    tiled = replicated.filter("met IS NOT NULL").selectExpr(
        *(name for name in df.columns if name != "role"),
        f"CASE WHEN own < met THEN {HOST} WHEN own > met THEN {VISITOR} ELSE role END AS role",
        "least(own, met) AS resident_slice",
        "greatest(own, met) AS visitor_slice",
    )
    # With few tiles, use one task per tile to limit hash collisions; with many, the load balances itself.
    n_tiles = hot_keys.figures["n_tiles"]
    n_tasks = min(
        max(
            n_tiles // TILES_PER_TASK, min(n_tiles, TILES_PER_TASK * parallelism(spark))
        ),
        MAX_TASKS,
    )
    return Tiles(tiled, [*keys, "resident_slice", "visitor_slice"], n_tasks)


def join_many_to_many(
    left: DataFrame, right: DataFrame | StagedTable, keys: Sequence[str]
) -> DataFrame:
    """Perform an inner many-to-many equi-join that tolerates hot keys on both sides.

    `right` is broadcast if it is small and none of its keys has enough rows to make a task's output
    far larger than its input. Otherwise both sides are tiled and sort-merge joined.
    """
    staged_right = (
        right if isinstance(right, StagedTable) else stage_with_metrics(right)
    )
    max_rows_per_key = TILE_ROWS.of(left.sparkSession) // TILES_PER_TASK
    hot_keys = (
        staged_right.frame.groupBy(*keys)
        .count()
        .filter(F.col("count") > max_rows_per_key)
    )
    if fits_broadcast(staged_right) and (
        staged_right.n_rows <= max_rows_per_key or hot_keys.isEmpty()
    ):
        return left.join(F.broadcast(staged_right.frame), list(keys))
    combined = left.withColumn("role", F.lit(VISITOR)).unionByName(
        staged_right.frame.withColumn("role", F.lit(HOST)), True
    )
    tiles = tile(combined, keys, combined.columns)
    n_tasks = max(tiles.n_tasks, parallelism(left.sparkSession))

    def select_side(role: int, columns: list[str]) -> DataFrame:
        value_cols = (name for name in columns if name not in keys)
        return (
            tiles.rows.filter(F.col("role") == role)
            .select(*tiles.keys, *value_cols)
            .repartition(n_tasks, *tiles.keys)
        )

    joined = select_side(VISITOR, left.columns).join(
        select_side(HOST, staged_right.frame.columns).hint("merge"), tiles.keys
    )
    return joined.drop(*(name for name in tiles.keys if name not in keys))

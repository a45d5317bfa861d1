"""Partition a large pool of score vectors into small regions and route vectors to nearby regions.

An oversized region is split by a k-d tree along its principal axes. The tree is built from a sample,
which affects only partition balance: every vector is routed through it. Partitions that are
still oversized get their own trees, so each *level* of trees splits a pool up to 128 ways.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peermatch.operators.blocks import Vectors, map_blocks
from peermatch.operators.joins import join_lookup, hash_slice_id
from peermatch.session import TILE_ROWS
from peermatch.storage.scratch import stage_with_metrics, stage

# Region ids use binary heap numbering: the whole pool is 1, and each split appends a bit.
ROOT_REGION = 1
MAX_DEPTH, MAX_LEVELS = 7, 8
SAMPLE_ROWS = 32 << MAX_DEPTH
ROUTED_ROWS = 20_000
# Scores are clipped for routing, which bounds the rounding error and never increases a distance.
LARGEST_SCORE, ROUNDING_SLACK = 1e6, 1e-6
TREE_SCHEMA = "axes array<double>, axis array<int>, cut array<double>, low array<double>, high array<double>"


def partition_into_regions(
    df: DataFrame, pool_keys: Sequence[str]
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the rows with their assigned `region`, along with the k-d trees for each level."""
    keys = [*pool_keys, "region"]
    max_rows = TILE_ROWS.of(df.sparkSession)
    df = stage(
        df.withColumns(
            {"region": F.lit(ROOT_REGION).cast("bigint"), "reach": F.lit(0.0)}
        )
    )
    tree_levels = []
    while len(tree_levels) < MAX_LEVELS:
        oversized_regions = stage_with_metrics(
            df.groupBy(*keys).count().filter(F.col("count") > max_rows)
        )
        if not oversized_regions.n_rows:
            break
        is_sampled = (
            hash_slice_id(["row_key"], F.ceil(F.col("count") / SAMPLE_ROWS)) == 0
        )
        sample = join_lookup(df, oversized_regions, keys, ["row_key"]).filter(
            is_sampled
        )
        tree_levels.append(
            stage(
                _build_kd_trees(
                    sample.select(*keys, "row_key", "scores", "count"), keys, max_rows
                )
            )
        )
        df = stage(_assign_tree_leaves(df, tree_levels[-1], keys))
    return df, tree_levels


def replicate_to_regions(
    df: DataFrame, pool_keys: Sequence[str], tree_levels: Sequence[DataFrame]
) -> DataFrame:
    """Replicate each row to every `region` within its search radius `reach`; a radius of 0 selects only its own."""
    df = stage(df.withColumn("region", F.lit(ROOT_REGION).cast("bigint")))
    for trees in tree_levels:
        df = stage(_assign_tree_leaves(df, trees, [*pool_keys, "region"]))
    return df


def _build_kd_trees(sample: DataFrame, keys: list[str], max_rows: int) -> DataFrame:
    def build_trees(table: pa.Table, boundaries: np.ndarray) -> Iterator[dict]:
        for start, stop in zip(boundaries, boundaries[1:]):
            # Target a size well below the limit so that sampling error does not force another level.
            depth = min(
                int(np.ceil(np.log2(1.5 * table["count"][start].as_py() / max_rows))),
                MAX_DEPTH,
            )
            tree = _build_kd_tree(_to_score_matrix(table[start:stop]), depth)
            yield {name: table[name][start : start + 1] for name in keys} | {
                name: [values] for name, values in tree.items()
            }

    return map_blocks(
        sample,
        keys,
        build_trees,
        f"{sample.select(*keys).schema.toDDL()}, {TREE_SCHEMA}",
        order=["row_key"],
    )


def _build_kd_tree(points: np.ndarray, depth: int) -> dict[str, np.ndarray]:
    """Build a full k-d tree, storing each internal node's split axis, split value and bounds on that axis."""
    centred = points - points.mean(axis=0)
    axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -2 * MAX_DEPTH :]
    tree = {"axis": np.zeros(1 << depth, np.int32)} | {
        name: np.zeros(1 << depth) for name in ("cut", "low", "high")
    }

    def split_node(
        node: int, node_points: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> None:
        if node >= 1 << depth:
            return
        axis = node_points.var(axis=0).argmax() if len(node_points) else 0
        cut = (
            np.median(node_points[:, axis])
            if len(node_points)
            else np.clip(0.0, low[axis], high[axis])
        )
        for name, value in (
            ("axis", axis),
            ("cut", cut),
            ("low", low[axis]),
            ("high", high[axis]),
        ):
            tree[name][node] = value
        is_above = node_points[:, axis] > cut
        is_split_axis = np.arange(len(low)) == axis
        split_node(
            2 * node, node_points[~is_above], low, np.where(is_split_axis, cut, high)
        )
        split_node(
            2 * node + 1, node_points[is_above], np.where(is_split_axis, cut, low), high
        )

    split_node(
        1,
        points @ axes,
        np.full(axes.shape[1], -np.inf),
        np.full(axes.shape[1], np.inf),
    )
    return {"axes": axes.ravel(), **tree}


def _assign_tree_leaves(df: DataFrame, trees: DataFrame, keys: list[str]) -> DataFrame:
    """Route rows through their region's tree, if it has one, processing each region in hash slices."""
    columns = df.columns

    def route_block(block: pa.Table, tree: pa.Table) -> pa.Table:
        block = block.select(columns)
        if not len(block) or not len(tree):
            return block
        tree_arrays = {
            name: np.asarray(tree[name][0].values)
            for name in ("axes", "axis", "cut", "low", "high")
        }
        row_idx, leaf_idx = _leaves(
            _to_score_matrix(block), block["reach"].to_numpy(), **tree_arrays
        )
        region = (
            block["region"].to_numpy()[row_idx] * len(tree_arrays["cut"]) + leaf_idx
        )
        return block.take(row_idx).set_column(
            columns.index("region"), block.field("region"), [region]
        )

    slice_counts = stage_with_metrics(
        df.groupBy(*keys).agg(
            F.ceil(F.count("*") / ROUTED_ROWS).cast("int").alias("n_slices")
        )
    )
    sliced_df = join_lookup(df, slice_counts, keys, ["row_key"]).withColumn(
        "slice", hash_slice_id(["row_key"], F.col("n_slices"))
    )
    replicated_trees = stage(
        trees.join(slice_counts.frame, keys).withColumn(
            "slice", F.expr("explode(sequence(0, n_slices - 1))")
        )
    )
    return (
        sliced_df.groupBy(*keys, "slice")
        .cogroup(replicated_trees.groupBy(*keys, "slice"))
        .applyInArrow(route_block, df.schema)
    )


def _leaves(
    points: np.ndarray,
    reach: np.ndarray,
    axes: np.ndarray,
    axis: np.ndarray,
    cut: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (row, leaf) indices for every leaf whose bounding box is within the row's search radius `reach`."""
    projected = points @ axes.reshape(points.shape[1], -1)
    row_idx = np.arange(len(points))
    node = np.ones(len(points), np.int64)
    # The squared search radius minus the squared distance to the node's bounding box.
    budget = np.where(reach > 0, np.square(reach), -1.0)
    while node[0] < len(cut):
        coord = projected[row_idx, axis[node]]
        axis_distance = np.maximum(np.maximum(low[node] - coord, coord - high[node]), 0)
        far_budget = budget + np.square(axis_distance) - np.square(coord - cut[node])
        near_child = 2 * node + (coord > cut[node])
        crosses_split = far_budget >= 0
        row_idx = np.concatenate((row_idx, row_idx[crosses_split]))
        node = np.concatenate((near_child, near_child[crosses_split] ^ 1))
        budget = np.concatenate((budget, far_budget[crosses_split]))
    return row_idx, node - len(cut)


def _to_score_matrix(table: pa.Table) -> np.ndarray:
    return np.clip(
        Vectors(table["scores"]).matrix(np.arange(len(table))),
        -LARGEST_SCORE,
        LARGEST_SCORE,
    )

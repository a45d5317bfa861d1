"""Apply a vectorised function to size-bounded blocks of rows.

Spark groups rows into blocks and colocates them with a shuffle. Unlike ``applyInPandas``,
each call receives many complete blocks, which avoids per-group overhead on millions of tiny groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peermatch.session import parallelism

# Takes a table and its block boundaries; yields dicts of output columns keyed by name.
BlockFunction = Callable[[pa.Table, np.ndarray], Iterable[dict]]


def map_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    function: BlockFunction,
    schema: str,
    order: Sequence[str] = (),
    n_tasks: int = 0,
) -> DataFrame:
    """Apply `function` to batches of complete blocks, where a block is all rows sharing a non-null key.

    The caller must bound the block size. Rows within a block are sorted by `order`. The task
    count is explicit because Spark would size tasks by input bytes rather than compute cost.
    """
    keys = list(keys)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _iter_complete_blocks(batches, keys):
            for columns in function(table, find_block_boundaries(table, keys)):
                yield from pa.table(columns, schema=arrow_schema).to_batches()

    partitioned_df = rows.repartition(
        max(n_tasks, parallelism(rows.sparkSession)), *keys
    )
    return partitioned_df.sortWithinPartitions(
        F.xxhash64(*keys), *keys, *order
    ).mapInArrow(process_partition, spark_schema)


def find_block_boundaries(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the row offsets where the key changes, starting with 0 and ending with the row count."""
    key_changed = np.zeros(len(table) - 1, bool)
    for key in keys:
        key_changed |= pc.not_equal(table[key][1:], table[key][:-1]).to_numpy()
    return np.concatenate(([0], np.flatnonzero(key_changed) + 1, [len(table)]))


def _iter_complete_blocks(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_row = [previous[-1:] for previous in pending[-1:]]
        boundaries = find_block_boundaries(
            pa.Table.from_batches([*last_row, batch]), keys
        )
        if len(boundaries) > 2:
            split_idx = boundaries[-2] - len(last_row)
            yield pa.Table.from_batches([*pending, batch[:split_idx]]).combine_chunks()
            pending, batch = [], batch[split_idx:]
        pending.append(batch)
    if pending:
        yield pa.Table.from_batches(pending).combine_chunks()


def dense_ranks(column: pa.ChunkedArray) -> np.ndarray:
    """Return the zero-based dense rank of each value. Strings are compared bytewise."""
    encoded = pc.dictionary_encode(column).combine_chunks()
    return (
        pc.rank(encoded.dictionary)
        .to_numpy()
        .astype(np.int64)[encoded.indices.to_numpy()]
        - 1
    )


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with its component's smallest node by hooking and pointer jumping. Edges must be symmetric."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, root[src], root[dst])
        while (root != root[root]).any():
            root = root[root]
        roots_differ = root[src] != root[dst]
        src, dst = src[roots_differ], dst[roots_differ]
    return root


class Vectors:
    """A column of variable-length score vectors. Null scores are read as NaN."""

    def __init__(self, column: pa.Array | pa.ChunkedArray) -> None:
        self.lengths = np.asarray(pc.list_value_length(column), np.int64)
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._values = np.concatenate(
            (np.asarray(pc.list_flatten(column)), np.zeros(self.lengths.max(initial=0)))
        )

    def matrix(
        self, rows: np.ndarray | slice, width: int | None = None, fill: float = np.nan
    ) -> np.ndarray:
        """Return the selected vectors as rows of a new matrix, truncated or padded to `width`."""
        lengths = self.lengths[rows]
        width = lengths.max() if width is None else width
        matrix = sliding_window_view(self._values, width)[self._starts[rows]]
        short_rows = np.flatnonzero(lengths < width)
        if len(short_rows):
            matrix[short_rows] = np.where(
                np.arange(width) < lengths[short_rows, None], matrix[short_rows], fill
            )
        return matrix

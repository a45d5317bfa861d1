"""Many-to-one joins that handle key skew by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peermatch.session import BROADCAST_BYTES, HOT_KEY_ROWS
from peermatch.storage.scratch import StagedTable, stage_with_metrics, stage

# Per-row overhead in a broadcast hash table, excluding the row's values.
HASHED_ROW_BYTES = 64
# Maximum number of keys to push down as a filter for partition pruning and file skipping.
MAX_PUSHDOWN_KEYS = 64


def fits_broadcast(table: StagedTable) -> bool:
    return table.n_bytes + HASHED_ROW_BYTES * table.n_rows <= BROADCAST_BYTES.of(
        table.frame.sparkSession
    )


def hash_slice_id(hash_columns: Sequence[str], n_slices: Column) -> Column:
    """Return a deterministic hash-based slice id, so that task retries assign the same slice."""
    return F.pmod(F.xxhash64(*hash_columns), n_slices).cast("int")


def prune_by_lookup(df: DataFrame, lookup: StagedTable, *columns: str) -> DataFrame:
    """Before an inner join, filter `df` to the lookup's salts and, for a very small lookup, its values in `columns`."""
    if lookup.n_rows > MAX_PUSHDOWN_KEYS:
        return filter_by_salts(df, lookup.frame)
    lookup_rows = lookup.frame.select("salt", *columns).collect()
    for name in ("salt", *columns):
        df = df.filter(F.col(name).isin(list({row[name] for row in lookup_rows})))
    return df


def filter_by_salts(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Keep rows whose `salt` appears in `lookup`. Salts have low cardinality, so they can be pushed down to the scan."""
    return df.filter(
        F.col("salt").isin(
            [salt for (salt,) in lookup.select("salt").distinct().collect()]
        )
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | StagedTable,
    keys: Sequence[str],
    hash_columns: Sequence[str],
    how: str = "inner",
    reused: bool = False,
    key_size: str | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with one row per key.

    The lookup is broadcast if its measured size is small enough. Otherwise this falls back to
    `join_salted` and stages the result if `reused` is set.
    """
    lookup = lookup if isinstance(lookup, StagedTable) else stage_with_metrics(lookup)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup.frame), list(keys), how)
    joined = join_salted(df, lookup.frame, keys, hash_columns, how, key_size)
    return stage(joined) if reused else joined


def with_join_hint(table: StagedTable) -> DataFrame:
    """Return the table with a broadcast hint if it is small enough, otherwise with a sort-merge hint."""
    return (
        F.broadcast(table.frame) if fits_broadcast(table) else table.frame.hint("merge")
    )


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hash_columns: Sequence[str],
    how: str = "inner",
    key_size: str | None = None,
) -> DataFrame:
    """Sort-merge join `df` to a staged lookup table with one row per key, salting hot keys.

    The rows of each hot key are distributed across slices by `hash_columns`, and the key's lookup
    row is replicated to every slice. If the lookup has a column with each key's row count, pass its name as
    `key_size` to avoid an extra scan of `df`.
    """
    hot_key_threshold = HOT_KEY_ROWS.of(df.sparkSession)
    count_source, row_count = (
        (lookup.filter(F.col(key_size) > hot_key_threshold), F.sum(key_size))
        if key_size
        else (df, F.count("*"))
    )
    hot_keys = stage_with_metrics(
        count_source.groupBy(F.xxhash64(*keys).alias("_key_hash"))
        .agg(F.ceil(row_count / hot_key_threshold).cast("int").alias("_n_slices"))
        .filter(F.col("_n_slices") > 1)
    )
    if not hot_keys.n_rows:
        return df.join(lookup.hint("merge"), list(keys), how)

    def with_slice_id(side: DataFrame, slice_id: Column) -> DataFrame:
        with_slice_counts = side.withColumn("_key_hash", F.xxhash64(*keys)).join(
            with_join_hint(hot_keys), "_key_hash", "left"
        )
        return with_slice_counts.withColumn("_slice", slice_id).drop(
            "_key_hash", "_n_slices"
        )

    n_slices = F.coalesce("_n_slices", F.lit(1))
    replicated_lookup = with_slice_id(
        lookup, F.explode(F.sequence(F.lit(0), n_slices - 1))
    )
    return (
        with_slice_id(df, hash_slice_id(hash_columns, n_slices))
        .join(replicated_lookup.hint("merge"), [*keys, "_slice"], how)
        .drop("_slice")
    )

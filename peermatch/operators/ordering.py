"""Top rows, running totals and order statistics per key, without sending a hot key to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peermatch.operators.joins import join_lookup
from peermatch.session import HOT_KEY_ROWS, parallelism
from peermatch.storage.scratch import stage_with_metrics, stage


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key's maximum row by `order`, with nulls lowest. Uses partial aggregation before the shuffle."""
    value_columns = [name for name in df.columns if name not in keys]
    max_row = F.max_by(F.struct(*value_columns), F.struct(*order))
    return df.groupBy(*keys).agg(max_row.alias("winner")).select(*keys, "winner.*")


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows per key, ranked in `place`. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    weight: Column | None = None,
    carry: Column | None = None,
) -> DataFrame:
    """Compute running totals per key in ascending `order`, nulls first. The ordering must have no ties.

    Adds `running`, the cumulative sum of `weight` (default 1); `total`, the sum over the
    whole key; and `previous`, the `carry` value of the preceding row. Keys must not be null.

    Hot keys are range-partitioned and processed in parallel. Each range is then offset using a
    small table of per-range summaries. `df` is scanned multiple times.
    """
    keys, order = list(keys), list(order)
    spark = df.sparkSession
    hot_key_threshold = HOT_KEY_ROWS.of(spark)
    weight = F.lit(1) if weight is None else weight
    carry = F.lit(0) if carry is None else carry

    def with_window_columns(
        input_df: DataFrame, partition_keys: list[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(*order)
        return input_df.withColumns(
            {
                "running": F.sum(weight).over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "total": F.sum(weight).over(
                    window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
                "previous": F.lag(carry).over(window),
            }
        )

    hot_keys = stage_with_metrics(
        df.groupBy(*keys)
        .agg(F.count("*").alias("_n_rows"))
        .filter(F.col("_n_rows") > hot_key_threshold),
        n_hot_rows=F.sum("_n_rows"),
    )
    if not hot_keys.n_rows:
        return with_window_columns(df, keys)

    n_ranges = max(
        parallelism(spark), 2 * hot_keys.figures["n_hot_rows"] // hot_key_threshold
    )
    partitioned = stage(
        join_lookup(df, hot_keys, keys, order, "left_semi")
        .repartitionByRange(n_ranges, *keys, *order)
        .withColumn("_range", F.spark_partition_id())
    )
    summary_window = Window.partitionBy(*keys).orderBy("_range")
    range_summaries = (
        partitioned.groupBy(*keys, "_range")
        .agg(
            F.sum(weight).alias("weight"),
            F.max_by(carry, F.struct(*order)).alias("last"),
        )
        .select(
            *keys,
            "_range",
            (F.sum("weight").over(summary_window) - F.col("weight")).alias("_before"),
            F.sum("weight").over(Window.partitionBy(*keys)).alias("_total"),
            F.lag("last").over(summary_window).alias("_carried"),
        )
    )
    is_first_in_range = (
        F.row_number().over(Window.partitionBy(*keys, "_range").orderBy(*order)) == 1
    )
    hot_key_totals = with_window_columns(
        join_lookup(partitioned, range_summaries, [*keys, "_range"], order),
        [*keys, "_range"],
    ).select(
        *df.columns,
        (F.col("_before") + F.col("running")).alias("running"),
        F.col("_total").alias("total"),
        F.when(is_first_in_range, F.col("_carried"))
        .otherwise(F.col("previous"))
        .alias("previous"),
    )
    return hot_key_totals.unionByName(
        with_window_columns(join_lookup(df, hot_keys, keys, order, "left_anti"), keys)
    )


def value_at_rank(value_column: str, count_column: str, rank: Column) -> Column:
    """Aggregate `with_running_totals` rows of distinct values to the value at a 1-based ascending rank."""
    covers_rank = (F.col("running") >= rank) & (
        F.col("running") - F.col(count_column) < rank
    )
    return F.min(F.when(covers_rank, F.col(value_column)))


def with_global_rank(
    df: DataFrame, order: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Add a 0-based global `rank` by `order`, and return the result with its row count."""
    n_ranges = parallelism(df.sparkSession)
    partitioned = stage(
        df.repartitionByRange(n_ranges, *order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    sizes = [0] * n_ranges
    min_row_ids = [0] * n_ranges
    for partition_id, size, min_row_id in (
        partitioned.groupBy("_range").agg(F.count("*"), F.min("_serial")).collect()
    ):
        sizes[partition_id], min_row_ids[partition_id] = size, min_row_id
    offsets = ", ".join(
        f"{start - min_id}L"
        for start, min_id in zip(accumulate(sizes, initial=0), min_row_ids)
    )
    return partitioned.select(
        *df.columns, F.expr(f"_serial + array({offsets})[_range]").alias("rank")
    ), sum(sizes)

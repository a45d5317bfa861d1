"""Running aggregates backed by Spark's state store. Each micro-batch upserts only the rows it changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from peermatch.operators.attempts import TEST_KEY, filter_valid
from peermatch.operators.groups import compute_group_stats
from peermatch.rules import DEFAULT_RULES, Rules
from peermatch.sources.changes import PUT
from peermatch.sources.wide import LOAD_TIME
from peermatch.storage.tables import KeyedTable, TableLayout
from peermatch.streaming.sinks import for_each_batch, deduplicate_stream


def track_test_stats(
    validated_df: DataFrame, target: str, checkpoint: str, rules: Rules = DEFAULT_RULES
) -> DataStreamWriter:
    """Upsert each test's attempt count, score scale and readiness for comparison into the keyed table at `target`.

    High scorers are counted for both scales, so no recount is needed if a test turns out to use percentages.
    """
    n_short = F.count_if(F.col("n_dims") < rules.min_dims)
    stats_df = compute_group_stats(
        filter_valid(validated_df), rules, n_short=n_short, last_load=F.max(LOAD_TIME)
    ).selectExpr(
        *TEST_KEY,
        "n_attempts",
        "n_short",
        "is_percent",
        "n_high",
        "n_short = 0 AND n_high > 1 AS is_ready",
        "last_load",
    )
    return _upsert_updates(stats_df, TEST_KEY, target, checkpoint)


def count_hourly_puts(
    changes_df: DataFrame,
    target: str,
    checkpoint: str,
    watermark_delay: str | None = None,
) -> DataStreamWriter:
    """Upsert put counts per tenant and event-time hour into `target`, including how many arrived over an hour late."""
    puts_df = changes_df.filter((F.col("change_type") == PUT) & F.isnotnull("tenantid"))
    events_df = puts_df.select("change_id", "tenantid", "changed_at", "received_at")
    # Unlike date_trunc, this avoids converting through the session time zone, where the hour may fall in a DST gap.
    hour_start = F.expr(
        "timestampadd(HOUR, hour(changed_at), CAST(date(changed_at) AS timestamp_ntz))"
    )
    counts_df = (
        deduplicate_stream(events_df, "change_id", "received_at", watermark_delay)
        .withColumn("hour_start", hour_start)
        .groupBy("tenantid", "hour_start")
        .agg(
            F.count("*").alias("n_puts"),
            F.expr("count_if(received_at > changed_at + INTERVAL 1 HOUR) AS n_late"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    return _upsert_updates(counts_df, ["tenantid", "hour_start"], target, checkpoint)


def _upsert_updates(
    aggregates_df: DataFrame, key: list[str], target: str, checkpoint: str
) -> DataStreamWriter:
    layout = TableLayout(
        columns=dict(aggregates_df.dtypes), key=key, sort_by=key, partition_by=[]
    )
    table = KeyedTable.create(aggregates_df.sparkSession, target, layout)
    return for_each_batch(aggregates_df, checkpoint, table.upsert).outputMode("update")

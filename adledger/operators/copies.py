"""Deduplicate redelivered rows. Feeds have no row ID, so duplicates are matched on all columns but `received_at`."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, when

# These limits only control partitioning and do not affect results.
MAX_ROWS_PER_TASK = 200_000
MIN_ROWS_PER_TASK = 10_000


def identity_columns(rows: DataFrame) -> list[str]:
    return [name for name in rows.columns if name != "received_at"]


def deduplicate_by_first_arrival(rows: DataFrame) -> DataFrame:
    """Return distinct rows with their earliest `received_at` and `copies` count, range-partitioned by `event_ts`.

    Nearly all rows are distinct, so aggregation state grows with partition size. Rows are therefore counted
    eagerly to choose a partition count that bounds it. Only hot minutes, which exceed `MAX_ROWS_PER_TASK` on
    their own, are also pre-aggregated, so heavily duplicated rows are combined before any shuffle.
    """
    dedup_keys = identity_columns(rows)

    def merge_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(*dedup_keys).agg(
            F.min("received_at").alias("received_at"), F.sum("copies").alias("copies")
        )

    minute_hash = expr("xxhash64(to_date(event_ts), hour(event_ts), minute(event_ts))")
    minute_counts = rows.groupBy(minute_hash.alias("minute")).count()
    hot_minute_expr = when(col("count") > MAX_ROWS_PER_TASK, col("minute"))
    total_rows, hot_minutes = minute_counts.agg(
        expr("coalesce(sum(count), 0)"), collect_list(hot_minute_expr)
    ).first()
    counted = rows.withColumn("copies", lit(1).cast("long"))
    if hot_minutes:
        counted = counted.filter(~minute_hash.isin(hot_minutes)).unionByName(
            merge_duplicates(counted.filter(minute_hash.isin(hot_minutes)))
        )

    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        ceil(total_rows / MAX_ROWS_PER_TASK),
        min(total_rows // MIN_ROWS_PER_TASK, parallelism),
        1,
    )
    return merge_duplicates(
        counted.repartitionByRange(
            num_partitions,
            "event_ts",
            *(name for name in dedup_keys if name != "event_ts"),
        )
    )

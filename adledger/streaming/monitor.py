"""Live per-network metrics over a one-hour sliding window."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from adledger.functions.events import is_impression
from adledger.functions.money import revenue_at
from adledger.functions.text import blanks_to_null
from adledger.operators.joins import lookup
from adledger.session import clone_session
from adledger.sources.schemas import (
    AD_EVENTS,
    COUNT,
    TIME,
    USD,
    TableSpec,
    optional,
    required,
)
from adledger.sources.scratch import materialize
from adledger.sources.table import distinct_dates
from adledger.sources.warehouse import Warehouse
from adledger.streaming.runner import AVAILABLE_NOW, Pace, start

# Each shuffle partition has its own state store and files, so the cluster default would be far too high.
STATE_PARTITIONS = 4

NETWORK_WINDOWS = TableSpec(
    "network_windows",
    (
        required("window_start", TIME),
        optional("network"),
        required("impressions", COUNT),
        required("revenue", USD),
        required("zero_priced", COUNT),
    ),
    dated_by="window_start",
    key=("window_start", "network"),
)


def network_windows(
    events_df: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Aggregate impressions and revenue per network over sliding windows. Accepts a streaming or batch DataFrame."""
    return (
        events_df.filter(is_impression())
        .groupBy(
            window("event_ts", window_duration, slide_duration),
            *blanks_to_null("network"),
        )
        .agg(
            count("*").alias("impressions"),
            revenue_at("cpm").alias("revenue"),
            count_if(col("cpm") == 0).alias("zero_priced"),
        )
        .selectExpr("window.start AS window_start", *NETWORK_WINDOWS.columns[1:])
    )


def monitor_networks(
    sources: Warehouse, target: Warehouse, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Keep `NETWORK_WINDOWS` up to date as events arrive.

    This job uses Spark's state store, since its state is only 96 rows per network per day regardless of traffic.
    Each micro-batch contains the new totals for the windows that changed, which are upserted into the table.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        windows_table = target.open(NETWORK_WINDOWS)
        updates_df = materialize(batch_df)
        dates = distinct_dates(updates_df, "window_start")
        if dates:
            unchanged_df = lookup(
                windows_table.read(dates),
                updates_df,
                NETWORK_WINDOWS.key,
                "left_anti",
                nulls_match=True,
            )
            windows_table.rewrite(unchanged_df.unionByName(updates_df), dates)

    target.open(NETWORK_WINDOWS)
    session = clone_session(
        sources.spark, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
    )
    totals_df = network_windows(pace.read(replace(sources, spark=session), AD_EVENTS))
    return start(
        "network_windows", totals_df, upsert_batch, target, pace, output_mode="update"
    )

"""Split sessions into visits using an inactivity timeout.

Visits are merged as intervals, so they can be built from any partitioning of the events and in any order.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from adledger.functions.events import is_impression
from adledger.functions.money import money_sum, revenue_at
from adledger.functions.times import interval_lit, time_bucket
from adledger.operators.sessions import SESSION_KEY_COLUMNS, filter_session_events

INACTIVITY_TIMEOUT = timedelta(minutes=30)


def build_partial_visits(
    events: DataFrame, timeout: timedelta = INACTIVITY_TIMEOUT
) -> DataFrame:
    """Pre-aggregate each session's events into time buckets of width `timeout`, so no bucket spans two visits.

    With the default timeout, this yields at most 48 rows per session per day, regardless of event volume.
    """
    return (
        filter_session_events(events)
        .groupBy(
            *SESSION_KEY_COLUMNS, time_bucket(col("event_ts"), timeout).alias("slot")
        )
        .agg(
            F.min("event_ts").alias("visit_start"),
            F.max("event_ts").alias("visit_end"),
            count("*").alias("event_count"),
            count_if(is_impression()).alias("impressions"),
            revenue_at("cpm").alias("revenue"),
        )
        .drop("slot")
    )


def merge_visits(
    partial_visits: DataFrame, timeout: timedelta = INACTIVITY_TIMEOUT
) -> DataFrame:
    """Merge a session's partial or previously built visits that are at most `timeout` apart."""
    window = Window.partitionBy(*SESSION_KEY_COLUMNS).orderBy("visit_start")
    max_prev_end = F.max("visit_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_visits.withColumn(
            "opens", col("visit_start") > max_prev_end + interval_lit(timeout)
        )
        .withColumn("visit", count_if("opens").over(window))
        .groupBy(*SESSION_KEY_COLUMNS, "visit")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("event_count").alias("event_count"),
            F.sum("impressions").alias("impressions"),
            money_sum("revenue").alias("revenue"),
        )
        .drop("visit")
    )

"""Stricter strategies for matching GAM impressions to actual prices when a line item repeats in a session.

The ledger prices an impression at the sum of all transfer rows with its match key. These alternatives
compute revenue using the mean price, the nearest row in time, or one-to-one matching.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    sequence,
    when,
)

from adledger.functions.events import event_date, event_hour, is_gam, session_key
from adledger.functions.money import PRICE, cpm_to_revenue, revenue_at
from adledger.functions.text import blanks_to_null
from adledger.functions.times import interval_lit, time_bucket
from adledger.operators.gam import MATCH_KEY, keyed_transfer, price_gam_events
from adledger.operators.joins import lookup
from adledger.operators.ordered import RunningAggregate, with_running_aggregates
from adledger.periods import HOUR
from adledger.sources.frames import union_all
from adledger.sources.scratch import materialize


def mean_price_rollup(events: DataFrame, transfer: DataFrame) -> DataFrame:
    """Aggregate hourly GAM revenue by organization and line item, using each match key's mean actual CPM."""
    return (
        price_gam_events(events, transfer, "mean")
        .groupBy(
            event_date(), event_hour(), "organization_id", *blanks_to_null("line_item")
        )
        .agg(
            count("*").alias("event_count"),
            count("actual_cpm").alias("matched_events"),
            revenue_at("cpm").alias("estimated_revenue"),
            revenue_at(coalesce("actual_cpm", "cpm")).alias("revenue"),
        )
    )


def match_nearest_actuals(
    events: DataFrame, transfer: DataFrame, tolerance: timedelta = HOUR
) -> DataFrame:
    """Return every GAM event with the time and price of the nearest same-key transfer row within `tolerance`.

    Ties are broken by earliest timestamp, then latest `received_at`, then lowest price. Both inputs are sorted
    into one timeline and each event is compared only with the previous and next transfer row, which avoids a
    many-to-many join.
    """
    impressions = events.filter(is_gam()).select(
        session_key(), "line_item", "event_ts", "organization_id", "sessionid", "cpm"
    )
    # Struct ordering breaks ties: max(`if_before`) picks the previous match and min(`if_after`) the next.
    actuals = keyed_transfer(transfer).selectExpr(
        *MATCH_KEY,
        "event_ts",
        "struct(event_ts, received_at, -cpm_usd AS discount) AS if_before",
        "struct(event_ts, event_ts - received_at AS lead, cpm_usd) AS if_after",
    )
    neighbour_aggs = {
        "before": RunningAggregate("max", "if_before"),
        "after": RunningAggregate("min", "if_after", "after"),
    }
    is_event = "cpm IS NOT NULL"
    combined = materialize(union_all([impressions, actuals]))
    timeline = with_running_aggregates(
        combined, MATCH_KEY, ["event_ts", is_event], neighbour_aggs
    )

    prev_gap = expr("event_ts - before.event_ts")
    next_gap = expr("after.event_ts - event_ts")
    prev_actual = expr(
        f"struct(before.event_ts AS actual_ts, CAST(-before.discount AS {PRICE}) AS actual_cpm)"
    )
    next_actual = expr(
        "struct(after.event_ts AS actual_ts, after.cpm_usd AS actual_cpm)"
    )
    max_gap = interval_lit(tolerance)
    nearest = when(prev_gap <= least(max_gap, next_gap), prev_actual).when(
        next_gap <= max_gap, next_actual
    )
    return (
        timeline.filter(is_event)
        .withColumn("nearest", nearest)
        .select(
            "event_ts", "organization_id", "sessionid", "line_item", "cpm", "nearest.*"
        )
    )


def pair_in_order(events: DataFrame, transfer: DataFrame) -> DataFrame:
    """Return every GAM event with its `actual_cpm`, matching each key's nth event to its nth transfer row."""
    impressions = events.filter(is_gam()).select(
        session_key(),
        "line_item",
        lit(True).alias("is_event"),
        "event_ts",
        "cpm",
        "organization_id",
    )
    actuals = keyed_transfer(transfer).selectExpr(
        *MATCH_KEY, "false AS is_event", "event_ts", "received_at", "cpm_usd AS cpm"
    )
    numbered = with_running_aggregates(
        materialize(union_all([impressions, actuals])),
        [*MATCH_KEY, "is_event"],
        ["event_ts", "received_at", "cpm", "organization_id"],
        {"position": RunningAggregate("sum", "1")},
    )
    # Each key has at most one event and one transfer row per position, so grouping by position pairs them.
    pairs = numbered.groupBy(*MATCH_KEY, "position").agg(
        expr(
            "max(if(is_event, struct(event_ts, organization_id, cpm), NULL)) AS impression"
        ),
        expr("max(if(is_event, NULL, cpm)) AS actual_cpm"),
    )
    return pairs.filter("impression IS NOT NULL").select(
        *MATCH_KEY, "impression.*", "actual_cpm"
    )


def one_to_one_rollup(events: DataFrame, transfer: DataFrame) -> DataFrame:
    """Aggregate daily GAM revenue by organization, using each transfer row at most once."""
    is_unpaired = col("actual_cpm").isNull()
    return (
        pair_in_order(events, transfer)
        .groupBy(event_date(), "organization_id")
        .agg(
            count("actual_cpm").alias("paired_events"),
            count_if(is_unpaired).alias("unpaired_events"),
            revenue_at("actual_cpm").alias("actual_revenue"),
            revenue_at("cpm", is_unpaired).alias("fallback_revenue"),
        )
    )


def join_within_tolerance(
    impressions: DataFrame, actuals: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Range join impressions to all actuals with the same match key and a timestamp within `tolerance`.

    Both DataFrames must have `MATCH_KEY`, `event_ts` and `cpm`. The join key includes a time bucket, which
    spreads hot keys across tasks and avoids comparing rows that are far apart in time.
    """
    event_ts = col("event_ts")
    max_gap = interval_lit(tolerance)
    bucket_width = 2 * tolerance
    buckets = sequence(
        time_bucket(event_ts - max_gap, bucket_width),
        time_bucket(event_ts + max_gap, bucket_width),
    )
    candidates = actuals.select(
        *MATCH_KEY,
        explode(buckets).alias("slot"),
        event_ts.alias("actual_ts"),
        col("cpm").alias("actual_cpm"),
    )
    return (
        lookup(
            impressions.withColumn("slot", time_bucket(event_ts, bucket_width)),
            candidates,
            [*MATCH_KEY, "slot"],
            "inner",
        )
        .filter(col("actual_ts").between(event_ts - max_gap, event_ts + max_gap))
        .withColumn("adjustment", cpm_to_revenue(col("actual_cpm") - col("cpm")))
        .drop("slot")
    )

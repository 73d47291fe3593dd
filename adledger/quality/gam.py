"""Reconciliation checks between GAM events and the ad server's transfer feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    sqrt,
    when,
)

from adledger.functions.events import event_date, is_gam, session_key
from adledger.functions.money import cpm_to_revenue, ratio, revenue_at
from adledger.functions.text import is_non_empty, blanks_to_null
from adledger.operators.gam import MATCH_KEY, keyed_transfer, price_gam_events
from adledger.operators.joins import lookup


def estimate_error(events: DataFrame, transfer: DataFrame) -> DataFrame:
    """Measure real-time estimate error against mean actual CPMs, per organization, media type and deal type."""
    matched = price_gam_events(events, transfer, "mean").filter(
        "actual_cpm IS NOT NULL"
    )
    error = expr("CAST(cpm - actual_cpm AS DOUBLE)")
    return matched.groupBy(
        "organization_id", *blanks_to_null("media_type", "ad_deal_type")
    ).agg(
        count("*").alias("matched_events"),
        count_if(error > 0).alias("overestimated_events"),
        revenue_at("cpm").alias("estimated_revenue"),
        revenue_at("actual_cpm").alias("actual_revenue"),
        avg(F.abs(error)).alias("mean_abs_error"),
        sqrt(avg(error * error)).alias("rms_error"),
    )


def match_coverage(events: DataFrame, transfer: DataFrame) -> DataFrame:
    """Count GAM events that are matched, unmatched or missing a join key, per date and organization."""
    has_join_key = is_non_empty("sessionid") & is_non_empty("line_item")
    is_matched = has_join_key & isnotnull("actual_cpm")
    return (
        price_gam_events(events, transfer, "sum")
        .groupBy(event_date(), "organization_id")
        .agg(
            count_if(is_matched).alias("matched_events"),
            count_if(has_join_key & ~is_matched).alias("unmatched_events"),
            count_if(~has_join_key).alias("keyless_events"),
            ratio(count_if(is_matched), count("*")).alias("match_rate"),
            revenue_at("cpm", ~is_matched).alias("open_revenue"),
        )
    )


def find_duplicate_keys(transfer: DataFrame, events: DataFrame) -> DataFrame:
    """Return duplicate transfer join keys and the revenue booked by pricing each event at its key's summed CPM."""
    duplicate_keys = (
        keyed_transfer(transfer)
        .groupBy(*MATCH_KEY)
        .agg(
            count("*").alias("transfer_rows"),
            count_distinct("cpm_usd").alias("distinct_prices"),
            F.sum("cpm_usd").alias("total_cpm"),
        )
        .filter("transfer_rows > 1")
    )
    event_counts = (
        events.filter(is_gam())
        .groupBy(session_key(), "line_item")
        .agg(count("*").alias("gam_events"))
    )
    return (
        duplicate_keys.join(event_counts, list(MATCH_KEY), "left")
        .fillna(0, "gam_events")
        .select(
            "session_key",
            expr("line_item AS line_item_id"),
            "transfer_rows",
            "distinct_prices",
            "gam_events",
            cpm_to_revenue("total_cpm").alias("reported_revenue"),
            cpm_to_revenue(expr("total_cpm * gam_events")).alias("booked_revenue"),
        )
    )


def find_unmatched_actuals(transfer: DataFrame, events: DataFrame) -> DataFrame:
    """Summarize transfer rows with no matching GAM event, by reason. Their revenue never reaches the ledger."""
    event_keys = events.groupBy(session_key(), expr("line_item AS line_item_id")).agg(
        bool_or(is_gam().eqNullSafe(True)).alias("on_gam")
    )
    sessions = (
        events.select(session_key()).distinct().withColumn("session_known", lit(True))
    )
    actuals = transfer.select(
        event_date(), session_key("session_id"), "line_item_id", "cpm_usd"
    )
    unmatched = lookup(actuals, event_keys, ["session_key", "line_item_id"]).filter(
        "on_gam IS NOT TRUE"
    )
    reason = (
        when(isnull("line_item_id"), "no_line_item")
        .when(isnotnull("on_gam"), "other_network")
        .when(col("session_known"), "session_only")
        .otherwise("unknown_session")
    )
    return (
        lookup(unmatched, sessions, ["session_key"])
        .groupBy("event_date", "line_item_id", reason.alias("reason"))
        .agg(count("*").alias("orphan_rows"), revenue_at("cpm_usd").alias("revenue"))
    )

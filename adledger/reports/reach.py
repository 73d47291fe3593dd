"""Approximate distinct session counts and heavy-hitter pages using fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    date_add,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
)
from pyspark.sql.types import BinaryType

from adledger.functions.events import event_date, is_impression
from adledger.functions.text import url_page
from adledger.operators.joins import lookup
from adledger.operators.sessions import filter_session_events
from adledger.sources.schemas import COUNT, DATE, TableSpec, required

# A theta sketch retains the 2^13 smallest hashes. It is exact up to that many sessions, with about 1.1%
# relative error beyond that. It supports intersection, and its estimate is independent of input order.
THETA_BITS = 13
# A HyperLogLog sketch with 2^13 registers is equally accurate and needs at most 8 KB, so it suits stored summaries.
HLL_BITS = 13
# Pre-merge page sketches in this many groups so that no single task receives a sketch from every partition.
MERGE_GROUPS = 512

DAILY_REACH = TableSpec(
    "advertiser_daily_reach",
    (
        required("advertiser"),
        required("event_date", DATE),
        required("impressions", COUNT),
        required("sessions", BinaryType()),
    ),
    dated_by="event_date",
)


def session_reach(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct sessions by date and organization, with subtotals and a grand total."""
    daily_sketches = (
        filter_session_events(events)
        .groupBy(event_date(), "organization_id")
        .agg(
            count("*").alias("events"),
            theta_sketch_agg("session_key", THETA_BITS).alias("sketch"),
        )
    )
    return daily_sketches.cube("event_date", "organization_id").agg(
        F.sum("events").alias("event_count"),
        theta_sketch_estimate(theta_union_agg("sketch", THETA_BITS)).alias("sessions"),
    )


def _daily_item_sketches(
    events: DataFrame, mapping: DataFrame, sketch_agg: Column
) -> DataFrame:
    """Build a session sketch per line item and date, then look up its advertiser. Raw events are never shuffled."""
    item_sketches = (
        filter_session_events(events)
        .filter(is_impression())
        .groupBy("line_item", event_date())
        .agg(count("*").alias("impressions"), sketch_agg.alias("sketch"))
    )
    return lookup(
        item_sketches,
        mapping.filter("advertiser != ''"),
        {"line_item_id": "line_item"},
        "inner",
    )


def daily_reach(events: DataFrame, mapping: DataFrame) -> DataFrame:
    """Build one `DAILY_REACH` summary per advertiser and date. Summaries remain usable after raw events expire."""
    return (
        _daily_item_sketches(events, mapping, hll_sketch_agg("session_key", HLL_BITS))
        .groupBy("advertiser", "event_date")
        .agg(
            F.sum("impressions").alias("impressions"),
            hll_union_agg("sketch").alias("sessions"),
        )
    )


def rolling_reach(summaries: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute impressions and estimated sessions per advertiser over the `window_days` ending on each summary date."""
    window_end = explode(
        sequence("event_date", date_add("event_date", window_days - 1))
    )
    return (
        summaries.withColumn("last_date", window_end)
        .groupBy("advertiser", "last_date")
        .agg(
            F.max("event_date").alias("event_date"),
            F.sum("impressions").alias(f"impressions_{window_days}_days"),
            hll_sketch_estimate(hll_union_agg("sessions")).alias(
                f"sessions_{window_days}_days"
            ),
        )
        .filter("event_date = last_date")
        .drop("last_date")
    )


def advertiser_overlap(
    events: DataFrame, mapping: DataFrame, top_n: int = 20
) -> DataFrame:
    """Estimate session union and intersection sizes for each pair of the `top_n` advertisers by impressions."""
    top_advertisers = (
        _daily_item_sketches(
            events, mapping, theta_sketch_agg("session_key", THETA_BITS)
        )
        .groupBy("advertiser")
        .agg(
            F.sum("impressions").alias("impressions"),
            theta_union_agg("sketch", THETA_BITS).alias("sketch"),
        )
        .orderBy(desc("impressions"), "advertiser")
        .limit(top_n)
    )
    # Only the top advertisers' sketches are paired, so the cost of this step is independent of input size.
    pairs = (
        top_advertisers.agg(
            expr("sort_array(collect_list(struct(advertiser, sketch))) AS leaders")
        )
        .selectExpr("leaders", "posexplode(leaders) AS (position, a)")
        .selectExpr("a", f"explode(slice(leaders, position + 2, {top_n})) AS b")
    )
    union_size = theta_sketch_estimate(theta_union("a.sketch", "b.sketch", THETA_BITS))
    intersection_size = theta_sketch_estimate(
        theta_intersection("a.sketch", "b.sketch")
    )
    return pairs.select(
        expr("a.advertiser AS advertiser_a"),
        expr("b.advertiser AS advertiser_b"),
        union_size.alias("either_sessions"),
        least(intersection_size, union_size).alias("shared_sessions"),
    )


def find_frequent_pages(events: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find pages with at least `1 / inverse_support` of all impressions in one pass, shuffling only sketches.

    The frequent-items sketch never undercounts, and overcounts by less than a fifth of the threshold. There are
    therefore no false negatives, and fewer than `2 * inverse_support` pages can meet the threshold.
    """
    pages = (
        events.filter(is_impression())
        .select(url_page("url").alias("page"))
        .filter("page IS NOT NULL")
    )
    partial_sketches = (
        pages.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(page, {20 * inverse_support}) AS sketch"),
        )
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {20 * inverse_support}), {2 * inverse_support})"
    # Group by a constant: without a grouping key, Spark also combines sketches on empty partitions, which fails.
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(F.sum("rows").alias("total"), expr(top_k_sql).alias("frequent"))
        .selectExpr("total", "inline(frequent) AS (page, impressions)")
        .filter(f"impressions * {inverse_support} >= total")
        .drop("total")
    )

"""Site and session revenue reports computed from raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    struct,
    when,
)

from adledger.functions.events import event_date, is_page_view, is_impression
from adledger.functions.money import MONEY, money_sum, ratio, revenue_at
from adledger.functions.text import is_non_empty, url_host
from adledger.operators.components import connected_components
from adledger.operators.joins import lookup
from adledger.operators.sessions import (
    SESSION_KEY_COLUMNS,
    gam_adjustments_by_session,
    filter_session_events,
)
from adledger.sources.scratch import materialize
from adledger.vocabulary import VIDEO, VIDEO_EMBED


def page_rpm(events: DataFrame) -> DataFrame:
    """Compute ads per page and estimated revenue per thousand page views by date, organization and host."""
    site_totals = events.groupBy(
        event_date(), "organization_id", url_host("url").alias("host")
    ).agg(
        count_if(is_page_view()).alias("page_views"),
        count_if(is_impression()).alias("impressions"),
        revenue_at("cpm", is_impression()).alias("revenue"),
    )
    return site_totals.withColumns(
        {
            "ads_per_page": ratio("impressions", "page_views"),
            "page_rpm": ratio("revenue", "page_views") * 1000,
        }
    )


def session_revenue(events: DataFrame, transfer: DataFrame) -> DataFrame:
    """Return each session's time range, entry page and revenue, pricing GAM impressions at their mean actual CPM."""
    first_page_view = F.min(
        when(is_page_view() & is_non_empty("url"), struct("event_ts", "url"))
    )
    sessions = (
        filter_session_events(events)
        .groupBy(*SESSION_KEY_COLUMNS)
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            count_if(is_page_view()).alias("page_views"),
            count_if(is_impression()).alias("impressions"),
            first_page_view["url"].alias("entry_url"),
            revenue_at("cpm", is_impression()).alias("estimated_revenue"),
        )
    )
    return sessions.join(
        gam_adjustments_by_session(events, transfer), list(SESSION_KEY_COLUMNS), "left"
    ).selectExpr(
        *sessions.columns,
        f"CAST(estimated_revenue + coalesce(adjustment, 0) AS {MONEY}) AS revenue",
    )


def video_funnel(events: DataFrame) -> DataFrame:
    """Count sessions per organization at each ordered funnel step: page view, player embed, video ad."""
    session_events = filter_session_events(events)
    event_ts = col("event_ts")
    is_video_ad = is_impression() & (col("media_type") == VIDEO)
    viewed_sessions = materialize(
        session_events.filter(is_page_view() | is_video_ad)
        .groupBy(*SESSION_KEY_COLUMNS)
        .agg(
            F.min(when(is_page_view(), event_ts)).alias("first_view"),
            F.max(when(is_video_ad, event_ts)).alias("last_ad"),
        )
        .filter("first_view IS NOT NULL")
    )
    embed_counts = (
        lookup(
            session_events.filter(col("event") == VIDEO_EMBED),
            viewed_sessions,
            SESSION_KEY_COLUMNS,
            "inner",
        )
        .filter("event_ts >= first_view")
        .groupBy(*SESSION_KEY_COLUMNS)
        .agg(expr("bool_or(last_ad >= event_ts) AS monetized"))
        .groupBy("organization_id")
        .agg(
            count("*").alias("embedded_sessions"),
            count_if("monetized").alias("monetized_sessions"),
        )
    )
    return (
        viewed_sessions.groupBy("organization_id")
        .agg(count("*").alias("viewed_sessions"))
        .join(embed_counts, "organization_id", "left")
        .fillna(0)
        .withColumn("fill_rate", ratio("monetized_sessions", "embedded_sessions"))
    )


def property_families(events: DataFrame) -> DataFrame:
    """Return each organization with totals for its family, the connected component formed by shared hosts."""
    sites = materialize(
        events.groupBy("organization_id", url_host("url").alias("host")).agg(
            revenue_at("cpm").alias("revenue")
        )
    )
    # Linking a host's organizations to one representative connects them without generating every pair.
    representatives = sites.groupBy("host").agg(
        F.min("organization_id").alias("anchor")
    )
    edges = lookup(sites, representatives, ["host"], "inner").selectExpr(
        "organization_id AS a", "anchor AS b"
    )
    members = lookup(
        sites, connected_components(edges), {"node": "organization_id"}
    ).withColumn("family_id", coalesce("component", "organization_id"))
    family_totals = members.groupBy("family_id").agg(
        count_distinct("organization_id").alias("family_size"),
        count_distinct("host").alias("family_hosts"),
        money_sum("revenue").alias("family_revenue"),
    )
    return lookup(
        members.select("organization_id", "family_id").distinct(),
        family_totals,
        ["family_id"],
    )

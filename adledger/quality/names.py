"""Checks for name mismatches between external feeds and events, which leave revenue dropped or booked separately."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from adledger.functions.money import money_sum
from adledger.operators.joins import lookup
from adledger.quality.feeds import Feeds
from adledger.sources.frames import union_all
from adledger.sources.schemas import PARTNER_REPORTS, SYNDICATION_REVENUE
from adledger.sources.scratch import materialize

# Maps each feed's columns to the event columns they reference.
FEED_TO_EVENT_COLUMNS = {
    PARTNER_REPORTS: {
        "partner_name": "paying_entity",
        "property_code": "organization_id",
    },
    SYNDICATION_REVENUE: {"content_property": "organization_id"},
}

# Lowercase the name and strip whitespace and punctuation so that a display name matches its ID.
NORMALIZED_NAME_SQL = r"nullif(regexp_replace(lower(name), r'[^\p{L}\p{N}]', ''), '')"


def find_unmatched_names(feeds: Feeds, events: DataFrame) -> DataFrame:
    """Return names in the feeds that match no event, with their revenue and a suggested correction.

    `suggested_name` is the most frequent name in the events with the same normalized form, or null if there is none.
    """
    columns = sorted(
        {
            column
            for column_map in FEED_TO_EVENT_COLUMNS.values()
            for column in column_map.values()
        }
    )
    join_keys = ["event_column", "name"]
    name_counts = materialize(
        events.select(columns)
        .unpivot([], columns, *join_keys)
        .groupBy(*join_keys)
        .count()
    )
    suggestions = name_counts.groupBy(
        "event_column", expr(f"{NORMALIZED_NAME_SQL} AS plain")
    ).agg(expr("min(struct(-count, name)).name AS suggested_name"))
    reported_names = union_all(
        df.selectExpr(
            f"'{spec.name}' AS feed",
            f"'{column}' AS column_name",
            f"'{event_column}' AS event_column",
            f"{column} AS name",
            f"{spec.amount} AS amount",
        )
        for spec, df in feeds.items()
        for column, event_column in FEED_TO_EVENT_COLUMNS[spec].items()
    )
    unmatched = (
        reported_names.groupBy("feed", "column_name", *join_keys)
        .agg(count("*").alias("feed_rows"), money_sum("amount").alias("revenue"))
        .join(name_counts, join_keys, "left_anti")
    )
    enriched = lookup(
        unmatched,
        suggestions,
        {"event_column": "event_column", "plain": NORMALIZED_NAME_SQL},
    )
    return enriched.select(
        "feed", "column_name", "name", "feed_rows", "revenue", "suggested_name"
    )

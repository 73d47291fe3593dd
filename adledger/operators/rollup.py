"""Aggregate events to the ledger's hourly grain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, expr

from adledger.functions.events import event_date, event_hour
from adledger.functions.money import money_sum, revenue_at
from adledger.functions.text import blank_to_null, url_domain
from adledger.operators.joins import lookup
from adledger.sources.schemas import GRAIN, OPTIONAL_TEXT

# The advertiser is determined by the line item, so events are grouped without it.
EVENT_GRAIN = tuple(name for name in GRAIN if name != "advertiser")

# Expressions that normalize a stored row's grain to match its events. Older rows may hold '' instead of null.
NORMALIZED_GRAIN = {
    name: f"nullif({name}, '')" if name in OPTIONAL_TEXT else name for name in GRAIN
}


def with_grain(events: DataFrame) -> DataFrame:
    """Add date, hour and domain columns, and convert '' to null in the grain's optional text columns."""
    derived = events.select(
        "*", event_date(), event_hour(), url_domain("url").alias("domain")
    )
    normalized_exprs = {
        name: NORMALIZED_GRAIN[name] for name in events.columns if name in OPTIONAL_TEXT
    }
    return derived.selectExpr(
        *(f"{normalized_exprs.get(name, name)} AS {name}" for name in derived.columns)
    )


def strip_url_paths(events: DataFrame) -> DataFrame:
    """Replace each URL with its domain to reduce shuffle size without affecting the rollup."""
    return events.withColumn("url", url_domain("url"))


def with_advertiser(
    df: DataFrame, mapping: DataFrame, scatter: tuple[str, ...] = ()
) -> DataFrame:
    """Add the `advertiser` mapped to each `line_item`, or null if it is unmapped."""
    return lookup(df, mapping, {"line_item_id": "line_item"}, scatter=scatter)


def hourly_rollup(events: DataFrame, mapping: DataFrame, **extra: Column) -> DataFrame:
    """Aggregate events to the ledger grain, with revenue at each event's own CPM and any `extra` aggregates.

    The mapping is joined after the aggregation to avoid shuffling raw events for the join.
    """
    # Blank line items are grouped with null unless mapped. The mapping key is unique, so this is at most one row.
    mapped_blank = mapping.filter("line_item_id = '' AND advertiser != ''").select(
        "line_item_id"
    )
    keyed = with_grain(
        events.join(broadcast(mapped_blank), expr("line_item = line_item_id"), "left")
    )
    groups = (
        keyed.withColumn("line_item", coalesce("line_item", "line_item_id"))
        .groupBy(*EVENT_GRAIN)
        .agg(
            revenue_at("cpm").alias("revenue"),
            count("*").alias("event_count"),
            *(aggregate.alias(name) for name, aggregate in extra.items()),
        )
    )
    enriched = with_advertiser(groups, mapping, scatter=EVENT_GRAIN)
    normalized = enriched.withColumns(
        {name: blank_to_null(name) for name in ("line_item", "advertiser")}
    )
    return normalized.selectExpr(*GRAIN, "revenue", "event_count", *extra)


def with_event_group(ledger: DataFrame, groups: DataFrame, *values: str) -> DataFrame:
    """Join `values` from `groups` on the normalized grain, leaving the ledger's own key values unchanged."""
    return lookup(
        ledger, groups.selectExpr(*GRAIN, *values), NORMALIZED_GRAIN, nulls_match=True
    )


def sum_by_grain(ledger: DataFrame, **extra: Column) -> DataFrame:
    """Sum ledger rows by grain. Nulls are grouped together, but separately from ''."""
    return ledger.groupBy(*GRAIN).agg(
        money_sum("revenue").alias("revenue"),
        F.sum("event_count").alias("event_count"),
        *(aggregate.alias(name) for name, aggregate in extra.items()),
    )


def normalize_grain(ledger: DataFrame) -> DataFrame:
    """Convert '' to null in the optional text columns of the ledger grain."""
    return ledger.selectExpr(
        *(f"{NORMALIZED_GRAIN.get(name, name)} AS {name}" for name in ledger.columns)
    )

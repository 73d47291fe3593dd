"""Apply ad operations' edits to the line item mapping. An edit with a null advertiser deletes the item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from adledger.functions.events import event_date, is_impression
from adledger.functions.money import revenue_at
from adledger.operators.joins import lookup
from adledger.operators.ordered import RunningAggregate, with_running_aggregates
from adledger.sources.frames import union_all
from adledger.sources.scratch import materialize


def _get_latest_edits(edits: DataFrame, *keys: str) -> DataFrame:
    """Return the advertiser of the latest edit per key by `changed_at`, breaking ties by highest `update_id`."""
    return edits.groupBy(*keys).agg(
        expr("max(struct(changed_at, update_id, advertiser)).advertiser AS advertiser")
    )


def get_effective_edits(edits: DataFrame) -> DataFrame:
    """Return each edited line item with its final `new_advertiser` and `edited` set to true."""
    latest_edits = _get_latest_edits(edits, "line_item_id")
    return latest_edits.selectExpr(
        "line_item_id", "advertiser AS new_advertiser", "true AS edited"
    )


def merge_edits(mapping: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply edits as upserts and deletes, adding a `merge_action` of `inserted`, `updated` or `unchanged`."""
    merged = mapping.join(get_effective_edits(edits), "line_item_id", "full")
    return merged.filter("edited IS NULL OR new_advertiser IS NOT NULL").select(
        "line_item_id",
        coalesce("new_advertiser", "advertiser").alias("advertiser"),
        when(col("advertiser").isNull(), "inserted")
        .when(col("new_advertiser") != col("advertiser"), "updated")
        .otherwise("unchanged")
        .alias("merge_action"),
    )


def validity_periods(mapping: DataFrame, edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one version per contiguous period in which a line item has one advertiser.

    `valid_from` is null for the initial mapping, and `valid_to` (exclusive) is null for open periods.
    """
    partition_cols = ["line_item_id"]
    order_cols = ["changed_at"]
    states = union_all(
        [_get_latest_edits(edits, *partition_cols, *order_cols), mapping]
    )
    with_previous = with_running_aggregates(
        states,
        partition_cols,
        order_cols,
        {"previous": RunningAggregate("max", "struct(changed_at, advertiser)")},
    )
    changes = materialize(
        with_previous.filter("NOT advertiser <=> previous.advertiser").drop("previous")
    )
    running_aggs = {
        "earlier_periods": RunningAggregate("sum", "if(advertiser IS NULL, 0, 1)"),
        "valid_to": RunningAggregate("min", "changed_at", "after"),
    }
    periods = with_running_aggregates(
        changes, partition_cols, order_cols, running_aggs
    ).filter("advertiser IS NOT NULL")
    return periods.selectExpr(
        "line_item_id",
        "CAST(earlier_periods + 1 AS INT) AS version_no",
        "advertiser",
        "changed_at AS valid_from",
        "valid_to",
    )


def revenue_by_point_in_time_advertiser(
    events: DataFrame, mapping: DataFrame, edits: DataFrame
) -> DataFrame:
    """Aggregate daily impressions and revenue by each line item's advertiser as of the time the ad was served.

    `moved_revenue` is the portion that the unedited mapping would have attributed to a different advertiser.
    """
    # An impression's time of day only matters on days when its line item was edited. All other
    # impressions are pre-aggregated to one row per line item and day before the as-of join.
    edit_days = edits.selectExpr(
        "line_item_id AS line_item", "to_date(changed_at) AS event_date"
    ).distinct()
    impressions = events.filter(is_impression()).select(
        "line_item", "event_ts", "cpm", event_date()
    )
    impression_totals = (
        lookup(
            impressions,
            edit_days.withColumn("edited", lit(True)),
            edit_days.columns,
            scatter=("event_ts",),
        )
        .groupBy(
            "line_item",
            "event_date",
            expr("if(edited, event_ts, to_timestamp_ntz(event_date)) AS at"),
        )
        .agg(count("*").alias("impressions"), F.sum("cpm").alias("cpm"))
    )
    # Per line item, the initial mapping sorts first, then edits and impressions by time, with edits first on ties.
    timeline = [
        mapping.selectExpr("line_item_id AS line_item", "advertiser"),
        edits.selectExpr(
            "line_item_id AS line_item",
            "changed_at AS at",
            "struct(changed_at, update_id, advertiser) AS edit",
        ),
        materialize(impression_totals),
    ]
    running_aggs = {
        "mapped": RunningAggregate("max", "advertiser"),
        "in_force": RunningAggregate("max", "edit"),
    }
    return (
        with_running_aggregates(
            union_all(timeline), ["line_item"], ["at", "impressions"], running_aggs
        )
        .filter("impressions IS NOT NULL")
        .withColumn(
            "advertiser", expr("if(in_force IS NULL, mapped, in_force.advertiser)")
        )
        .groupBy("event_date", "advertiser")
        .agg(
            F.sum("impressions").alias("impressions"),
            revenue_at("cpm").alias("revenue"),
            revenue_at("cpm", expr("NOT advertiser <=> mapped")).alias("moved_revenue"),
        )
    )

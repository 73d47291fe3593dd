"""Allocate reported daily totals to a finer grain: ad unit or hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, lit, when

from adledger.functions.events import event_date, event_hour, is_ssp_impression
from adledger.functions.money import MONEY, money_sum, pro_rata
from adledger.operators.allocation import allocate_exactly
from adledger.operators.feeds import external_inventory
from adledger.operators.joins import lookup
from adledger.operators.partners import (
    CELL_KEY,
    impressions_in_cells,
    report_slices,
    report_totals,
)
from adledger.sources.frames import union_all
from adledger.sources.scratch import materialize


def partner_revenue_by_adunit(events: DataFrame, reports: DataFrame) -> DataFrame:
    """Allocate partner revenue to ad units in each cell that has both impressions and reports.

    Report rows that match one of the cell's ad units count as that unit's `direct_revenue`. The rest are
    pooled and allocated pro rata by impression count as `pooled_revenue`.
    """
    impressions = impressions_in_cells(events).selectExpr(
        *CELL_KEY, "nullif(adunit, '') AS adunit", "cpm"
    )
    report_rows = report_slices(reports).selectExpr(
        *CELL_KEY, "ad_unit AS adunit", "revenue_usd"
    )
    adunit_totals = materialize(
        union_all([impressions, report_rows])
        .groupBy(*CELL_KEY, "adunit")
        .agg(count("cpm").alias("event_count"), F.sum("revenue_usd").alias("reported"))
    )
    is_direct = expr("adunit IS NOT NULL AND event_count > 0")
    cell_totals = (
        adunit_totals.groupBy(*CELL_KEY)
        .agg(
            F.sum("event_count").alias("cell_events"),
            money_sum("reported", ~is_direct).alias("pool"),
            count("reported").alias("reported_units"),
        )
        .filter("reported_units > 0")
    )
    return lookup(
        adunit_totals.filter("event_count > 0"), cell_totals, CELL_KEY, "inner"
    ).select(
        *CELL_KEY,
        "adunit",
        "event_count",
        coalesce(when(is_direct, col("reported")), lit(0))
        .cast(MONEY)
        .alias("direct_revenue"),
        pro_rata("pool", "event_count", "cell_events").alias("pooled_revenue"),
    )


def partner_revenue_by_hour(events: DataFrame, reports: DataFrame) -> DataFrame:
    """Allocate each cell's reported revenue to hours by impression count, preserving the total after rounding."""
    hourly_counts = (
        impressions_in_cells(events)
        .groupBy(*CELL_KEY, event_hour())
        .agg(count("*").alias("event_count"))
    )
    allocated = allocate_exactly(
        hourly_counts,
        report_totals(reports),
        CELL_KEY,
        "event_count",
        tie_break="rounded_hour",
    )
    return allocated.withColumnRenamed("share", "revenue")


def ssp_revenue_by_hour(report: DataFrame, events: DataFrame) -> DataFrame:
    """Allocate each publisher's external SSP revenue to hours, weighted by the platform's tracked impressions.

    A date with no tracked impressions has no weights, so the publisher's revenue stays on one row with a null hour.
    """
    hourly_weights = (
        events.filter(is_ssp_impression())
        .groupBy(event_date("report_date"), event_hour())
        .agg(count("*").alias("weight"))
        .withColumn(
            "day_weight", F.sum("weight").over(Window.partitionBy("report_date"))
        )
    )
    daily_totals = (
        external_inventory(report)
        .groupBy("report_date", "publisher_id")
        .agg(money_sum("revenue_usd").alias("amount"))
    )
    # The weights have at most 24 rows per date, so they are safe to broadcast.
    return daily_totals.join(broadcast(hourly_weights), "report_date", "left").select(
        "report_date",
        "publisher_id",
        "rounded_hour",
        coalesce(pro_rata("amount", "weight", "day_weight"), "amount").alias("revenue"),
    )

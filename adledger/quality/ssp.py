"""Checks of the SSP report against events. Owned inventory should be in both, external inventory only in the report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, when

from adledger.functions.events import event_date, is_ssp_impression
from adledger.functions.money import MONEY, money_sum, revenue_at, sum_where
from adledger.functions.text import ad_format, blank_to_null
from adledger.operators.countries import with_standard_country
from adledger.operators.feeds import external_inventory
from adledger.sources.frames import union_all
from adledger.vocabulary import OWN_SITE_TYPES

PLACEMENT_KEY = ("report_date", "publisher_id", "placement_type")


def _get_tracked_impressions(events: DataFrame) -> DataFrame:
    """Return SSP impression events with columns renamed to match the report schema."""
    return events.filter(is_ssp_impression()).select(
        event_date("report_date"),
        expr("organization_id AS publisher_id"),
        ad_format().alias("placement_type"),
        "country",
        "cpm",
    )


def _aggregate_totals(combined: DataFrame, *keys: str) -> DataFrame:
    return combined.groupBy(*keys).agg(
        count("cpm").alias("event_impressions"),
        sum_where("impressions").alias("reported_impressions"),
        revenue_at("cpm").alias("event_revenue"),
        money_sum("revenue_usd").alias("reported_revenue"),
        count("revenue_usd").alias("report_rows"),
    )


def own_inventory_differences(
    report: DataFrame, events: DataFrame, spellings: DataFrame
) -> DataFrame:
    """Compare owned-inventory report rows with events. The ledger excludes these rows, assuming the totals match."""
    owned = report.filter(col("site_type").isin(*OWN_SITE_TYPES)).withColumnRenamed(
        "country_code", "country"
    )
    tracked = _get_tracked_impressions(events).withColumn(
        "placement_type", blank_to_null("placement_type")
    )
    combined = with_standard_country(union_all([tracked, owned]), spellings)
    status = (
        when(col("report_rows") == 0, "no_report")
        .when(col("event_impressions") == 0, "no_events")
        .when(
            expr(
                "event_impressions = reported_impressions AND event_revenue = reported_revenue"
            ),
            "equal",
        )
        .otherwise("different")
    )
    totals = _aggregate_totals(
        combined, *PLACEMENT_KEY, "standard_country"
    ).withColumnRenamed("standard_country", "country")
    return totals.withColumn("status", status).drop("report_rows")


def double_counted_revenue(report: DataFrame, events: DataFrame) -> DataFrame:
    """Return placements reported as external that also have events, which the ledger may double-count."""
    totals = _aggregate_totals(
        union_all([_get_tracked_impressions(events), external_inventory(report)]),
        *PLACEMENT_KEY,
    )
    return totals.filter("report_rows > 0 AND event_impressions > 0").selectExpr(
        *PLACEMENT_KEY,
        "reported_impressions",
        "event_impressions",
        "reported_revenue",
        "event_revenue",
        f"CAST(greatest(least(reported_revenue, event_revenue), 0) AS {MONEY}) AS revenue_at_risk",
    )

"""Monthly ledger revenue aggregated by business line, country and impression dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    expr,
    grouping_id,
    when,
)

from adledger.functions.events import is_impression
from adledger.functions.money import money_sum, ratio
from adledger.functions.text import ad_format, blank_to_null, blanks_to_null
from adledger.functions.times import month_start
from adledger.operators.countries import with_standard_country
from adledger.vocabulary import (
    BANNER,
    DISPLAY,
    SERVED,
    SSP_EXTERNAL,
    SYNDICATION,
    VIDEO,
)

BUSINESS_LINES = ("display", "video", "ssp", "syndication", "other")
CUBE_DIMENSIONS = ("month_start", "network", "media_type", "ad_deal_type")


def by_business_line(ledger: DataFrame) -> DataFrame:
    """Pivot each organization's monthly revenue by business line and add its share of the monthly total."""
    business_line = (
        when(col("event") == SSP_EXTERNAL, "ssp")
        .when(col("event") == SYNDICATION, "syndication")
        .when(col("media_type") == VIDEO, "video")
        .when(col("media_type").isin(BANNER, DISPLAY), "display")
        .otherwise("other")
    )
    organization_totals = ledger.groupBy(month_start(), "organization_id").agg(
        *(
            money_sum("revenue", business_line == name).alias(f"{name}_revenue")
            for name in BUSINESS_LINES
        ),
        money_sum("revenue").alias("total_revenue"),
    )
    monthly_totals = ledger.groupBy(month_start()).agg(
        F.sum("revenue").alias("month_total")
    )
    joined = organization_totals.join(broadcast(monthly_totals), "month_start")
    return joined.withColumn("month_share", ratio("total_revenue", "month_total")).drop(
        "month_total"
    )


def by_country(ledger: DataFrame, country_aliases: DataFrame) -> DataFrame:
    """Aggregate monthly ad revenue by country and ad format, normalizing both across event and SSP data."""
    ads = with_standard_country(
        ledger.filter(col("event").isin(SERVED, SSP_EXTERNAL)), country_aliases
    )
    return ads.groupBy(
        month_start(),
        expr("standard_country AS country"),
        blank_to_null(ad_format()).alias("ad_format"),
    ).agg(
        money_sum("revenue", is_impression()).alias("tracked_revenue"),
        money_sum("revenue", ~is_impression()).alias("external_revenue"),
        F.sum("event_count").alias("impressions"),
    )


def cube(ledger: DataFrame) -> DataFrame:
    """Compute impression revenue and effective CPM for every subset of `CUBE_DIMENSIONS`.

    `rolled_up` is the grouping ID: a bit is set for each rolled-up dimension, the first being the most significant.
    """
    # Pre-aggregate so that the cube's 16x row expansion applies to a small input.
    pre_aggregated = (
        ledger.filter(is_impression())
        .groupBy(
            month_start(), *blanks_to_null(*CUBE_DIMENSIONS[1:]), "organization_id"
        )
        .agg(
            money_sum("revenue").alias("revenue"),
            F.sum("event_count").alias("impressions"),
        )
    )
    totals = pre_aggregated.cube(*CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        money_sum("revenue").alias("revenue"),
        F.sum("impressions").alias("impressions"),
        count_distinct("organization_id").alias("organizations"),
    )
    ecpm = ratio("revenue", "impressions") * 1000
    return totals.select(
        "rolled_up",
        *CUBE_DIMENSIONS,
        "revenue",
        "impressions",
        "organizations",
        ecpm.alias("ecpm"),
    )

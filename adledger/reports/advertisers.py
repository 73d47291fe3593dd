"""Advertiser reports: top advertisers, revenue concentration and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number

from adledger.functions.events import is_impression
from adledger.functions.money import money_sum, ratio
from adledger.functions.text import is_non_empty
from adledger.functions.times import month_start
from adledger.operators.ordered import RunningAggregate, with_running_aggregates
from adledger.sources.scratch import materialize

# An advertiser gets the first tier whose threshold exceeds the cumulative revenue share of those ranked above it.
TIER_PERCENT = {"A": 80, "B": 95}
LOWEST_TIER = "C"


def _filter_served_with_advertiser(ledger: DataFrame) -> DataFrame:
    return ledger.filter(is_impression() & is_non_empty("advertiser"))


def top_per_organization(ledger: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top advertisers per organization and month, with their share of its total advertiser revenue."""
    group_keys = ["month_start", "organization_id"]
    impressions = _filter_served_with_advertiser(ledger).select("*", month_start())
    spend = impressions.groupBy(*group_keys, "advertiser").agg(
        money_sum("revenue").alias("revenue"), F.sum("event_count").alias("impressions")
    )
    # Spark also applies the row_number limit before the shuffle, so a large group is never shuffled in full.
    rank = row_number().over(
        Window.partitionBy(*group_keys).orderBy(desc("revenue"), "advertiser")
    )
    top_advertisers = spend.withColumn("revenue_rank", rank).filter(
        col("revenue_rank") <= top_n
    )
    totals = impressions.groupBy(*group_keys).agg(F.sum("revenue").alias("total"))
    return top_advertisers.join(totals, group_keys).select(
        *group_keys,
        "revenue_rank",
        "advertiser",
        "revenue",
        "impressions",
        ratio("revenue", "total").alias("revenue_share"),
    )


def concentration(ledger: DataFrame) -> DataFrame:
    """Rank advertisers with positive revenue and compute their cumulative revenue share and tier."""
    spend = (
        _filter_served_with_advertiser(ledger)
        .groupBy("advertiser")
        .agg(money_sum("revenue").alias("revenue"))
    )
    nanos_sql = "CAST(revenue * 1000000000 AS DECIMAL(28,0))"
    aggregates = {
        "ahead": RunningAggregate("sum", "1"),
        "above": RunningAggregate("sum", nanos_sql),
        "below": RunningAggregate("sum", nanos_sql, "after"),
    }
    ranked = with_running_aggregates(
        materialize(spend.filter("revenue > 0")),
        [],
        ["-revenue", "advertiser"],
        aggregates,
    )
    tier_cases = " ".join(
        f"WHEN above * 100 < total * {limit} THEN '{tier}'"
        for tier, limit in TIER_PERCENT.items()
    )
    return ranked.withColumn("total", expr(f"above + {nanos_sql} + below")).select(
        "advertiser",
        "revenue",
        expr("ahead + 1 AS revenue_rank"),
        ratio(expr("total - below"), "total").alias("cumulative_share"),
        expr(f"CASE {tier_cases} ELSE '{LOWEST_TIER}' END AS tier"),
    )


def retention(ledger: DataFrame) -> DataFrame:
    """Compute monthly retention of accounts (organization-advertiser pairs), in cohorts by first active month."""
    monthly_activity = (
        _filter_served_with_advertiser(ledger)
        .groupBy("organization_id", "advertiser", month_start())
        .agg(money_sum("revenue").alias("revenue"))
    )
    # In both windows, each partition has only one row per month.
    cohort_month = F.min("month_start").over(
        Window.partitionBy("organization_id", "advertiser")
    )
    months_since_sql = "12 * (year(month_start) - year(cohort_month)) + month(month_start) - month(cohort_month)"
    return (
        monthly_activity.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", expr(f"{months_since_sql} AS months_since"))
        .agg(count("*").alias("active_accounts"), money_sum("revenue").alias("revenue"))
        .withColumn(
            "cohort_accounts",
            F.max("active_accounts").over(Window.partitionBy("cohort_month")),
        )
        .select(
            "cohort_month",
            "months_since",
            "active_accounts",
            "cohort_accounts",
            ratio("active_accounts", "cohort_accounts").alias("retention"),
            "revenue",
        )
    )

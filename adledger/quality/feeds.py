"""Feed quality checks for duplicates, late arrivals, missing dates and inconsistent totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    lead,
    lit,
    to_date,
)

from adledger.functions.money import MONEY, cpm_to_revenue, money_sum, sum_where
from adledger.functions.times import at_hour, interval_lit
from adledger.operators.copies import identity_columns
from adledger.periods import HOUR, LOOKBACK_DAYS
from adledger.sources.frames import union_all
from adledger.sources.schemas import (
    CPM,
    GAM_TRANSFER,
    PARTNER_REPORTS,
    SSP_REPORT,
    SYNDICATION_REVENUE,
    TableSpec,
)
from adledger.vocabulary import HOUSE_SSP

Feeds = Mapping[TableSpec, DataFrame]

# Arrival SLAs: a transfer row is due this long after its impression, and a daily report by this hour the next day.
TRANSFER_DELAY = 8 * HOUR
NEXT_DAY_DEADLINE_HOURS = {SSP_REPORT: 8, SYNDICATION_REVENUE: 8, PARTNER_REPORTS: 9}
EXTERNAL_FEEDS = (GAM_TRANSFER, *NEXT_DAY_DEADLINE_HOURS)
CANDIDATE_LOOKBACKS = (1, 2, 3, 5, 7)

# SQL expressions for the sender and property of each daily report.
SENDER_AND_PROPERTY = {
    PARTNER_REPORTS: ("partner_name", "property_code"),
    SSP_REPORT: (f"'{HOUSE_SSP}'", "publisher_id"),
    SYNDICATION_REVENUE: ("partner_name", "content_property"),
}


def _feed_and_date(spec: TableSpec) -> list[Column]:
    return [lit(spec.name).alias("feed"), to_date(spec.dated_by).alias("business_date")]


def _to_revenue(spec: TableSpec, amount: Column) -> Column:
    """Convert a feed's amount, or a sum of amounts, to revenue. Some feeds report CPMs rather than revenue."""
    return (
        cpm_to_revenue(amount)
        if spec.type_of(spec.amount) == CPM
        else amount.cast(MONEY)
    )


def find_syndication_mismatches(payments: DataFrame) -> DataFrame:
    """Return payments whose total is not flat fee plus revenue share. The ledger uses the total unvalidated."""
    difference = expr("total_revenue - flat_fee - revenue_share")
    mismatches = payments.filter(difference != 0).drop("article_count", "received_at")
    return mismatches.withColumn("difference", difference.cast(MONEY))


def summarize_duplicates(feeds: Feeds) -> DataFrame:
    """Return the duplicate row count and the resulting overstated amount per feed and date."""

    def count_duplicates(spec: TableSpec, df: DataFrame) -> DataFrame:
        groups = df.groupBy(*identity_columns(df)).agg(
            count("*").alias("copies"), F.sum(spec.amount).alias("all_copies")
        )
        row_revenue = _to_revenue(spec, col(spec.amount))
        group_revenue = _to_revenue(spec, col("all_copies"))
        return groups.select(
            *_feed_and_date(spec),
            "copies",
            row_revenue.alias("one"),
            group_revenue.alias("together"),
        )

    return (
        union_all(count_duplicates(spec, df) for spec, df in feeds.items())
        .groupBy("feed", "business_date")
        .agg(
            F.sum("copies").alias("total_rows"),
            F.sum(col("copies") - 1).alias("surplus_rows"),
            money_sum("together").alias("total_amount"),
            money_sum(expr("together - one")).alias("surplus_amount"),
        )
    )


def summarize_late_arrivals(
    feeds: Feeds, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count rows that missed their SLA and rows that missed the lookback window, per external feed and date."""

    def select_arrivals(spec: TableSpec, df: DataFrame) -> DataFrame:
        if spec == GAM_TRANSFER:
            deadline = col("event_ts") + interval_lit(TRANSFER_DELAY)
        else:
            deadline = at_hour(
                date_add(spec.dated_by, 1), lit(NEXT_DAY_DEADLINE_HOURS[spec])
            )
        amount = _to_revenue(spec, col(spec.amount))
        return df.select(
            *_feed_and_date(spec),
            "received_at",
            deadline.alias("due"),
            amount.alias("amount"),
        )

    is_missed = datediff(to_date("received_at"), "business_date") > lookback_days
    return (
        union_all(select_arrivals(spec, df) for spec, df in feeds.items())
        .groupBy("feed", "business_date")
        .agg(
            count("*").alias("total_rows"),
            count_if(expr("received_at > due")).alias("late_rows"),
            count_if(is_missed).alias("missed_rows"),
            F.max("received_at").alias("last_received"),
            money_sum("amount", is_missed).alias("missed_revenue"),
        )
    )


def lookback_loss(
    feeds: Feeds, lookbacks: Sequence[int] = CANDIDATE_LOOKBACKS
) -> DataFrame:
    """Summarize, per feed, the late-arriving rows and revenue that each candidate lookback window would miss."""

    def aggregate_by_delay(spec: TableSpec, df: DataFrame) -> DataFrame:
        delay_days = datediff(to_date("received_at"), to_date(spec.dated_by))
        return df.groupBy(lit(spec.name).alias("feed"), delay_days.alias("delay")).agg(
            count("*").alias("rows"),
            _to_revenue(spec, F.sum(spec.amount)).alias("amount"),
        )

    is_missed = expr("delay > lookback_days")
    return (
        union_all(aggregate_by_delay(spec, df) for spec, df in feeds.items())
        .withColumn("lookback_days", explode(lit(list(lookbacks))))
        .groupBy("feed", "lookback_days")
        .agg(
            F.sum("rows").alias("total_rows"),
            sum_where("rows", is_missed).alias("missed_rows"),
            money_sum("amount").alias("total_revenue"),
            money_sum("amount", is_missed).alias("missed_revenue"),
        )
    )


def missing_days(feeds: Feeds) -> DataFrame:
    """Find date gaps for each sender and property, between its first report and the feed's latest date."""

    def select_report_dates(spec: TableSpec, df: DataFrame) -> DataFrame:
        sender_sql, property_sql = SENDER_AND_PROPERTY[spec]
        return df.select(
            *_feed_and_date(spec),
            expr(f"{sender_sql} AS sender"),
            expr(f"{property_sql} AS property"),
        )

    report_dates = union_all(
        select_report_dates(spec, df) for spec, df in feeds.items()
    )
    latest_dates = report_dates.groupBy("feed").agg(
        F.max("business_date").alias("latest")
    )
    # Each window partition has only one row per date, and the broadcast `latest_dates` only one per feed.
    next_report_date = lead("business_date").over(
        Window.partitionBy("feed", "sender", "property").orderBy("business_date")
    )
    return (
        report_dates.distinct()
        .join(broadcast(latest_dates), "feed")
        .withColumn("gap_end", coalesce(date_sub(next_report_date, 1), "latest"))
        .filter("gap_end > business_date")
        .selectExpr(
            "feed",
            "sender",
            "property",
            "date_add(business_date, 1) AS gap_start",
            "gap_end",
            "datediff(gap_end, business_date) AS missing_days",
            "gap_end = latest AS still_open",
        )
    )

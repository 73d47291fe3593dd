"""Reconciliation checks between partner impressions and the partners' daily reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, struct, when

from adledger.functions.events import is_partner_impression
from adledger.functions.money import (
    MONEY,
    cpm_to_revenue,
    money_sum,
    ratio,
    revenue_at,
    sum_where,
)
from adledger.operators.joins import lookup
from adledger.operators.partners import (
    CELL_KEY,
    payer_groups,
    report_totals,
    allocate_report_revenue,
    with_cell,
)
from adledger.operators.rollup import EVENT_GRAIN, with_grain
from adledger.sources.frames import union_all

# Partner impressions share one event type, so the remaining grain columns uniquely identify their ledger rows.
GROUP_COLUMNS = tuple(name for name in EVENT_GRAIN if name != "event")

# A day is disputed when the reported impression count differs by more than this percentage of the tracked count.
MAX_DISCREPANCY_PERCENT = 10


def discrepancies(
    events: DataFrame, reports: DataFrame, max_percent: int = MAX_DISCREPANCY_PERCENT
) -> DataFrame:
    """Compare tracked impressions and estimated revenue with each partner's report, per date and reported property."""
    group_keys = ["report_date", "partner_name", "property_code"]
    impressions = events.filter(is_partner_impression()).filter("paying_entity != ''")
    tracked = with_cell(impressions, "to_date(event_ts)", "paying_entity").select(
        *group_keys, "cpm"
    )
    totals = (
        union_all([tracked, reports.select(*group_keys, "impressions", "revenue_usd")])
        .groupBy(*group_keys)
        .agg(
            count("cpm").alias("own_impressions"),
            sum_where("impressions").alias("reported_impressions"),
            revenue_at("cpm").alias("estimated_revenue"),
            money_sum("revenue_usd").alias("reported_revenue"),
            count("revenue_usd").alias("report_rows"),
        )
    )
    impression_diff = expr(
        "abs(CAST(reported_impressions AS DECIMAL(20,0)) - own_impressions)"
    )
    status = (
        when(col("report_rows") == 0, "no_report")
        .when(col("own_impressions") == 0, "no_events")
        .when(impression_diff * 100 > col("own_impressions") * max_percent, "dispute")
        .otherwise("ok")
    )
    comparison = lookup(
        totals, reports.select("property_code").distinct(), ["property_code"], "inner"
    )
    return comparison.withColumn("status", status).drop("report_rows")


def unallocated_revenue(events: DataFrame, reports: DataFrame) -> DataFrame:
    """Return report totals that reconciliation drops because they match no ledger row, with the reason.

    `payer_outranked` means the partner has impressions, but all their ledger rows are credited to another payer.
    """
    impressions = with_grain(events.filter(is_partner_impression()))
    groups = impressions.groupBy(*GROUP_COLUMNS).agg(
        F.max("paying_entity").alias("payer")
    )
    credited_keys = (
        with_cell(groups, "event_date", "payer").select(*CELL_KEY).distinct()
    )
    impression_counts = (
        with_cell(impressions, "event_date", "paying_entity").groupBy(*CELL_KEY).count()
    )
    reason = (
        when(isnull("geo"), "no_geo")
        .when(isnotnull("count"), "payer_outranked")
        .otherwise("no_events")
    )
    return (
        report_totals(reports)
        .join(credited_keys, list(CELL_KEY), "left_anti")
        .join(impression_counts, list(CELL_KEY), "left")
        .select(
            *CELL_KEY, "report_rows", expr("amount AS revenue"), reason.alias("reason")
        )
    )


def allocation_audit(
    events: DataFrame, mapping: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return the ledger row count, impressions, effective CPM and rounding loss for each allocated report total."""
    allocated = allocate_report_revenue(payer_groups(events, mapping), reports).filter(
        "share IS NOT NULL"
    )
    allocation_totals = (
        with_cell(allocated, "event_date", "payer")
        .groupBy(*CELL_KEY)
        .agg(
            count("*").alias("ledger_rows"),
            F.sum("event_count").alias("impressions"),
            money_sum("revenue").alias("estimated_revenue"),
            money_sum("share").alias("allocated_revenue"),
        )
    )
    return allocation_totals.join(report_totals(reports), list(CELL_KEY)).select(
        *allocation_totals.columns,
        expr("amount AS reported_revenue"),
        expr("amount - allocated_revenue").cast(MONEY).alias("rounding_loss"),
        (ratio("amount", "impressions") * 1000).alias("effective_cpm"),
    )


def mixed_payers(events: DataFrame) -> DataFrame:
    """Return ledger rows whose events have multiple payers, with the misattributed impressions and revenue."""
    payer_totals = (
        with_grain(events.filter(is_partner_impression()))
        .groupBy(*GROUP_COLUMNS, "paying_entity")
        .agg(count("*").alias("events"), F.sum("cpm").alias("cpm"))
    )
    has_payer = isnotnull("paying_entity")
    groups = payer_totals.groupBy(*GROUP_COLUMNS).agg(
        count("paying_entity").alias("payers"),
        F.max(struct("paying_entity", "events", "cpm")).alias("credited"),
        F.sum("events").alias("event_count"),
        sum_where("events", has_payer).alias("named_events"),
        sum_where("cpm", has_payer).alias("named_cpm"),
    )
    return groups.filter("payers > 1").select(
        *GROUP_COLUMNS,
        "payers",
        expr("credited.paying_entity AS credited_payer"),
        "event_count",
        expr("named_events - credited.events AS miscredited_events"),
        cpm_to_revenue(expr("named_cpm - credited.cpm")).alias("miscredited_revenue"),
    )

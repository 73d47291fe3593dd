"""Reports explaining how the ledger differs from initial estimates and previously published values."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when

from adledger.functions.events import event_date, is_gam, is_never_repriced
from adledger.functions.money import MONEY, money_sum, revenue_at
from adledger.functions.times import timestamp_lit
from adledger.operators.feeds import DAILY_FEEDS
from adledger.operators.gam import (
    EVENT_MATCH_KEY,
    MATCH_KEY,
    keyed_transfer,
    price_gam_events,
)
from adledger.operators.joins import lookup
from adledger.operators.partners import payer_groups, allocate_report_revenue
from adledger.operators.rollup import hourly_rollup, strip_url_paths
from adledger.sources.frames import union_all
from adledger.sources.schemas import (
    AD_EVENTS,
    GAM_TRANSFER,
    GRAIN,
    MAPPING,
    PARTNER_REPORTS,
)
from adledger.sources.warehouse import Warehouse

COMPARISON_COLUMNS = ("old_revenue", "new_revenue", "old_count", "new_count")


def build_revenue_bridge(sources: Warehouse, dates: Collection[date]) -> DataFrame:
    """Break down daily revenue per organization into the estimate and per-step adjustments. Totals match a backfill.

    Only partner shares are rounded per ledger row, so only partner impressions are rolled up to the ledger grain.
    """
    events, transfer, reports = (
        sources.read(spec, dates) for spec in (AD_EVENTS, GAM_TRANSFER, PARTNER_REPORTS)
    )
    group_cols = ["event_date", "organization_id"]
    estimates = events.select(event_date(), "organization_id", "cpm")
    repriced = price_gam_events(events, transfer, "sum").select(
        event_date(), "organization_id", expr("actual_cpm - cpm AS cpm_change")
    )
    allocated = allocate_report_revenue(
        payer_groups(events, sources.read(MAPPING)), reports
    )
    feed_revenues = [
        feed.ledger_rows(sources.read(feed.source, dates)).selectExpr(
            *group_cols, f"revenue AS {feed.step}"
        )
        for feed in DAILY_FEEDS
    ]
    components = {
        "estimated_revenue": revenue_at("cpm"),
        "gam_adjustment": revenue_at("cpm_change"),
        "partner_adjustment": money_sum("change"),
        **{f"{feed.step}_revenue": money_sum(feed.step) for feed in DAILY_FEEDS},
    }
    return (
        union_all(
            [
                estimates,
                repriced,
                allocated.selectExpr(*group_cols, "share - revenue AS change"),
                *feed_revenues,
            ]
        )
        .groupBy(*group_cols)
        .agg(*(total.alias(name) for name, total in components.items()))
        .withColumn("final_revenue", expr(" + ".join(components)).cast(MONEY))
    )


def late_changes(
    sources: Warehouse,
    dates: Collection[date],
    old_cutoff: datetime,
    new_cutoff: datetime,
) -> DataFrame:
    """Return the ledger rows for `dates` that were `added` or `changed` by data received between two cutoffs.

    Equivalent to building the ledger as of each cutoff and diffing, but computes both versions in a single build.
    """
    sources = sources.as_of(new_cutoff)
    in_old_version = col("received_at") < timestamp_lit(old_cutoff)
    comparison = _compare_hourly_rows(sources, dates, in_old_version).unionByName(
        _compare_daily_rows(sources, dates, in_old_version)
    )
    changed = comparison.filter(
        "NOT (old_revenue <=> new_revenue AND old_count <=> new_count)"
    )
    return changed.selectExpr(
        *GRAIN,
        "if(old_count IS NULL, 'added', 'changed') AS change_kind",
        *COMPARISON_COLUMNS,
    )


def _compare_hourly_rows(
    sources: Warehouse, dates: Collection[date], in_old_version: Column
) -> DataFrame:
    events, transfer, reports = (
        sources.read(spec, dates) for spec in (AD_EVENTS, GAM_TRANSFER, PARTNER_REPORTS)
    )
    mapping = sources.read(MAPPING)
    old_aggs = {
        "old_count": count_if(in_old_version),
        "old_estimate": revenue_at("cpm", in_old_version),
    }

    prices = keyed_transfer(transfer).groupBy(*MATCH_KEY)
    prices = prices.agg(
        F.sum("cpm_usd").alias("new_cpm"),
        F.sum(when(in_old_version, col("cpm_usd"))).alias("old_cpm"),
    )
    gam = hourly_rollup(
        lookup(
            strip_url_paths(events).filter(is_gam()),
            prices,
            EVENT_MATCH_KEY,
            scatter=("event_ts",),
        ),
        mapping,
        new_actual=revenue_at(coalesce("new_cpm", "cpm")),
        old_actual=revenue_at(coalesce("old_cpm", "cpm"), in_old_version),
        **old_aggs,
    )

    partner = payer_groups(
        events,
        mapping,
        old_payer=F.max(when(in_old_version, col("paying_entity"))),
        **old_aggs,
    )
    partner = allocate_report_revenue(partner, reports).withColumnRenamed(
        "share", "new_actual"
    )
    partner = allocate_report_revenue(
        partner, reports.filter(in_old_version), payer="old_payer", weight="old_count"
    )

    never_repriced = hourly_rollup(
        events.filter(is_never_repriced()), mapping, **old_aggs
    )
    return union_all(
        [gam, partner.withColumnRenamed("share", "old_actual"), never_repriced]
    ).selectExpr(
        *GRAIN,
        "if(old_count > 0, coalesce(old_actual, old_estimate), NULL) AS old_revenue",
        "coalesce(new_actual, revenue) AS new_revenue",
        "nullif(old_count, 0) AS old_count",
        "event_count AS new_count",
    )


def _compare_daily_rows(
    sources: Warehouse, dates: Collection[date], in_old_version: Column
) -> DataFrame:
    versions = [
        feed.ledger_rows(sources.read(feed.source, dates).filter(condition)).selectExpr(
            *GRAIN, f"revenue AS {version}_revenue", f"event_count AS {version}_count"
        )
        for feed in DAILY_FEEDS
        for version, condition in (("old", in_old_version), ("new", lit(True)))
    ]
    return (
        union_all(versions)
        .groupBy(*GRAIN)
        .agg(
            *(
                F.sum(name).cast(MONEY).alias(name)
                for name in ("old_revenue", "new_revenue")
            ),
            *(F.sum(name).alias(name) for name in ("old_count", "new_count")),
        )
    )

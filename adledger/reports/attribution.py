"""Attribution of reconciled revenue to payers and to individual events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, when

from adledger.functions.events import is_never_repriced, is_partner_impression
from adledger.functions.money import (
    MONEY,
    cpm_to_revenue,
    money_sum,
    pro_rata,
    revenue_at,
)
from adledger.functions.text import blanks_to_null
from adledger.functions.times import month_start
from adledger.operators.feeds import ssp_rows, syndication_rows
from adledger.operators.gam import MatchWindow, gam_groups, price_gam_events
from adledger.operators.joins import lookup
from adledger.operators.partners import (
    CELL_KEY,
    event_payers,
    payer_groups,
    report_totals,
    allocate_report_revenue,
    with_cell,
)
from adledger.operators.rollup import EVENT_GRAIN, hourly_rollup, with_grain
from adledger.sources.frames import union_all
from adledger.sources.schemas import (
    AD_EVENTS,
    GAM_TRANSFER,
    MAPPING,
    PARTNER_REPORTS,
    SSP_REPORT,
    SYNDICATION_REVENUE,
)
from adledger.sources.scratch import materialize
from adledger.sources.warehouse import Warehouse
from adledger.vocabulary import HOUSE_SSP


def receivables(sources: Warehouse) -> DataFrame:
    """Return the reconciled `amount_due` per month and payer, split into confirmed and estimated amounts.

    The payer of an hourly row is the maximum `paying_entity` of its events. For a daily row it is the SSP or portal.
    """

    def to_receivables(
        df: DataFrame, payer: str = "payer", due: str = "revenue", estimated: str = "0"
    ) -> DataFrame:
        return df.selectExpr(
            "event_date",
            f"{payer} AS payer",
            f"{due} AS due",
            f"{estimated} AS estimated",
        )

    events = sources.read(AD_EVENTS)
    mapping = sources.read(MAPPING)
    payer = F.max("paying_entity")
    unmatched_revenue = revenue_at("cpm", isnull("actual_cpm"))
    gam_rows = gam_groups(
        events,
        sources.read(GAM_TRANSFER),
        mapping,
        payer=payer,
        unmatched=unmatched_revenue,
    )
    partner_rows = allocate_report_revenue(
        payer_groups(events, mapping), sources.read(PARTNER_REPORTS)
    )
    other_rows = hourly_rollup(events.filter(is_never_repriced()), mapping, payer=payer)
    source_receivables = [
        to_receivables(gam_rows, due="actual_revenue", estimated="unmatched"),
        to_receivables(
            partner_rows,
            due="coalesce(share, revenue)",
            estimated="if(share IS NULL, revenue, 0)",
        ),
        to_receivables(
            other_rows, estimated=f"if(network = '{HOUSE_SSP}', 0, revenue)"
        ),
        to_receivables(ssp_rows(sources.read(SSP_REPORT)), payer="network"),
        to_receivables(
            syndication_rows(sources.read(SYNDICATION_REVENUE)), payer="advertiser"
        ),
    ]
    total_due = money_sum("due")
    total_estimated = money_sum("estimated")
    return (
        union_all(source_receivables)
        .groupBy(month_start(), *blanks_to_null("payer"))
        .agg(
            total_due.alias("amount_due"),
            (total_due - total_estimated).cast(MONEY).alias("confirmed_amount"),
            total_estimated.alias("estimated_amount"),
        )
    )


def attribute_to_events(
    events: DataFrame, transfer: DataFrame, reports: DataFrame
) -> DataFrame:
    """Add the final `revenue` and its `revenue_source` to every event, leaving existing columns unchanged.

    A partner's reported revenue is split evenly across the events of the ledger rows it is allocated to.
    """

    def with_revenue(df: DataFrame, actual_revenue: Column, source: str) -> DataFrame:
        revenue = coalesce(actual_revenue, cpm_to_revenue("cpm")).alias("revenue")
        revenue_source = (
            when(actual_revenue.isNotNull(), source)
            .otherwise("estimate")
            .alias("revenue_source")
        )
        return df.select(*events.columns, revenue, revenue_source)

    gam_events = price_gam_events(events, transfer, "sum", MatchWindow())
    impressions = with_grain(
        events.filter(is_partner_impression()).select("*", struct("*").alias("as_sent"))
    )
    priced_impressions = lookup(
        impressions, _event_rates(events, reports), EVENT_GRAIN, nulls_match=True
    )
    ssp_revenue = when(col("network") == HOUSE_SSP, cpm_to_revenue("cpm"))
    return union_all(
        [
            with_revenue(gam_events, cpm_to_revenue("actual_cpm"), "gam_actual"),
            with_revenue(
                priced_impressions.select("as_sent.*", "rate"),
                col("rate"),
                "partner_report",
            ),
            with_revenue(events.filter(is_never_repriced()), ssp_revenue, "ssp_actual"),
        ]
    )


def _event_rates(events: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the revenue per event (`rate`) for each group of partner impressions that matches a report total."""
    groups = with_cell(materialize(event_payers(events)), "event_date", "payer")
    totals = (
        groups.groupBy(*CELL_KEY)
        .agg(F.sum("event_count").alias("total"))
        .join(report_totals(reports), list(CELL_KEY))
    )
    rates = totals.select(*CELL_KEY, pro_rata("amount", "1", "total").alias("rate"))
    return lookup(groups, rates, CELL_KEY, "inner").select(*EVENT_GRAIN, "rate")

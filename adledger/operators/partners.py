"""Actual revenue from demand partners, who report one total per *cell*: a date, partner, property and geo."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from adledger.functions.events import is_partner_impression
from adledger.functions.money import money_sum
from adledger.operators.allocation import allocate
from adledger.operators.joins import lookup
from adledger.operators.rollup import (
    EVENT_GRAIN,
    NORMALIZED_GRAIN,
    hourly_rollup,
    with_grain,
)
from adledger.sources.scratch import materialize

CELL_KEY = ("report_date", "partner_name", "property_code", "geo")


def with_cell(df: DataFrame, date_expr: str, payer: str) -> DataFrame:
    """Add the `CELL_KEY` columns to events or ledger rows, given SQL expressions for the date and payer."""
    return df.selectExpr(
        "*",
        f"{date_expr} AS report_date",
        f"{payer} AS partner_name",
        "organization_id AS property_code",
        "nullif(lower(country), '') AS geo",
    )


def report_slices(reports: DataFrame) -> DataFrame:
    """Normalize `geo` to match the cell key. A report row without an ad unit is a detail row, not a subtotal."""
    return reports.withColumn("geo", expr("nullif(lower(geo), '')"))


def report_totals(reports: DataFrame) -> DataFrame:
    """Return each cell's total `amount` and `report_rows` count, including credits and resent rows."""
    return (
        report_slices(reports)
        .groupBy(*CELL_KEY)
        .agg(money_sum("revenue_usd").alias("amount"), count("*").alias("report_rows"))
    )


def impressions_in_cells(events: DataFrame) -> DataFrame:
    """Return partner impressions that have a payer and country, with a cell key based on each event's payer."""
    impressions = events.filter(is_partner_impression()).filter(
        "paying_entity != '' AND country != ''"
    )
    return with_cell(impressions, "to_date(event_ts)", "paying_entity")


def payer_groups(events: DataFrame, mapping: DataFrame, **extra: Column) -> DataFrame:
    """Return the hourly rollup of partner impressions, with one `payer` per row and any `extra` aggregates.

    The payer is not part of the grain. If a group has several payers, the lexicographically greatest is used.
    """
    impressions = events.filter(is_partner_impression())
    return hourly_rollup(impressions, mapping, payer=F.max("paying_entity"), **extra)


def event_payers(events: DataFrame) -> DataFrame:
    """Return the `payer` and `event_count` of partner impressions by `EVENT_GRAIN`; no advertiser mapping is needed."""
    groups = with_grain(events.filter(is_partner_impression())).groupBy(*EVENT_GRAIN)
    return groups.agg(
        F.max("paying_entity").alias("payer"), count("*").alias("event_count")
    )


def with_payer(ledger: DataFrame, payers: DataFrame) -> DataFrame:
    """Join `payer` from `event_payers` onto ledger rows. Rows with a stale advertiser still match."""
    join_keys = {name: NORMALIZED_GRAIN[name] for name in EVENT_GRAIN}
    return lookup(
        ledger, payers.select(*EVENT_GRAIN, "payer"), join_keys, nulls_match=True
    )


def allocate_report_revenue(
    ledger: DataFrame,
    reports: DataFrame,
    payer: str = "payer",
    weight: str = "event_count",
) -> DataFrame:
    """Add each ledger row's `share` of the revenue its payer reported for its cell, or null if there is no report.

    Weights come from the ledger's counts rather than the partner's, so the full amount goes to the given rows.
    """
    keyed = with_cell(materialize(ledger), "event_date", payer)
    return allocate(keyed, report_totals(reports), CELL_KEY, weight).drop(*CELL_KEY)

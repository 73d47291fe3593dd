"""Full rebuilds of ledger dates from the source tables, for backfills and the morning close."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from adledger.operators.feeds import DAILY_FEEDS
from adledger.operators.gam import MatchWindow, Pricing
from adledger.operators.reconcile import reconciled_rollup
from adledger.periods import DAY, date_range, expand_dates, get_lookback_dates
from adledger.plans.hourly import require_valid_sources
from adledger.sources.frames import union_all
from adledger.sources.schemas import (
    AD_EVENTS,
    GAM_TRANSFER,
    LEDGER,
    MAPPING,
    PARTNER_REPORTS,
    SOURCE_TABLES,
    required,
)
from adledger.sources.warehouse import Warehouse

PUBLISHED_LEDGER = LEDGER.extended("ledger_published", required("revenue_status"))


def build_dates(
    sources: Warehouse,
    dates: Collection[date],
    transfer_dates: Collection[date] | None = None,
    pricing: Pricing = "sum",
    window: MatchWindow | None = None,
) -> DataFrame:
    """Build all reconciled ledger rows for the given dates, each with its `revenue_status`.

    Events are matched to transfer rows from `transfer_dates` (default: `dates`), limited by `window` if given.
    """
    hourly = reconciled_rollup(
        sources.read(AD_EVENTS, dates),
        sources.read(MAPPING),
        sources.read(GAM_TRANSFER, transfer_dates or dates),
        sources.read(PARTNER_REPORTS, dates),
        pricing,
        window,
    )
    daily = union_all(
        feed.ledger_rows(sources.read(feed.source, dates)) for feed in DAILY_FEEDS
    )
    return hourly.unionByName(daily.withColumn("revenue_status", lit("actual")))


def build_as_of_run(
    sources: Warehouse, dates: Collection[date], run_date: date
) -> DataFrame:
    """Run `build_dates`, matching each date as runs up to `run_date` would, regardless of the other dates built."""
    window = MatchWindow(last_run=run_date)
    return build_dates(sources, dates, expand_dates(dates, window.days), window=window)


def backfill(
    sources: Warehouse,
    target: Warehouse,
    from_date: date,
    to_date: date,
    pricing: Pricing = "sum",
) -> None:
    """Overwrite a range of ledger dates, picking up late-arriving events and dropping stale rows.

    The existing ledger is not read, so an interrupted backfill can simply be rerun. Dates whose events have
    been purged are rejected, because the ledger is their only remaining record.
    """
    dates = date_range(from_date, to_date)
    purged_dates = list(filter(sources.table(AD_EVENTS).was_cleared, dates))
    if purged_dates:
        raise ValueError(
            f"cannot rebuild {purged_dates[0]} to {purged_dates[-1]}: the events have been purged"
        )
    require_valid_sources(sources, dict.fromkeys(SOURCE_TABLES, dates))
    target.store(LEDGER, build_dates(sources, dates, pricing=pricing), dates)


def close_day(sources: Warehouse, target: Warehouse, deadline: datetime) -> DataFrame:
    """Publish the previous day's ledger from data received by the deadline and return the stored rows.

    Some ad server prices arrive after the deadline, so `revenue_status` indicates which rows are final.
    """
    close_date = deadline.date() - DAY
    open_dates = get_lookback_dates(deadline.date())
    require_valid_sources(
        sources,
        {**dict.fromkeys(SOURCE_TABLES, [close_date]), GAM_TRANSFER: open_dates},
    )
    rows = build_dates(sources.as_of(deadline), [close_date], open_dates)
    return target.store(PUBLISHED_LEDGER, rows, [close_date]).read([close_date])

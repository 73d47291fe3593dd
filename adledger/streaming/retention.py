"""Retention for the side tables that store streaming state."""

from __future__ import annotations

import logging
from datetime import date

from adledger.periods import RETENTION_DAYS, first_retained_date
from adledger.sources.schemas import PARTNER_REPORTS, SSP_REPORT, SYNDICATION_REVENUE
from adledger.sources.warehouse import Warehouse
from adledger.streaming import ingest, ledger, matches, restatement, rollup

log = logging.getLogger(__name__)

SIDE_TABLES = (
    rollup.LATE_EVENTS,
    ingest.CLEAN_EVENTS,
    matches.MATCH_INPUTS,
    restatement.GAM_INDEX,
    restatement.GAM_PRICE_TOTALS,
    restatement.EVENT_PAYERS,
    *map(restatement.arrivals_of, (PARTNER_REPORTS, SSP_REPORT, SYNDICATION_REVENUE)),
    *ledger.RECEIVED.values(),
    ledger.PAYER_GROUPS,
)


def purge_side_tables(
    target: Warehouse, run_date: date, retention_days: int = RETENTION_DAYS
) -> dict[str, list[date]]:
    """Purge expired date partitions from the streaming side tables and return the purged dates by table.

    Purged dates are final: a stream still stores late data for them, but that data triggers no restatement.
    """
    tables = [table for table in map(target.table, SIDE_TABLES) if table.exists()]
    purged_dates = {
        table.spec.name: table.purge(first_retained_date(run_date, retention_days))
        for table in tables
    }
    log.info(
        "purged %d dates of %d side tables",
        sum(map(len, purged_dates.values())),
        len(purged_dates),
    )
    return purged_dates

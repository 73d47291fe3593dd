"""Ledger control totals, computed incrementally to avoid repeated full table scans."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql.functions import count

from adledger.functions.money import money_sum
from adledger.sources.frames import create_local_df
from adledger.sources.schemas import COUNT, DATE, LEDGER, USD, TableSpec, required
from adledger.sources.warehouse import Warehouse

DATE_TOTALS = TableSpec(
    "ledger_date_totals",
    (
        required("event_date", DATE),
        required("version"),
        required("ledger_rows", COUNT),
        required("revenue", USD),
    ),
)


def ledger_totals(target: Warehouse) -> tuple[int, Decimal]:
    """Return the ledger's row count and revenue, reading only dates whose files changed since the last call.

    Each date's totals are cached with the version of its files, so they cannot go stale, regardless of
    which job wrote the ledger or whether it was interrupted.
    """
    ledger = target.open(LEDGER)
    cache = target.open(DATE_TOTALS)
    versions = ledger.versions()
    totals = [
        tuple(row)
        for row in cache.read().collect()
        if versions.get(row.event_date) == row.version
    ]
    if stale_dates := versions.keys() - {day for day, *_ in totals}:
        new_totals = (
            ledger.read(stale_dates)
            .groupBy("event_date")
            .agg(count("*"), money_sum("revenue"))
            .collect()
        )
        totals += [
            (day, versions[day], row_count, revenue)
            for day, row_count, revenue in new_totals
        ]
        cache.load(
            create_local_df(target.spark, totals, DATE_TOTALS.schema).coalesce(1)
        )
    return sum(row_count for *_, row_count, _ in totals), sum(
        (revenue for *_, revenue in totals), Decimal(0)
    )

"""Table maintenance: retention, compaction, deduplication and line item mapping updates."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from adledger.functions.events import event_date
from adledger.operators.copies import deduplicate_by_first_arrival
from adledger.operators.mapping import merge_edits, validity_periods
from adledger.operators.rollup import normalize_grain, sum_by_grain
from adledger.periods import RETENTION_DAYS, first_retained_date
from adledger.sources.schemas import (
    AD_EVENTS,
    COUNT,
    INT,
    LEDGER,
    MAPPING,
    TIME,
    TableSpec,
    optional,
    required,
)
from adledger.sources.scratch import materialize
from adledger.sources.sections import WHOLE, get_section_partitions
from adledger.sources.table import Table, distinct_dates
from adledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DISTINCT_EVENTS = AD_EVENTS.extended("ad_events_distinct", required("copies", COUNT))
MAPPING_HISTORY = TableSpec(
    "line_items_history",
    (
        required("line_item_id"),
        required("version_no", INT),
        required("advertiser"),
        optional("valid_from", TIME),
        optional("valid_to", TIME),
    ),
    key=("line_item_id", "version_no"),
)


def purge_events(
    target: Warehouse, run_date: date, retention_days: int = RETENTION_DAYS
) -> dict[date, int]:
    """Delete raw events older than the retention period and return the deleted row count per date."""
    events_table = target.open(AD_EVENTS)
    cutoff_date = first_retained_date(run_date, retention_days)
    expired_dates = [day for day in events_table.partition_dates() if day < cutoff_date]
    deleted_counts = dict(
        events_table.read(expired_dates).groupBy(event_date()).count().collect()
    )
    events_table.clear_dates(deleted_counts)
    log.info(
        "purged %d events of %d dates",
        sum(deleted_counts.values()),
        len(deleted_counts),
    )
    return deleted_counts


def compact_ledger(
    target: Warehouse, run_date: date, retention_days: int = RETENTION_DAYS
) -> list[date]:
    """Roll up hourly rows to daily grain for dates past event retention, and return those dates.

    These dates can no longer be restated, so the hour is set to null and each date is sealed (stored as a
    single partition). Totals are unchanged.
    """
    ledger_table = target.open(LEDGER)
    is_hourly = col("rounded_hour").isNotNull()
    past_retention_df = ledger_table.read().filter(
        f"event_date < DATE '{first_retained_date(run_date, retention_days)}'"
    )
    dates = distinct_dates(past_retention_df.filter(is_hourly), "event_date")
    if dates:
        existing_df = past_retention_df.filter(ledger_table.on_dates(dates))
        null_hour_df = normalize_grain(existing_df.filter(is_hourly)).withColumn(
            "rounded_hour", lit(None).cast(INT)
        )
        compacted_df = existing_df.filter(~is_hourly).unionByName(
            sum_by_grain(null_hour_df)
        )
        sealed_partitions = get_section_partitions(dates, WHOLE)
        ledger_table.rewrite(
            ledger_table.gathered(compacted_df, sealed_partitions), sealed_partitions
        )
    log.info("compacted %d dates", len(dates))
    return dates


def compact_ledger_files(target: Warehouse, cutoff_date: date) -> list[date]:
    """Compact each unsealed date before `cutoff_date` into a single partition with fewer, larger files.

    Return the compacted dates. Row contents are unchanged.
    """
    ledger_table = target.open(LEDGER)
    dates = sorted(
        {day for day in ledger_table.partition_dates() if day < cutoff_date}
        - ledger_table.sealed_dates()
    )
    if sealed_partitions := get_section_partitions(dates, WHOLE):
        ledger_table.rewrite(
            ledger_table.gathered(ledger_table.read(dates), sealed_partitions),
            sealed_partitions,
        )
    log.info("sealed %d dates", len(dates))
    return dates


def store_distinct_events(events_df: DataFrame, target: Warehouse) -> Table:
    """Write deduplicated events, keeping each event's earliest arrival and its occurrence count in `copies`."""
    return target.store(DISTINCT_EVENTS, deduplicate_by_first_arrival(events_df))


def upsert_mapping(target: Warehouse, edits_df: DataFrame) -> DataFrame:
    """Merge edits into the stored mapping, and return the new mapping with each row's `merge_action`."""
    mapping_table = target.open(MAPPING)
    merged_df = materialize(merge_edits(mapping_table.read(), edits_df))
    mapping_table.rewrite(merged_df, scope=None)
    return merged_df


def store_mapping_history(
    mapping_df: DataFrame, edits_df: DataFrame, target: Warehouse
) -> Table:
    """Write each line item's advertiser history as SCD Type 2 validity periods."""
    return target.store(MAPPING_HISTORY, validity_periods(mapping_df, edits_df))

"""Streaming jobs that validate and deduplicate records during ingestion."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adledger.operators.copies import deduplicate_by_first_arrival, identity_columns
from adledger.operators.joins import lookup, split_by_batch_keys
from adledger.plans.ingest import (
    QUARANTINE,
    append_records,
    filter_fact_records,
    with_record_id,
)
from adledger.sources.schemas import AD_EVENTS, FACT_TABLES, LANDING_RECORDS
from adledger.sources.sections import EVENT_SECTION
from adledger.sources.warehouse import Warehouse
from adledger.streaming.runner import AVAILABLE_NOW, Pace, start

CLEAN_EVENTS = replace(AD_EVENTS, name="ad_events_clean", section=EVENT_SECTION)


def ingest_records(
    sources: Warehouse, target: Warehouse, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Route each raw record exactly once to one of the five fact tables or the quarantine table."""
    for spec in (*map(with_record_id, FACT_TABLES), QUARANTINE):
        target.open(spec)
    records_df = filter_fact_records(pace.read(sources, LANDING_RECORDS))
    return start(
        "source_ingest",
        records_df,
        lambda batch_df, _: append_records(batch_df, target, FACT_TABLES),
        target,
        pace,
    )


def drop_resent_events(
    sources: Warehouse, target: Warehouse, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Deduplicate events and append them to `CLEAN_EVENTS`, regardless of how late duplicates arrive.

    Duplicates have the same event time, so each micro-batch is checked only against stored events in the same hours.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        dedup_keys = identity_columns(batch_df)
        new_df = deduplicate_by_first_arrival(batch_df)
        partitions = clean_table.slots_of(batch_df)
        if clean_table.has_rows(partitions):
            existing_df, _ = split_by_batch_keys(
                clean_table.read(partitions), batch_df, dedup_keys
            )
            new_df = lookup(
                new_df,
                existing_df.select(dedup_keys),
                dedup_keys,
                "left_anti",
                nulls_match=True,
            )
            new_df = clean_table.gathered(new_df, partitions)
        clean_table.append(new_df, partitions, gather=False)

    clean_table = target.open(CLEAN_EVENTS)
    return start(
        "event_dedup", pace.read(sources, AD_EVENTS), process_batch, target, pace
    )

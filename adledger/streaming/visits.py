"""Streaming sessionization of the event feed into visits, with revenue per visit."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date
from pyspark.sql.streaming import StreamingQuery

from adledger.operators.joins import semi_join_batch, split_by_batch_keys
from adledger.operators.sessions import SESSION_KEY_COLUMNS
from adledger.operators.visits import (
    INACTIVITY_TIMEOUT,
    merge_visits,
    build_partial_visits,
)
from adledger.sources.schemas import AD_EVENTS, COUNT, TIME, USD, TableSpec, required
from adledger.sources.scratch import materialize
from adledger.sources.sections import SectionPartition, hour_section
from adledger.sources.table import Table
from adledger.sources.warehouse import Warehouse
from adledger.streaming.runner import AVAILABLE_NOW, Pace, start

VISITS = TableSpec(
    "visits",
    (
        required("organization_id"),
        required("session_key"),
        required("visit_start", TIME),
        required("visit_end", TIME),
        required("event_count", COUNT),
        required("impressions", COUNT),
        required("revenue", USD),
    ),
    dated_by="visit_end",
    section=hour_section("hour(visit_end)"),
)


def track_visits(
    sources: Warehouse,
    target: Warehouse,
    pace: Pace = AVAILABLE_NOW,
    pause: timedelta = INACTIVITY_TIMEOUT,
) -> StreamingQuery:
    """Incrementally update `VISITS`. A late event can extend an existing visit or merge two visits."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        visits = target.open(VISITS)
        batch_label = f"visits-{batch_id}"
        if visits.has_applied(batch_label):
            return
        partial_visits_df = materialize(build_partial_visits(batch_df, pause))
        partitions = visits.slots_of(partial_visits_df)
        if not partitions:
            return
        if visits.is_new():
            merged_df = visits.gathered(
                merge_visits(partial_visits_df, pause), partitions
            )
        else:
            # A merged visit takes its end time from one of its inputs, so it lands in a partition being rewritten.
            partitions = sorted(
                {
                    *partitions,
                    *_find_open_visit_partitions(visits, partial_visits_df, pause),
                }
            )
            matched_df, unmatched_df = split_by_batch_keys(
                visits.read(partitions), partial_visits_df, SESSION_KEY_COLUMNS
            )
            merged_df = unmatched_df.unionByName(
                visits.gathered(
                    merge_visits(matched_df.unionByName(partial_visits_df), pause),
                    partitions,
                )
            )
        visits.rewrite(merged_df, partitions, label=batch_label)

    target.open(VISITS)
    events_df = pace.read(sources, AD_EVENTS).select(
        "organization_id", "sessionid", "event_ts", "event", "cpm"
    )
    return start("visits", events_df, process_batch, target, pace)


def _find_open_visit_partitions(
    visits: Table, partial_visits_df: DataFrame, pause: timedelta
) -> list[SectionPartition]:
    """Return the partitions of stored visits that may merge with the partial visits (same session, close in time).

    A visit may start long before its partition hour, so later files are opened too. File statistics
    let the scan skip those in which no visit starts early enough.
    """
    daily_bounds = (
        partial_visits_df.groupBy(to_date("visit_end"))
        .agg(F.min("visit_start"), F.max("visit_end"))
        .collect()
    )
    time_ranges = [(lower - pause, upper + pause) for _, lower, upper in daily_bounds]
    candidates_df = visits.read(
        [day for day in visits.partition_dates() if day >= min(time_ranges)[0].date()]
    )
    overlap_filters = (
        f"visit_end >= TIMESTAMP_NTZ '{lower}' AND visit_start <= TIMESTAMP_NTZ '{upper}'"
        for lower, upper in time_ranges
    )
    return visits.slots_of(
        semi_join_batch(
            candidates_df.filter(" OR ".join(overlap_filters)),
            partial_visits_df,
            SESSION_KEY_COLUMNS,
        )
    )

"""Subpartitioning within dates, so that a small change does not rewrite an entire date partition.

Each date is split into *sections*: one per hour, one per daily feed, and one for the rare rows that fit
neither. A (date, section) pair is a `SectionPartition`, the smallest unit that can be read or overwritten.
Old dates rarely change, so to avoid many small files a date can be compacted (*sealed*) into the
single section `WHOLE`. Any section partition of a compacted date then refers to the entire date.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from datetime import date, datetime
from itertools import accumulate
from typing import NamedTuple

from adledger.periods import LOOKBACK_DAYS
from adledger.vocabulary import SSP_EXTERNAL, SYNDICATION

SECTION = "section"
HOURS = tuple(f"h{hour:02}" for hour in range(24))
OTHER = "other"
WHOLE = "whole"


class SectionPartition(NamedTuple):
    day: date
    section: str


# A subset of a table's partitions: entire dates, individual sections, or both.
Scope = Collection[date | SectionPartition]


def hour_section(hour_sql: str) -> str:
    """Build SQL that maps an hour from 0 to 23 to its section name."""
    return f"concat('h', lpad(string({hour_sql}), 2, '0'))"


# A row with both an hour and a feed event is overwritten by both the refresh and the feed, so it goes in `OTHER`.
_IS_FEED_EVENT = f"event IN ('{SSP_EXTERNAL}', '{SYNDICATION}')"
LEDGER_SECTION = (
    f"CASE WHEN {_IS_FEED_EVENT} THEN if(rounded_hour IS NULL, event, '{OTHER}') "
    f"WHEN rounded_hour BETWEEN 0 AND 23 THEN {hour_section('rounded_hour')} ELSE '{OTHER}' END"
)
# An event uses the same section as the ledger row it rolls up to.
EVENT_SECTION = f"if({_IS_FEED_EVENT}, '{OTHER}', {hour_section('hour(event_ts)')})"


def get_scope_dates(scope: Iterable[date | SectionPartition]) -> list[date]:
    return sorted(
        {
            partition.day if isinstance(partition, SectionPartition) else partition
            for partition in scope
        }
    )


def get_hour_partition(timestamp: datetime) -> SectionPartition:
    return SectionPartition(timestamp.date(), HOURS[timestamp.hour])


def get_section_partitions(
    dates: Iterable[date], *sections: str
) -> list[SectionPartition]:
    return [SectionPartition(day, section) for day in dates for section in sections]


def closed_dates(row_counts: Mapping[SectionPartition, int]) -> set[date]:
    """Return a batch's dates more than `LOOKBACK_DAYS` before its median row. The median is robust to outlier timestamps."""
    partitions = sorted(row_counts)
    midpoint = sum(row_counts.values()) / 2
    median_date = next(
        (
            p.day
            for p, running_total in zip(
                partitions, accumulate(map(row_counts.get, partitions))
            )
            if running_total >= midpoint
        ),
        None,
    )
    return {day for day, _ in partitions if (median_date - day).days > LOOKBACK_DAYS}

"""Streaming rollup of the event feed into the ledger of estimated revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adledger.functions.events import is_late
from adledger.operators.rollup import hourly_rollup
from adledger.periods import REFRESH_WINDOW_HOURS
from adledger.plans.corrections import merge_rollup
from adledger.sources.schemas import AD_EVENTS, LEDGER, MAPPING
from adledger.sources.scratch import materialize
from adledger.sources.warehouse import Warehouse
from adledger.streaming.runner import AVAILABLE_NOW, Pace, start

LATE_EVENTS = AD_EVENTS.by_batch("late_events")


def _merge(
    events_df: DataFrame, sources: Warehouse, target: Warehouse, batch_label: str
) -> None:
    merge_rollup(
        target,
        materialize(hourly_rollup(events_df, sources.read_valid(MAPPING))),
        batch_label,
    )


def roll_up_events(
    sources: Warehouse, target: Warehouse, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Merge all events into the ledger regardless of lateness. Each batch rereads and validates the mapping."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _merge(batch_df, sources, target, f"hourly_rollup-{batch_id}")

    target.open(LEDGER)
    events_df = pace.read(sources, AD_EVENTS).drop(
        "sessionid", "paying_entity", "received_at"
    )
    return start("hourly_rollup", events_df, process_batch, target, pace)


def roll_up_open_hours(
    sources: Warehouse,
    target: Warehouse,
    pace: Pace = AVAILABLE_NOW,
    open_hours: int = REFRESH_WINDOW_HOURS,
) -> StreamingQuery:
    """Merge events received within the refresh window into the ledger and route late events to `LATE_EVENTS`.

    Lateness is based on each event's `received_at`. A watermark would make it depend on batch boundaries.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        late_events_table.put_batch(batch_df.filter(late_condition), batch_id)
        _merge(
            batch_df.filter(~late_condition), sources, target, f"open_hours-{batch_id}"
        )

    target.open(LEDGER)
    late_events_table = target.open(LATE_EVENTS)
    late_condition = is_late(open_hours)
    return start(
        "open_hours", pace.read(sources, AD_EVENTS), process_batch, target, pace
    )

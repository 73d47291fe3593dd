"""Tests for ledger business rules, using cases small enough to verify by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from adledger.operators.edits import NOT_DELETED
from adledger.operators.rollup import hourly_rollup
from adledger.sources.schemas import AD_EVENTS, MAPPING
from tests.rows import (
    actual,
    event,
    create_df,
    ledger_row,
    mapping_row,
    partner_report,
    payment,
    ssp_row,
    values,
)


def collect_ledger_metrics(ledger_df) -> list[tuple[str, int]]:
    return [
        (f"{revenue.normalize():f}", count)
        for revenue, count in values(ledger_df, "revenue", "event_count")
    ]


def test_hourly_rollup_groups_by_hour_and_grain_and_treats_blank_as_null(spark):
    events = [
        event(event_ts="2024-01-15 08:00:00", cpm=1, adunit=""),
        event(event_ts="2024-01-15 08:30:00", cpm=2, url="/x"),
        event(event_ts="2024-01-15 08:59:59", cpm=3, line_item=""),
    ]
    rollup_df = hourly_rollup(
        create_df(spark, AD_EVENTS, events), create_df(spark, MAPPING, [])
    )
    assert values(rollup_df, "rounded_hour", "revenue", "event_count") == [
        (8, Decimal("0.006"), 3)
    ]


def test_advertiser_lookup_requires_exact_line_item_match(spark):
    events_df = create_df(
        spark,
        AD_EVENTS,
        [event(line_item=item) for item in ("L1", "l1", "L2", "", None)],
    )
    mapping_df = create_df(
        spark,
        MAPPING,
        [mapping_row("L1", "Acme"), mapping_row("L2", ""), mapping_row("", "Blank")],
    )
    assert values(hourly_rollup(events_df, mapping_df), "line_item", "advertiser") == [
        (None, None),
        (None, "Blank"),
        ("L1", "Acme"),
        ("L2", None),
        ("l1", None),
    ]

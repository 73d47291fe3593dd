"""Tests for restating revenue from a batch of actuals that is too large to broadcast."""

from __future__ import annotations

from decimal import Decimal

from adledger.operators import joins
from adledger.operators.rollup import hourly_rollup
from adledger.sources.schemas import AD_EVENTS, LEDGER, MAPPING
from adledger.streaming import restatement
from tests.rows import actual, gam_event, values


def test_matched_rows_are_repriced_without_semi_join(sources_of, target, monkeypatch):
    original_lookup, semi_joins = joins.lookup, []
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 0)
    monkeypatch.setattr(
        joins,
        "lookup",
        lambda *args: semi_joins.append(args[2]) or original_lookup(*args),
    )
    events = [
        gam_event(),
        gam_event(sessionid="x"),
        gam_event(event_ts="2024-01-15 15:30", sessionid="y"),
    ]
    sources = sources_of(ad_events=events, gam_data_transfer=[actual()])
    estimates_df = hourly_rollup(sources.read(AD_EVENTS), sources.read(MAPPING))
    target.store(LEDGER, estimates_df.selectExpr("* EXCEPT (revenue)", "7 AS revenue"))
    restatement.restate_gam_revenue(sources, target).awaitTermination()
    assert values(target.read(LEDGER), "rounded_hour", "revenue") == [
        (8, Decimal("0.005")),
        (15, 7),
    ]
    assert semi_joins == []

"""Tests for jobs on a stored ledger: write scope, reported metrics and idempotency."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql.functions import date_add

from adledger.operators import joins
from adledger.operators.rollup import hourly_rollup
from adledger.plans import corrections, housekeeping, rebuild
from adledger.plans.commit import StepReport
from adledger.plans.corrections import Delete, RenameReport, Update
from adledger.sources.schemas import AD_EVENTS, LEDGER, MAPPING, MAPPING_EDITS
from adledger.sources.warehouse import Warehouse
from tests.compare import row_counts
from tests.rows import (
    EVENT_DATE,
    actual,
    list_data_files,
    mapping_update,
    event,
    create_df,
    gam_event,
    ledger_row,
    mapping_row,
    partner_report,
    values,
)


@pytest.fixture
def awkward(spark, awkward_dir) -> Warehouse:
    return Warehouse(spark, str(awkward_dir))


def test_close_day_rerun_replaces_published_version(sources_of, target):
    sources = sources_of(
        ad_events=[gam_event(), gam_event(sessionid="late")],
        gam_data_transfer=[
            actual(),
            actual(session_id="late", received_at="2024-01-16 10:00"),
        ],
    )
    assert values(
        rebuild.close_day(sources, target, datetime(2024, 1, 16, 10)), "revenue_status"
    ) == ["partial"]
    rebuild.close_day(sources, target, datetime(2024, 1, 16, 17))
    assert values(target.read(rebuild.PUBLISHED_LEDGER), "revenue_status") == ["actual"]


def test_corrections_report_counts_and_can_move_rows_across_partitions(spark, target):
    rows = [ledger_row(network=network) for network in ("a", "b", None)] + [
        ledger_row(event_date="2024-01-16")
    ]
    target.store(LEDGER, create_df(spark, LEDGER, rows))
    changes = [
        Delete("network = 'a'"),
        Update("network != 'c'", {"event_date": date_add("event_date", 1)}),
    ]
    report = corrections.apply_corrections(target, changes)
    assert (report.rows_deleted, report.rows_updated) == (1, 1)
    stored_rows = [
        (day.day, network)
        for day, network in values(target.read(LEDGER), "event_date", "network")
    ]
    assert stored_rows == [(15, None), (16, None), (16, "b")]
    assert corrections.apply_corrections(
        target, [Delete("network = 'a'")]
    ) == StepReport("corrections")


def test_correction_violating_constraint_fails_without_blocking_table(spark, target):
    target.store(LEDGER, create_df(spark, LEDGER, [ledger_row()]))
    with pytest.raises(Exception, match="organization_id must not be null"):
        corrections.apply_corrections(
            target, [Update("true", {"organization_id": None})]
        )
    assert values(target.open(LEDGER).read(), "organization_id") == ["org"]


@pytest.mark.parametrize("broadcast_limit", [100, 0])
def test_late_batch_merge_is_idempotent_and_preserves_unrelated_duplicates(
    spark, target, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", broadcast_limit)
    duplicate_rows = [
        ledger_row(rounded_hour=None),
        ledger_row(adunit="not in the batch"),
    ] * 2
    target.store(LEDGER, create_df(spark, LEDGER, [ledger_row(), *duplicate_rows]))
    events_df = create_df(
        spark, AD_EVENTS, [event(cpm=1000), event(cpm=3000, adunit="new")]
    )
    late_rollup_df = hourly_rollup(events_df, create_df(spark, MAPPING, []))
    reports = [
        corrections.merge_rollup(target, late_rollup_df, "batch") for _ in range(2)
    ]
    assert reports == [StepReport("merge", 0, 1, 1, 4), StepReport("merge")]
    assert values(target.read(LEDGER), "revenue", "event_count") == [
        *[(1, 1)] * 4,
        (2, 2),
        (3, 1),
    ]


def test_restate_advertisers_reports_counts_and_rerun_is_noop(spark, target):
    rows = [
        ledger_row(line_item="L1", advertiser=name) for name in ("Old", "Older", "New")
    ] + [ledger_row()] * 2
    path = target.store(LEDGER, create_df(spark, LEDGER, rows)).path
    edits_df = create_df(
        spark,
        MAPPING_EDITS,
        [mapping_update(1, "L1", "Interim"), mapping_update(2, "L1", "New")],
    )
    assert corrections.restate_advertisers(target, edits_df) == RenameReport(
        rows_renamed=2, rows_merged=2
    )
    files_before = list_data_files(path)
    assert corrections.restate_advertisers(target, edits_df) == RenameReport()
    assert list_data_files(path) == files_before
    assert values(target.read(LEDGER), "advertiser", "revenue") == [
        (None, 1),
        (None, 1),
        ("New", 3),
    ]


def test_purge_removes_only_expired_files_and_is_idempotent(spark, target):
    timestamps = [
        "2023-11-16 23:59:59",
        "2023-11-16 00:00",
        "2023-11-17 00:00",
        "2024-02-01 00:00",
    ]
    path = target.store(
        AD_EVENTS,
        create_df(spark, AD_EVENTS, [event(event_ts=ts) for ts in timestamps]),
    ).path
    retained_files = {
        name for name in list_data_files(path) if "2023-11-16" not in name
    }
    assert housekeeping.purge_events(target, EVENT_DATE) == {date(2023, 11, 16): 2}
    assert housekeeping.purge_events(target, EVENT_DATE) == {}
    assert list_data_files(path) == retained_files
    with pytest.raises(ValueError, match="2023-11-16: the events have been purged"):
        rebuild.backfill(target, target, date(2023, 11, 10), date(2023, 11, 20))


def test_upsert_mapping_is_idempotent(awkward, target):
    target.store(MAPPING, awkward.read(MAPPING))
    first_run_counts = row_counts(
        housekeeping.upsert_mapping(target, awkward.read(MAPPING_EDITS)).drop(
            "merge_action"
        )
    )
    second_run_df = housekeeping.upsert_mapping(target, awkward.read(MAPPING_EDITS))
    assert set(values(second_run_df, "merge_action")) == {"unchanged"}
    assert row_counts(target.read(MAPPING)) == first_run_counts

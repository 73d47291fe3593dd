"""Test the ledger's section partitions within each date: which files a job overwrites and which it never reads."""

from __future__ import annotations

from datetime import date

import pytest
from adledger.plans.totals import ledger_totals
from adledger.sources.schemas import LEDGER
from adledger.sources.sections import SectionPartition
from adledger.sources.table import Table
from adledger.sources.warehouse import Warehouse
from tests.rows import (
    EVENT_DATE,
    event,
    create_df,
    ledger_row,
    payment,
    corrupt_files,
    ssp_row,
    values,
)

OLD_DATE = date(2023, 12, 1)
HOURLY_SECTIONS = {"h06", "h07", "h08", "h09"}


def ledger_rows_for_day(day: date) -> list[dict]:
    daily_rows = [
        ledger_row(event_date=day, rounded_hour=None, event=feed)
        for feed in ("ssp_external", "syndication")
    ]
    return daily_rows + [
        ledger_row(event_date=day, rounded_hour=hour) for hour in (6, 7, 8, 9)
    ]


@pytest.fixture
def ledger(spark, target) -> Table:
    return target.store(
        LEDGER,
        create_df(
            spark,
            LEDGER,
            ledger_rows_for_day(OLD_DATE) + ledger_rows_for_day(EVENT_DATE),
        ),
    )


@pytest.fixture
def sources(sources_of) -> Warehouse:
    return sources_of(
        ad_events=[event(cpm=5000)],
        ssp_report=[ssp_row()],
        syndication_revenue=[payment()] * 2,
    )


def test_control_totals_read_only_changed_date_partitions(spark, target, ledger):
    assert ledger_totals(target) == (12, 12)
    corrupt_files(ledger.path, f"event_date={OLD_DATE}/*/part-*.parquet")
    ledger.append(create_df(spark, LEDGER, [ledger_row(revenue=8)]))
    assert ledger_totals(target) == (13, 20)
    ledger.clear_dates([EVENT_DATE])
    assert ledger_totals(target) == (6, 6)


def test_late_rows_for_unwritten_closed_dates_use_whole_day_section(spark, ledger):
    days = [
        EVENT_DATE,
        EVENT_DATE,
        EVENT_DATE,
        date(2024, 1, 12),
        date(2024, 1, 11),
        OLD_DATE,
        date(2030, 1, 1),
    ]
    partitions = ledger.slots_of(
        create_df(spark, LEDGER, [ledger_row(event_date=day) for day in days])
    )
    assert partitions == [
        SectionPartition(day, "whole" if day == date(2024, 1, 11) else "h08")
        for day in sorted(set(days))
    ]


def test_ledger_partitioned_only_by_date_can_be_read_and_loaded_but_not_modified(
    spark, tmp_path, target
):
    legacy_warehouse = Warehouse(spark, str(tmp_path / "older"))
    create_df(spark, LEDGER, ledger_rows_for_day(EVENT_DATE)).write.partitionBy(
        "event_date"
    ).parquet(legacy_warehouse.table(LEDGER).path)
    with pytest.raises(ValueError, match="not stored by date and section"):
        legacy_warehouse.open(LEDGER)
    assert (
        target.store(LEDGER, legacy_warehouse.read(LEDGER, [EVENT_DATE]))
        .read([SectionPartition(EVENT_DATE, "h08")])
        .count()
        == 1
    )
